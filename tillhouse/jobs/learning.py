"""Machine learning jobs on the sales data. Predictive jobs reserve a holdout set for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.registry import job
from tillhouse.learning import categories, elasticity, forecast, offers, segments
from tillhouse.sources.tables import read_prior_warehouse, raw_sales


@job
def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for holdout records and for uncategorised records, whose sales the load may drop."""
    return categories.propose_categories(raw_sales(spark, data_dir))


@job
def cluster_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(
        segments.compute_rfm_features(read_prior_warehouse(spark, data_dir))
    )


@job
def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product category's sales count forecast on the last three months, training on earlier months."""
    return forecast.backtest(
        forecast.aggregate_monthly_sales(read_prior_warehouse(spark, data_dir))
    )


@job
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per product category, from sale prices relative to the list price."""
    return elasticity.estimate_price_elasticity(read_prior_warehouse(spark, data_dir))


@job
def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each buyer, holding out the last 90 days from training."""
    return offers.offers(
        offers.exclude_last_days(
            offers.get_purchases(read_prior_warehouse(spark, data_dir)), 90
        )
    )
