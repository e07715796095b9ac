"""Sales analytics and entity resolution jobs on the previously loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.folders import get_output_store
from tillhouse.jobs.registry import job
from tillhouse.model import DIM_CUSTOMER, DIM_STORE, DIM_SUPPLIER, FACT_SALES
from tillhouse.reports import baskets, breakdowns, matching, rankings, sketches, trends
from tillhouse.sources.tables import read_prior_warehouse


@job
def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by day, month, quarter and year, with a grand total."""
    return trends.calendar_rollup(read_prior_warehouse(spark, data_dir))


@job
def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month, year-over-year and year-to-date revenue per product category."""
    return trends.category_month_growth(read_prior_warehouse(spark, data_dir))


@job
def store_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's daily and trailing 28-day revenue, and the gap since its previous trading day."""
    return trends.store_trailing_revenue(read_prior_warehouse(spark, data_dir))


@job
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention by first-purchase cohort, matching buyers across files by email."""
    return trends.cohort_retention(read_prior_warehouse(spark, data_dir))


@job
def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products for each combination of product category and pet category."""
    return rankings.top_products(read_prior_warehouse(spark, data_dir))


@job
def top_sellers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers in each store country, including ties, with their share of its revenue."""
    return rankings.top_sellers(read_prior_warehouse(spark, data_dir))


@job
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue: the first 80%, the next 15% and the rest."""
    return rankings.abc_classes(read_prior_warehouse(spark, data_dir)[FACT_SALES])


@job
def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's product range, ratings, revenue and sales of expired goods."""
    return breakdowns.supplier_scorecard(read_prior_warehouse(spark, data_dir))


@job
def customer_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales and distinct customers by customer country, pet type and ten-year age band."""
    return breakdowns.customer_segment_cube(read_prior_warehouse(spark, data_dir))


@job
def cross_border_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flow of goods from supplier country through store country to customer country."""
    return breakdowns.cross_border_flows(read_prior_warehouse(spark, data_dir))


@job
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought in the same basket, with their support and lift."""
    return baskets.frequently_bought_together(read_prior_warehouse(spark, data_dir))


@job
def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches, and use them to estimate distinct buyers per month, per year and overall."""
    store = get_output_store(spark, output_dir)
    store.replace(
        {
            sketches.BUYER_SKETCHES: sketches.monthly_buyer_sketches(
                read_prior_warehouse(spark, data_dir)
            )
        }
    )
    return sketches.buyers_per_period(store.read(sketches.BUYER_SKETCHES))


@job
def approx_sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of sale totals per product category."""
    return sketches.amount_percentiles(read_prior_warehouse(spark, data_dir))


@job
def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link file-scoped customer rows that belong to the same person or household."""
    return matching.customer_identities(
        read_prior_warehouse(spark, data_dir)[DIM_CUSTOMER]
    )


@job
def conform_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stores split across hash keys by attribute changes, and report revenue per conformed store."""
    warehouse = read_prior_warehouse(spark, data_dir)
    return matching.conformed_stores(warehouse[DIM_STORE], warehouse[FACT_SALES])


@job
def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match supplier names within each city to find merge candidates that differ only by a typo."""
    return matching.find_similar_suppliers(
        read_prior_warehouse(spark, data_dir)[DIM_SUPPLIER]
    )
