"""Jobs that build the sales marts from the prior warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.registry import job
from tillhouse.plans import marts
from tillhouse.sources.tables import read_prior_warehouse


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@job
def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units and revenue per calendar month, and register the ``sales_by_month`` view."""
    return _register_view(
        marts.sales_by_month(read_prior_warehouse(spark, data_dir)), "sales_by_month"
    )


@job
def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, units and revenue per category pair, and register the ``sales_by_category`` view."""
    return _register_view(
        marts.sales_by_category(read_prior_warehouse(spark, data_dir)),
        "sales_by_category",
    )


@job
def categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full category mart, ranked by descending revenue."""
    return marts.rank_categories_by_revenue(
        marts.sales_by_category(read_prior_warehouse(spark, data_dir))
    )


@job
def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten category pairs by revenue."""
    return marts.top_categories(
        marts.sales_by_category(read_prior_warehouse(spark, data_dir))
    )
