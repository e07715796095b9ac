"""Monthly and category sales marts, and the reports derived from them.

The marts are defined in SQL so that DataFrames and catalog views share one definition. Facts are pre-aggregated
by join key before joining to a dimension, which reduces the join input and removes skew.
"""

from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MEASURE_TYPES
from tillhouse.model import FACT_SALES, RAW_SALES, WAREHOUSE_TABLES
from tillhouse.operators.frames import union_all
from tillhouse.schema import Tables
from tillhouse.sources.catalog import create_views, view_reads_from_store, relation_sql
from tillhouse.sources.store import TableStore

RAW_VIEW = "raw.mock_data"

_PER_KEY_AGGREGATES = (
    "count(*) AS sales, sum(sale_quantity) AS units, sum(sale_total_amount) AS amount"
)
_MEASURES = """sum(sales) AS sales_count, sum(units) AS units_sold,
    CAST(sum(amount) AS decimal(22,2)) AS total_sales_amount"""

MARTS = {
    "sales_by_month": f"""
        WITH per_day AS (SELECT date_key, {_PER_KEY_AGGREGATES} FROM {{fact_sales}} GROUP BY ALL)
        SELECT year, month, {_MEASURES}
        FROM per_day JOIN {{dim_date}} USING (date_key)
        GROUP BY ALL ORDER BY year NULLS LAST, month NULLS LAST""",
    "sales_by_category": f"""
        WITH per_product AS (SELECT product_key, {_PER_KEY_AGGREGATES} FROM {{fact_sales}} GROUP BY ALL)
        SELECT kinds.category_name AS product_category, pets.category_name AS pet_category, {_MEASURES}
        FROM per_product
        JOIN {{dim_product}} USING (product_key)
        JOIN {{dim_product_category}} AS kinds USING (product_category_key)
        JOIN {{dim_pet_category}} AS pets USING (pet_category_key)
        GROUP BY ALL ORDER BY product_category NULLS LAST, pet_category NULLS LAST""",
}


def _build_mart(name: str, warehouse: Tables) -> DataFrame:
    referenced_tables = {
        placeholder for _, placeholder, _, _ in Formatter().parse(MARTS[name])
    }
    input_dfs = {
        table.name: warehouse[table]
        for table in WAREHOUSE_TABLES
        if table.name in referenced_tables
    }
    return warehouse[FACT_SALES].sparkSession.sql(MARTS[name], **input_dfs)


def sales_by_month(warehouse: Tables) -> DataFrame:
    """Aggregate sales, units and revenue for each year and month that has facts, sorted by date."""
    return _build_mart("sales_by_month", warehouse)


def sales_by_category(warehouse: Tables) -> DataFrame:
    """Aggregate sales, units and revenue by the sold product's category and pet category, sorted by name."""
    return _build_mart("sales_by_category", warehouse)


def rank_categories_by_revenue(category_mart_df: DataFrame) -> DataFrame:
    """Rank the mart, which has one row per category pair, by descending revenue. Null totals rank first."""
    rank_expr = (
        "rank() OVER (ORDER BY total_sales_amount DESC NULLS FIRST) AS revenue_rank"
    )
    return category_mart_df.selectExpr(rank_expr, "*").orderBy("revenue_rank")


def top_categories(category_mart_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the category pairs with the highest revenue. Null totals sort first and ties are broken by name."""
    tiebreakers = F.asc_nulls_last("product_category"), F.asc_nulls_last("pet_category")
    return category_mart_df.orderBy(
        F.desc_nulls_first("total_sales_amount"), *tiebreakers
    ).limit(limit)


def publish_views(store: TableStore) -> None:
    """Create the ``dw`` and ``mart`` views over the current release, plus ``raw`` if the store has raw sales."""
    relations = {
        table.name: relation_sql(store, table.name) for table in WAREHOUSE_TABLES
    }
    views = {
        f"dw.{name}": f"SELECT * FROM {relation}"
        for name, relation in relations.items()
    }
    views |= {
        f"mart.{name}": query.format(**relations) for name, query in MARTS.items()
    }
    if RAW_SALES.name in store:
        views[RAW_VIEW] = f"SELECT * FROM {relation_sql(store, RAW_SALES.name)}"
    create_views(store, views)


def refresh_views(store: TableStore) -> None:
    """Update the catalog views to the current release if they read from this store."""
    if FACT_SALES.name in store and view_reads_from_store(
        store, f"dw.{FACT_SALES.name}"
    ):
        publish_views(store)


def read_published_marts(spark: SparkSession) -> DataFrame:
    """Return the current rows of both mart views, with the view name in the ``mart`` column."""
    marts_df = union_all(
        (spark.sql(f"SELECT '{name}' AS mart, * FROM mart.{name}") for name in MARTS),
        pad=True,
    )
    return marts_df.select(
        "mart", "year", "month", "product_category", "pet_category", *MEASURE_TYPES
    )
