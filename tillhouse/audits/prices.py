"""Audits for price mismatches and sale amount outliers in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.model import DIM_PRODUCT, FACT_SALES
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import compute_lower_medians
from tillhouse.plans import star
from tillhouse.schema import Tables
from tillhouse.sources.scratch import materialize


def audit_prices(warehouse: Tables) -> DataFrame:
    """Count, per file, totals that differ from quantity times unit price and sales not made at list price."""
    facts_df = warehouse[FACT_SALES].selectExpr(
        "source_file",
        "product_key",
        "unit_price",
        "sale_total_amount - sale_quantity * unit_price AS difference",
    )
    return (
        lookup_join(
            facts_df,
            warehouse[DIM_PRODUCT].select("product_key", "price"),
            "product_key",
            "left",
        )
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS sales_count"),
            F.expr("count_if(difference <> 0) AS total_mismatches"),
            sum_or_zero("difference", "decimal(38,2)").alias("net_difference"),
            F.expr("count_if(unit_price <> price) AS off_list_sales"),
        )
    )


def find_amount_outliers(warehouse: Tables, factor: int = 20) -> DataFrame:
    """Return sales whose total exceeds ``factor`` times the median positive total for the same product name."""
    positive_sales_df = star.get_distinct_sales(
        warehouse, "product_key", "sale_total_amount"
    ).filter("sale_total_amount > 0")
    product_sales_df = materialize(
        lookup_join(
            positive_sales_df, star.get_named_products(warehouse), "product_key"
        ).drop("product_key")
    )
    # Totals have 12 digits of precision, giving at most a million blocks of at most a million distinct values each.
    medians_df = materialize(
        compute_lower_medians(
            product_sales_df, "product_name", "sale_total_amount", block_width=10_000
        )
    )
    return (
        lookup_join(product_sales_df, medians_df, "product_name")
        .filter(f"sale_total_amount > {factor} * median")
        .selectExpr(
            "sale_key", "product_name", "sale_total_amount", "median AS median_amount"
        )
    )
