"""Approximate distinct counts and percentiles using mergeable sketches, to avoid shuffling or sorting facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.measures import distinct_sketch, sketch_merge_bucket
from tillhouse.model import FACT_SALES, MONEY_TYPE
from tillhouse.plans import star
from tillhouse.schema import Tables

BUYER_SKETCHES = "mart_buyers_by_month"
# KLL sketch size (k) that gives a rank error of about 1 in 10,000.
PERCENTILE_SKETCH = 2**15


def monthly_buyer_sketches(warehouse: Tables) -> DataFrame:
    """Return the monthly count of facts with a buyer, and a HyperLogLog sketch of those buyers."""
    facts = warehouse[FACT_SALES].select("customer_key", "date_key")
    return (
        star.with_buyer_and_date(facts, warehouse)
        .groupBy(*calendar_parts("full_date", "year", "month"), sketch_merge_bucket())
        .agg(
            F.expr("count(*) AS sales_count"), distinct_sketch("buyer").alias("buyers")
        )
        .groupBy("year", "month")
        .agg(
            F.expr("sum(sales_count) AS sales_count"),
            F.expr("hll_union_agg(buyers) AS buyers"),
        )
    )


def buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into sales counts and estimated distinct buyers by month, by year and for 'all'."""
    periods_sql = "explode(array(printf('%04d-%02d', year, month), printf('%04d', year), 'all')) AS period"
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("period")
        .agg(
            F.expr("sum(sales_count) AS sales_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS estimated_buyers"),
        )
    )


def amount_percentiles(
    warehouse: Tables, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of the sale total, with one row per product category and percentile."""
    facts = warehouse[FACT_SALES].filter("sale_total_amount IS NOT NULL")
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    amounts_in_cents = facts.selectExpr(
        "product_key", "bigint(sale_total_amount * 100) AS cents"
    )
    return (
        star.with_product_category(amounts_in_cents, warehouse)
        .groupBy("product_category", sketch_merge_bucket())
        .agg(
            F.expr("count(*) AS sales"),
            F.expr(f"kll_sketch_agg_bigint(cents, {PERCENTILE_SKETCH}) AS sketch"),
        )
        .groupBy("product_category")
        .agg(
            F.expr("sum(sales) AS sales_count"),
            F.expr(f"kll_merge_agg_bigint(sketch, {PERCENTILE_SKETCH}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"kll_sketch_get_quantile_bigint(sketch, array({quantiles_sql})) AS found",
        )
        .selectExpr("*", "posexplode(found) AS (place, cents)")
        .selectExpr(
            "product_category",
            f"array({', '.join(map(str, percentiles))})[place] AS pct",
            "sales_count",
            f"CAST(cents * 0.01 AS {MONEY_TYPE}) AS amount",
        )
    )
