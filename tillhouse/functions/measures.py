"""Aggregates shared by marts and reports, mainly the three sales measures: sales count, units and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(22,2)"
MEASURE_TYPES = {
    "sales_count": "bigint",
    "units_sold": "bigint",
    "total_sales_amount": AMOUNT_TYPE,
}


def sales_measures(amount: str = "sale_total_amount") -> list[Column]:
    """Return the sales count, units and revenue aggregates. A sum is null if all its inputs are null."""
    return [
        F.expr("count(*) AS sales_count"),
        F.expr("sum(sale_quantity) AS units_sold"),
        F.expr(f"sum({amount}) AS total_sales_amount"),
    ]


def rollup_measures() -> list[Column]:
    """Sum pre-aggregated measures. A sum stays null if all its inputs are null."""
    return [
        F.expr(f"CAST(sum({name}) AS {data_type}) AS {name}")
        for name, data_type in MEASURE_TYPES.items()
    ]


def sum_or_zero(expr: str, data_type: str = AMOUNT_TYPE) -> Column:
    """Sum a SQL expression and cast it to ``data_type``, returning 0 for empty or all-null input."""
    return F.expr(f"CAST(coalesce(sum({expr}), 0) AS {data_type})")


def measure_totals(*names: str) -> list[Column]:
    """Apply :func:`sum_or_zero` to each named measure, or to all three by default."""
    return [
        sum_or_zero(name, MEASURE_TYPES[name]).alias(name)
        for name in names or MEASURE_TYPES
    ]


def sketch_merge_bucket() -> Column:
    """Return a grouping key for a two-stage sketch merge, so no task reads a sketch from every input partition."""
    return F.expr("spark_partition_id() % 256")


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the column. Its 2^15 registers give a standard error of about 0.6%."""
    return F.hll_sketch_agg(column, 15)
