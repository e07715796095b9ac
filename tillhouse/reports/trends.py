"""Sales trend reports. All stored fact rows are counted, including duplicates, and null measures are treated as 0.

Window functions run only on daily or monthly aggregates, so the date range bounds the size of each partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start, year_and_month
from tillhouse.functions.measures import (
    AMOUNT_TYPE,
    measure_totals,
    sales_measures,
    sum_or_zero,
)
from tillhouse.model import DIM_DATE, FACT_SALES
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.plans import star
from tillhouse.schema import Tables

_GRAINS = ("year", "quarter", "month", "day")


def calendar_rollup(warehouse: Tables) -> DataFrame:
    """Roll up the sales measures by the date dimension's day, month, quarter and year, with a grand total."""
    daily_df = (
        warehouse[FACT_SALES]
        .groupBy("date_key")
        .agg(*sales_measures())
        .join(warehouse[DIM_DATE], "date_key")
    )
    grain_sql = (
        f"array{(*reversed(_GRAINS), 'total')}[bit_count(grouping_id())] AS grain"
    )
    rollup_df = daily_df.rollup(*_GRAINS).agg(F.expr(grain_sql), *measure_totals())
    # A rollup of empty input returns no rows, but the report must always include a grand total.
    default_total_df = create_literal_df(
        daily_df.sparkSession, [["total"]], "grain string"
    )
    return (
        union_all([rollup_df, default_total_df], pad=True)
        .groupBy("grain", *_GRAINS)
        .agg(*measure_totals())
    )


def category_month_growth(warehouse: Tables) -> DataFrame:
    """Return monthly revenue per product category, with prior-month, prior-year and year-to-date amounts."""
    facts_df = warehouse[FACT_SALES].select(
        "date_key", "product_key", "sale_total_amount"
    )
    monthly_df = (
        star.with_product_category(star.with_date(facts_df, warehouse), warehouse)
        .groupBy("product_category", month_index("full_date").alias("month_index"))
        .agg(sum_or_zero("sale_total_amount").alias("total_sales_amount"))
        .select("*", *year_and_month("month_index"))
    )

    def lagged_amount_sql(months: int) -> str:
        window_frame = f"ORDER BY month_index RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return f"max(total_sales_amount) OVER (PARTITION BY product_category {window_frame})"

    year_to_date_sql = "sum(total_sales_amount) OVER (PARTITION BY product_category, year ORDER BY month)"
    return monthly_df.selectExpr(
        "product_category",
        "year",
        "month",
        "total_sales_amount",
        f"{lagged_amount_sql(1)} AS previous_month_amount",
        f"{lagged_amount_sql(12)} AS previous_year_amount",
        f"try_divide(double(total_sales_amount), double({lagged_amount_sql(12)})) AS year_ratio",
        f"CAST({year_to_date_sql} AS {AMOUNT_TYPE}) AS year_to_date_amount",
    )


def store_trailing_revenue(warehouse: Tables, days: int = 28) -> DataFrame:
    """Return revenue per store and trading day, its rolling ``days``-day sum, and days since the last trading day."""
    facts_df = (
        warehouse[FACT_SALES]
        .filter("store_key IS NOT NULL")
        .select("store_key", "date_key", "sale_total_amount")
    )
    store_window = "PARTITION BY store_key ORDER BY day"
    return (
        star.with_date(facts_df, warehouse)
        .groupBy("store_key", "full_date")
        .agg(
            F.expr("count(*) AS sales_count"),
            sum_or_zero("sale_total_amount").alias("total_sales_amount"),
        )
        .selectExpr("*", "unix_date(full_date) AS day")
        .selectExpr(
            "* EXCEPT (day)",
            f"CAST(sum(total_sales_amount) OVER ({store_window} RANGE {days - 1} PRECEDING) AS {AMOUNT_TYPE}) AS trailing_amount",
            f"day - lag(day) OVER ({store_window}) AS days_since_previous",
        )
    )


def cohort_retention(warehouse: Tables) -> DataFrame:
    """Return monthly active buyers and retention for each cohort, defined by month of first purchase."""
    visits_df = star.with_buyer_and_date(
        warehouse[FACT_SALES].select("customer_key", "date_key").distinct(), warehouse
    )
    return (
        visits_df.groupBy("buyer")
        .agg(F.collect_set(month_index("full_date")).alias("months"))
        .selectExpr("array_min(months) AS cohort", "months")
        .selectExpr("cohort", "explode(months) AS month")
        .groupBy("cohort", F.expr("month - cohort AS months_since"))
        .agg(F.expr("count(*) AS active_buyers"))
        .selectExpr("*", "max(active_buyers) OVER (PARTITION BY cohort) AS cohort_size")
        .select(
            month_start("cohort").alias("cohort_month"),
            "months_since",
            "active_buyers",
            "cohort_size",
            F.expr("active_buyers / cohort_size AS retention"),
        )
    )
