"""Monthly sales count forecasts per product category.

The model is a linear trend with multiplicative monthly seasonality. Seasonal factors for low-volume categories
are mostly noise, so they are shrunk towards the factors pooled across all categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, year_and_month
from tillhouse.plans import star
from tillhouse.schema import Tables
from tillhouse.sources.scratch import checkpoint_rows

# Exponential decay over the full history: the weight of each year relative to the following one.
YEAR_WEIGHT = 0.8
# Prior strength: at this many sales, a category's own seasonal factor and the pooled factor have equal weight.
SEASON_PRIOR_SALES = 2_000


def aggregate_monthly_sales(warehouse: Tables) -> DataFrame:
    """Count distinct ``sales`` per ``product_category`` and ``month_index``, omitting months with no sales."""
    sales_df = star.with_date(
        star.get_distinct_sales(warehouse, "date_key", "product_key"), warehouse
    )
    return (
        star.with_product_category(sales_df, warehouse)
        .groupBy("product_category", month_index("full_date").alias("month_index"))
        .agg(F.expr("count(*) AS sales"))
    )


def forecast(
    history_df: DataFrame, first_month: int, last_month: int, horizon: int
) -> DataFrame:
    """Return ``forecast_sales`` per category and ``month_index`` for the ``horizon`` months after ``last_month``.

    The model is fitted on every month from ``first_month`` to ``last_month``; missing months count as zero sales.
    """
    grid_df = (
        history_df.select("product_category")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({first_month}, {last_month + horizon})) AS month_index",
        )
    )
    category_window = "OVER (PARTITION BY product_category)"
    lag_window = "OVER (PARTITION BY product_category ORDER BY month_index)"
    season_window = "OVER (PARTITION BY product_category, season)"

    def weighted_mean(column: str) -> str:
        return f"try_divide(sum(weight * {column}) {category_window}, sum(IF({column} IS NULL, 0, weight)) {category_window})"

    weight = f"IF(month_index <= {last_month}, pow({YEAR_WEIGHT}D, ({last_month} - month_index) div 12), 0) AS weight"
    # Year-over-year differences cancel seasonality, so their mean gives a slope unbiased by seasonal peaks.
    trend = f"{weighted_mean('sales')} + coalesce({weighted_mean('change')}, 0) * (month_index - {weighted_mean('month_index')})"
    trends_df = checkpoint_rows(
        grid_df.join(history_df, ["product_category", "month_index"], "left")
        .selectExpr(*grid_df.columns, "coalesce(sales, 0) AS sales", weight)
        .selectExpr(
            "*",
            f"(sales - lag(sales, 12) {lag_window}) / 12 AS change",
            "pmod(month_index, 12) AS season",
        )
        .selectExpr("*", f"greatest(0, {trend}) AS trend")
        .selectExpr("*", "weight * sales AS seen", "weight * trend AS expected")
    )
    pooled_df = trends_df.groupBy("season").agg(
        F.expr("coalesce(try_divide(sum(seen), sum(expected)), 1) AS pooled")
    )
    factor = f"(sum(seen) {season_window} + {SEASON_PRIOR_SALES} * pooled) / (sum(expected) {season_window} + {SEASON_PRIOR_SALES})"
    return (
        trends_df.join(F.broadcast(pooled_df), "season")
        .selectExpr(*grid_df.columns, f"trend * {factor} AS forecast_sales")
        .filter(f"month_index > {last_month}")
    )


def backtest(monthly_df: DataFrame, horizon: int = 3) -> DataFrame:
    """Hold out the last ``horizon`` months of :func:`aggregate_monthly_sales` and return forecasts with actuals."""
    monthly_df = checkpoint_rows(monthly_df)
    earliest, latest = monthly_df.selectExpr(
        "coalesce(min(month_index), 0)", "coalesce(max(month_index), 0)"
    ).collect()[0]
    last_month = latest - horizon
    first_month = min(last_month, earliest)
    return (
        forecast(
            monthly_df.filter(f"month_index <= {last_month}"),
            first_month,
            last_month,
            horizon,
        )
        .join(monthly_df, ["product_category", "month_index"], "left")
        .withColumn("actual_sales", F.expr("coalesce(sales, 0)"))
        .select(
            "product_category",
            *year_and_month("month_index"),
            "actual_sales",
            "forecast_sales",
        )
    )
