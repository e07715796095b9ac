"""Monthly stock snapshot per product, derived from the stock levels reported in sales records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.text import non_blank
from tillhouse.plans import sales
from tillhouse.plans.records import with_parsed_values
from tillhouse.sources.scratch import materialize

MONTHLY_STOCK = "monthly_stock"


def monthly_stock(raw: DataFrame) -> DataFrame:
    """Return units sold, stock level and months of cover per product name and month.

    Months run from the product's first sale to the latest sale of any product. Stock is the last reported level,
    forward-filled through months without one. Cover is that level divided by the trailing three-month average of
    units sold, including the current month. Sales are pre-aggregated by month so bestsellers do not cause skew.
    """
    columns = "product_name", "product_quantity", "sale_date", "sale_quantity"
    sale_records = sales.sales(raw, sales.defined_products(raw), *columns)
    stock_sql = "max(struct(sale_date, raw_row_id, product_quantity)) FILTER (WHERE product_quantity IS NOT NULL) AS level"
    monthly_sales = materialize(
        with_parsed_values(
            sale_records.filter(non_blank("product_name")), ["product_quantity"]
        )
        .groupBy("product_name", month_index("sale_date").alias("sold_in"))
        .agg(F.expr("sum(sale_quantity) AS units"), F.expr(stock_sql))
    )
    last_month = monthly_sales.selectExpr("coalesce(max(sold_in), 0)").first()[0]

    window_prefix = "PARTITION BY product_name ORDER BY"
    return (
        monthly_sales.selectExpr(
            "product_name",
            "sold_in",
            "units",
            f"max(level) OVER ({window_prefix} sold_in) AS level",
            f"lead(sold_in - 1, 1, {last_month}) OVER ({window_prefix} sold_in) AS quiet_until",
        )
        .selectExpr("*", "explode(sequence(sold_in, quiet_until)) AS month")
        .selectExpr("*", "IF(month = sold_in, units, 0) AS units_sold")
        .select(
            "product_name",
            month_start("month").alias("month_start"),
            "units_sold",
            F.expr("level.product_quantity AS stock_quantity"),
            F.expr("level.sale_date AS stock_date"),
            F.try_divide(
                "level.product_quantity",
                F.expr(
                    f"avg(units_sold) OVER ({window_prefix} month ROWS 2 PRECEDING)"
                ),
            ).alias("months_of_cover"),
        )
    )
