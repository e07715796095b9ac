"""Price elasticity of demand, estimated by log-log least squares regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans import star
from tillhouse.schema import Tables

_MIN_VARIANCE = 1e-12


def estimate_price_elasticity(warehouse: Tables) -> DataFrame:
    """Regress ln(quantity) on ln(price paid / list price) for each product category.

    The slope is the elasticity. Slope and intercept are null when the price ratio is constant.
    """
    sales_df = star.get_distinct_sales(
        warehouse, "product_key", "sale_quantity", "unit_price"
    )
    has_variance = f"var_pop(x) >= {_MIN_VARIANCE}"
    return (
        star.with_product_category(sales_df, warehouse, "price")
        .filter("sale_quantity > 0 AND unit_price > 0 AND price > 0")
        .selectExpr(
            "product_category",
            "ln(double(unit_price) / double(price)) AS x",
            "ln(sale_quantity) AS y",
        )
        .groupBy("product_category")
        .agg(
            F.expr("count(*) AS sales_count"),
            F.expr(f"IF({has_variance}, regr_slope(y, x), NULL) AS elasticity"),
            F.expr(f"IF({has_variance}, regr_intercept(y, x), NULL) AS intercept"),
        )
    )
