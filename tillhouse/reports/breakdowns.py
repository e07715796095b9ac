"""Sales by supplier, customer segment and country. Facts are not deduplicated, and null measures count as 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import measure_totals, sales_measures, sum_or_zero
from tillhouse.functions.text import blank_to_null
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.plans import star
from tillhouse.schema import Table, Tables
from tillhouse.sources.scratch import materialize


def supplier_scorecard(warehouse: Tables) -> DataFrame:
    """Return each supplier's product count, mean rating, sales count, revenue and count of sales after expiry."""
    products = warehouse[DIM_PRODUCT]
    lookups = {
        "date_key": star.get_dates(warehouse),
        "product_key": products.select("product_key", "supplier_key", "expiry_date"),
    }
    sales = lookup_join_all(
        warehouse[FACT_SALES].select(*lookups, "sale_total_amount"), lookups, "left"
    )
    metric_inputs = [
        products.selectExpr(
            "supplier_key",
            "false AS is_sale",
            "IF(rating BETWEEN 0 AND 5, rating, NULL) AS rating",
        ),
        sales.selectExpr(
            "supplier_key",
            "true AS is_sale",
            "sale_total_amount",
            "full_date > expiry_date AS expired",
        ),
    ]
    metrics = (
        union_all(metric_inputs, pad=True)
        .groupBy("supplier_key")
        .agg(
            F.expr("count_if(NOT is_sale) AS product_count"),
            F.expr("try_divide(double(sum(rating)), count(rating)) AS mean_rating"),
            F.expr("count_if(is_sale) AS sales_count"),
            sum_or_zero("sale_total_amount").alias("total_sales_amount"),
            F.expr("count_if(expired) AS expired_sales"),
        )
    )
    suppliers = warehouse[DIM_SUPPLIER].select("supplier_key", "supplier_name")
    return suppliers.join(metrics, "supplier_key", "left").fillna(
        0, ["product_count", "sales_count", "total_sales_amount", "expired_sales"]
    )


def customer_segment_cube(warehouse: Tables) -> DataFrame:
    """Return customer count, sales count and revenue, cubed by country, pet type and age decade.

    ``rolled_up`` is the grouping id, with bits 4, 2 and 1 marking which of those columns are rolled up. Each customer
    is in exactly one finest-grain segment, so exact distinct counts are additive and only segment totals are cubed.
    """
    segment_columns = {
        "country": blank_to_null("country"),
        "pet_type": blank_to_null("pet_type"),
        "age_decade": F.expr("IF(age >= 0, age - age % 10, NULL)"),
    }
    customer_totals = (
        warehouse[FACT_SALES].groupBy("customer_key").agg(*sales_measures())
    )
    measures = measure_totals("sales_count", "total_sales_amount")
    return (
        customer_totals.join(
            warehouse[DIM_CUSTOMER].withColumns(segment_columns), "customer_key"
        )
        .groupBy(*segment_columns)
        .agg(F.expr("count(*) AS customers"), *measures)
        .cube(*segment_columns)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(customers) AS customer_count"),
            *measures
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


def cross_border_flows(warehouse: Tables) -> DataFrame:
    """Aggregate sales and weight by supplier, store and customer country. Unknown countries are null."""

    def get_countries(table: Table, alias: str) -> DataFrame:
        return warehouse[table].select(
            table.primary_key, blank_to_null("country").alias(alias)
        )

    products = warehouse[DIM_PRODUCT].select("product_key", "supplier_key", "weight")
    product_origins = lookup_join(
        products,
        get_countries(DIM_SUPPLIER, "supplier_country"),
        "supplier_key",
        "left",
    )
    lookups = {
        "product_key": materialize(product_origins.drop("supplier_key")),
        "store_key": get_countries(DIM_STORE, "store_country"),
        "customer_key": get_countries(DIM_CUSTOMER, "customer_country"),
    }
    return (
        lookup_join_all(
            warehouse[FACT_SALES].select(
                *lookups, "sale_quantity", "sale_total_amount"
            ),
            lookups,
            "left",
        )
        .groupBy("supplier_country", "store_country", "customer_country")
        .agg(
            F.expr("count(*) AS sales_count"),
            sum_or_zero("sale_quantity", "bigint").alias("units_sold"),
            sum_or_zero("sale_total_amount").alias("total_sales_amount"),
            sum_or_zero("sale_quantity * weight", "decimal(38,2)").alias(
                "total_weight"
            ),
        )
    )
