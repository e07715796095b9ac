"""Audits for data that the load rules drop, merge or recategorize."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import blank_to_null, natural_key, check_status
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, get_entity_fields
from tillhouse.operators.frames import union_all
from tillhouse.plans import dimensions, sales


def reconcile(raw_df: DataFrame) -> DataFrame:
    """Reconcile each file's raw row count and valid amounts against the resulting sales facts."""
    parsed = sales.ParsedRecords(raw_df, whole_rejects=False)
    sales_df = parsed.sales(parsed.defined_products(), "sale_total_price")
    return (
        parsed.rows.selectExpr("source_file", "sale_total_price", "false AS sold")
        .union(sales_df.selectExpr("source_file", "sale_total_price", "true"))
        .groupBy("source_file")
        .agg(
            F.expr("count_if(NOT sold) AS raw_rows"),
            F.expr("count_if(sold) AS fact_rows"),
            sum_or_zero("IF(sold, NULL, sale_total_price)").alias("raw_amount"),
            sum_or_zero("IF(sold, sale_total_price, NULL)").alias("fact_amount"),
        )
        .select("*", check_status(F.expr("raw_rows = fact_rows")))
    )


def natural_key_collisions(raw_df: DataFrame) -> DataFrame:
    """Return store and supplier natural keys that merge different attribute values into one dimension row.

    The key concatenates attributes with an unescaped ``|``, so ``("A|B", "C")`` collides with ``("A", "B|C")``.
    """

    def get_variants(entity: str) -> DataFrame:
        fields = get_entity_fields(entity)
        return (
            raw_df.groupBy(
                *(F.expr(f"coalesce({field}, '') AS {field}") for field in fields)
            )
            .agg(F.expr("count(*) AS records"), F.expr("min(raw_row_id) AS raw_row_id"))
            .select(
                F.lit(entity).alias("entity"),
                natural_key(fields).alias("natural_key"),
                "records",
                "raw_row_id",
            )
        )

    return (
        union_all(map(get_variants, ("store", "supplier")))
        .groupBy("entity", "natural_key")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("sum(records) AS record_count"),
            F.expr("min(raw_row_id) AS first_raw_row_id"),
        )
        .filter("variants > 1")
    )


def find_customer_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return each customer's conflicting attributes, with the retained value and the number of differing records."""
    fields = get_entity_fields("customer")
    values_sql = ", ".join(f"nullif({field}, '')" for field in fields)
    key_columns = DIM_CUSTOMER.business_key
    return (
        dimensions.candidates(raw_df, DIM_CUSTOMER)
        .withColumnRenamed("sale_customer_id", "source_customer_id")
        .selectExpr(
            *key_columns,
            "raw_row_id",
            f"posexplode(array({values_sql})) AS (field, value)",
        )
        .groupBy(*key_columns, "field", "value")
        .agg(F.expr("count(*) AS records"), F.expr("min(raw_row_id) AS first_seen"))
        .groupBy(*key_columns, "field")
        .agg(
            F.expr("min_by(value, first_seen) AS kept_value"),
            F.expr("count(*) AS distinct_values"),
            F.expr("sum(records) - min_by(records, first_seen) AS differing_records"),
        )
        .filter("distinct_values > 1")
        .selectExpr(
            *key_columns,
            f"array{fields}[field] AS column_name",
            "kept_value",
            "distinct_values",
            "differing_records",
        )
    )


def category_reassignment(raw_df: DataFrame) -> DataFrame:
    """Aggregate sales whose source categories differ from the product categories they are reported under."""
    category_columns = ["product_category", "pet_category"]
    source_categories = {
        f"own_{name}": blank_to_null(name) for name in category_columns
    }
    products_df = dimensions.get_first_records(raw_df, DIM_PRODUCT, *category_columns)
    records_df = raw_df.withColumns(source_categories).drop(*category_columns)
    return (
        sales.sales(
            records_df,
            products_df,
            *source_categories,
            *category_columns,
            "sale_total_price",
        )
        .filter(
            " OR ".join(
                f"own_{name} IS DISTINCT FROM {name}" for name in category_columns
            )
        )
        .groupBy(*source_categories, *category_columns)
        .agg(
            F.expr("count(*) AS sales_count"),
            sum_or_zero("sale_total_price").alias("total_sales_amount"),
        )
    )
