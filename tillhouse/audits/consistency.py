"""Consistency checks not covered by table constraints, and diffs of incoming deliveries against the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts, date_key
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import any_null, natural_key, check_status
from tillhouse.model import DIM_DATE, DIM_STORE, DIM_SUPPLIER, FACT_SALES
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import sales
from tillhouse.schema import Link, Table, Tables


def find_inconsistent_dates(dates_df: DataFrame) -> DataFrame:
    """Return each date dimension key or calendar attribute that differs from the value derived from ``full_date``.

    The monthly mart groups by the stored attributes, so a wrong month misattributes revenue even if it is in range.
    """
    non_null_dates_df = dates_df.filter("full_date IS NOT NULL")
    calendar_columns = DIM_DATE.columns[2:]
    expected = F.struct(
        date_key("full_date").alias("date_key"),
        *calendar_parts("full_date", *calendar_columns),
    )
    stack_args = [
        f"'{name}', bigint({name}), bigint(implied.{name})"
        for name in ("date_key", *calendar_columns)
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, stored_value, implied_value)"
    return (
        non_null_dates_df.withColumn("implied", expected)
        .selectExpr("date_key", "full_date", stack_expr)
        .filter("stored_value IS DISTINCT FROM implied_value")
    )


def find_stale_natural_keys(warehouse: Tables) -> DataFrame:
    """Return stores and suppliers whose stored natural key does not match the hash of their attributes.

    A merge would fail to match such a row on those attributes and would insert a duplicate.
    """

    def select_keys(table: Table) -> DataFrame:
        return warehouse[table].select(
            F.lit(table.name).alias("table_name"),
            F.col(table.primary_key).alias("member_key"),
            F.col(table.business_key[0]).alias("stored_key"),
            natural_key(table.columns[2:]).alias("implied_key"),
        )

    return union_all(map(select_keys, (DIM_STORE, DIM_SUPPLIER))).filter(
        "stored_key IS DISTINCT FROM implied_key"
    )


def count_cross_file_references(warehouse: Tables) -> DataFrame:
    """Count same-file and cross-file fact references for each foreign key to a file-scoped dimension.

    IDs restart in every file, so a cross-file reference has a valid key but probably points to the wrong row.
    """

    def count_references(foreign_key: Link) -> DataFrame:
        fact_counts_df = (
            warehouse[FACT_SALES].groupBy("source_file", foreign_key.column).count()
        )
        dimension_df = warehouse[foreign_key.parent].selectExpr(
            foreign_key.column, "source_file AS member_file"
        )
        return lookup_join(fact_counts_df, dimension_df, foreign_key.column).agg(
            F.lit(foreign_key.column).alias("column_name"),
            sum_or_zero("IF(source_file = member_file, count, 0)", "bigint").alias(
                "same_file_sales"
            ),
            sum_or_zero("IF(source_file <> member_file, count, 0)", "bigint").alias(
                "other_file_sales"
            ),
        )

    file_scoped_keys = (
        fk for fk in FACT_SALES.links if "source_file" in fk.parent.business_key
    )
    return union_all(map(count_references, file_scoped_keys)).select(
        "*", check_status(F.expr("other_file_sales = 0"))
    )


def diff_deliveries(raw_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Compare incoming sales with existing facts for each delivered file that has sales on either side.

    A sale is changed if its date or any measure differs. It is missing if it exists only in the warehouse; a merge
    would keep such a fact. Existing facts are deduplicated by business key, keeping the lowest ``sale_key``.
    """
    key_columns = FACT_SALES.business_key
    sales_df = sales.sales(
        raw_df, sales.defined_products(raw_df), *sales.SALE_VALUES, "product_price"
    )
    column_mapping = {source: name for name, source in FACT_SALES.sources.items()}
    incoming_df = sales_df.withColumn(
        "date_key", date_key("sale_date")
    ).withColumnsRenamed(column_mapping)
    redelivered_df = lookup_join(
        facts_df.filter(~any_null(*key_columns)),
        raw_df.select("source_file").distinct(),
        "source_file",
        "semi",
    )

    values_expr = "struct(bigint(date_key) AS date_key, sale_quantity, unit_price, sale_total_amount AS amount)"
    existing_df = deduplicate_by_key(
        redelivered_df.selectExpr(*key_columns, "sale_key", f"{values_expr} AS old"),
        key_columns,
        "sale_key",
    )
    return (
        existing_df.join(
            incoming_df.selectExpr(*key_columns, f"{values_expr} AS new"),
            list(key_columns),
            "full",
        )
        .groupBy("source_file")
        .agg(
            F.expr("count_if(old IS NULL) AS new_sales"),
            F.expr("count_if(old <> new) AS changed_sales"),
            F.expr("count_if(old = new) AS unchanged_sales"),
            F.expr("count_if(new IS NULL) AS missing_sales"),
            sum_or_zero("coalesce(new.amount, 0) - coalesce(old.amount, 0)").alias(
                "amount_difference"
            ),
        )
    )
