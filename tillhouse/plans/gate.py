"""Validation rules for a strict load.

A regular load quarantines invalid records and continues. A strict load rejects the entire batch if any
record fails a cast or would violate a constraint of its target table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import check_status
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    TYPED_FIELDS,
)
from tillhouse.operators.frames import build_aggregate_report, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.records import (
    LINEAGE_COLUMNS,
    has_both_categories,
    with_cast_columns,
    is_blank,
    is_invalid,
    is_out_of_range,
    is_unparseable,
    valid_value_sql,
)
from tillhouse.plans.sales import SALE_IDS, SALE_VALUES
from tillhouse.schema import Table
from tillhouse.sources.scratch import materialize

GATED_DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT)


def _validate_records(raw_df: DataFrame) -> DataFrame:
    """Return each record's lineage, IDs and highest error severity per table (null if the table skips it)."""

    def severity_sql(
        table: Table, skip_if: str, fatal_if: str, fatal_if_first: str = "false"
    ) -> str:
        return f"""CASE WHEN {skip_if} THEN NULL WHEN {fatal_if} THEN 'fatal'
            WHEN {fatal_if_first} THEN 'fatal_if_first' ELSE 'none' END AS {table.name}"""

    dimension_ids = SALE_IDS[1:]
    required_fields = ("id", *SALE_VALUES)
    severity_exprs = [
        severity_sql(
            FACT_SALES,
            skip_if=f"{is_blank(*SALE_IDS)} OR {is_invalid(*dimension_ids)}",
            fatal_if=f"{is_blank(*required_fields)} OR {is_invalid(*required_fields, 'product_price')}",
        )
    ]
    for table in GATED_DIMENSIONS:
        typed_fields = [
            source for source in table.sources.values() if source in TYPED_FIELDS
        ]
        skip_if = is_blank(table.source_key[-1]) + (
            " OR NOT categorised" if table is DIM_PRODUCT else ""
        )
        severity_exprs.append(
            severity_sql(
                table,
                skip_if,
                is_unparseable(*typed_fields),
                is_out_of_range(*typed_fields),
            )
        )
    id_exprs = (f"{valid_value_sql(name)} AS {name}" for name in SALE_IDS)
    return with_cast_columns(
        raw_df.withColumn("categorised", has_both_categories())
    ).selectExpr(*LINEAGE_COLUMNS, *id_exprs, *severity_exprs)


def _find_blocking_dimension_records(
    validated_df: DataFrame, table: Table
) -> DataFrame:
    """Return the lineage of records that block a dimension load.

    Every record is cast, but range checks apply only to each member's first record, since only that one is stored.
    """
    severity_column = table.name
    key_columns = table.source_key
    cast_failures_df = validated_df.filter(f"{severity_column} = 'fatal'").select(
        *LINEAGE_COLUMNS
    )
    if not any(field.bounds and field.source for field in table.fields):
        return cast_failures_df
    first_records_df = (
        validated_df.filter(
            f"{severity_column} IS NOT NULL AND {key_columns[-1]} IS NOT NULL"
        )
        .groupBy(*key_columns)
        .agg(
            F.expr("min(raw_row_id) AS raw_row_id"),
            F.expr("min_by(source_row_number, raw_row_id) AS source_row_number"),
            F.expr(
                f"min_by({severity_column} = 'fatal_if_first', raw_row_id) AS blocks"
            ),
        )
    )
    return cast_failures_df.unionByName(
        first_records_df.filter("blocks").select(*LINEAGE_COLUMNS)
    )


def _find_blocking_fact_records(validated_df: DataFrame) -> DataFrame:
    """Return the lineage of candidate fact records that are invalid or duplicate an earlier ID."""
    products_df = (
        validated_df.filter(f"{DIM_PRODUCT.name} IS NOT NULL")
        .select(*DIM_PRODUCT.source_key)
        .distinct()
    )
    candidates_df = lookup_join(
        validated_df.filter(f"{FACT_SALES.name} IS NOT NULL"),
        products_df,
        DIM_PRODUCT.source_key,
        "semi",
    )
    candidates_df = materialize(
        candidates_df.selectExpr(
            *LINEAGE_COLUMNS, "id", f"{FACT_SALES.name} = 'fatal' AS fatal"
        )
    )
    duplicate_keys_df = (
        candidates_df.groupBy(*FACT_SALES.source_key)
        .agg(F.expr("min(raw_row_id) AS first_row_id"), F.expr("count(*) AS records"))
        .filter("records > 1")
    )
    joined_df = lookup_join(
        candidates_df, duplicate_keys_df, FACT_SALES.source_key, "left"
    )
    return joined_df.filter("fatal OR raw_row_id > first_row_id").select(
        *LINEAGE_COLUMNS
    )


def blocking_records(raw_df: DataFrame) -> DataFrame:
    """Return ``table_name`` and the lineage of each record that would abort the load of that table."""
    validated_df = materialize(_validate_records(raw_df))
    blocking_by_table = {
        table: _find_blocking_dimension_records(validated_df, table)
        for table in GATED_DIMENSIONS
    }
    blocking_by_table[FACT_SALES] = _find_blocking_fact_records(validated_df)
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "*")
        for table, df in blocking_by_table.items()
    )


def summarize_blocking_records(blocking_df: DataFrame) -> DataFrame:
    """Count the blocking records for each validated table, with status PASS if there are none."""
    row_specs = (
        {
            "table_name": f"'{table.name}'",
            "blocking_records": f"count_if(table_name = '{table.name}')",
        }
        for table in (*GATED_DIMENSIONS, FACT_SALES)
    )
    return build_aggregate_report(blocking_df, row_specs).select(
        "*", check_status(F.expr("blocking_records = 0"))
    )
