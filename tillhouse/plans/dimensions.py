"""Build dimensions from the raw table and their definitions in :mod:`tillhouse.model`.

Members are derived from all records, whether or not their sales are loaded. The first record for each business
key (the lowest ``raw_row_id``) supplies every attribute.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import calendar_parts, date_key
from tillhouse.functions.text import non_blank
from tillhouse.model import (
    DIM_DATE,
    DIM_PET_CATEGORY,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    FACT_SALES,
    TYPED_FIELDS,
)
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.joins import lookup_join_all
from tillhouse.operators.ordering import with_row_number
from tillhouse.plans.records import (
    has_both_categories,
    parse_valid_records,
    with_parsed_values,
)
from tillhouse.schema import Table, Tables


def candidates(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return the records that can define a member, with the business key parsed and other columns left as strings."""
    if table is DIM_PRODUCT:
        raw_df = raw_df.filter(has_both_categories())
    if table in (DIM_PRODUCT_CATEGORY, DIM_PET_CATEGORY):
        raw_df = raw_df.filter(non_blank(*table.source_key))
    typed_cols = [column for column in table.source_key if column in TYPED_FIELDS]
    return (
        parse_valid_records(raw_df, typed_cols)
        if typed_cols
        else with_parsed_values(raw_df, table.source_key)
    )


def get_first_records(raw_df: DataFrame, table: Table, *source_cols: str) -> DataFrame:
    """Return the business key and ``source_cols`` of each member's first record, using the raw column names."""
    key_cols = table.source_key
    if not source_cols:
        return candidates(raw_df, table).select(*key_cols).distinct()
    # Hash before deduplicating to shrink the shuffle; parse typed columns afterwards to skip discarded duplicates.
    typed_cols = [column for column in source_cols if column in TYPED_FIELDS]
    records = with_parsed_values(
        candidates(raw_df, table),
        (column for column in source_cols if column not in typed_cols),
    )
    deduplicated_df = deduplicate_by_key(
        records.select(*key_cols, "raw_row_id", *source_cols), key_cols, "raw_row_id"
    )
    return with_parsed_values(deduplicated_df.drop("raw_row_id"), typed_cols)


def with_parent_keys(records: DataFrame, parents: Tables) -> DataFrame:
    """Add each parent's primary key by joining on its raw business key columns. Unmatched records get null."""
    lookups = {}
    for parent, parent_df in parents.items():
        key_exprs = (
            f"{column} AS {parent.sources[column]}" for column in parent.business_key
        )
        lookups[parent.source_key] = parent_df.selectExpr(
            parent.primary_key, *key_exprs
        )
    return lookup_join_all(records, lookups, "left")


def select_table_columns(
    records: DataFrame, table: Table, *extra_cols: str
) -> DataFrame:
    """Rename and reorder raw columns to match the table schema, excluding the primary key."""
    column_exprs = (
        f"{field.source or field.name} AS {field.name}" for field in table.fields[1:]
    )
    return records.selectExpr(*column_exprs, *extra_cols)


def member_records(raw_df: DataFrame, table: Table) -> DataFrame:
    """Call :func:`get_first_records` with every column that the dimension stores or uses to look up its parents."""
    return get_first_records(
        raw_df,
        table,
        *(column for column in table.needed_sources if column not in table.source_key),
    )


def members(records: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Build a dimension's rows from its :func:`member_records` and any parents, before surrogate key assignment."""
    if table is DIM_DATE:
        date_parts = calendar_parts("full_date", *table.columns[2:])
        return records.toDF("full_date").select(
            date_key("full_date").alias("date_key"), "full_date", *date_parts
        )
    return select_table_columns(with_parent_keys(records, parents), table)


def assign_surrogate_keys(rows: DataFrame, table: Table, after: int = 0) -> DataFrame:
    """Assign surrogate keys from ``after + 1``, in business key order for dimensions and existing order for facts.

    The date dimension already has its keys and is returned unchanged.
    """
    if table is DIM_DATE:
        return rows
    return with_row_number(
        rows,
        table.primary_key,
        () if table is FACT_SALES else table.business_key,
        after,
    )
