"""Incrementally merge a batch into stored tables.

Existing keys never change, and merges are idempotent. The target table is only scanned for matches: new rows
are appended, and only the files containing changed rows are rewritten.
Written rows are validated against the constraints before they are published.
"""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.text import any_null
from tillhouse.model import DIMENSIONS, FACT_SALES
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import dimensions, sales
from tillhouse.plans.refresh import REJECTED_RECORDS, Load, LoadSource
from tillhouse.schema import Table, Tables
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, run_in_scratch_scope
from tillhouse.sources.store import TableStore

DROPPED_FACTS = "quarantine_facts"


def get_incoming_members(load: Load, source: LoadSource, table: Table) -> DataFrame:
    """Insert missing parent members, then return the batch's dimension members without assigning surrogate keys."""
    records_df = source.member_records(table)
    return materialize(
        dimensions.members(records_df, table, add_parent_members(load, source, table))
    )


def add_members(load: Load, source: LoadSource, table: Table) -> DataFrame:
    """Append a batch's new members to a stored dimension, with surrogate keys above the current maximum.

    Returns the primary key, business key and ``action`` (inserted or kept) of each member in the batch.
    If several stored members share a business key, the one with the lowest primary key is used.
    """
    store, primary_key = load.store, table.primary_key
    target_df = store.read(table.name)
    incoming_df = get_incoming_members(load, source, table)
    # Facts compute their date key, so dates must be matched on that exact key.
    join_keys = (
        (primary_key,) if primary_key in incoming_df.columns else table.business_key
    )
    key_columns = list(dict.fromkeys((primary_key, *join_keys)))

    matched_df = lookup_join(
        target_df.select(*key_columns),
        incoming_df.select(*join_keys),
        join_keys,
        "semi",
    )
    existing_df = (
        matched_df
        if primary_key in join_keys
        else deduplicate_by_key(matched_df, join_keys, primary_key)
    )
    new_members_df = dimensions.assign_surrogate_keys(
        incoming_df.join(existing_df, list(join_keys), "anti"),
        table,
        store.highest_key(table.name),
    )
    new_files = store.write(table.name, new_members_df.to(target_df.schema))
    load.written[table.name] = store.extended(table.name, new_files)
    load.changed_rows[table] = store.open(new_files)
    inserted_df = load.changed_rows[table].selectExpr(
        *key_columns, "'inserted' AS action"
    )
    return inserted_df.union(existing_df.selectExpr(*key_columns, "'kept'"))


def add_parent_members(load: Load, source: LoadSource, table: Table) -> Tables:
    """Run :func:`add_members` for each dimension that the table references."""
    parents = [fk.parent for fk in table.links]
    key_dfs = run_concurrently(
        load.store.spark,
        *(partial(add_members, load, source, parent) for parent in parents),
    )
    return dict(zip(parents, key_dfs, strict=True))


def upsert(
    load: Load, table: Table, incoming_df: DataFrame, max_used_key: int
) -> DataFrame:
    """Update all stored rows that match on business key, and insert new rows with keys above ``max_used_key``.

    ``incoming_df`` must have one row per business key and all columns except the primary key; it is read twice.
    Returns the primary key and ``action`` of each new or matched row: inserted, updated, or unchanged if identical.
    """
    store = load.store
    primary_key = table.primary_key
    join_keys = table.business_key
    target_df = store.read(table.name)
    incoming_df = incoming_df.to(target_df.drop(primary_key).schema)
    values_expr = f"struct({', '.join(column for column in incoming_df.columns if column not in join_keys)})"

    joined_df = lookup_join(
        target_df.selectExpr(primary_key, *join_keys, f"{values_expr} AS _stored"),
        incoming_df,
        join_keys,
    )
    action_expr = f"IF(_stored <=> {values_expr}, 'unchanged', 'updated') AS action"
    matched_df = materialize(joined_df.selectExpr(*target_df.columns, action_expr))
    inserted_df = dimensions.assign_surrogate_keys(
        incoming_df.join(
            matched_df.select(*join_keys).distinct(), list(join_keys), "anti"
        ),
        table,
        max_used_key,
    )

    updated_df = matched_df.filter("action = 'updated'").drop("action")
    new_files = store.write(
        table.name, updated_df.unionByName(inserted_df).to(target_df.schema)
    )
    load.written[table.name] = store.swap_rows(
        table.name, updated_df.select(primary_key), new_files
    )
    load.changed_rows[table] = store.open(new_files)
    return matched_df.select(primary_key, "action").union(
        inserted_df.selectExpr(primary_key, "'inserted'")
    )


def read_with_merge_actions(
    store: TableStore, table: Table, actions_df: DataFrame
) -> DataFrame:
    """Read a table's published rows with their merge ``action``, which defaults to 'kept'."""
    primary_key = table.primary_key
    return (
        store.read(table.name)
        .join(actions_df.select(primary_key, "action"), primary_key, "left")
        .fillna("kept", ["action"])
    )


def merge_dimension(store: TableStore, raw: DataFrame, table: Table) -> DataFrame:
    """Insert a batch's new members into a stored dimension and return its rows, marked as kept or inserted."""
    load = Load(store)
    actions_df = run_in_scratch_scope(
        store.spark,
        lambda: add_members(load, LoadSource(raw), table).filter("action = 'inserted'"),
    )
    load.publish()
    return read_with_merge_actions(store, table, actions_df)


def upsert_dimension(store: TableStore, raw: DataFrame, table: Table) -> DataFrame:
    """Upsert a batch into a dimension (SCD Type 1) and return its rows, marked as kept, updated or inserted."""
    load = Load(store)

    def upsert_members() -> DataFrame:
        incoming_df = get_incoming_members(load, LoadSource(raw), table)
        return upsert(load, table, incoming_df, store.highest_key(table.name)).filter(
            "action <> 'unchanged'"
        )

    actions_df = run_in_scratch_scope(store.spark, upsert_members)
    load.publish()
    return read_with_merge_actions(store, table, actions_df)


def import_warehouse(store: TableStore, warehouse: Tables) -> None:
    """Import a warehouse whose facts may have null or duplicate business keys.

    Keeps the fact with the lowest ``sale_key`` per non-null business key. The rest are quarantined, with identical
    rows deduplicated and counted in ``dropped_rows``. Dimensions already in the store are left unchanged.
    """
    key_columns = FACT_SALES.business_key
    row_counts_df = warehouse[FACT_SALES].groupBy(*FACT_SALES.columns).count()

    def write_facts() -> dict:
        non_null_key_df = warehouse[FACT_SALES].filter(~any_null(*key_columns))
        fact_version = store.write(
            FACT_SALES.name,
            deduplicate_by_key(non_null_key_df, key_columns, "sale_key"),
        )
        dropped_df = (
            row_counts_df.join(
                store.open(fact_version).selectExpr("sale_key", "1 AS kept"),
                "sale_key",
                "left",
            )
            .selectExpr(
                *FACT_SALES.columns, "count - coalesce(kept, 0) AS dropped_rows"
            )
            .filter("dropped_rows > 0")
        )
        return {
            FACT_SALES.name: fact_version,
            DROPPED_FACTS: store.write(DROPPED_FACTS, dropped_df),
        }

    missing_dimensions = {
        table.name: warehouse[table] for table in DIMENSIONS if table.name not in store
    }
    fact_versions, dimension_versions = run_concurrently(
        store.spark, write_facts, partial(store.write_all, missing_dimensions)
    )
    store.publish(fact_versions | dimension_versions)


def merge_sales(store: TableStore, raw: DataFrame) -> DataFrame:
    """Upsert a batch's sales into the stored warehouse in one release and return the facts with their action.

    Missing dimension members are inserted. An existing sale is reported as updated even if it is unchanged.
    The batch's rejected records replace those previously quarantined from the same source files.
    """
    load = Load(store)
    actions_df = run_in_scratch_scope(
        store.spark, partial(_write_sales, load, LoadSource(raw, sales.ParsedRecords))
    )
    load.publish()
    return read_with_merge_actions(
        store, FACT_SALES, actions_df.replace("unchanged", "updated", ["action"])
    )


def _write_sales(load: Load, source: LoadSource) -> DataFrame:
    """Write a batch's dimension members, facts and rejected records; return each sale's key and ``action``."""
    store = load.store
    dimension_keys = add_parent_members(load, source, FACT_SALES)
    incoming_df = materialize(sales.facts(source.parsed().complete(), dimension_keys))

    def merge_facts() -> DataFrame:
        # Do not reuse the surrogate keys of dropped facts.
        max_used_key = max(
            store.highest_key(FACT_SALES.name), store.highest_key(DROPPED_FACTS)
        )
        return upsert(load, FACT_SALES, incoming_df, max_used_key)

    def quarantine_rejected_records() -> None:
        parsed_records = source.parsed()
        rejected_df = parsed_records.rejected(
            materialize(parsed_records.defined_products()), incoming_df
        )
        source_files_df = parsed_records.rows.select("source_file").distinct()
        load.written[REJECTED_RECORDS] = store.swap_rows(
            REJECTED_RECORDS, source_files_df, rejected_df
        )

    actions_df, _ = run_concurrently(
        store.spark, merge_facts, quarantine_rejected_records
    )
    return actions_df
