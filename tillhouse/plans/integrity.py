"""Find the rows that fail warehouse integrity checks and deduplicate dimension members."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import DIMENSIONS, FACT_SALES, LINKS, WAREHOUSE_TABLES
from tillhouse.operators.constraints import ConstraintViolation, ForeignKeys
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.schema import Table, Tables
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore

REMOVED_MEMBERS = "report_removed_members"


def find_orphan_facts(warehouse: Tables) -> DataFrame:
    """Return one row per sale and invalid foreign key: the column, its value, and whether it is null or unknown."""
    validator = ForeignKeys(warehouse, FACT_SALES.links)
    unknown_keys_df = materialize(
        validator.unmatched().filter("key_value IS NOT NULL").drop("count")
    )
    fk_columns_sql = ", ".join(fk.column for fk in FACT_SALES.links)
    fk_values_df = warehouse[FACT_SALES].selectExpr(
        "sale_key", f"posexplode(array({fk_columns_sql})) AS (link, key_value)"
    )
    return (
        lookup_join(
            fk_values_df,
            unknown_keys_df.selectExpr("*", "true AS is_unknown"),
            ("link", "key_value"),
            "left",
        )
        .filter("key_value IS NULL OR is_unknown")
        .withColumn("problem", F.expr("IF(is_unknown, 'unknown_key', 'null_key')"))
        .select("sale_key", validator.column_name(), "key_value", "problem")
        .distinct()
    )


def find_duplicate_sales(facts_df: DataFrame) -> DataFrame:
    """Return duplicate business keys, using null-safe equality, and whether their facts conflict."""
    key_columns = FACT_SALES.business_key
    # A column conflicts if its min and max differ, or if it is null in only some of the rows.
    conflict_conditions = (
        f"NOT min({column}) <=> max({column}) OR count({column}) NOT IN (0, count(*))"
        for column in FACT_SALES.columns[1:]
        if column not in key_columns
    )
    # Wrap the key columns in a struct to make the join null-safe.
    keyed_df = facts_df.selectExpr("*", f"struct({', '.join(key_columns)}) AS packed")
    duplicate_keys_df = (
        facts_df.groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .selectExpr(f"struct({', '.join(key_columns)}) AS packed")
    )
    return (
        lookup_join(keyed_df, materialize(duplicate_keys_df), "packed", "semi")
        .groupBy(*FACT_SALES.columns)
        .count()
        .groupBy(*key_columns)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS sale_keys"),
            F.expr("min(sale_key) AS first_sale_key"),
            F.expr(f"{' OR '.join(conflict_conditions)} AS conflicting"),
        )
    )


def _find_duplicate_members(warehouse: Tables) -> DataFrame:
    """Map each duplicate member's ``old_key`` to the lowest key in its table with the same business key."""
    mapping_dfs = []
    for index, fk in enumerate(LINKS):
        table = fk.parent
        members_df = warehouse[table].selectExpr(
            f"bigint({table.primary_key}) AS old_key", *table.business_key
        )
        survivors_df = (
            members_df.groupBy(*table.business_key)
            .agg(F.expr("min(old_key) AS new_key"), F.expr("count(*) AS members"))
            .filter("members > 1")
        )
        duplicates_df = lookup_join(
            members_df, survivors_df, table.business_key
        ).filter("old_key <> new_key")
        mapping_dfs.append(
            duplicates_df.selectExpr(
                f"{index} AS link",
                f"'{table.name}' AS table_name",
                "old_key",
                "new_key",
            )
        )
    return materialize(union_all(mapping_dfs))


def _deduplicate_and_remap_keys(
    df: DataFrame, table: Table, duplicates_df: DataFrame
) -> DataFrame:
    """Drop the table's duplicate members and remap its foreign keys to the surviving parent members."""

    def get_key_mapping(dimension: Table) -> DataFrame:
        primary_key = dimension.primary_key
        removed_df = duplicates_df.filter(f"table_name = '{dimension.name}'")
        return removed_df.selectExpr(
            f"old_key AS {primary_key}", f"new_key AS new_{primary_key}"
        )

    deduplicated_df = (
        df.join(get_key_mapping(table), table.primary_key, "anti")
        if table in DIMENSIONS
        else df
    )
    key_mappings = {fk.column: get_key_mapping(fk.parent) for fk in table.links}
    select_exprs = (
        (
            f"CAST(coalesce(new_{name}, {name}) AS {dtype}) AS {name}"
            if name in key_mappings
            else name
        )
        for name, dtype in df.dtypes
    )
    return lookup_join_all(deduplicated_df, key_mappings, "left").selectExpr(
        *select_exprs
    )


def deduplicate_dimensions(store: TableStore, warehouse: Tables) -> DataFrame:
    """Publish a copy of the warehouse, keeping the member with the lowest primary key per non-null business key.

    Returns each removed member, its surviving key and the number of rows that referenced it. Nothing is published
    if any row of the copy still references a removed member.
    """
    duplicates_df = _find_duplicate_members(warehouse)

    def count_references(tables: Tables) -> DataFrame:
        usage_df = (
            ForeignKeys(tables, LINKS).usage().withColumnRenamed("key_value", "old_key")
        )
        return duplicates_df.join(usage_df, ["link", "old_key"], "left").selectExpr(
            "table_name", "old_key", "new_key", "coalesce(count, 0) AS rows_repointed"
        )

    def write_table(table: Table):
        return store.write(
            table.name,
            _deduplicate_and_remap_keys(warehouse[table], table, duplicates_df),
        )

    report_version, *table_versions = run_concurrently(
        store.spark,
        lambda: store.write(REMOVED_MEMBERS, count_references(warehouse)),
        *(partial(write_table, table) for table in WAREHOUSE_TABLES),
    )
    versions_by_table = dict(zip(WAREHOUSE_TABLES, table_versions, strict=True))
    remaining_references_df = count_references(
        {table: store.open(version) for table, version in versions_by_table.items()}
    )
    if (
        failures := remaining_references_df.filter("rows_repointed > 0")
        .groupBy("table_name")
        .count()
        .collect()
    ):
        raise ConstraintViolation(failures)
    store.publish(
        {
            REMOVED_MEMBERS: report_version,
            **{table.name: version for table, version in versions_by_table.items()},
        }
    )
    return store.read(REMOVED_MEMBERS)
