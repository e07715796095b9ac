"""Daily incremental load: merge a landing folder's new and corrected files into the warehouse in one release.

A redelivered file replaces all rows previously loaded from it. Sales, customers, sellers and products are scoped to
their source file, so they match the result of a full load except for surrogate keys, which existing rows keep. Other
files are not reloaded. Shared dimensions are insert-only.
"""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.model import FACT_SALES, RAW_SALES, TYPED_FIELDS
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.frames import highest_key
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import dimensions, marts, merges, quality, sales
from tillhouse.plans.refresh import (
    INVALID_VALUES,
    REJECTED_RECORDS,
    Load,
    LoadRefused,
    LoadSource,
)
from tillhouse.plans.staging import MALFORMED_FILES, LandingBatch
from tillhouse.schema import Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableFiles, TableStore


def merge_landing_folder(store: TableStore, lines_df: DataFrame) -> None:
    """Restage and merge the landing files, then publish the raw table, warehouse, quarantines and reports together.

    Nothing is published if a row violates a constraint or any quality check other than the row count fails.
    """
    if RAW_SALES.name not in store or FACT_SALES.name not in store:
        raise LoadRefused(f"{store.root} holds no loaded warehouse to merge into")
    load = Load(store)
    with scratch_scope():
        _Merge(load, LandingBatch(lines_df)).write_tables()
    load.written |= store.write_all(
        quality.build_verification_reports(load.read(RAW_SALES.name), load.outcome())
    )
    checks_df = load.read(quality.QUALITY_REPORT)
    if failures := checks_df.filter(
        f"status = 'FAIL' AND check_name <> '{quality.ROW_COUNT_CHECK}'"
    ).collect():
        raise ConstraintViolation(failures)
    load.publish()
    marts.publish_views(store)


class _Merge:
    def __init__(self, load: Load, batch: LandingBatch) -> None:
        self._load = load
        self._store = load.store
        self._delivery = batch
        self._files = batch.loadable_files()
        self._staged = self._store.write(
            RAW_SALES.name, batch.raw_rows(self._store.highest_key(RAW_SALES.name))
        )
        self._source = LoadSource(
            self._store.open(self._staged),
            partial(sales.ParsedRecords, reported=TYPED_FIELDS),
        )

    def write_tables(self) -> None:
        def quarantine_files() -> None:
            self._load.written[MALFORMED_FILES] = self._delivery.requarantined(
                self._store
            )

        run_concurrently(
            self._store.spark,
            self._write_warehouse,
            quarantine_files,
            partial(self._swap, RAW_SALES.name, self._staged),
            lambda: self._swap(
                INVALID_VALUES, self._source.parsed().invalid_values().hint("rebalance")
            ),
        )

    def _write_warehouse(self) -> None:
        parents = [fk.parent for fk in FACT_SALES.links]
        dimension_dfs = run_concurrently(
            self._store.spark, *(partial(self._members, parent) for parent in parents)
        )
        parsed = self._source.parsed()
        facts_df = materialize(
            sales.facts(
                parsed.complete(), dict(zip(parents, dimension_dfs, strict=True))
            )
        )
        run_concurrently(
            self._store.spark,
            partial(self._replace, FACT_SALES, facts_df.drop("raw_row_id")),
            lambda: self._swap(
                REJECTED_RECORDS,
                parsed.rejected(materialize(parsed.defined_products()), facts_df),
            ),
        )

    def _members(self, table: Table) -> DataFrame:
        """Merge a dimension and return the keys of the batch's members."""
        if "source_file" not in table.business_key:
            return merges.add_members(self._load, self._source, table)
        return self._replace(
            table, merges.get_incoming_members(self._load, self._source, table)
        )

    def _replace(self, table: Table, incoming_df: DataFrame) -> DataFrame:
        """Replace the rows from the batch's files with ``incoming_df``, reusing or assigning surrogate keys."""
        target_df = self._store.read(table.name)
        key_cols = list(table.business_key)
        max_key = self._store.highest_key(table.name)
        existing_keys_df = lookup_join(
            target_df.select(table.primary_key, *key_cols),
            self._files,
            "source_file",
            "semi",
        )
        joined_df = materialize(incoming_df.join(existing_keys_df, key_cols, "left"))
        is_matched = joined_df[table.primary_key].isNotNull()
        new_df = dimensions.assign_surrogate_keys(
            joined_df.filter(~is_matched).drop(table.primary_key), table, max_key
        )
        table_files = self._store.write(
            table.name,
            joined_df.filter(is_matched).unionByName(new_df).to(target_df.schema),
        )
        changed_df = self._load.changed_rows[table] = self._store.open(table_files)
        # Record the high-water mark so that the surrogate keys of deleted rows are never reused.
        self._swap(
            table.name,
            table_files._replace(highest_key=max(max_key, highest_key(changed_df))),
        )
        return changed_df

    def _swap(self, table_name: str, replacement: DataFrame | TableFiles) -> None:
        self._load.written[table_name] = self._store.swap_rows(
            table_name, self._files, replacement
        )
