"""Full refresh: build a validated warehouse from raw records.

New tables are written alongside the published ones and replace them atomically, in a single release, after all
constraints pass. Readers see the previous release until then, and continue to see it if the load fails.
"""

from collections.abc import Callable, Iterable
from functools import cache, partial
from pathlib import PurePosixPath
from threading import Lock
from urllib.parse import quote

from pyspark.sql import DataFrame

from tillhouse.model import (
    DIM_PRODUCT,
    FACT_SALES,
    LINKS,
    RAW_SALES,
    TYPED_FIELDS,
    WAREHOUSE_TABLES,
)
from tillhouse.operators.constraints import enforce
from tillhouse.plans import dimensions, gate, marts, quality, records, sales
from tillhouse.plans.staging import MALFORMED_FILES, LandingBatch
from tillhouse.schema import Table, Tables
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableFiles, TableStore
from tillhouse.sources.tables import Warehouse

REJECTED_RECORDS = "quarantine_records"
BLOCKING_RECORDS = "quarantine_blocking_records"
INVALID_VALUES = "report_invalid_values"
# Release metadata flag, set once the whole warehouse has passed all constraint checks.
VALIDATED = "warehouse.validated"


class LoadRefused(Exception):
    """Raised when a load is rejected before anything is published. The message gives the reason."""


class Load:
    """A set of tables that are written individually and published atomically.

    With a ``load_id``, each completed table is recorded under ``<root>/_loads/<load_id>/``, so a load restarted
    with the same id and input resumes where it stopped.
    """

    def __init__(self, store: TableStore, load_id: str | None = None) -> None:
        self.store = store
        self.written: dict[str, TableFiles] = {}
        self.changed_rows: dict[Table, DataFrame] = {}
        self._journal = (
            f"{store.root}/_loads/{quote(load_id, safe='')}" if load_id else None
        )
        if self._journal:
            for path in Location(store.spark, f"{self._journal}/*.json").matches():
                self.written[PurePosixPath(path).stem] = TableFiles(
                    **Location(store.spark, path).read_json()
                )

    def has_written(self, *names: str) -> bool:
        """Return whether this load has written all the named tables, including before a restart."""
        return all(name in self.written for name in names)

    def write(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table unless it is already written, and return its rows."""
        if not self.has_written(name):
            self.written[name] = self.store.write(name, build())
            if self._journal:
                Location(self.store.spark, f"{self._journal}/{name}.json").create_json(
                    self.written[name]._asdict()
                )
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table written by this load."""
        return self.store.open(self.written[name])

    def outcome(self) -> dict[Table, DataFrame]:
        """Return the warehouse tables as they will be after this load is published."""
        versions = self.store.tables | self.written
        return {
            table: self.store.open(versions[table.name])
            for table in WAREHOUSE_TABLES
            if table.name in versions
        }

    def publish(self, *, validated: bool = False) -> None:
        """Validate ``changed_rows``, publish all written tables in one release and refresh the views.

        Business key uniqueness is enforced only once the whole warehouse has been ``validated``. A warehouse
        imported without validation may already contain duplicates, and it must remain possible to correct its rows.
        """
        if self.changed_rows:
            key_types = (
                ["primary", "business"]
                if self.store.progress.get(VALIDATED)
                else ["primary"]
            )
            enforce(self.changed_rows, self.outcome(), key_types)
        self.store.publish(self.written, {VALIDATED: 1} if validated else None)
        marts.refresh_views(self.store)


class LoadSource:
    """The raw input of a load. For a sales load, records are parsed lazily, when a table first needs them."""

    def __init__(
        self,
        raw: DataFrame,
        parse: Callable[[DataFrame], sales.ParsedRecords] | None = None,
    ) -> None:
        self.raw = raw
        self._parse = parse and cache(partial(parse, raw))
        self._parsing = Lock()

    def parsed(self) -> sales.ParsedRecords:
        """Return the parsed records. Concurrent callers block until the first has finished parsing."""
        with self._parsing:
            return self._parse()

    def member_records(self, table: Table) -> DataFrame:
        """Return :func:`tillhouse.plans.dimensions.member_records`, reusing the parsed records where possible."""
        if self._parse and table in sales.ParsedRecords.DIMENSIONS:
            return self.parsed().member_records(table)
        return dimensions.member_records(self.raw, table)


def write_raw(load: Load, lines: DataFrame) -> DataFrame:
    """Write the raw table and the file quarantine from landing folder lines, and return the raw table."""
    if not load.has_written(RAW_SALES.name, MALFORMED_FILES):
        with scratch_scope():
            batch = LandingBatch(lines)
            run_concurrently(
                load.store.spark,
                partial(load.write, RAW_SALES.name, batch.raw_rows),
                partial(load.write, MALFORMED_FILES, batch.files.malformed_lines),
            )
    return load.read(RAW_SALES.name)


def write_parents(load: Load, source: LoadSource, table: Table) -> Tables:
    """Concurrently write the dimensions that a table references, directly or transitively."""
    parents = [link.parent for link in table.links]
    written = run_concurrently(
        load.store.spark,
        *(partial(write_dimension, load, source, parent) for parent in parents),
    )
    return dict(zip(parents, written, strict=True))


def write_dimension(load: Load, source: LoadSource, table: Table) -> DataFrame:
    """Write a dimension after writing its parent dimensions."""

    def build() -> DataFrame:
        member_records = source.member_records(table)
        parents = {}
        if table.links:
            # The key lookup reads these rows twice, so materialize them while the parents are being written.
            member_records, parents = run_concurrently(
                load.store.spark,
                partial(materialize, member_records),
                partial(write_parents, load, source, table),
            )
        return dimensions.assign_surrogate_keys(
            dimensions.members(member_records, table, parents), table
        )

    return load.write(table.name, build)


def _write_dimensions_and_build_facts(load: Load, source: LoadSource) -> DataFrame:
    """Write all dimensions and return the facts that reference them, each with its source ``raw_row_id``."""
    parents = write_parents(load, source, FACT_SALES)
    return dimensions.assign_surrogate_keys(
        sales.facts(source.parsed().complete(), parents), FACT_SALES
    )


def _write_invalid_values(
    load: Load, name: str, raw: DataFrame, sources: Iterable[str]
) -> None:
    """Write a report of invalid values, which the load treats as missing, for the typed fields in ``sources``."""
    if typed_fields := [source for source in sources if source in TYPED_FIELDS]:
        load.write(
            name, lambda: records.invalid_values(raw, typed_fields).hint("rebalance")
        )


def write_blocking_records(load: Load, raw: DataFrame) -> DataFrame:
    """Write and return the blocking records. A strict load can proceed only if there are none."""
    return load.write(
        BLOCKING_RECORDS, lambda: gate.blocking_records(raw).hint("rebalance")
    )


def refresh_dimension(load: Load, raw: DataFrame, table: Table) -> DataFrame:
    """Rebuild, validate and publish one dimension, along with its parents and a report of its invalid values.

    Surrogate keys are regenerated, so this raises :class:`LoadRefused` if a published table that is not
    being rebuilt references the old keys.
    """
    rebuilt_tables = [table, *(link.parent for link in table.links)]
    for link in LINKS:
        if (
            link.parent in rebuilt_tables
            and link.child not in rebuilt_tables
            and link.child.name in load.store
        ):
            raise LoadRefused(
                f"{link.child.name} holds keys of {link.parent.name}; merge, or refresh everything"
            )

    def write_and_validate() -> None:
        write_dimension(load, LoadSource(raw), table)
        enforce({dimension: load.read(dimension.name) for dimension in rebuilt_tables})

    with scratch_scope():
        write_report = partial(
            _write_invalid_values,
            load,
            f"{INVALID_VALUES}_{table.name}",
            raw,
            table.sources.values(),
        )
        run_concurrently(load.store.spark, write_and_validate, write_report)
    load.publish()
    return load.read(table.name)


def refresh_warehouse(load: Load, raw: DataFrame, *, verify: bool = False) -> Tables:
    """Rebuild all nine tables with new surrogate keys, check their constraints and publish them.

    The release also includes the rejected records quarantine and the invalid values report. With ``verify``, it
    includes the reports from :func:`tillhouse.plans.quality.build_verification_reports` as well.
    """
    spark = load.store.spark
    source = LoadSource(raw, partial(sales.ParsedRecords, reported=TYPED_FIELDS))
    # Computed at most once, and skipped if a resumed load has already written both tables that depend on it.
    get_facts = cache(partial(_write_dimensions_and_build_facts, load, source))
    warehouse = Warehouse(lambda table: load.read(table.name))

    def build_rejected() -> DataFrame:
        products = (
            warehouse[DIM_PRODUCT]
            .select(*DIM_PRODUCT.business_key)
            .toDF(*DIM_PRODUCT.source_key)
        )
        return source.parsed().rejected(products, get_facts())

    def write_reports() -> None:
        if verify:
            load.written.update(
                load.store.write_all(quality.build_verification_reports(raw, warehouse))
            )

    with scratch_scope():
        write_facts = partial(
            load.write, FACT_SALES.name, lambda: get_facts().drop("raw_row_id")
        )
        write_invalid = partial(
            load.write,
            INVALID_VALUES,
            lambda: source.parsed().invalid_values().hint("rebalance"),
        )
        run_concurrently(spark, write_facts, write_invalid)
        run_concurrently(
            spark,
            partial(enforce, warehouse),
            partial(load.write, REJECTED_RECORDS, build_rejected),
            write_reports,
        )
    load.publish(validated=True)
    return warehouse


def load_landing_folder(load: Load, lines: DataFrame, *, strict: bool = False) -> None:
    """Load a landing folder end to end: raw table, warehouse, reports and views.

    Data that cannot be loaded is quarantined or, in ``strict`` mode, raises :class:`LoadRefused`.
    """
    raw = write_raw(load, lines)
    if strict:
        write_blocking_records(load, raw)
        for name in (MALFORMED_FILES, BLOCKING_RECORDS):
            if not load.read(name).isEmpty():
                raise LoadRefused(
                    f"nothing was published; see {load.store.root}/{load.written[name].paths[0]}"
                )
    refresh_warehouse(load, raw, verify=True)
    marts.publish_views(load.store)
