"""A store of Parquet tables with atomic multi-table commits.

Parquet has no cross-table transactions, so data is always written to a new folder and becomes visible only
when it is listed in a *release*, a small numbered JSON manifest::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_releases/000000000007.json

A failed or interrupted job therefore leaves the latest release intact. Nothing is overwritten or deleted:
the retention policy for superseded folders is left to the storage owner.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import highest_key
from tillhouse.operators.joins import lookup_join
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location

# An upsert that would leave a table with more folders than this also compacts the smallest ones.
MAX_FOLDERS = 32
# A folder's files form file groups (*lots*) by this many digits of their part numbers. A group is rewritten as a unit.
LOT_DIGITS = 3


class TableFiles(NamedTuple):
    """A table version: its schema as DDL, and one path or file glob per data folder, relative to the root.

    ``highest_key`` is the high-water mark of the first column, if the writer recorded it.
    """

    schema: str
    paths: Sequence[str]
    highest_key: int | None = None


class TableStore:
    """A snapshot of the tables under ``root``, as of the given ``release`` or, by default, the latest.

    An instance stays pinned to that release until it is refreshed or publishes the next one. Publishing raises
    ``FileExistsError`` if another writer has published in the meantime.
    """

    def __init__(
        self, spark: SparkSession, root: str, release: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.release = 0
        self.tables: dict[str, TableFiles] = {}
        self.progress: dict[str, int] = {}
        if release is not None:
            self._move_to(self._release_file(release))
        elif latest_manifest_path := Location(
            spark, f"{self.root}/_releases/*.json"
        ).last_match():
            self._move_to(Location(spark, latest_manifest_path))

    def refresh(self) -> None:
        """Advance to the latest release, picking up commits from other writers."""
        while (next_release_file := self._release_file(self.release + 1)).exists():
            self._move_to(next_release_file)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read the published version of a table."""
        if name not in self:
            raise KeyError(f"no table {name} is published in {self.root}")
        return self.open(self.tables[name])

    def highest_key(self, name: str) -> int:
        """Return the highest published value of a table's first column, or 0 if there is none."""
        if name not in self:
            return 0
        high_water_mark = self.tables[name].highest_key
        return (
            highest_key(self.read(name)) if high_water_mark is None else high_water_mark
        )

    def open(self, files: TableFiles) -> DataFrame:
        """Read a table version, whether or not it is published."""
        return self.spark.read.schema(files.schema).parquet(
            *(f"{self.root}/{path}" for path in files.paths)
        )

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableFiles:
        """Write a table version containing only ``rows``, without publishing it."""
        path = f"{name}/{uuid4().hex}"
        rows.write.parquet(
            f"{self.root}/{path}", partitionBy=list(partition_by) or None
        )
        return TableFiles(
            ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes), [path]
        )

    def append(self, name: str, rows: DataFrame) -> TableFiles:
        """Write a table version that appends ``rows`` to any published rows, without publishing it."""
        return self.extended(name, self.write(name, self._conformed(name, rows)))

    def extended(self, name: str, new_files: TableFiles) -> TableFiles:
        """Return a table version that combines any published files with the already written ``new_files``."""
        published_paths = self.tables[name].paths if name in self else []
        return TableFiles(new_files.schema, [*published_paths, *new_files.paths])

    def swap_rows(
        self, name: str, keys_df: DataFrame, rows: DataFrame | TableFiles
    ) -> TableFiles:
        """Write a table version in which ``rows`` replace all rows matching ``keys_df``, which must be distinct.

        This is a copy-on-write upsert: apart from compaction, only file groups containing a match are rewritten.
        The driver collects, and the manifest lists, one entry per folder regardless of the number of files.
        """
        new_files = (
            rows
            if isinstance(rows, TableFiles)
            else self.write(name, self._conformed(name, rows))
        )
        if name not in self:
            return new_files
        join_keys = tuple(keys_df.columns)
        schema = self.tables[name].schema
        skipped_digits = 5 - LOT_DIGITS
        key_locations_df = self.read(name).selectExpr(
            *join_keys,
            # Avoid a regex here: this runs for every stored row, and a regex would backtrack through the whole path.
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2) AS _folder",
            f"substr(_metadata.file_name, {len('part-') + skipped_digits + 1}, {LOT_DIGITS}) AS _lot",
        )
        folder_stats = (
            lookup_join(
                key_locations_df,
                keys_df.withColumn("_match", F.lit(True)),
                join_keys,
                "left",
            )
            .groupBy("_folder", "_lot")
            .agg(F.expr("count(*) AS size"), F.expr("count(_match) > 0 AS matched"))
            .groupBy("_folder")
            .agg(
                F.expr("sum(size) AS size"),
                F.expr("map_from_entries(collect_list((_lot, matched))) AS lots"),
            )
            .collect()
        )
        retained_paths, rewrite_paths = [], []
        for size_rank, (folder, _, file_groups) in enumerate(
            sorted(folder_stats, key=lambda row: -row.size)
        ):
            needs_compaction = (
                len(folder_stats) + 2 > MAX_FOLDERS and size_rank >= MAX_FOLDERS // 2
            )
            for paths, is_rewrite in ((retained_paths, False), (rewrite_paths, True)):
                if selected_groups := sorted(
                    group
                    for group, matched in file_groups.items()
                    if (matched or needs_compaction) == is_rewrite
                ):
                    is_whole_folder = (
                        len(selected_groups) == len(file_groups)
                        and folder in self.tables[name].paths
                    )
                    paths.append(
                        folder
                        if is_whole_folder
                        else f"{folder}/part-{'?' * skipped_digits}{{{','.join(selected_groups)}}}*"
                    )
        if rewrite_paths:
            unmatched_df = lookup_join(
                self.open(TableFiles(schema, rewrite_paths)), keys_df, join_keys, "anti"
            )
            retained_paths += self.write(
                name, self._conformed(name, unmatched_df)
            ).paths
        return TableFiles(
            schema, [*retained_paths, *new_files.paths], new_files.highest_key
        )

    def publish(
        self,
        tables: Mapping[str, TableFiles],
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically commit the given table versions and job progress counters as a new release."""
        tables = {**self.tables, **tables}
        progress = {**self.progress, **(progress or {})}
        manifest_entries = {name: files._asdict() for name, files in tables.items()}
        release = self.release + 1
        self._release_file(release).create_json(
            {"release": release, "tables": manifest_entries, "progress": progress}
        )
        self.release, self.tables, self.progress = release, tables, progress

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Write several tables concurrently, without publishing them."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables and publish them atomically, replacing their previous contents."""
        self.publish(self.write_all(tables))

    def unused_folders(self, keep_releases: int = 1) -> list[str]:
        """List the data folders not referenced by any of the last ``keep_releases`` releases.

        This includes the unpublished folders of loads that are still running or waiting to be resumed.
        """
        if keep_releases < 1:
            raise ValueError("at least the present release must be kept")
        retained_releases = range(
            max(self.release - keep_releases, 0) + 1, self.release + 1
        )
        versions = (
            files
            for release in retained_releases
            for files in TableStore(self.spark, self.root, release).tables.values()
        )
        referenced_folders = {
            tuple(path.split("/")[:2]) for files in versions for path in files.paths
        }
        data_folders = Location(
            self.spark, f"{self.root}/[!_]*/{'[0-9a-f]' * 32}"
        ).matches()
        return [
            folder
            for folder in data_folders
            if tuple(folder.split("/")[-2:]) not in referenced_folders
        ]

    def _conformed(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            rows.to(StructType.fromDDL(self.tables[name].schema))
            if name in self
            else rows
        )

    def _release_file(self, release: int) -> Location:
        return Location(self.spark, f"{self.root}/_releases/{release:012d}.json")

    def _move_to(self, release_file: Location) -> None:
        manifest = release_file.read_json()
        self.release, self.progress = manifest["release"], manifest["progress"]
        self.tables = {
            name: TableFiles(**entry) for name, entry in manifest["tables"].items()
        }
