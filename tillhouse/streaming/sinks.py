"""Exactly-once streaming writes to a :class:`~tillhouse.sources.store.TableStore`."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import TableFiles, TableStore

# Writes the table versions produced by one micro-batch, without publishing them.
BatchWriter = Callable[[TableStore, DataFrame], Mapping[str, TableFiles]]


def create_store_writer(
    stream_df: DataFrame,
    root: str,
    job_name: str,
    write_batch: BatchWriter,
    fixed_settings: Mapping[str, int] | None = None,
) -> DataStreamWriter:
    """Create a writer that publishes each micro-batch as one release. The caller sets the trigger and starts it.

    Each release records the batch id, which makes writes idempotent: if the job fails between publishing and
    Spark's own commit, the batch is replayed on restart but not applied twice. The checkpoint is kept in the
    store, at ``_streams/<job_name>``, since neither is usable without the other. ``fixed_settings`` determine the
    layout of the stored tables: they are also recorded, and a restart with different values is rejected.
    """
    store = TableStore(stream_df.sparkSession, root)
    batch_id_key = f"{job_name}.batch"
    job_settings = {
        f"{job_name}.{name}": value for name, value in (fixed_settings or {}).items()
    }
    if (
        batch_id_key in store.progress
        and not job_settings.items() <= store.progress.items()
    ):
        raise ValueError(
            f"{job_name} was started in {root} with other settings than {fixed_settings}"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        last_published_id = store.progress.get(batch_id_key, -1)
        if batch_id < last_published_id:
            raise RuntimeError(
                f"the checkpoint of {job_name} is at batch {batch_id}, but its tables are at {last_published_id}"
            )
        if batch_id == last_published_id:
            # Force evaluation: stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            store.publish(
                write_batch(store, batch_df), {batch_id_key: batch_id, **job_settings}
            )

    checkpoint_dir = f"{root}/_streams/{job_name}"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish_batch)
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    Changed rows are appended. Reads return the row with the lowest value of the SQL expression ``precedence`` for
    each ``key``. Once the table has ``max_folders`` directories, the next upsert compacts them into one.
    """

    name: str
    key: Sequence[str]
    precedence: str
    max_folders: int = 64

    def upsert(self, store: TableStore, df: DataFrame) -> TableFiles:
        """Upsert ``df`` into a new table version, without publishing it."""
        files = store.append(self.name, df)
        if len(files.paths) <= self.max_folders:
            return files
        return store.write(self.name, self.current(store.open(files)))

    def read(self, store: TableStore) -> DataFrame:
        """Read the published table, deduplicated by key."""
        return self.current(store.read(self.name))

    def current(self, row_versions_df: DataFrame) -> DataFrame:
        """Deduplicate row versions by key, keeping the one with the lowest ``precedence`` value."""
        return deduplicate_by_key(row_versions_df, self.key, F.expr(self.precedence))


@dataclass(frozen=True)
class BucketedTable:
    """A copy-on-write table partitioned by ``bucket``, where a batch reads and rewrites only the affected buckets.

    Input rows must include the ``bucket`` column, which must depend only on their key and have bounded cardinality.
    An upsert keeps only the row with the lowest value of the SQL expression ``precedence`` for each ``key``.
    """

    name: str
    key: Sequence[str]
    precedence: str

    def upsert(self, store: TableStore, df: DataFrame) -> TableFiles:
        """Upsert ``df`` into a new table version, without publishing it."""
        affected_buckets = {
            bucket for (bucket,) in df.select("bucket").distinct().collect()
        }
        files = store.tables.get(self.name)
        if files and affected_buckets.intersection(map(_parse_bucket, files.paths)):
            bucket_from_path = F.expr(
                "int(regexp_extract(_metadata.file_path, '=([0-9]+)/[^/]*$'))"
            )
            df = df.unionByName(
                self.open(store, files, affected_buckets).withColumn(
                    "bucket", bucket_from_path
                )
            )
        return self.replace(
            store,
            affected_buckets,
            deduplicate_by_key(df, self.key, F.expr(self.precedence)),
        )

    def replace(
        self, store: TableStore, buckets: Collection[int], df: DataFrame
    ) -> TableFiles:
        """Overwrite the given buckets with ``df`` in a new table version, without publishing it."""
        files = store.tables.get(self.name) or store.write(
            self.name, df.drop("bucket").limit(0)
        )
        (output_dir,) = store.write(
            self.name, df.hint("rebalance", "bucket"), partition_by=["bucket"]
        ).paths
        written_paths = Location(
            store.spark, f"{store.root}/{output_dir}/bucket=*"
        ).matches()
        unchanged_paths = [
            path for path in files.paths if _parse_bucket(path) not in buckets
        ]
        return files._replace(
            paths=unchanged_paths
            + [f"{output_dir}/bucket={_parse_bucket(path)}" for path in written_paths]
        )

    def read(self, store: TableStore) -> DataFrame:
        """Read the published table."""
        return store.read(self.name)

    @staticmethod
    def open(
        store: TableStore, files: TableFiles, buckets: Collection[int]
    ) -> DataFrame:
        """Read only the given buckets of a table version."""
        paths = [path for path in files.paths if _parse_bucket(path) in buckets]
        return (
            store.open(files._replace(paths=paths))
            if paths
            else create_literal_df(store.spark, [], files.schema)
        )


def _parse_bucket(path: str) -> int | None:
    """Parse the bucket id from a partition path, or return None for the table's initial empty directory."""
    _, separator, bucket_id = path.rpartition("/bucket=")
    return int(bucket_id) if separator else None
