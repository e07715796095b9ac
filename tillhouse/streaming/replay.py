"""Backfill by replaying static data through a streaming job in waves (one run per subset of the input).

The job starts for each wave and stops once it has caught up, as it would under a scheduler, so every wave
after the first restarts from the job's checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.csv_folder import watch_lines
from tillhouse.sources.files import Location
from tillhouse.sources.line_archive import restore_files
from tillhouse.sources.scratch import create_scratch_folder

StreamJob = Callable[[DataFrame], DataStreamWriter]
NUM_WAVES = 3


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the stream from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_table(
    df: DataFrame, columns: Sequence[str], job: StreamJob, num_waves: int = NUM_WAVES
) -> None:
    """Replay a table through a job, splitting rows round-robin so that source files and duplicates span waves.

    The stream has the table's full schema, but only the ``columns`` that the job selects are populated.
    """
    spark = df.sparkSession
    replay_dir = create_scratch_folder(spark, "replay")
    waves_df = df.selectExpr(
        *columns, f"monotonically_increasing_id() % {num_waves} AS wave"
    )
    waves_df.write.partitionBy("wave").parquet(f"{replay_dir}/waiting")

    # Ensure that an empty input still triggers one micro-batch, so the job creates its tables.
    df.limit(0).write.parquet(f"{replay_dir}/arrived")
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{replay_dir}/arrived")
    )
    for wave in range(num_waves):
        pending_partition = Location(spark, f"{replay_dir}/waiting/wave={wave}")
        if pending_partition.exists():
            pending_partition.move_to(f"{replay_dir}/arrived/wave-{wave}")
        run_available_now(job(stream_df))


def replay_files(
    archive_df: DataFrame, job: StreamJob, num_waves: int = NUM_WAVES
) -> None:
    """Restore archived files to a landing directory in waves, running the job on their lines after each wave."""
    spark = archive_df.sparkSession
    landing_dir = create_scratch_folder(spark, "landing")
    for wave in range(num_waves):
        restore_files(
            archive_df.filter(f"pmod(xxhash64(file_name), {num_waves}) = {wave}"),
            landing_dir,
        )
        run_available_now(job(watch_lines(spark, landing_dir, escaped_names=True)))
