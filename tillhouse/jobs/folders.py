"""Helpers for job output locations and the input landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.csv_folder import read_lines
from tillhouse.sources.line_archive import restore_files
from tillhouse.sources.scratch import new_folder_path, create_scratch_folder
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import landing_lines


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new folder path in shared storage."""
    return output_dir or new_folder_path(spark, "output")


def get_output_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Return the table store rooted at :func:`resolve_output_root`."""
    return TableStore(spark, resolve_output_root(spark, output_dir))


def restore_and_read_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the data folder's line archive to files in a new landing folder, and read that folder."""
    landing_dir = create_scratch_folder(spark, "landing")
    restore_files(landing_lines(spark, data_dir), landing_dir)
    return read_lines(spark, landing_dir, escaped_names=True)
