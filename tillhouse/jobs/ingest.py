"""Jobs that ingest delivered files into the raw table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.folders import restore_and_read_landing_folder, get_output_store
from tillhouse.jobs.registry import job
from tillhouse.model import RAW_SALES
from tillhouse.plans import staging
from tillhouse.sources.tables import raw_sales


@job
def stage_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landing folder into one raw text table with lineage, quarantining malformed files in full."""
    raw_df = staging.stage(
        get_output_store(spark, output_dir),
        restore_and_read_landing_folder(spark, data_dir),
    )
    return raw_df.drop("imported_at")


@job
def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files will load, which are ignored, and the record at which each malformed file fails."""
    return staging.audit_landing(restore_and_read_landing_folder(spark, data_dir)).drop(
        "problem"
    )


@job
def restage_redelivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new files to a stored copy of the raw table, and replace the records of redelivered files."""
    store = get_output_store(spark, output_dir)
    if RAW_SALES.name not in store:
        store.replace({RAW_SALES.name: raw_sales(spark, data_dir)})
    return staging.restage(store, restore_and_read_landing_folder(spark, data_dir))
