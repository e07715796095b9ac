"""Streaming backfills: each job replays an input table in batches, restarting between them, and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.folders import resolve_output_root
from tillhouse.jobs.registry import job
from tillhouse.model import FACT_SALES, RAW_SALES
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import landing_lines, read_prior_warehouse, raw_sales
from tillhouse.streaming import loads, reports
from tillhouse.streaming.replay import replay_files, replay_table


def _require_unused_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return the output root, raising ``FileExistsError`` if it already contains tables.

    A backfill starts from the first row, so running it over an earlier one would double-count everything.
    """
    root = resolve_output_root(spark, output_dir)
    if TableStore(spark, root).tables:
        raise FileExistsError(f"a backfill needs an empty store, but {root} has tables")
    return root


@job
def stream_stage_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a landing folder and append each arriving CSV file to the raw table exactly once."""
    root = _require_unused_output_root(spark, output_dir)
    replay_files(landing_lines(spark, data_dir), lambda df: loads.stage_files(df, root))
    store = TableStore(spark, root)
    raw_df = (
        store.read(RAW_SALES.name)
        if RAW_SALES.name in store
        else create_literal_df(spark, [], RAW_SALES.ddl)
    )
    return raw_df.drop("raw_row_id", "imported_at")


@job
def stream_load_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the sales table from raw records, deferring sales whose product is not yet defined."""
    root = _require_unused_output_root(spark, output_dir)
    num_buckets = min(
        loads.NUM_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    replay_table(
        raw_sales(spark, data_dir),
        loads.SALES_INPUT,
        lambda df: loads.load_sales(df, root, num_buckets),
    )
    return loads.SALES.read(TableStore(spark, root)).drop("raw_row_id")


@job
def stream_dim_supplier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the supplier dimension from raw records, with stable surrogate keys."""
    root = _require_unused_output_root(spark, output_dir)
    replay_table(
        raw_sales(spark, data_dir),
        loads.SUPPLIERS_INPUT,
        lambda df: loads.load_suppliers(df, root),
    )
    return loads.SUPPLIERS.read(TableStore(spark, root))


@job
def stream_sales_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the category mart from a fact stream with at-least-once delivery."""
    root = _require_unused_output_root(spark, output_dir)
    warehouse = read_prior_warehouse(spark, data_dir)
    replay_table(
        warehouse[FACT_SALES],
        reports.CATEGORY_MART_INPUT,
        lambda df: reports.stream_category_mart(df, warehouse, root),
    )
    return TableStore(spark, root).read(reports.CATEGORY_MART)


@job
def stream_store_weekly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate weekly revenue per store from raw records, reporting how much arrived late."""
    root = _require_unused_output_root(spark, output_dir)
    replay_table(
        raw_sales(spark, data_dir),
        reports.WEEKLY_SALES_INPUT,
        lambda df: reports.weekly_sales(df, root),
    )
    return reports.WEEKLY_SALES.read(TableStore(spark, root))


@job
def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track data quality metrics for incoming raw records by import date."""
    root = _require_unused_output_root(spark, output_dir)
    replay_table(
        raw_sales(spark, data_dir),
        reports.QUALITY_INPUT,
        lambda df: reports.stream_quality_metrics(df, root),
    )
    return reports.QUALITY_BY_DAY.read(TableStore(spark, root))
