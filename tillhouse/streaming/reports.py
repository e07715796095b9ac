"""Streaming reports: the category mart, weekly revenue and data quality metrics for incoming records.

Late data is always accepted, so there are no watermarks. Results are independent of arrival order and batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import utc_date, week_start
from tillhouse.functions.measures import rollup_measures, sum_or_zero
from tillhouse.functions.text import check_status
from tillhouse.model import (
    DIM_PET_CATEGORY,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    FACT_SALES,
    TYPED_FIELDS,
    get_entity_fields,
)
from tillhouse.plans import marts
from tillhouse.plans.records import (
    with_cast_columns,
    is_blank,
    is_invalid,
    parse_valid_records,
    with_parsed_values,
)
from tillhouse.plans.sales import SALE_IDS, SALE_VALUES
from tillhouse.schema import Tables
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableFiles, TableStore
from tillhouse.streaming.sinks import UpsertTable, create_store_writer

CATEGORY_MART = "live_sales_by_category"
# Counts increase monotonically, so the row with the highest count is the latest version for its key.
WEEKLY_SALES = UpsertTable(
    "live_store_weekly_sales", ("store_natural_key", "week_start"), "-record_count"
)
QUALITY_BY_FILE = UpsertTable(
    "live_quality_by_file", ("import_date", "source_file"), "-record_count"
)
QUALITY_BY_DAY = UpsertTable("live_quality_by_day", ("import_date",), "-record_count")

# The columns that each stream reads.
CATEGORY_MART_INPUT = ("sale_key", "product_key", "sale_quantity", "sale_total_amount")
WEEKLY_SALES_INPUT = (
    "imported_at",
    "sale_date",
    "sale_total_price",
    *get_entity_fields("store"),
)
QUALITY_INPUT = ("imported_at", "source_file", *TYPED_FIELDS)


def stream_category_mart(
    facts_df: DataFrame, dimensions: Tables, root: str
) -> DataStreamWriter:
    """Incrementally update ``CATEGORY_MART`` from facts that may contain duplicates, counting each ``sale_key`` once.

    The state tracks the timestamps of the first and last micro-batch containing each sale, and a sale is new
    while they are equal. Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    """
    static_dimensions = {
        table: dimensions[table]
        for table in (DIM_PRODUCT, DIM_PRODUCT_CATEGORY, DIM_PET_CATEGORY)
    }
    deduplicated_df = (
        facts_df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*CATEGORY_MART_INPUT)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
    )

    def write_batch(store: TableStore, batch_df: DataFrame) -> dict[str, TableFiles]:
        mart_df = marts.sales_by_category(
            {FACT_SALES: materialize(batch_df, store.spark), **static_dimensions}
        )
        if CATEGORY_MART in store:
            mart_df = mart_df.unionByName(store.read(CATEGORY_MART))
        merged_df = mart_df.groupBy("product_category", "pet_category").agg(
            *rollup_measures()
        )
        return {CATEGORY_MART: store.write(CATEGORY_MART, merged_df)}

    return create_store_writer(deduplicated_df, root, "category_mart", write_batch)


def weekly_sales(
    raw: DataFrame, root: str, late_after_days: int = 30
) -> DataStreamWriter:
    """Incrementally update ``WEEKLY_SALES`` with total and late-arriving revenue per store and week of sale."""
    valid_df = parse_valid_records(
        raw.select(*WEEKLY_SALES_INPUT), ["sale_date", "sale_total_price"]
    )
    weekly_totals_df = (
        with_parsed_values(valid_df, ["store_natural_key"])
        .withColumn(
            "is_late",
            F.datediff(utc_date("imported_at"), "sale_date") > late_after_days,
        )
        .groupBy("store_natural_key", week_start("sale_date").alias("week_start"))
        .agg(
            F.expr("count(*) AS record_count"),
            sum_or_zero("sale_total_price").alias("total_amount"),
            F.expr("count_if(is_late) AS late_records"),
            sum_or_zero("IF(is_late, sale_total_price, NULL)").alias("late_amount"),
        )
    )

    def write_batch(store: TableStore, batch_df: DataFrame) -> dict[str, TableFiles]:
        return {WEEKLY_SALES.name: WEEKLY_SALES.upsert(store, batch_df)}

    return create_store_writer(weekly_totals_df, root, "weekly_sales", write_batch)


def stream_quality_metrics(raw: DataFrame, root: str) -> DataStreamWriter:
    """Update ``QUALITY_BY_DAY`` with counts of files and of total, invalid and incomplete records per import date.

    The stream aggregates by date and file, which gives an exact file count and traces errors to their source file.
    """
    file_metrics_df = (
        with_cast_columns(raw.select(*QUALITY_INPUT))
        .groupBy(utc_date("imported_at").alias("import_date"), "source_file")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr(f"count_if({is_invalid(*TYPED_FIELDS)}) AS invalid_records"),
            F.expr(
                f"count_if({is_blank(*SALE_IDS, *SALE_VALUES)}) AS incomplete_records"
            ),
        )
    )

    def write_batch(store: TableStore, batch_df: DataFrame) -> dict[str, TableFiles]:
        updates_df = materialize(batch_df, store.spark)
        file_metrics_version = QUALITY_BY_FILE.upsert(store, updates_df)
        affected_metrics_df = store.open(file_metrics_version).join(
            updates_df.select("import_date").distinct(), "import_date", "semi"
        )
        daily_metrics_df = (
            QUALITY_BY_FILE.current(affected_metrics_df)
            .groupBy("import_date")
            .agg(
                F.expr("sum(record_count) AS record_count"),
                F.expr("count(*) AS file_count"),
                F.expr("sum(invalid_records) AS invalid_records"),
                F.expr("sum(incomplete_records) AS incomplete_records"),
            )
            .select(
                "*", check_status(F.expr("invalid_records + incomplete_records = 0"))
            )
        )
        return {
            QUALITY_BY_FILE.name: file_metrics_version,
            QUALITY_BY_DAY.name: QUALITY_BY_DAY.upsert(store, daily_metrics_df),
        }

    return create_store_writer(file_metrics_df, root, "quality_monitor", write_batch)
