"""Full-refresh jobs that overwrite the warehouse or one of its tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import model
from tillhouse.audits import round_trip
from tillhouse.functions.measures import sales_measures
from tillhouse.jobs.folders import (
    restore_and_read_landing_folder,
    resolve_output_root,
    get_output_store,
)
from tillhouse.jobs.registry import job
from tillhouse.model import FACT_SALES
from tillhouse.operators.frames import count_rows
from tillhouse.plans import gate, marts, quality, refresh, sales
from tillhouse.plans.records import LINEAGE_COLUMNS
from tillhouse.plans.refresh import Load
from tillhouse.schema import Table
from tillhouse.sources.scratch import materialize, checkpoint_rows, scratch_scope
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_prior_warehouse, raw_sales


@job
def csv_to_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files into the raw table, build and validate the warehouse, and return the rows of both marts."""
    with scratch_scope():
        refresh.load_landing_folder(
            Load(get_output_store(spark, output_dir)),
            restore_and_read_landing_folder(spark, data_dir),
        )
    return marts.read_published_marts(spark)


@job
def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the nine warehouse tables and the mart views from the raw table, and return row counts per table."""
    load = Load(get_output_store(spark, output_dir))
    warehouse = refresh.refresh_warehouse(load, raw_sales(spark, data_dir))
    marts.publish_views(load.store)
    return count_rows(
        {table.name: df for table, df in warehouse.items()}, "table_name", "row_count"
    )


@job
def load_and_verify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse, write all verification reports, and return the fourteen quality check results."""
    load = Load(get_output_store(spark, output_dir))
    refresh.refresh_warehouse(load, raw_sales(spark, data_dir), verify=True)
    return load.store.read(quality.QUALITY_REPORT)


@job
def warehouse_round_trip_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse, reconstruct each sale's source record from it, and count mismatches per field."""
    load = Load(get_output_store(spark, output_dir))
    raw_df = raw_sales(spark, data_dir)
    warehouse = refresh.refresh_warehouse(load, raw_df)
    return round_trip.compare_with_source(
        raw_df, load.read(refresh.REJECTED_RECORDS), warehouse
    )


@job
def refresh_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt a refresh between dimensions and facts, resume it, and return the totals visible in each phase."""
    root = resolve_output_root(spark, output_dir)
    raw_df = raw_sales(spark, data_dir)

    def snapshot_published_totals(phase: str) -> DataFrame:
        facts_df = TableStore(spark, root).read(FACT_SALES.name)
        return checkpoint_rows(
            facts_df.agg(*sales_measures())
            .fillna(0)
            .selectExpr(f"'{phase}' AS phase", "*")
        )

    store = TableStore(spark, root)
    store.replace({FACT_SALES.name: read_prior_warehouse(spark, data_dir)[FACT_SALES]})
    load_id = f"after-release-{store.release}"
    refresh.write_parents(Load(store, load_id), refresh.LoadSource(raw_df), FACT_SALES)
    stopped_totals_df = snapshot_published_totals("stopped")

    # The resumed run shares only persisted state with the interrupted run.
    refresh.refresh_warehouse(Load(TableStore(spark, root), load_id), raw_df)
    return stopped_totals_df.union(snapshot_published_totals("resumed"))


@job
def strict_load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the records that block a strict load per table, and load the warehouse only if there are none."""
    load = Load(get_output_store(spark, output_dir))
    raw_df = raw_sales(spark, data_dir)
    blocking_df = refresh.write_blocking_records(load, raw_df)
    if blocking_df.isEmpty():
        refresh.refresh_warehouse(load, raw_df)
    return gate.summarize_blocking_records(blocking_df)


def _load_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    return refresh.refresh_dimension(
        Load(get_output_store(spark, output_dir)), raw_sales(spark, data_dir), table
    )


@job
def load_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from the distinct sale dates; gaps are not filled."""
    return _load_dimension(spark, data_dir, output_dir, model.DIM_DATE)


@job
def load_dim_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product category dimension, assigning surrogate keys in name order."""
    return _load_dimension(spark, data_dir, output_dir, model.DIM_PRODUCT_CATEGORY)


@job
def load_dim_pet_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the pet category dimension, assigning surrogate keys in name order."""
    return _load_dimension(spark, data_dir, output_dir, model.DIM_PET_CATEGORY)


@job
def load_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension, keeping the first record per source file and customer id."""
    return _load_dimension(spark, data_dir, output_dir, model.DIM_CUSTOMER)


@job
def load_dim_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the seller dimension, keeping the first record per source file and seller id."""
    return _load_dimension(spark, data_dir, output_dir, model.DIM_SELLER)


@job
def load_dim_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the store dimension, deduplicated across files and keyed by a hash of the store attributes."""
    return _load_dimension(spark, data_dir, output_dir, model.DIM_STORE)


@job
def load_dim_supplier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the supplier dimension, deduplicated across files and keyed by a hash of the supplier attributes."""
    return _load_dimension(spark, data_dir, output_dir, model.DIM_SUPPLIER)


@job
def load_dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product dimension and the category and supplier dimensions it references."""
    return _load_dimension(spark, data_dir, output_dir, model.DIM_PRODUCT)


@job
def load_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the fact table and the dimensions it references."""
    return refresh.refresh_warehouse(
        Load(get_output_store(spark, output_dir)), raw_sales(spark, data_dir)
    )[FACT_SALES]


@job
def rejected_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every record that yields no sale, with its rejection reason, so none is silently dropped."""
    store = get_output_store(spark, output_dir)
    with scratch_scope():
        parsed = sales.ParsedRecords(raw_sales(spark, data_dir))
        products_df = materialize(parsed.defined_products())
        store.replace(
            {
                refresh.REJECTED_RECORDS: parsed.rejected(
                    products_df, parsed.sales(products_df)
                )
            }
        )
    return store.read(refresh.REJECTED_RECORDS).select(*LINEAGE_COLUMNS, "reason")
