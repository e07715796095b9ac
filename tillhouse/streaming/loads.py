"""Streaming loads: files into the raw table, and raw records into the sales table and the supplier dimension.

Late data is always accepted, so there are no watermarks. Results are independent of arrival order and batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import date_key
from tillhouse.model import (
    DIM_PRODUCT,
    DIM_SUPPLIER,
    FACT_SALES,
    RAW_SALES,
    get_entity_fields,
)
from tillhouse.operators.frames import highest_key
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import dimensions, sales
from tillhouse.plans.records import with_parsed_values
from tillhouse.plans.staging import MALFORMED_FILES, LandingBatch
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableFiles, TableStore
from tillhouse.streaming.sinks import BucketedTable, UpsertTable, create_store_writer

PREVIOUSLY_STAGED_FILES = "live_files_staged_before"
SALES = BucketedTable("live_sales", FACT_SALES.business_key, precedence="raw_row_id")
PENDING_SALES = BucketedTable(
    "live_sales_waiting", ["raw_row_id"], precedence="raw_row_id"
)
PRODUCTS = BucketedTable(
    "live_products", DIM_PRODUCT.business_key, precedence="raw_row_id"
)
SUPPLIERS = UpsertTable(
    "live_dim_supplier", DIM_SUPPLIER.business_key, precedence="-record_count"
)

NUM_BUCKETS = 1_024
# A file's ids are bucketed in blocks of this size, so a batch touches few buckets and a huge file spreads over many.
_ID_BLOCK_SIZE = 1 << 20

# The raw columns that each stream reads.
SALES_INPUT = (
    "raw_row_id",
    "source_file",
    *sales.SALE_IDS,
    *sales.SALE_VALUES,
    "product_price",
    "product_category",
    "pet_category",
    *get_entity_fields("store"),
)
SUPPLIERS_INPUT = ("raw_row_id", *get_entity_fields("supplier"))


def _append_landing_batch(store: TableStore, lines: DataFrame) -> dict[str, TableFiles]:
    """Append a batch of files to the raw and quarantine tables, and return the new table versions.

    Each raw table version written here records its max id in its metadata. A version without it was written by
    another job, and only then is the table scanned for its max id and the names of the files already staged.
    """
    raw_table_name = RAW_SALES.name
    landing_batch = LandingBatch(lines)
    versions = {}
    if raw_table_name in store and store.tables[raw_table_name].highest_key is None:
        versions[PREVIOUSLY_STAGED_FILES] = store.write(
            PREVIOUSLY_STAGED_FILES,
            store.read(raw_table_name).select("source_file").distinct(),
        )
    previously_staged = versions.get(
        PREVIOUSLY_STAGED_FILES, store.tables.get(PREVIOUSLY_STAGED_FILES)
    )

    def append_records() -> TableFiles:
        previous_max_id = store.highest_key(raw_table_name)
        raw_df = landing_batch.raw_rows(previous_max_id)
        if previously_staged:
            raw_df = lookup_join(
                raw_df, store.open(previously_staged), "source_file", "anti"
            ).select(*RAW_SALES.columns)
        new_files = store.write(raw_table_name, raw_df)
        return store.extended(raw_table_name, new_files)._replace(
            highest_key=max(previous_max_id, highest_key(store.open(new_files)))
        )

    def quarantine_malformed_files() -> TableFiles:
        if previously_staged:
            return landing_batch.requarantined(store)
        return store.append(MALFORMED_FILES, landing_batch.files.malformed_lines())

    versions[raw_table_name], versions[MALFORMED_FILES] = run_concurrently(
        store.spark, append_records, quarantine_malformed_files
    )
    return versions


def stage_files(lines: DataFrame, root: str) -> DataStreamWriter:
    """Append well-formed sales files from a watched directory to the raw table, skipping file names already staged.

    Malformed files are quarantined in full.
    """
    return create_store_writer(lines, root, "stage_files", _append_landing_batch)


def _build_sale_rows(raw: DataFrame) -> DataFrame:
    """Project complete records onto the live sales schema, which uses business keys instead of surrogate keys."""
    return (
        sales.get_complete_records(raw)
        .withColumn("date_key", date_key("sale_date"))
        .selectExpr(
            "source_file",
            "id AS source_sale_id",
            "date_key",
            *(
                f"sale_{entity}_id AS source_{entity}_id"
                for entity in ("customer", "seller", "product")
            ),
            "store_natural_key",
            "sale_quantity",
            "product_price AS unit_price",
            "sale_total_price AS sale_total_amount",
            "raw_row_id",
        )
    )


def load_sales(
    raw: DataFrame, root: str, buckets: int = NUM_BUCKETS
) -> DataStreamWriter:
    """Incrementally update ``SALES``. A sale is buffered in ``PENDING_SALES`` until a record defines its product.

    Sales, products and pending sales are hashed into ``buckets`` buckets by file and id, and a batch touches only the
    buckets of its own files. The bucket count must not change for the lifetime of a store.
    """
    product_key_columns = DIM_PRODUCT.business_key

    def with_bucket(
        df: DataFrame, id_column: str = product_key_columns[-1]
    ) -> DataFrame:
        bucket_expr = (
            f"pmod(xxhash64(source_file, {id_column} div {_ID_BLOCK_SIZE}), {buckets})"
        )
        return df.withColumn("bucket", F.expr(bucket_expr))

    def write_batch(store: TableStore, batch_df: DataFrame) -> dict[str, TableFiles]:
        first_product_rows_df = (
            dimensions.candidates(batch_df, DIM_PRODUCT)
            .groupBy(*DIM_PRODUCT.source_key)
            .min("raw_row_id")
        )
        sales_df, batch_products_df = run_concurrently(
            store.spark,
            lambda: materialize(_build_sale_rows(batch_df), store.spark),
            lambda: materialize(
                first_product_rows_df.toDF(*product_key_columns, "raw_row_id"),
                store.spark,
            ),
        )
        batch_keys_df = with_bucket(
            sales_df.select(*product_key_columns).union(
                batch_products_df.select(*product_key_columns)
            )
        )
        affected_buckets = {
            bucket for (bucket,) in batch_keys_df.select("bucket").distinct().collect()
        }
        if PENDING_SALES.name in store:
            sales_df = sales_df.unionByName(
                PENDING_SALES.open(
                    store, store.tables[PENDING_SALES.name], affected_buckets
                )
            )

        products_version = PRODUCTS.upsert(store, with_bucket(batch_products_df))
        known_products_df = materialize(
            PRODUCTS.open(store, products_version, affected_buckets)
            .select(*product_key_columns)
            .distinct()
        )
        matched_df, unmatched_df = (
            lookup_join(sales_df, known_products_df, product_key_columns, how).select(
                *sales_df.columns
            )
            for how in ("semi", "anti")
        )
        sales_version, pending_version = run_concurrently(
            store.spark,
            lambda: SALES.upsert(store, with_bucket(matched_df, "source_sale_id")),
            lambda: PENDING_SALES.replace(
                store, affected_buckets, with_bucket(unmatched_df)
            ),
        )
        return {
            SALES.name: sales_version,
            PENDING_SALES.name: pending_version,
            PRODUCTS.name: products_version,
        }

    # A store without the rows_per_key setting may contain duplicate keys, so the job must not resume from it.
    fixed_settings = {"buckets": buckets, "rows_per_key": 1}
    return create_store_writer(
        raw.select(*SALES_INPUT), root, "load_sales", write_batch, fixed_settings
    )


def load_suppliers(raw: DataFrame, root: str) -> DataStreamWriter:
    """Incrementally update ``SUPPLIERS``. A late-arriving earlier record changes attributes, never the surrogate key."""
    (natural_key,) = DIM_SUPPLIER.business_key
    attributes_sql = ", ".join(
        f"{source} AS {name}"
        for name, source in DIM_SUPPLIER.sources.items()
        if name != natural_key
    )
    suppliers_df = (
        with_parsed_values(raw.select(*SUPPLIERS_INPUT), [natural_key])
        .groupBy(natural_key)
        .agg(
            F.expr(f"min_by(struct({attributes_sql}), raw_row_id) AS details"),
            F.expr("min(raw_row_id) AS first_raw_row_id"),
            F.expr("count(*) AS record_count"),
        )
        .select(natural_key, "details.*", "first_raw_row_id", "record_count")
    )

    def write_batch(store: TableStore, batch_df: DataFrame) -> dict[str, TableFiles]:
        updates_df = materialize(batch_df, store.spark)
        if SUPPLIERS.name not in store:
            return {
                SUPPLIERS.name: SUPPLIERS.upsert(
                    store, dimensions.assign_surrogate_keys(updates_df, DIM_SUPPLIER)
                )
            }
        existing_keys_df = store.read(SUPPLIERS.name).select(
            DIM_SUPPLIER.primary_key, natural_key
        )
        matched_keys_df = existing_keys_df.join(
            updates_df, natural_key, "semi"
        ).distinct()
        new_suppliers_df = updates_df.join(matched_keys_df, natural_key, "anti")
        inserts_df = dimensions.assign_surrogate_keys(
            new_suppliers_df, DIM_SUPPLIER, store.highest_key(SUPPLIERS.name)
        )
        return {
            SUPPLIERS.name: SUPPLIERS.upsert(
                store,
                inserts_df.unionByName(updates_df.join(matched_keys_df, natural_key)),
            )
        }

    return create_store_writer(suppliers_df, root, "load_suppliers", write_batch)
