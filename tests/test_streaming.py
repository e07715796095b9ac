"""Tests for streaming jobs across micro-batches and crash recovery."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import create_raw_sales_df, make_record
from tillhouse.jobs import streams
from tillhouse.jobs.plain_sql import load_plain_sql, with_shared_ctes
from tillhouse.model import FACT_SALES, RAW_SALES
from tillhouse.sources.store import TableStore
from tillhouse.streaming import loads, reports
from tillhouse.streaming.replay import NUM_WAVES, run_available_now


class StreamingHarness:
    """Runs a streaming job against an input folder, restarting the job for each delivery."""

    def __init__(self, spark, base_dir: Path, job, schema=RAW_SALES.ddl):
        self.spark, self.job = spark, job
        self.inbox = base_dir / "inbox"
        self.root = str(base_dir / "store")
        self.inbox.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(self.inbox))

    def deliver(self, df=None) -> TableStore:
        if df is not None:
            df.write.mode("append").parquet(str(self.inbox))
        run_available_now(self.job(self.stream, self.root))
        return TableStore(self.spark, self.root)


def test_sale_is_pending_until_product_arrives_and_replaced_by_earlier_record(
    spark, tmp_path
):
    harness = StreamingHarness(spark, tmp_path, loads.load_sales)

    def deliver_and_get_totals(*records) -> list[tuple]:
        store = harness.deliver(create_raw_sales_df(spark, *records))
        return collect_sorted_rows(
            loads.SALES.read(store), "source_sale_id", "sale_total_amount"
        )

    assert (
        deliver_and_get_totals(
            make_record(1, raw_row_id=20, pet_category=None, sale_total_price="20")
        )
        == []
    )
    assert deliver_and_get_totals(make_record(1, raw_row_id=30, id="not a sale")) == [
        (1, Decimal(20))
    ]
    earlier_record = make_record(
        1, raw_row_id=10, pet_category="", sale_total_price="10"
    )
    assert deliver_and_get_totals(earlier_record, make_record(1, raw_row_id=40)) == [
        (1, Decimal(10))
    ]


def test_sales_batch_reads_writes_and_compacts_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    harness = StreamingHarness(spark, tmp_path, loads.load_sales)
    records = [make_record(1), make_record(2, pet_category=None)]
    before = harness.deliver(
        create_raw_sales_df(
            spark,
            *({**row, "source_file": name} for name in "abcdef" for row in records),
        )
    )

    original_open = TableStore.open
    opened_paths = set()
    monkeypatch.setattr(
        TableStore,
        "open",
        lambda store, files: opened_paths.update(files.paths)
        or original_open(store, files),
    )
    after = harness.deliver(
        create_raw_sales_df(
            spark, make_record(2, id="3", source_file="c", raw_row_id=99)
        )
    )
    changed_paths = {
        path
        for name, files in after.tables.items()
        for path in {*files.paths} ^ {*before.tables[name].paths}
    }
    assert (
        opened_paths
        and len({path.rpartition("/")[2] for path in opened_paths | changed_paths}) == 1
    )
    loaded_sales = collect_sorted_rows(
        after.read(loads.SALES.name), "source_file", "source_sale_id"
    )
    assert loaded_sales == sorted(
        [(name, 1) for name in "abcdef"] + [("c", 2), ("c", 3)]
    )
    assert collect_sorted_rows(
        after.read(loads.PENDING_SALES.name), "source_file"
    ) == list(zip("abdef"))
    with pytest.raises(ValueError, match="other settings"):
        loads.load_sales(harness.stream, harness.root, buckets=7)


def test_upsert_keeps_one_folder_per_bucket_and_earliest_row_per_key(spark, store):
    table = replace(loads.SALES, key=["id"])
    for start_id, row_id in ((0, 20), (1, 30), (2, 10)):
        df = spark.range(start_id, start_id + 2).selectExpr(
            "id", f"{row_id} AS raw_row_id", "id % 3 AS bucket"
        )
        store.publish({table.name: table.upsert(store, df.union(df))})
    assert collect_sorted_rows(store.read(table.name)) == [
        (0, 20),
        (1, 20),
        (2, 10),
        (3, 10),
    ]
    assert sum("bucket=" in path for path in store.tables[table.name].paths) == 3


def test_sales_stream_does_not_resume_from_store_that_may_have_duplicate_keys(
    spark, tmp_path
):
    harness = StreamingHarness(spark, tmp_path, loads.load_sales)
    TableStore(spark, harness.root).publish(
        {}, {"load_sales.batch": 0, "load_sales.buckets": loads.NUM_BUCKETS}
    )
    with pytest.raises(ValueError, match="other settings"):
        loads.load_sales(harness.stream, harness.root)


def test_supplier_key_is_stable_when_earlier_record_updates_attributes(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, loads.load_suppliers)
    columns = (
        "supplier_key",
        "supplier_name",
        "city",
        "first_raw_row_id",
        "record_count",
    )
    before = harness.deliver(
        create_raw_sales_df(spark, make_record(9, raw_row_id=50, supplier_city=""))
    )
    assert collect_sorted_rows(loads.SUPPLIERS.read(before), *columns) == [
        (1, "supplier_name 9", "", 50, 1)
    ]

    after = harness.deliver(
        create_raw_sales_df(
            spark,
            make_record(1),
            make_record(2),
            make_record(9, supplier_city=None),
            make_record(3),
        )
    )
    suppliers = collect_sorted_rows(loads.SUPPLIERS.read(after), *columns)
    assert suppliers[0] == (1, "supplier_name 9", None, 3, 2)
    assert [supplier[0] for supplier in suppliers] == [1, 2, 3, 4]


def test_streamed_suppliers_match_full_load(spark, odd_data, as_if_large):
    suppliers_df = streams.stream_dim_supplier(spark, str(odd_data))
    counts_sql = with_shared_ctes(
        """SELECT supplier_natural_key, min(raw_row_id) AS first_raw_row_id, count(*) AS record_count
        FROM typed_records GROUP BY ALL"""
    )
    expected_sql = f"SELECT * EXCLUDE (supplier_key) FROM ({load_plain_sql('load_dim_supplier')}) NATURAL JOIN ({counts_sql})"
    assert_matches_sql(
        suppliers_df.dtypes[1:],
        suppliers_df.drop("supplier_key").collect(),
        odd_data,
        expected_sql,
    )
    assert collect_sorted_rows(suppliers_df, "supplier_key") == list(
        zip(range(1, suppliers_df.count() + 1))
    )


def test_stream_fails_when_checkpoint_is_behind_tables(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, reports.weekly_sales)
    TableStore(spark, harness.root).publish({}, {"weekly_sales.batch": 5})
    with pytest.raises(StreamingQueryException, match="tables are at 5"):
        harness.deliver(create_raw_sales_df(spark, make_record()))


def test_backfill_into_non_empty_store_is_rejected(spark, store, odd_data):
    store.replace({"earlier": spark.range(1)})
    with pytest.raises(FileExistsError):
        streams.stream_store_weekly_sales(spark, str(odd_data), store.root)


def test_streamed_files_get_unique_row_ids_and_one_import_timestamp_per_batch(
    spark, odd_data, tmp_path
):
    streams.stream_stage_csv_files(spark, str(odd_data), str(tmp_path))
    raw_df = TableStore(spark, str(tmp_path)).read(RAW_SALES.name)
    row_ids, timestamps = zip(
        *collect_sorted_rows(raw_df, "raw_row_id", "imported_at"), strict=True
    )
    assert row_ids == tuple(range(1, len(row_ids) + 1))
    assert list(timestamps) == sorted(timestamps) and len(set(timestamps)) == NUM_WAVES


def test_upsert_compaction_preserves_rows(spark, store):
    table = replace(reports.QUALITY_BY_DAY, key=["id"], max_folders=2)
    for count in (1, 2, 3, 4):
        updates_df = spark.range(count, count + 2).selectExpr(
            "id", f"{count} AS record_count"
        )
        store.publish({table.name: table.upsert(store, updates_df)})
        assert len(store.tables[table.name].paths) <= 2
    assert collect_sorted_rows(table.read(store)) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
