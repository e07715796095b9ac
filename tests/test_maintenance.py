"""Tests for the state of the table store after merges, repairs and exports."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.made_up import create_raw_sales_df, make_record
from tillhouse.jobs import ingest, loads
from tillhouse.model import DIM_CUSTOMER, DIMENSIONS, FACT_SALES, WAREHOUSE_TABLES
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import dimensions, merges, refresh, sales
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_prior_warehouse, raw_sales


def snapshot_tables(spark, root) -> dict[str, list]:
    store = TableStore(spark, str(root))
    return {name: collect_sorted_rows(store.read(name)) for name in store.tables}


def test_restaging_preserves_other_files_and_adds_no_rows_on_rerun(
    spark, odd_data, tmp_path
):
    first_run_df = ingest.restage_redelivered_files(spark, str(odd_data), str(tmp_path))
    rerun_df = ingest.restage_redelivered_files(spark, str(odd_data), str(tmp_path))
    assert collect_sorted_rows(
        rerun_df, "source_file", "rows_before", "rows_after"
    ) == collect_sorted_rows(first_run_df, "source_file", "rows_after", "rows_after")
    before = collect_sorted_rows(raw_sales(spark, str(odd_data)))
    after = snapshot_tables(spark, tmp_path)["raw_sales"]
    unchanged_files = {
        name
        for (name,) in collect_sorted_rows(
            first_run_df.filter("action = 'kept'"), "source_file"
        )
    }
    assert [row for row in after if row[0] <= before[-1][0]] == [
        row for row in before if row[1] in unchanged_files
    ]
    assert len({row[0] for row in after}) == len(after)


def test_rejected_strict_load_writes_blocking_records_and_publishes_nothing(
    spark, odd_data, tmp_path
):
    report_df = loads.strict_load_gate(spark, str(odd_data), str(tmp_path))
    assert not TableStore(spark, str(tmp_path)).tables
    (folder,) = Path(tmp_path, refresh.BLOCKING_RECORDS).iterdir()
    written_counts_df = spark.read.parquet(str(folder)).groupBy("table_name").count()
    assert collect_sorted_rows(written_counts_df) == collect_sorted_rows(
        report_df, "table_name", "blocking_records"
    )


def test_merge_validates_written_rows_even_if_target_is_unvalidated(
    spark, odd_data, store, monkeypatch
):
    store.replace(
        {DIM_CUSTOMER.name: read_prior_warehouse(spark, str(odd_data))[DIM_CUSTOMER]}
    )
    original_members = dimensions.members
    monkeypatch.setattr(
        dimensions,
        "members",
        lambda *args: original_members(*args).withColumn("age", F.lit(-1)),
    )
    for merge in (merges.merge_dimension, merges.upsert_dimension):
        with pytest.raises(ConstraintViolation) as exc_info:
            merge(store, create_raw_sales_df(spark, make_record()), DIM_CUSTOMER)
        assert exc_info.value.failures == [("dim_customer", "age", "range", 1)]
    with pytest.raises(ConstraintViolation):
        refresh.refresh_dimension(
            refresh.Load(store), create_raw_sales_df(spark, make_record()), DIM_CUSTOMER
        )
    assert TableStore(spark, store.root).release == 1
