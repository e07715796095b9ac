"""Compare the daily merge with a full load of the corrected folder. All input files are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import connect, sort_rows, collect_sorted_rows
from tests.made_up import format_csv_text, make_record, write_files
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    WAREHOUSE_TABLES,
)
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import daily, quality, refresh, sales, staging
from tillhouse.sources.csv_folder import read_lines
from tillhouse.sources.store import TableStore

FIRST_DELIVERY = {
    "kept.csv": format_csv_text(
        [
            make_record(1, customer_first_name="a\uffffb"),
            make_record(2, sale_quantity="x"),
        ]
    ),
    "broken later.csv": format_csv_text([make_record(1)]),
    "mended.csv": "header\ntoo,few\n",
    "y corrected.csv": format_csv_text(
        [
            make_record(1),
            make_record(2),
            make_record(3, sale_date="", customer_age="old"),
        ]
    ),
    "z emptied.csv": format_csv_text([make_record(1), make_record(2)]),
}
SECOND_DELIVERY = {
    "y corrected.csv": format_csv_text(
        [
            make_record(
                2, sale_total_price="9.00", product_category="Toy", customer_email="new"
            )
        ]
    ),
    "z emptied.csv": format_csv_text([]),
    "mended.csv": format_csv_text(
        [make_record(5, sale_date="2/1/2021"), make_record(5)]
    ),
    "_new.csv": format_csv_text([make_record(7), make_record(8, product_rating="9")]),
}
FILE_SCOPED_TABLES = (FACT_SALES, DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT)


def collect_marts(spark) -> list:
    return [
        collect_sorted_rows(spark.table(f"mart.{name}"))
        for name in ("sales_by_month", "sales_by_category")
    ]


def resolve_foreign_keys(store: TableStore, table) -> dict:
    """Return rows by primary key, with each foreign key replaced by the row it references."""
    parents = {
        link.column: resolve_foreign_keys(store, link.parent) for link in table.links
    }
    rows = store.read(table.name).collect()
    return {
        row[0]: [
            parents[c][row[c]] if c in parents else row[c] for c in table.columns[1:]
        ]
        for row in rows
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("daily")
    write_files(
        folder / "second",
        SECOND_DELIVERY | {"broken later.csv": 'header\n"\n', "notes.txt": "note\n"},
    )
    return folder


@pytest.fixture(scope="module")
def outcome(spark, folder) -> tuple:
    """Return an incrementally merged store, a store fully loaded from the corrected files, and their marts."""
    merged, rebuilt = (
        TableStore(spark, str(folder / name)) for name in ("merged", "rebuilt")
    )
    refresh.load_landing_folder(
        refresh.Load(rebuilt),
        read_lines(
            spark, write_files(folder / "all", FIRST_DELIVERY | SECOND_DELIVERY)
        ),
    )
    rebuilt_marts = collect_marts(spark)
    refresh.load_landing_folder(
        refresh.Load(merged),
        read_lines(spark, write_files(folder / "first", FIRST_DELIVERY)),
    )
    daily.merge_landing_folder(merged, read_lines(spark, str(folder / "second")))
    return merged, rebuilt, collect_marts(spark), rebuilt_marts


def test_merge_publishes_one_release_and_marts_match_full_load(outcome):
    merged, _, merged_marts, rebuilt_marts = outcome
    assert merged.release == 2 and merged_marts == rebuilt_marts
    assert merged_marts[1] == [
        ("Food", "Cats", 5, 10, Decimal(20)),
        ("Toy", "Cats", 1, 2, Decimal(9)),
    ]


def test_rows_reports_and_quarantine_tables_match_full_load(outcome):
    merged, rebuilt, *_ = outcome
    for table in FILE_SCOPED_TABLES:
        assert sort_rows(resolve_foreign_keys(merged, table).values()) == sort_rows(
            resolve_foreign_keys(rebuilt, table).values()
        )
    for name in (
        "raw_sales",
        quality.QUALITY_REPORT,
        refresh.REJECTED_RECORDS,
        refresh.INVALID_VALUES,
    ):
        actual, expected = (
            collect_sorted_rows(store.read(name).drop("raw_row_id", "imported_at"))
            for store in (merged, rebuilt)
        )
        assert actual and actual == expected
    assert set(
        collect_sorted_rows(merged.read(staging.MALFORMED_FILES), "file_name")
    ) == {("broken later.csv",)}


@pytest.mark.parametrize("table", FILE_SCOPED_TABLES, ids=repr)
def test_surrogate_keys_are_stable_and_not_reused(spark, outcome, table):
    before, after = (
        {
            row[1:]: row[0]
            for row in collect_sorted_rows(
                store.read(table.name), table.primary_key, *table.business_key
            )
        }
        for store in (TableStore(spark, outcome[0].root, release=1), outcome[0])
    )
    assert before.keys() - after.keys() and after.keys() - before.keys()
    assert all(
        (
            key == before[business_key]
            if business_key in before
            else key > max(before.values())
        )
        for business_key, key in after.items()
    )


def test_merge_is_idempotent_for_facts_and_dimensions(spark, folder, outcome):
    rerun_store = TableStore(spark, outcome[0].root)
    daily.merge_landing_folder(rerun_store, read_lines(spark, str(folder / "second")))
    for table in WAREHOUSE_TABLES:
        assert collect_sorted_rows(rerun_store.read(table.name)) == collect_sorted_rows(
            outcome[0].read(table.name)
        )


def test_merge_publishes_nothing_on_constraint_violation(
    spark, folder, outcome, monkeypatch
):
    store = TableStore(spark, outcome[0].root)
    original_facts = sales.facts
    release = store.release
    monkeypatch.setattr(
        sales,
        "facts",
        lambda *args: original_facts(*args).withColumn("sale_quantity", F.lit(-1)),
    )
    with pytest.raises(ConstraintViolation, match="sale_quantity"):
        daily.merge_landing_folder(store, read_lines(spark, str(folder / "second")))
    assert TableStore(spark, store.root).release == release
