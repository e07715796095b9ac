"""Tests for the full load's business rules, failure handling and recovery, using synthetic records."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.made_up import format_csv_text, create_raw_sales_df, make_record, write_files
from tillhouse import model
from tillhouse.model import FACT_SALES
from tillhouse.operators.constraints import ConstraintViolation, enforce
from tillhouse.plans import gate, marts, quality, refresh, sales, staging
from tillhouse.plans.refresh import Load
from tillhouse.sources.csv_folder import read_lines
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_published_warehouse

NULL_STORE_FIELDS = dict.fromkeys(model.get_entity_fields("store"))
FILES = {
    "first wins": [
        make_record(1, sale_customer_id="007", customer_email=None, customer_age="-1"),
        make_record(2, sale_customer_id="7", sale_date="01/03/2021"),
    ],
    "same id elsewhere": [make_record(1, sale_customer_id="7")],
    "late definition": [
        make_record(1, product_category="", product_price="10.00"),
        make_record(
            2, sale_product_id="1", product_category="Toy", product_price="12.005"
        ),
        make_record(
            3, sale_product_id="1", product_category="Cage", product_price="free"
        ),
    ],
    "stores": [
        make_record(1, **NULL_STORE_FIELDS),
        make_record(2, **NULL_STORE_FIELDS | {"store_state": ""}),
        make_record(
            3, **NULL_STORE_FIELDS | {"store_name": "A|B", "store_location": "C"}
        ),
        make_record(
            4, **NULL_STORE_FIELDS | {"store_name": "A", "store_location": "B|C"}
        ),
    ],
    "rejects": [
        make_record(1, id="", sale_seller_id="x"),
        make_record(2, sale_seller_id="2.0", sale_date=None),
        make_record(3, pet_category=None, sale_date=None),
        make_record(4, sale_quantity=None, sale_total_price="-1"),
        make_record(5, sale_date="2/30/2021"),
        make_record(5, id="05", sale_total_price="5.00"),
        make_record(5, id="+5", sale_date="12/31/1999"),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    return create_raw_sales_df(
        spark,
        *({**row, "source_file": name} for name, rows in FILES.items() for row in rows),
    )


@pytest.fixture(scope="module")
def loaded(spark, raw, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("loaded")))
    refresh.refresh_warehouse(Load(store), raw)
    return store


def collect_rows_for_file(
    store: TableStore, table_name: str, source_file: str, *columns: str
) -> list[tuple]:
    return collect_sorted_rows(
        store.read(table_name).filter(F.col("source_file") == source_file), *columns
    )


def test_tables_match_declared_schemas(loaded):
    for table in model.WAREHOUSE_TABLES:
        assert loaded.read(table.name).dtypes == [
            (field.name, field.type) for field in table.fields
        ]


def test_deduplicates_by_numeric_id_per_file_keeping_entire_first_record(loaded):
    customers_df = loaded.read("dim_customer").filter("source_customer_id = 7")
    assert collect_sorted_rows(
        customers_df, "source_file", "first_name", "email", "age"
    ) == [
        ("first wins", "customer_first_name 1", None, None),
        ("same id elsewhere", "customer_first_name 1", "customer_email 1", 2),
    ]


def test_first_record_with_both_categories_defines_product_for_all_its_sales(loaded):
    assert collect_rows_for_file(loaded, "dim_product", "late definition", "price") == [
        (Decimal("12.01"),)
    ]
    by_category = collect_sorted_rows(
        marts.sales_by_category(read_published_warehouse(loaded)),
        "product_category",
        "sales_count",
    )
    assert by_category == [("Food", 8), ("Toy", 3)]


def test_sale_keeps_its_own_price_and_total(loaded):
    measures = collect_rows_for_file(
        loaded,
        "fact_sales",
        "late definition",
        "source_sale_id",
        "unit_price",
        "sale_total_amount",
    )
    assert measures == [
        (1, Decimal("10.00"), 4),
        (2, Decimal("12.01"), 4),
        (3, None, 4),
    ]


def test_category_keys_follow_name_order_and_include_categories_without_sales(loaded):
    assert collect_sorted_rows(loaded.read("dim_product_category")) == [
        (1, "Cage"),
        (2, "Food"),
        (3, "Toy"),
    ]


def test_date_dimension_contains_only_observed_sale_dates(loaded):
    assert collect_sorted_rows(loaded.read("dim_date")) == [
        (19991231, date(1999, 12, 31), 1999, 4, 12, 31, 5),
        (20210103, date(2021, 1, 3), 2021, 1, 1, 3, 7),
    ]


def test_deduplicates_stores_by_natural_key_even_if_all_fields_are_blank(loaded):
    stores_df = loaded.read("dim_store").filter("city IS NULL")
    assert collect_sorted_rows(
        stores_df, "store_natural_key", "store_name", "state"
    ) == [
        ("47343900045aa12e777fe3086bf6cd9e", "A|B", None),
        ("5df8f318172fe136b55d0ad06d2d1ada", None, None),
    ]
    assert len(collect_rows_for_file(loaded, "fact_sales", "stores")) == 4


def test_every_record_is_loaded_or_quarantined_unchanged_with_first_reject_reason(
    loaded, raw
):
    quarantine_df = loaded.read(refresh.REJECTED_RECORDS)
    reasons = [
        reason
        for _, reason in collect_sorted_rows(quarantine_df, "raw_row_id", "reason")
    ]
    assert reasons == [
        "blank_id",
        "invalid_id",
        "no_product",
        "blank_value",
        "invalid_value",
        "repeated_id",
    ]
    assert collect_rows_for_file(
        loaded, "fact_sales", "rejects", "source_sale_id", "sale_total_amount"
    ) == [(5, 5)]
    assert quarantine_df.drop("reason").exceptAll(raw).isEmpty()
    assert quarantine_df.count() + loaded.read("fact_sales").count() == raw.count()


def test_invalid_values_are_reported(loaded):
    assert collect_sorted_rows(
        loaded.read(refresh.INVALID_VALUES), "column_name", "raw_value", "problem"
    ) == [
        ("customer_age", "-1", "out_of_range"),
        ("product_price", "free", "unreadable"),
        ("sale_date", "2/30/2021", "unreadable"),
        ("sale_seller_id", "2.0", "unreadable"),
        ("sale_seller_id", "x", "unreadable"),
        ("sale_total_price", "-1", "out_of_range"),
    ]


@pytest.fixture(scope="module")
def damaged(loaded) -> dict:
    """Return the loaded warehouse with three copies of each dimension row with key 1 and three invalid fact rows."""
    tables = dict(read_published_warehouse(loaded))
    for table in model.DIMENSIONS[1:]:
        first_row_df = tables[table].filter(f"{table.primary_key} = 1")
        tables[table] = tables[table].union(first_row_df).union(first_row_df)
    sale_df = tables[FACT_SALES].filter("sale_key = 1")
    null_keys_df = sale_df.withColumns(
        dict.fromkeys(("customer_key", "store_key"), F.lit(None))
    )
    orphan_keys_df = sale_df.withColumns(
        {link.column: F.lit(-9) for link in FACT_SALES.links}
    )
    negative_quantity_df = sale_df.withColumn("sale_quantity", F.lit(-1))
    tables[FACT_SALES] = (
        tables[FACT_SALES]
        .union(null_keys_df)
        .union(orphan_keys_df)
        .union(negative_quantity_df)
    )
    return tables


def test_every_quality_check_detects_injected_errors(raw, damaged):
    report = quality.quality_report(raw, damaged).collect()
    expected = {
        **dict.fromkeys(quality.CHECKS, "duplicate_keys=1"),
        **{
            f"fact_orphan_{name}_keys": "orphans=1"
            for name in ("date", "seller", "product")
        },
        **{f"fact_orphan_{name}_keys": "orphans=2" for name in ("customer", "store")},
        "fact_required_links_are_not_null": "bad_rows=1",
        "dim_category_duplicates": "duplicate_keys=2",
        "raw_to_fact_row_count": "raw=17, fact=14",
    }
    assert report == [(name, "FAIL", expected[name]) for name in sorted(expected)]


def test_quality_report_rejects_unknown_check(raw, damaged):
    with pytest.raises(ValueError, match="no_such_check"):
        quality.quality_report(raw, damaged, ["no_such_check"])


def test_every_constraint_type_is_enforced(damaged):
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce(damaged)
    assert {
        ("fact_sales", "store_key", "not_null", 1),
        ("fact_sales", "sale_quantity", "range", 1),
        ("fact_sales", "primary", 1, 3),
        ("dim_store", "business", 1, 2),
        ("fact_sales", "seller_key", 1, 1, 0),
    } <= set(map(tuple, exc_info.value.failures))


def test_constraint_violation_leaves_published_warehouse_unchanged(
    spark, loaded, monkeypatch
):
    original_facts = sales.facts
    monkeypatch.setattr(
        sales,
        "facts",
        lambda *args: original_facts(*args).withColumn("store_key", F.lit(99)),
    )
    with pytest.raises(ConstraintViolation, match="store_key"):
        refresh.refresh_warehouse(
            Load(TableStore(spark, loaded.root)),
            create_raw_sales_df(spark, make_record()),
        )
    assert TableStore(spark, loaded.root).tables == loaded.tables


def test_failed_load_resumes_without_rebuilding_completed_tables(
    spark, store, raw, loaded, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(sales, "facts", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_warehouse(Load(store, "monday"), raw)
    assert not TableStore(spark, store.root).tables

    monkeypatch.delattr(refresh.dimensions, "members")
    resumed = refresh.refresh_warehouse(
        Load(TableStore(spark, store.root), "monday"), raw
    )
    assert set(TableStore(spark, store.root).tables) == set(loaded.tables)
    for table in model.WAREHOUSE_TABLES:
        assert collect_sorted_rows(resumed[table]) == collect_sorted_rows(
            loaded.read(table.name)
        )


def test_rerun_overwrites_dimension_and_resets_surrogate_keys(spark, store):
    for names in (["Cats", "Dogs"], ["Fish"]):
        batch_df = create_raw_sales_df(
            spark, *(make_record(pet_category=name) for name in names)
        )
        refresh.refresh_dimension(Load(store), batch_df, model.DIM_PET_CATEGORY)
    assert collect_sorted_rows(
        TableStore(spark, store.root).read("dim_pet_category")
    ) == [(1, "Fish")]


@pytest.mark.parametrize("table", [model.DIM_SUPPLIER, model.DIM_PRODUCT], ids=repr)
def test_refresh_rejects_dimension_referenced_by_foreign_keys(raw, loaded, table):
    with pytest.raises(refresh.LoadRefused, match=f"holds keys of {table.name}"):
        refresh.refresh_dimension(Load(loaded), raw, table)


def test_strict_load_is_blocked_only_by_values_that_would_be_cast_or_stored(spark):
    cases = [
        (make_record(1), set()),
        (make_record(2, sale_customer_id="1", customer_age="-1"), set()),
        (make_record(3, sale_customer_id="1", customer_age="old"), {"dim_customer"}),
        (
            make_record(4, customer_age="-1", product_rating="5.05"),
            {"dim_customer", "dim_product"},
        ),
        (make_record(5, id="", sale_date=None), set()),
        (
            make_record(6, pet_category="", product_weight="heavy", sale_quantity=None),
            set(),
        ),
        (make_record(7, id="01"), {"fact_sales"}),
        (make_record(8, sale_date="2/30/2021"), {"dim_date", "fact_sales"}),
        (make_record(9, sale_seller_id="x", sale_quantity=None), {"dim_seller"}),
    ]
    blocking_df = gate.blocking_records(
        create_raw_sales_df(spark, *(row for row, _ in cases))
    )
    expected = [
        (row_id, table)
        for row_id, (_, tables) in enumerate(cases, 1)
        for table in sorted(tables)
    ]
    assert collect_sorted_rows(blocking_df, "raw_row_id", "table_name") == expected


def test_staging_keeps_empty_strings_nulls_empty_numbers_and_uses_one_timestamp(
    spark, store, tmp_path
):
    blank_record = make_record(
        id="", customer_age="", customer_postal_code="", sale_date="", store_state=None
    )
    folder = write_files(
        tmp_path / "landing",
        {
            "b.csv": format_csv_text([blank_record]),
            "a.csv": format_csv_text([blank_record] * 2),
        },
    )
    staged_df = staging.stage(store, read_lines(spark, folder))
    assert staged_df.dtypes == [
        (field.name, field.type) for field in model.RAW_SALES.fields
    ]
    assert collect_sorted_rows(staged_df, *staged_df.columns[:3]) == [
        (1, "a.csv", 1),
        (2, "a.csv", 2),
        (3, "b.csv", 1),
    ]
    columns = (
        "id",
        "customer_age",
        "customer_postal_code",
        "sale_date",
        "store_state",
        "imported_at",
    )
    assert [row[:-1] for row in set(collect_sorted_rows(staged_df, *columns))] == [
        ("", None, "", "", None)
    ]
