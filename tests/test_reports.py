"""Tests for reports and audits, using small synthetic inputs and hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import IMPORTED_AT, make_record, with_lineage, write_data_folder
from tillhouse.jobs import JOBS
from tillhouse.model import WAREHOUSE_TABLES, get_entity_fields

DECIMAL_COLUMNS = {
    field.name
    for table in WAREHOUSE_TABLES
    for field in table.fields
    if field.type.startswith("decimal")
}
NULL_STORE_FIELDS = dict.fromkeys(get_entity_fields("store"))


def table(columns: str, *rows) -> list[dict]:
    """Build rows for a table in the prior warehouse. Unspecified columns are null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return [
        row
        | {
            name: Decimal(row[name])
            for name in DECIMAL_COLUMNS
            if row.get(name) is not None
        }
        for row in records
    ]


def facts(columns: str, *rows) -> list[dict]:
    """Build fact rows with sequential keys starting at 1."""
    return table(
        f"sale_key {columns}", *((key, *row) for key, row in enumerate(rows, 1))
    )


def make_date_rows(*dates: date) -> list[dict]:
    """Build date dimension rows with sequential keys starting at 1."""
    return table("date_key full_date", *enumerate(dates, 1))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given raw records and prior warehouse tables."""

    def run_job(job_name: str, *records: dict, **tables: list[dict]) -> list[tuple]:
        prior_tables = {f"prior_{name}": rows for name, rows in tables.items()}
        data_dir = write_data_folder(
            tmp_path / job_name, raw_sales=with_lineage(records), **prior_tables
        )
        return collect_sorted_rows(JOBS[job_name](spark, str(data_dir)))

    return run_job


def test_sale_price_audit(run):
    fact_rows = facts(
        "source_file product_key sale_quantity unit_price sale_total_amount",
        *[
            ("a", 1, 2, 5, 10),
            ("a", 1, 2, 4, 9),
            ("a", 9, 1, 7, 4),
            (None, 1, None, 6, 1),
            ("", 1, 1, None, 1),
        ],
    )
    actual = run(
        "sale_price_audit",
        fact_sales=fact_rows,
        dim_product=table("product_key price", (1, 5)),
    )
    assert actual == [(None, 1, 0, 0, 1), ("", 1, 0, 0, 0), ("a", 3, 2, -2, 1)]


def test_supplier_scorecard(run):
    expiry = date(2020, 1, 1)
    assert run(
        "supplier_scorecard",
        dim_supplier=table("supplier_key supplier_name", (1, "busy"), (2, "idle")),
        dim_product=table(
            "product_key supplier_key rating expiry_date",
            (1, 1, 5, expiry),
            (2, 1, 0, None),
            (3, 1, 6, None),
        ),
        dim_date=make_date_rows(expiry, date(2020, 1, 2)),
        fact_sales=facts(
            "product_key date_key sale_total_amount",
            (1, 1, 3),
            (1, 2, -1),
            (1, 9, None),
            (2, 2, 5),
        ),
    ) == [(1, "busy", 3, 2.5, 4, 7, 1), (2, "idle", 0, None, 0, 0, 0)]


def test_customer_cohort_retention(run):
    assert run(
        "customer_cohort_retention",
        dim_customer=table(
            "customer_key email",
            (1, "a@x"),
            (2, " A@X "),
            (3, "b@x"),
            (4, " "),
            (5, "c@x"),
        ),
        dim_date=make_date_rows(date(2019, 12, 31), date(2020, 2, 1)),
        fact_sales=facts(
            "customer_key date_key", (1, 1), (2, 2), (2, 2), (3, 1), (4, 1), (5, 2)
        ),
    ) == [
        (date(2019, 12, 1), 0, 2, 2, 1.0),
        (date(2019, 12, 1), 2, 1, 2, 0.5),
        (date(2020, 2, 1), 0, 1, 1, 1.0),
    ]


def test_cross_border_flows(run):
    assert run(
        "cross_border_flows",
        dim_supplier=table("supplier_key country", (1, "Peru")),
        dim_product=table(
            "product_key supplier_key weight", (1, 1, "1.5"), (2, 9, None)
        ),
        dim_store=table("store_key country", (1, "Mali"), (2, "")),
        dim_customer=table("customer_key country", (1, " ")),
        fact_sales=facts(
            "product_key store_key customer_key sale_quantity sale_total_amount",
            *[
                (1, 1, 1, 2, 5),
                (1, 1, 1, None, 1),
                (2, 2, 9, 3, None),
                (None, 9, None, 1, 2),
            ],
        ),
    ) == [(None, None, None, 2, 4, 2, 0), ("Peru", "Mali", " ", 2, 2, 6, 3)]


def test_customer_segment_cube(run):
    actual = run(
        "customer_segment_cube",
        dim_customer=table(
            "customer_key country pet_type age",
            (1, "Peru", "", 39),
            (2, "Peru", None, -1),
        ),
        fact_sales=facts(
            "customer_key sale_total_amount", (1, 1), (1, 2), (2, 4), (9, 8)
        ),
    )
    expected = []
    for grouping_id, country in ((0, "Peru"), (2, "Peru"), (4, None), (6, None)):
        by_age = [
            (grouping_id, country, None, None, 1, 1, 4),
            (grouping_id, country, None, 30, 1, 2, 3),
        ]
        expected += [*by_age, (grouping_id + 1, country, None, None, 2, 3, 7)]
    assert actual == expected


def test_category_month_growth_with_missing_months(run):
    assert run(
        "category_month_growth",
        dim_product_category=table("product_category_key category_name", (1, "Toy")),
        dim_product=table("product_key product_category_key", (1, 1)),
        dim_date=make_date_rows(
            date(2019, 1, 9),
            date(2019, 3, 9),
            date(2019, 12, 9),
            date(2020, 1, 9),
            date(2020, 3, 9),
        ),
        fact_sales=facts(
            "product_key date_key sale_total_amount",
            (1, 1, 4),
            (1, 2, None),
            (1, 3, 1),
            (1, 4, 6),
            (1, 5, 2),
        ),
    ) == [
        ("Toy", 2019, 1, 4, None, None, None, 4),
        ("Toy", 2019, 3, 0, None, None, None, 4),
        ("Toy", 2019, 12, 1, None, None, None, 5),
        ("Toy", 2020, 1, 6, 1, 4, 1.5, 6),
        ("Toy", 2020, 3, 2, None, 0, None, 8),
    ]


def test_trailing_revenue_window_covers_current_and_27_preceding_days(run):
    start_date = date(2020, 1, 1)
    within_window = date(2020, 1, 28)
    outside_window = date(2020, 1, 29)
    fact_rows = facts(
        "store_key date_key sale_total_amount",
        (7, 1, 1),
        (7, 2, 10),
        (7, 2, None),
        (7, 3, 100),
        (None, 1, 5),
    )
    assert run(
        "store_trailing_revenue",
        dim_date=make_date_rows(start_date, within_window, outside_window),
        fact_sales=fact_rows,
    ) == [
        (7, start_date, 1, 1, 1, None),
        (7, within_window, 2, 10, 11, 27),
        (7, outside_window, 1, 100, 110, 1),
    ]


def test_rollup_distinguishes_null_values_from_subtotals(run):
    assert run(
        "sales_calendar_rollup",
        dim_date=table(
            "date_key year quarter month day", (1, 2020, 1, 2, 3), (2, 2020, 1, None, 3)
        ),
        fact_sales=facts(
            "date_key sale_quantity sale_total_amount",
            (1, 1, 5),
            (2, None, 2),
            (9, 1, 1),
        ),
    ) == [
        ("day", 2020, 1, None, 3, 1, 0, 2),
        ("day", 2020, 1, 2, 3, 1, 1, 5),
        ("month", 2020, 1, None, None, 1, 0, 2),
        ("month", 2020, 1, 2, None, 1, 1, 5),
        ("quarter", 2020, 1, None, None, 2, 1, 7),
        ("total", None, None, None, None, 2, 1, 7),
        ("year", 2020, None, None, None, 2, 1, 7),
    ]


def test_abc_class_boundaries_are_80_and_95_percent(run):
    fact_rows = facts(
        "product_key sale_total_amount",
        (2, 40),
        (1, 45),
        (1, -5),
        (3, 15),
        (4, 5),
        (5, 0),
        (None, 9),
    )
    assert run("product_abc_classes", fact_sales=fact_rows) == [
        (1, 40, 1, 40, "A"),
        (2, 40, 2, 80, "A"),
        (3, 15, 3, 95, "B"),
        (4, 5, 4, 100, "C"),
    ]


def test_top_sellers_includes_ties_for_third_place(run):
    assert run(
        "top_sellers_per_country",
        dim_store=table("store_key country", (1, "Peru"), (2, "")),
        dim_seller=table(
            "seller_key email", *enumerate(["a", " A", "b", "c", "d", "e", ""])
        ),
        fact_sales=facts(
            "store_key seller_key sale_total_amount",
            *[
                (1, 0, 4),
                (1, 1, 4),
                (1, 2, 5),
                (1, 3, 3),
                (1, 4, 3),
                (1, 5, 1),
                (1, 6, 9),
                (2, 5, 99),
            ],
        ),
    ) == [
        ("Peru", "a", 1, 2, 8, 0.4),
        ("Peru", "b", 2, 1, 5, 0.25),
        ("Peru", "c", 3, 1, 3, 0.15),
        ("Peru", "d", 3, 1, 3, 0.15),
    ]


def test_top_products_breaks_ties_by_code_point(run):
    names = ["é", "b", "a", "B", "z", "z", "c", ""]
    actual = run(
        "top_products_per_category",
        dim_product_category=table("product_category_key category_name", (1, "Toy")),
        dim_pet_category=table("pet_category_key category_name", (1, "")),
        dim_product=table(
            "product_category_key pet_category_key product_key product_name",
            *((1, 1, key, name) for key, name in enumerate(names)),
        ),
        fact_sales=facts(
            "product_key sale_quantity sale_total_amount",
            *((key, 2, 3) for key in range(8)),
        ),
    )
    tied_rows = [
        ("Toy", "", rank, name, 1, 2, 3) for rank, name in enumerate("Babc", 2)
    ]
    assert actual == [("Toy", "", 1, "z", 2, 4, 6), *tied_rows]


def test_category_reassignment(run):
    source_categories = ["", "Toy", "Toy", "toy", None]
    records = (
        make_record(1, id=str(sale_id), product_category=category)
        for sale_id, category in enumerate(source_categories)
    )
    actual = run("category_reassignment", *records)
    assert actual == [
        (None, "Cats", "Toy", "Cats", 2, 8),
        ("toy", "Cats", "Toy", "Cats", 1, 4),
    ]


def test_customer_conflicts_compare_raw_strings_and_treat_empty_as_null(run):
    assert run(
        "customer_attribute_conflicts",
        make_record(1, customer_email="", customer_country=None),
        make_record(1, sale_customer_id="01", customer_email="a", customer_country=""),
        make_record(1, customer_email="A", customer_country="", customer_age="02"),
        make_record(1, source_file="b.csv"),
    ) == [
        ("a.csv", 1, "customer_age", "2", 2, 1),
        ("a.csv", 1, "customer_email", None, 3, 2),
    ]


def test_natural_key_collisions(run):
    attributes = [(None, ""), ("", None), ("A|B", "C"), ("A", "B|C"), ("A", "B|C")]
    records = (
        make_record(
            **NULL_STORE_FIELDS | {"store_name": name, "store_location": location}
        )
        for name, location in attributes
    )
    assert run("natural_key_collisions", *records) == [
        ("store", md5(b"A|B|C|||||").hexdigest(), 2, 3, 3)
    ]


def test_files_with_same_records_and_counts_are_duplicates(run):
    first = make_record(1, store_state=None)
    second = make_record(2)
    files = {
        "a": [first, second],
        "b": [second, first],
        "early": [first, second | {"imported_at": IMPORTED_AT - timedelta(1)}],
    }
    files |= {
        "more": [first, second, second],
        "emptied": [first | {"store_state": ""}, second],
    }
    records = (
        {**row, "source_file": name} for name, rows in files.items() for row in rows
    )
    assert run("duplicate_file_deliveries", *records) == [
        ("a", "early", 2),
        ("b", "early", 2),
    ]


def test_raw_column_profile(run):
    colors = [None, "", "", "", "b", "b", "B", "B", "😀😀😀"]
    actual = run(
        "raw_column_profile",
        *(make_record(product_color=color, product_size=None) for color in colors),
    )
    assert {
        ("product_color", 1, 3, 3, 3, "B", 2),
        ("product_size", 9, 0, 0, None, None, 0),
    } <= set(actual)


def test_field_dependency_profile(run):
    id_email_pairs = [
        ("1", "a"),
        ("01", "A"),
        ("2", "b"),
        ("2", "b"),
        ("2", ""),
        ("3", "c"),
        ("3", None),
        ("x", "d"),
        ("x", "e"),
    ]
    records = (
        make_record(sale_customer_id=key, customer_email=email, store_state="")
        for key, email in id_email_pairs
    )
    assert {
        ("sale_customer_id", "customer_email", 2, 1, 0.5),
        ("sale_seller_id", "customer_email", 1, 1, 0.0),
        ("sale_customer_id", "store_state", 0, 0, None),
    } <= set(run("field_dependency_profile", *records))


def test_key_with_exactly_one_percent_of_records_is_heavy_hitter(run):
    records = [make_record(i, source_file=str(i)) for i in range(196)]
    records += [
        make_record(500, source_file="x", **NULL_STORE_FIELDS),
        make_record(501, source_file="y", **NULL_STORE_FIELDS),
    ]
    records += [make_record(502), make_record(503)]
    assert run("heavy_hitter_keys", *records) == [
        ("file", "a.csv", 2),
        ("store", md5(b"||||||").hexdigest(), 2),
    ]


def test_raw_to_fact_reconciliation(run):
    assert run(
        "raw_to_fact_reconciliation",
        *[
            make_record(1),
            make_record(1, sale_total_price="7"),
            make_record(2, pet_category=""),
            make_record(3, sale_total_price="-1"),
        ],
        make_record(1, source_file="b.csv"),
        make_record(1, source_file="c.csv", sale_total_price=""),
    ) == [
        ("a.csv", 4, 1, 15, 4, "FAIL"),
        ("b.csv", 1, 1, 4, 4, "PASS"),
        ("c.csv", 1, 0, 0, 0, "FAIL"),
    ]
