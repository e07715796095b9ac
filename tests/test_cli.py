"""End-to-end CLI tests, from input files to printed tables. All input files are synthetic."""

from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import format_csv_text, make_record, write_files
from tillhouse.cli import main
from tillhouse.jobs import JOBS
from tillhouse.plans import staging
from tillhouse.plans.quality import count_dimension_members
from tillhouse.sources.csv_folder import read_lines
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_published_warehouse


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, asserts its exit status and returns the printed table rows."""

    def run_command(*args, status: int = 0) -> list[tuple]:
        assert main([str(arg) for arg in args]) == status
        lines = capsys.readouterr().out.splitlines()
        return [
            tuple(cell.strip() for cell in line.split("|")[1:-1])
            for line in lines
            if line.startswith("|")
        ]

    return run_command


def generate_valid_csv(file_index: int) -> str:
    """Generate a CSV of 1,000 sales with IDs starting at 1, and stores and suppliers unique to this file."""
    return format_csv_text(
        make_record(
            sale_id,
            store_city=f"city {file_index}",
            supplier_city=f"city {file_index}",
            product_category=f"kind {sale_id % 3}",
            pet_category=f"pet {sale_id % 5}",
            product_description='Two lines,\nand "quotes".',
        )
        for sale_id in range(1, 1001)
    )


def test_load_verify_merge_and_query_valid_files(spark, run, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {f"sales ({i}).csv": generate_valid_csv(i) for i in range(10)},
    )
    warehouse_dir = tmp_path / "warehouse"
    report = run("load", landing_dir, warehouse_dir, "--strict", "--load-id", "first")
    assert [status for _, status, _ in report[1:]] == ["PASS"] * 14
    assert report[-1][2] == "raw=10000, fact=10000"
    member_counts = dict(
        collect_sorted_rows(
            count_dimension_members(
                read_published_warehouse(TableStore(spark, str(warehouse_dir)))
            )
        )
    )
    assert (
        member_counts.pop("product_categories"),
        member_counts.pop("pet_categories"),
        set(member_counts.values()),
    ) == (3, 5, {10_000})
    assert [
        spark.table(name).count()
        for name in ("raw.mock_data", "mart.sales_by_category")
    ] == [10_000, 15]

    corrected_csv = generate_valid_csv(3).replace("4.00", "5.00")
    incremental_files = {
        "late.csv": format_csv_text([make_record(sale_date="2/1/2021")]),
        "sales (3).csv": corrected_csv,
    }
    report = run(
        "merge", write_files(tmp_path / "more", incremental_files), warehouse_dir
    )
    assert [status for _, status, _ in report[1:]] == ["PASS"] * 14
    assert report[-1][2] == "raw=10001, fact=10001"
    assert collect_sorted_rows(
        spark.table("dw.fact_sales").groupBy("sale_total_amount").count()
    ) == [(4, 9_001), (5, 1_000)]
    run("watch", tmp_path / "more", warehouse_dir, "--once")
    assert ("sales (3).csv", "1000") in run("verify", warehouse_dir)

    monthly_sales_sql = (
        "SELECT month, sales_count, total_sales_amount FROM mart.sales_by_month"
    )
    assert run("sql", warehouse_dir, monthly_sales_sql)[1:] == [
        ("1", "10000", "41000.00"),
        ("2", "1", "4.00"),
    ]
    assert run("sql", warehouse_dir, monthly_sales_sql, "--release", 1)[1:] == [
        ("1", "10000", "40000.00")
    ]


@pytest.mark.parametrize(
    "text",
    [format_csv_text([make_record(sale_quantity="-1")]), "header\ntoo,few\n"],
    ids=["value", "file"],
)
def test_strict_load_rejects_invalid_input(spark, run, tmp_path, text):
    run(
        "load",
        write_files(tmp_path / "landing", {"a.csv": text}),
        tmp_path / "warehouse",
        "--strict",
        status=1,
    )
    assert not TableStore(spark, str(tmp_path / "warehouse")).tables


def test_audit_reports_file_status_and_watch_skips_already_staged_files(
    spark, run, tmp_path
):
    landing_dir = write_files(
        tmp_path / "landing",
        {
            "a.csv": format_csv_text([make_record()]),
            "b.csv": 'h\n"\n',
            "c.txt": "note\n",
        },
    )
    audit_rows = [row[:2] for row in run("--rows", 1, "audit", landing_dir, status=1)]
    assert audit_rows[1:4] == [("loaded", "1"), ("malformed", "1"), ("skipped", "1")]
    assert audit_rows[5:] == [("b.csv", "malformed")]
    store = TableStore(spark, str(tmp_path / "warehouse"))
    staging.stage(store, read_lines(spark, landing_dir))
    for name in ("d.csv", "e.csv"):
        write_files(tmp_path / "landing", {name: format_csv_text([make_record()])})
        run("watch", landing_dir, store.root, "--once")

    store.refresh()
    row_ids, file_names = zip(
        *collect_sorted_rows(store.read("raw_sales"), "raw_row_id", "source_file"),
        strict=True,
    )
    assert file_names == ("a.csv", "d.csv", "e.csv") and len(set(row_ids)) == 3
    assert collect_sorted_rows(store.read("quarantine_files")) == [
        ("b.csv", 1, "h", 1, "unclosed_quote"),
        ("b.csv", 2, '"', 1, "unclosed_quote"),
    ]


def test_hidden_file_is_read_in_batch_mode_and_reported_as_unstaged_by_watch(
    run, tmp_path, capsys
):
    landing_dir = write_files(
        tmp_path / "landing",
        {"_a.csv": format_csv_text([make_record()]), "_folder.csv/b.csv": "header\n"},
    )
    assert run("audit", landing_dir)[-1][:4] == ("_a.csv", "loaded", "2", "1")
    assert main(["watch", landing_dir, str(tmp_path / "warehouse"), "--once"]) == 1
    assert "_a.csv is not staged" in capsys.readouterr().err


def test_merge_requires_loaded_warehouse(run, tmp_path):
    run(
        "merge",
        write_files(tmp_path / "landing", {"a.csv": "header\n"}),
        tmp_path / "warehouse",
        status=1,
    )


def test_readme_lists_every_job_with_its_docstring():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name, job in JOBS.items() if f"- `{name}`: {job.__doc__}" not in readme
    ] == []


def test_jobs_are_listed_and_run_by_name(run, odd_data, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert ("big.csv", "300") in run("run", "rows_per_file", odd_data)
    for args in (
        ["run", "no_such_job", "data"],
        ["run", "rows_per_file", "data", "--output", "out"],
    ):
        with pytest.raises(SystemExit):
            main(args)
