"""Test data builders for sales records, files and warehouses. All people, addresses and data errors are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import model
from tillhouse.model import CSV_FIELDS, RAW_SALES, TYPED_FIELDS, WAREHOUSE_TABLES
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.tables import LINES_DDL, PRIOR_PREFIX, prior_ddl

HEADER = ",".join(CSV_FIELDS)
IMPORTED_AT = datetime(2024, 3, 1, 12, tzinfo=UTC)


def make_record(sale_id: int = 1, **overrides) -> dict:
    """Build a valid record with a customer, seller, product, store and supplier unique to ``sale_id``."""
    defaults = {
        **{name: f"{name} {sale_id}" for name in CSV_FIELDS},
        **{
            name: "1/3/2021" if field.type == "date" else "2"
            for name, field in TYPED_FIELDS.items()
        },
        **dict.fromkeys(
            ("id", "sale_customer_id", "sale_seller_id", "sale_product_id"),
            str(sale_id),
        ),
        "product_category": "Food",
        "pet_category": "Cats",
        "sale_total_price": "4.00",
    }
    return {**defaults, **overrides}


def with_lineage(records) -> list[dict]:
    """Add the raw table's lineage columns, numbering records in order. ``source_file`` defaults to ``a.csv``."""
    lineage = {"source_file": "a.csv", "imported_at": IMPORTED_AT}
    return [
        {"raw_row_id": n, "source_row_number": n, **lineage, **row}
        for n, row in enumerate(records, 1)
    ]


def create_raw_sales_df(spark: SparkSession, *records: dict) -> DataFrame:
    rows = (
        [row[column] for column in RAW_SALES.columns] for row in with_lineage(records)
    )
    return create_literal_df(spark, rows, RAW_SALES.ddl)


def format_csv_line(values, quote_all: bool = False) -> str:
    """Format one CSV record without a line ending. Null becomes an empty field, and '' a pair of quotes."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        if quote_all or not value or any(char in value for char in ',"\r\n'):
            return '"' + value.replace('"', '""') + '"'
        return value

    return ",".join(map(format_field, values))


def format_csv_text(records, ending: str = "\n", quote_all: bool = False) -> str:
    lines = [
        HEADER,
        *(
            format_csv_line((row[name] for name in CSV_FIELDS), quote_all)
            for row in records
        ),
    ]
    return "".join(line + ending for line in lines)


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def to_archive_rows(files: dict[str, str]) -> list[dict]:
    """Convert file contents to line archive rows. Each file must end with LF."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n")[:-1], 1)
    ]


def write_data_folder(folder: Path, **tables: list[dict]) -> Path:
    """Write a data folder of Parquet tables. Omitted tables are empty, and omitted columns are null."""
    schemas = {"landing_lines": LINES_DDL, RAW_SALES.name: RAW_SALES.ddl}
    schemas |= {
        PRIOR_PREFIX + table.name: prior_ddl(table) for table in WAREHOUSE_TABLES
    }
    assert set(tables) <= set(schemas)
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in schemas.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=100)
    return folder


_EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "A",
    "a",
    " a ",
    "A|",
    "|A",
    "É",
    "é",
    "e\u0301",
    "😀",
    "～",
    'say "hi",\r\nback\\',
)
_EDGE_CASE_VALUES = {
    "int": (
        None,
        "",
        " ",
        "02",
        "+2",
        "\t3 ",
        "0",
        "-1",
        "2.0",
        "2147483647",
        "2147483648",
        "٣",
        "\x012",
    ),
    "dec": (
        None,
        "",
        "x",
        ".5",
        "5.",
        "1.005",
        "5.04",
        "5.05",
        "-0.004",
        "-1",
        "1.25e2",
        "1e11",
        "NaN",
        "1,5",
    ),
    "dat": (
        None,
        "",
        " 02/29/2020 ",
        "2/29/2021",
        "1/1/0001",
        "1/1/0000",
        "12/31/9999",
        "10/9/1582",
        "5/4/21",
    ),
}


def generate_dirty_records(rng: random.Random, count: int) -> list[dict]:
    """Generate records with duplicate IDs and dimension members. Any field may be blank, padded or invalid."""
    records = []
    for _ in range(count):
        row = make_record(
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
            id=str(rng.randrange(1, count // 2 + 2)),
            sale_product_id=str(rng.choice([1, rng.randrange(1, 60)])),
            sale_date=f"{rng.randrange(1, 4)}/{rng.randrange(1, 29)}/2024",
            sale_total_price=f"{rng.randrange(5000) / 100:.2f}",
            product_category=rng.choice(["Food", "Toy", "toy", None, ""]),
            customer_postal_code=rng.choice(["1", "1", "2"]),
        )
        if rng.random() < 0.2:
            name, location = rng.choice([("A|B", "C"), ("A", "B|C"), (None, "")])
            row |= {
                **dict.fromkeys(model.get_entity_fields("store")),
                "store_name": name,
                "store_location": location,
            }
        for name in CSV_FIELDS:
            if rng.random() < 0.08:
                field = TYPED_FIELDS.get(name)
                row[name] = rng.choice(
                    _EDGE_CASE_VALUES[field.type[:3]] if field else _EDGE_CASE_STRINGS
                )
        records.append(row)
    return records


def _generate_dirty_raw_table(rng: random.Random) -> list[dict]:
    """Generate shuffled raw rows with IDs starting below zero. One file has about half the rows; two duplicate another."""
    row_counts = {
        "big.csv": 300,
        "B.csv": 100,
        "é.csv": 60,
        "😀.csv": 30,
        "～.csv": 30,
        "": 1,
    }
    files = {
        name: generate_dirty_records(rng, count) for name, count in row_counts.items()
    }
    files["again.csv"] = files["again (1).csv"] = files["😀.csv"][::-1]
    files["twice over.csv"] = files[""] * 2
    rows = [
        {**row, "source_file": name, "source_row_number": row_number}
        for name, records in files.items()
        for row_number, row in enumerate(records, 1)
    ]
    rng.shuffle(rows)
    for i, row in enumerate(rows):
        row |= {
            "raw_row_id": 3 * i - 50,
            "imported_at": IMPORTED_AT + timedelta(hours=rng.randrange(40)),
        }
    rng.shuffle(rows)
    return rows


def _generate_dirty_landing_files(rng: random.Random) -> dict[str, str]:
    def generate_well_formed_csv(count: int = 6, **csv_options) -> str:
        return format_csv_text(generate_dirty_records(rng, count), **csv_options)

    edge_case_names = (
        "a [1] {2}*.csv",
        "a+b 100%25.Csv",
        "_hidden.csv",
        ".csv",
        "10:30.csv",
        "day=1.csv",
        "é😀.csv",
    )
    return {
        "big.csv": generate_well_formed_csv(150),
        "crlf.csv": generate_well_formed_csv(ending="\r\n"),
        "quoted.CSV": generate_well_formed_csv(quote_all=True),
        **{name: generate_well_formed_csv() for name in edge_case_names},
        "B.csv": "\ufeffonly,a,header\n",
        "é.csv": generate_well_formed_csv() + "too,few\n",
        "open.csv": generate_well_formed_csv() + '1,"never closed\nand on\n',
        "bad header.csv": 'a"b\n',
        "blank line.csv": generate_well_formed_csv() + "\n",
        **{
            name: generate_well_formed_csv(1)
            for name in ("a.csv.gz", "old/a.csv", "k=v/a.csv", "../up.csv", "notes.txt")
        },
    }


def _generate_dirty_warehouse(rng: random.Random) -> dict[str, list[dict]]:
    """Generate tables with nulls outside the primary key, duplicate and orphaned keys, and over a third of rows on key 1."""
    row_counts = dict.fromkeys(WAREHOUSE_TABLES, 40)
    row_counts |= {
        model.DIM_PRODUCT_CATEGORY: 6,
        model.DIM_PET_CATEGORY: 5,
        model.FACT_SALES: 600,
    }

    def generate_value(field):
        if rng.random() < 0.08:
            return None
        if field.parent:
            return rng.choice([1, rng.randrange(-4, row_counts[field.parent])])
        if field.type == "date":
            return date(2019, 12, 25) + timedelta(days=9 * rng.randrange(50))
        if field.type.startswith("decimal"):
            outlier_factor = (
                100 if field.name == "sale_total_amount" and rng.random() < 0.05 else 1
            )
            return Decimal(rng.randrange(-5, 60) * outlier_factor) / 10
        if field.type != "string":
            return rng.randrange(-1, 200 if field.name == "source_sale_id" else 14)
        if field.name in ("email", "phone"):
            return rng.choice(
                [
                    " ",
                    "",
                    *(
                        template.format(rng.randrange(25))
                        for template in ("{}@x", " {}@X", "{}@x")
                    ),
                ]
            )
        return rng.choice(
            _EDGE_CASE_STRINGS
            if field.name in ("product_name", "supplier_name")
            else _EDGE_CASE_STRINGS[1:7]
        )

    tables = {}
    for table, count in row_counts.items():
        rows = [
            {
                **{f.name: generate_value(f) for f in table.fields},
                table.primary_key: key,
            }
            for key in range(-2, count - 2)
        ]
        if table is model.FACT_SALES:
            rows += rng.sample(rows, 30) + [rows[7]] * 300
        rng.shuffle(rows)
        tables[PRIOR_PREFIX + table.name] = rows
    return tables


def write_dirty_data_folder(folder: Path, seed: int = 1) -> Path:
    """Write a small data folder with far more invalid values and skew than expected in production."""
    rng = random.Random(seed)
    lines = to_archive_rows(_generate_dirty_landing_files(rng))
    rng.shuffle(lines)
    return write_data_folder(
        folder,
        raw_sales=_generate_dirty_raw_table(rng),
        landing_lines=lines,
        **_generate_dirty_warehouse(rng),
    )
