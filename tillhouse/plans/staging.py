"""Stage a landing folder in the raw table: one row of strings per record, with its source file and record number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import blank_to_null
from tillhouse.model import CSV_FIELDS, RAW_SALES, TYPED_FIELDS
from tillhouse.operators.frames import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_folder import CsvFiles
from tillhouse.sources.scratch import run_in_scratch_scope, scratch_scope
from tillhouse.sources.store import TableFiles, TableStore

MALFORMED_FILES = "quarantine_files"

# A quoted empty string in a numeric field becomes null. The sale id, dates and text keep their empty strings.
_NULL_IF_EMPTY = [
    name
    for name, field in TYPED_FIELDS.items()
    if field.type != "date" and name != "id"
]


class LandingBatch:
    """The sales files in a landing folder: top-level files matching ``*.csv``, case-insensitively.

    Each file is loaded in full or not at all.
    """

    def __init__(self, lines: DataFrame) -> None:
        self.files = CsvFiles(lines.filter("is_csv"), CSV_FIELDS)

    def raw_rows(self, id_offset: int = 0) -> DataFrame:
        """Return raw table rows with one import timestamp and ids from ``id_offset + 1``, by file name and record."""
        records = self.files.records().withColumns(
            {name: blank_to_null(name) for name in _NULL_IF_EMPTY}
        )
        return records.selectExpr(
            f"position + {id_offset} AS raw_row_id",
            "file_name AS source_file",
            "int(record_no) AS source_row_number",
            "current_timestamp() AS imported_at",
            *CSV_FIELDS,
        )

    def loadable_files(self) -> DataFrame:
        """Return the ``source_file`` of each well-formed file, including header-only files."""
        return (
            self.files.summary()
            .filter("first_bad_record IS NULL")
            .selectExpr("file_name AS source_file")
        )

    def requarantined(self, store: TableStore) -> TableFiles:
        """Write the file quarantine, replacing earlier entries for this batch's files and clearing those now fixed."""
        return store.swap_rows(
            MALFORMED_FILES,
            self.files.summary().select("file_name"),
            self.files.malformed_lines(),
        )


def audit_landing(lines: DataFrame) -> DataFrame:
    """Report whether each landing file would be loaded or skipped, or is malformed (with error location and cause)."""
    sales_files = LandingBatch(lines).files.summary()
    csv_statuses = sales_files.selectExpr(
        "file_name",
        "IF(first_bad_record IS NULL, 'loaded', 'malformed') AS status",
        *sales_files.columns[1:],
    )
    non_csv_files = lines.filter("NOT is_csv").groupBy("file_name")
    return union_all(
        [
            csv_statuses,
            non_csv_files.agg(
                F.expr("'skipped' AS status"), F.expr("count(*) AS line_count")
            ),
        ],
        pad=True,
    )


def stage(store: TableStore, lines: DataFrame) -> DataFrame:
    """Overwrite the raw table and the file quarantine from a landing folder, and return the raw table."""
    with scratch_scope():
        batch = LandingBatch(lines)
        raw, malformed = run_concurrently(
            store.spark,
            lambda: store.write(RAW_SALES.name, batch.raw_rows()),
            lambda: store.write(MALFORMED_FILES, batch.files.malformed_lines()),
        )
    store.publish({RAW_SALES.name: raw, MALFORMED_FILES: malformed})
    return store.read(RAW_SALES.name)


def restage(store: TableStore, lines: DataFrame) -> DataFrame:
    """Add a landing folder to the raw table, replacing any existing records with the same source file name.

    Returns one row per file with the action (kept, added or replaced) and its row counts before and after.
    """

    def replace_files() -> DataFrame:
        batch = LandingBatch(lines)
        files = batch.loadable_files()
        raw, malformed = run_concurrently(
            store.spark,
            lambda: store.swap_rows(
                RAW_SALES.name, files, batch.raw_rows(store.highest_key(RAW_SALES.name))
            ),
            lambda: batch.requarantined(store),
        )
        store.publish({RAW_SALES.name: raw, MALFORMED_FILES: malformed})
        return files

    raw_before = store.read(RAW_SALES.name)
    incoming_files = run_in_scratch_scope(store.spark, replace_files)
    dfs_by_label = {
        "before": raw_before,
        "after": store.read(RAW_SALES.name),
        "incoming": incoming_files,
    }
    counts = (
        union_all(
            df.selectExpr("source_file", f"'{label}' AS place")
            for label, df in dfs_by_label.items()
        )
        .groupBy("source_file")
        .agg(
            *(
                F.expr(f"count_if(place = '{label}') AS rows_{label}")
                for label in dfs_by_label
            )
        )
    )
    action_sql = "CASE WHEN rows_incoming = 0 THEN 'kept' WHEN rows_before = 0 THEN 'added' ELSE 'replaced' END"
    return counts.selectExpr(
        "source_file", f"{action_sql} AS action", "rows_before", "rows_after"
    )
