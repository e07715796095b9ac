"""A strict reader for a folder of CSV files that can split even a single large file across many tasks.

Spark's multi-line CSV mode reads each file in a single task, rewrites line breaks inside fields and accepts
misplaced quotes. This module instead reads files as splittable text and finds record boundaries by quote parity:
a line starts inside a quoted field if and only if an odd number of quotes precede it in the file.

1. Each split infers from its first quotes whether it starts inside a quoted field, and merges its lines into
   *pieces*: complete records or, at split and Arrow batch boundaries, partial records.
2. Per-split aggregates verify the inferred quote state. Any split that inferred it incorrectly is reparsed.
3. File-level counts and validation are derived from those aggregates, without rescanning the text.
4. Complete records are numbered and parsed in their own partition. Only partial records are shuffled for reassembly.

The format: records end with LF or CRLF and commas separate fields. A quoted field may contain commas, line breaks
and doubled quotes. An unquoted empty field is null and a quoted one is ''. The first record is a header. No other
character has a special meaning.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import SortedRows
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_QUOTE = '"'
_REST_OF_QUOTED = r'[^"]*+(?:""[^"]*+)*+"'
# A correctly placed quoted field: from the start of a record or a comma, to a comma or the end of the record.
_QUOTED_FIELD = rf'"(?<![^,]"){_REST_OF_QUOTED}(?=,|\r?\z)'
# A Spark row must be under 2 GiB, and parsing a record needs room for two copies of its text.
_MAX_RECORD_BYTES = 10**9
# Per-split metadata is broadcast up to this size (about two million splits). Above it, a regular join is used.
_BROADCAST_BYTES = 128 << 20

_SPLIT_KEY = ["file_name", "split_start"]
_PRECEDING_SPLITS_WINDOW = "(PARTITION BY file_name ORDER BY split_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_IS_COMPLETE_RECORD = "NOT (starts_inside OR ends_inside)"


def read_lines(
    spark: SparkSession, folder: str, *, escaped_names: bool = False
) -> DataFrame:
    """Read every line under a folder as ``file_name`` (its relative path), ``split_start`` and ``line_text``.

    ``is_csv`` is true for top-level files whose names end in ``.csv`` (case-insensitive). Filtering on it prunes
    the other files from the scan. Hidden files, starting with ``_`` or ``.``, are read only if ``is_csv`` is true.

    Set ``escaped_names`` for a folder written by :func:`tillhouse.sources.line_archive.restore_files`.
    """
    lines_df = _with_file_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(folder), folder, escaped_names
    )
    if escaped_names or not (hidden_paths := list_hidden_csv_files(spark, folder)):
        return lines_df

    # Spark skips hidden files, so mount them through Hadoop ViewFs under names that it will read.
    mount_table = f"v{uuid4().hex}"
    file_names = {path: path.rpartition("/")[2] for path in hidden_paths}
    mounts = {
        f"/%{ord(name[0]):02X}{quote(name[1:])}": Location(spark, path).uri()
        for path, name in file_names.items()
    }
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link.{name}": uri
        for name, uri in mounts.items()
    }
    hidden_df = spark.read.options(**_TEXT_OPTIONS, **mount_options).text(
        [f"viewfs://{mount_table}{name}" for name in mounts]
    )
    return lines_df.union(_with_file_metadata(hidden_df, "/", escaped_names=True))


def watch_lines(
    spark: SparkSession, folder: str, *, escaped_names: bool = False
) -> DataFrame:
    """Stream lines as in :func:`read_lines`. Each file is read once, in full, regardless of its age on arrival.

    The files returned by :func:`list_hidden_csv_files` are not included.
    """
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFileAge="36500d", maxFilesPerTrigger=100_000
    )
    return _with_file_metadata(reader.text(folder), folder, escaped_names)


def list_hidden_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of top-level CSV files that Spark skips because their names start with ``_`` or ``.``."""
    return list(
        Location(spark, f"{folder}/{{_*.,.*.,.}}[cC][sS][vV]").matches(files_only=True)
    )


def _with_file_metadata(text: DataFrame, folder: str, escaped_names: bool) -> DataFrame:
    """Add file metadata columns. Spark reports paths as URIs, so names are decoded (twice if escaped on disk)."""
    depth = urlsplit(Location(text.sparkSession, folder).uri()).path.count("/")
    relative_path_sql = f"regexp_extract(_metadata.file_path, '(?s)^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)')"
    csv_pattern = r"^[^/]*\.csv\z"
    decoded_path_sql = "path"
    if escaped_names:
        relative_path_sql = (
            f"regexp_replace({relative_path_sql}, '^file=-([^/]*)/part-[^/]*$', '$1')"
        )
        csv_pattern = r"^(?!.*%252F)[^/]*(?:\.|^%252E)csv\z"
    for _ in range(2 if escaped_names else 1):
        decoded_path_sql = f"url_decode(replace({decoded_path_sql}, '+', '%2B'))"
    lines_df = text.selectExpr(
        f"{relative_path_sql} AS path", "_metadata.file_block_start", "value"
    )
    return lines_df.selectExpr(
        f"IF(contains(path, '%'), {decoded_path_sql}, path) AS file_name",
        f"path RLIKE r'(?is){csv_pattern}' AS is_csv",
        "file_block_start AS split_start",
        "value AS line_text",
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Merge lines, which must be grouped by split and in order, into pieces. ``inside`` is null if unknown.

    ``record`` is the 1-based record number in the split, or 0 if the record began in an earlier split. A piece spans
    ``lines`` lines from offset ``skipped`` in its split. ``separators`` is null if a quote is misplaced.
    """

    def infer_starts_in_quotes(line_texts: pa.Array) -> bool:
        """Infer the initial quote state: in valid CSV, an ordinary character next to a quote is in a quoted field."""
        text = b"\n".join(line_texts.cast(pa.large_binary()).to_pylist())
        match = re.search(rb'"(?<=[^,"\n]")|(?<=")[^,"\r\n]', text)
        return bool(match) and text.count(b'"', 0, match.start()) % 2 == 0

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        in_quotes = False
        record_count = 0
        line_offset = 0
        for batch in filter(len, batches):
            split_changes = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _SPLIT_KEY
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(split_changes) + 1), len(batch)]
            ):
                chunk = batch[start:end]
                line_texts = chunk["line_text"]
                *split_key, known_state = (
                    chunk[name][0].as_py() for name in (*_SPLIT_KEY, "inside")
                )
                if split_key != current_split:
                    current_split = split_key
                    record_count = 0
                    line_offset = 0
                    in_quotes = (
                        (split_key[1] > 0 and infer_starts_in_quotes(line_texts))
                        if known_state is None
                        else known_state
                    )
                quote_states = np.logical_xor.accumulate(
                    np.append(in_quotes, chunk["flips"])
                )
                starts = np.union1d(0, np.flatnonzero(~quote_states[:-1]))
                bounds = np.append(starts, len(chunk))
                record_numbers = record_count + np.cumsum(~quote_states[starts])
                yield pa.record_batch(
                    {name: chunk[name][: len(starts)] for name in _SPLIT_KEY}
                    | {
                        "record": record_numbers,
                        "skipped": line_offset + starts,
                        "lines": np.diff(bounds),
                    }
                    | {
                        "starts_inside": quote_states[starts],
                        "ends_inside": quote_states[bounds[1:]],
                    }
                    | {
                        "text": pc.binary_join(
                            pa.ListArray.from_arrays(bounds, line_texts),
                            pa.scalar("\n", line_texts.type),
                        )
                    }
                )
                in_quotes = quote_states[-1]
                record_count = record_numbers[-1]
                line_offset = line_offset + len(chunk)

    def char_count_sql(column: str, character: str) -> str:
        return (
            f"(octet_length({column}) - octet_length(replace({column}, '{character}')))"
        )

    pieces_df = lines.selectExpr(
        *_SPLIT_KEY,
        "inside",
        "line_text",
        f"{char_count_sql('line_text', _QUOTE)} % 2 = 1 AS flips",
    )
    pieces_df = pieces_df.mapInArrow(
        merge_lines,
        "file_name string, split_start bigint, record bigint, skipped bigint, lines bigint, "
        "starts_inside boolean, ends_inside boolean, text string",
    )
    balanced_text_sql = f"concat(IF(starts_inside, '{_QUOTE}', ''), text, IF(ends_inside, '{_QUOTE}', ''))"
    return pieces_df.selectExpr(
        "*", f"regexp_replace({balanced_text_sql}, r'{_QUOTED_FIELD}', '') AS bare"
    ).selectExpr(
        *pieces_df.columns,
        f"IF(contains(bare, '{_QUOTE}'), NULL, {char_count_sql('bare', ',')}) AS separators",
        "octet_length(text) AS bytes",
    )


def _record_error_sql(
    is_header_sql: str, field_count: int, is_unclosed_sql: str = "false"
) -> str:
    """Build SQL that derives a record's error code from ``separators`` and ``bytes``, or null if it is valid."""
    return f"""CASE WHEN separators IS NULL THEN 'misplaced_quote' WHEN {is_unclosed_sql} THEN 'unclosed_quote'
        WHEN {is_header_sql} THEN NULL WHEN separators <> {field_count - 1} THEN 'field_count'
        WHEN bytes > {_MAX_RECORD_BYTES} THEN 'record_too_long' END"""


def _summarize_splits(pieces_df: DataFrame, field_count: int) -> DataFrame:
    """Summarize each split: line and record counts and offsets, first malformed complete record, partial records."""
    is_header_sql = "split_start = 0 AND record = 1"
    partial_record_sql = "struct(record, lines, separators, bytes, flips)"
    return (
        pieces_df.withColumn(
            "problem", F.expr(_record_error_sql(is_header_sql, field_count))
        )
        .withColumn("flips", F.expr("starts_inside <> ends_inside"))
        .groupBy(*_SPLIT_KEY)
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("max(record) AS records"),
            F.expr("min(record) = 0 AS assumed_inside"),
            F.expr("count_if(flips) AS flips"),
            F.expr(
                f"count_if({_IS_COMPLETE_RECORD} AND lines > 1 AND NOT ({is_header_sql})) AS multiline"
            ),
            F.expr(
                f"min(struct(record, problem)) FILTER (WHERE {_IS_COMPLETE_RECORD} AND problem IS NOT NULL) AS bad"
            ),
            F.expr(
                f"collect_list({partial_record_sql}) FILTER (WHERE NOT {_IS_COMPLETE_RECORD}) AS parts"
            ),
        )
        .selectExpr(
            "*",
            f"coalesce(sum(flips) OVER {_PRECEDING_SPLITS_WINDOW}, 0) % 2 = 1 AS inside",
            f"coalesce(sum(lines) OVER {_PRECEDING_SPLITS_WINDOW}, 0) AS lines_before",
            f"coalesce(sum(records) OVER {_PRECEDING_SPLITS_WINDOW}, 0) - 1 AS records_before",
        )
    )


def _summarize_files(splits_df: DataFrame, field_count: int) -> DataFrame:
    error_sql = _record_error_sql("record_no = 0", field_count, "unclosed")
    boundary_records_df = (
        splits_df.selectExpr("file_name", "records_before", "inline(parts)")
        .groupBy("file_name", F.expr("records_before + record AS record_no"))
        .agg(
            F.expr(
                "IF(count(separators) = count(*), sum(separators), NULL) AS separators"
            ),
            F.expr("sum(bytes) AS bytes"),
            F.expr("count_if(flips) % 2 = 1 AS unclosed"),
        )
        .selectExpr("file_name", "0", "0", "int(record_no > 0)", "record_no", error_sql)
    )
    columns = (
        "file_name",
        "lines",
        "records",
        "multiline",
        "records_before + bad.record AS record_no",
        "bad.problem",
    )
    return (
        splits_df.selectExpr(*columns)
        .union(boundary_records_df)
        .groupBy("file_name")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("IF(count(problem) = 0, sum(records) - 1, NULL) AS record_count"),
            F.expr("IF(count(problem) = 0, sum(multiline), NULL) AS multiline_records"),
            F.expr(
                "min(record_no) FILTER (WHERE problem IS NOT NULL) AS first_bad_record"
            ),
            F.expr(
                "min_by(problem, record_no) FILTER (WHERE problem IS NOT NULL) AS problem"
            ),
        )
    )


class CsvFiles:
    """A set of CSV files whose columns are mapped to ``fields`` by position, ignoring the header.

    ``lines`` must come from :func:`read_lines`, or be a micro-batch of :func:`watch_lines`, and may only have been
    filtered by file, because line order is derived solely from scan order. The lines are read once and materialized
    in scratch space, since a second scan could produce different splits.
    """

    def __init__(self, lines: DataFrame, fields: Sequence[str]) -> None:
        self._fields = fields
        self._pieces = materialize(
            _pieces(lines.selectExpr("*", "boolean(NULL) AS inside"))
        )
        self._splits = materialize(_summarize_splits(self._pieces, len(fields)))
        stats_exprs = (
            "count_if(inside <> assumed_inside)",
            "coalesce(sum(octet_length(file_name) + 40), 0)",
        )
        misparsed_count, metadata_bytes = self._splits.selectExpr(*stats_exprs).first()
        self._few_splits = metadata_bytes <= _BROADCAST_BYTES
        if misparsed_count:
            self._pieces = self._cut_again(
                self._splits.filter("inside <> assumed_inside").select(
                    *_SPLIT_KEY, "inside"
                )
            )
            self._splits = materialize(_summarize_splits(self._pieces, len(fields)))
        self._files = materialize(_summarize_files(self._splits, len(fields)))

    def summary(self) -> DataFrame:
        """Return each file's line count, plus record counts if valid, or ``first_bad_record`` and ``problem`` if not.

        Records are numbered from 1 after the header, so 0 indicates a quoting error in the header.
        """
        return self._files

    def records(self) -> DataFrame:
        """Return the parsed records of the well-formed files, with every field as a string.

        ``record_no`` counts from 1 in each ``file_name``, and ``position`` across all files in name order.
        """
        valid_files = SortedRows(self._files.filter("problem IS NULL"), ["file_name"])
        file_record_offset = valid_files.running_total(F.col("record_count")) - F.col(
            "record_count"
        )
        offsets_df = lookup_join(
            self._splits.select(*_SPLIT_KEY, "records_before"),
            valid_files.rows.select(
                "file_name", file_record_offset.alias("all_before")
            ),
            "file_name",
        )
        key_columns = ["position", "file_name", "record_no"]
        pieces_df = (
            self._beside(offsets_df)
            .selectExpr("*", "records_before + record AS record_no")
            .filter("record_no > 0")
        )
        pieces_df = pieces_df.selectExpr("*", "all_before + record_no AS position")

        sorted_texts_sql = (
            "sort_array(collect_list(struct(split_start, skipped, text))).text"
        )
        reassembled_df = (
            pieces_df.filter(f"NOT {_IS_COMPLETE_RECORD}")
            .groupBy(*key_columns)
            .agg(F.expr(rf"array_join({sorted_texts_sql}, '\n')"))
        )
        trimmed_text_sql = (
            r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
        )
        raw_fields_sql = f"""regexp_extract_all(',' || {trimmed_text_sql}, r',("{_REST_OF_QUOTED}|[^,]*+)')"""
        unquoted_sql = """CASE WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
            WHEN field <> '' THEN field END"""
        return (
            pieces_df.filter(_IS_COMPLETE_RECORD)
            .select(*key_columns, "text")
            .union(reassembled_df)
            .selectExpr(
                *key_columns,
                f"transform({raw_fields_sql}, field -> {unquoted_sql}) AS fields",
            )
            .selectExpr(
                *key_columns,
                *(
                    f"fields[{index}] AS {field}"
                    for index, field in enumerate(self._fields)
                ),
            )
        )

    def malformed_lines(self) -> DataFrame:
        """Return all lines of each malformed file, numbered from 1, with its ``first_bad_record`` and ``problem``."""
        malformed_df = self._files.filter("problem IS NOT NULL").select(
            "file_name", "first_bad_record", "problem"
        )
        lines_df = self._lines_of(
            lookup_join(
                self._splits.select(*_SPLIT_KEY, "lines_before"),
                malformed_df,
                "file_name",
            )
        )
        return lines_df.selectExpr(
            "file_name",
            "lines_before + line AS line_no",
            "line_text",
            *malformed_df.columns[1:],
        )

    def _beside(self, splits_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the pieces to a DataFrame with at most one row per split, broadcasting it if small enough."""
        return self._pieces.join(
            F.broadcast(splits_df) if self._few_splits else splits_df, _SPLIT_KEY, how
        )

    def _lines_of(self, splits_df: DataFrame) -> DataFrame:
        """Return the lines of the given splits, with ``line`` as the line number within the split."""
        lines_df = self._beside(splits_df).selectExpr(
            "*", r"posexplode(split(text, '\n')) AS (line, line_text)"
        )
        return lines_df.selectExpr(
            *splits_df.columns, "skipped + line + 1 AS line", "line_text"
        )

    def _cut_again(self, misparsed_df: DataFrame) -> DataFrame:
        sorted_df = (
            self._lines_of(misparsed_df)
            .repartition(*_SPLIT_KEY)
            .sortWithinPartitions(*_SPLIT_KEY, "line")
        )
        return self._beside(misparsed_df, "anti").unionByName(
            materialize(_pieces(sorted_df))
        )
