"""Tests for reading landing folders and restoring line archives. The malformed files are synthetic."""

import random

import pytest
from pyspark.errors import PythonException

from tests.comparing import sort_rows, collect_sorted_rows
from tests.made_up import to_archive_rows, format_csv_line, write_files
from tests.sessions import changed_settings, recorded_stages
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources import csv_folder, line_archive
from tillhouse.sources.csv_folder import CsvFiles, read_lines
from tillhouse.sources.files import Location
from tillhouse.sources.tables import LINES_DDL

FIELDS = ("a", "b", "c")
TEXT_FRAGMENTS = (
    "x",
    "é😀",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "\ufeff",
    "\uffff",
    "\0",
    "null",
    "long " * 9,
)


def make_split_config(split_bytes: int) -> dict:
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 8,
    }


def generate_random_records(rng: random.Random, count: int) -> list[tuple]:
    def generate_value():
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5)))
        )

    return [tuple(generate_value() for _ in FIELDS) for _ in range(count)]


def serialize_csv(rng: random.Random, records) -> str:
    lines = (
        format_csv_line(values, rng.random() < 0.2)
        for values in [("any\nheader",), *records]
    )
    return "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)


def first_bad_record(text: str) -> int | None:
    """Parse CSV text character by character and return the first malformed record's index (0 is the header), or None."""
    record_index, field_count, state = 0, 1, "start"
    for char in text.replace("\r\n", "\n"):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char == ",":
            field_count, state = field_count + 1, "start"
        elif char == "\n":
            if record_index and field_count != len(FIELDS):
                return record_index
            record_index = record_index + 1
            field_count = 1
            state = "start"
        elif state == ("bare" if char == '"' else "closed"):
            return record_index
        else:
            state = "quoted" if char == '"' else "bare"
    return record_index if state == "quoted" else None


@pytest.mark.parametrize("split_bytes", [23, 500, 10**8])
def test_records_round_trip_at_any_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    small_batch_config = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    records_by_file = {
        "b.csv": generate_random_records(rng, 200),
        "a.csv": generate_random_records(rng, 3),
        "header.csv": [],
    }
    records_by_file["tall.csv"] = [("line\n" * 400, None, "")]
    folder = write_files(
        tmp_path,
        {
            name: serialize_csv(rng, records)
            for name, records in records_by_file.items()
        },
    )
    expected_rows = (
        (name, n, *values)
        for name in sorted(records_by_file)
        for n, values in enumerate(records_by_file[name], 1)
    )
    with changed_settings(spark, make_split_config(split_bytes) | small_batch_config):
        records = collect_sorted_rows(
            CsvFiles(read_lines(spark, folder), FIELDS).records()
        )
    assert records == [
        (position, *row) for position, row in enumerate(expected_rows, 1)
    ]


@pytest.mark.parametrize("split_bytes", [61, 10**8])
def test_malformed_files_match_reference_parser_and_retain_all_lines(
    spark, tmp_path, split_bytes
):
    rng, contents = random.Random(split_bytes), {}
    for i in range(150):
        text = serialize_csv(rng, generate_random_records(rng, 6))
        offset = rng.randrange(len(text) - 1)
        corrupted_text = (
            text[:offset]
            + rng.choice(['"', ",", "\n", "", "x"])
            + text[offset + rng.randrange(2) :]
        )
        contents[f"{i}.csv"] = corrupted_text
    first_bad_records = {
        name: first_bad_record(text) for name, text in contents.items()
    }
    assert {None, 0, 1, 6} <= set(first_bad_records.values())

    with changed_settings(spark, make_split_config(split_bytes)):
        csv_files = CsvFiles(read_lines(spark, write_files(tmp_path, contents)), FIELDS)
    summary = collect_sorted_rows(
        csv_files.summary(), "file_name", "line_count", "first_bad_record"
    )
    assert summary == sorted(
        (name, text.count("\n"), first_bad_records[name])
        for name, text in contents.items()
    )
    malformed_rows = to_archive_rows(
        {
            name: text
            for name, text in contents.items()
            if first_bad_records[name] is not None
        }
    )
    assert collect_sorted_rows(
        csv_files.malformed_lines(), *malformed_rows[0]
    ) == sort_rows(row.values() for row in malformed_rows)
    assert all(
        first_bad_records[name] is None
        for (name,) in collect_sorted_rows(csv_files.records(), "file_name")
    )


def test_reports_each_error_reason_for_records_spanning_many_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folder, "_MAX_RECORD_BYTES", 200)
    open_quote_prefix = 'h\n1,2,3\n1,2,"3\n' + "1,2,3\n" * 100
    suffix_by_reason = {
        "unclosed_quote": "\n",
        "record_too_long": '"\n',
        "field_count": '",4\n',
        "misplaced_quote": '"x\n',
    }
    folder = write_files(
        tmp_path,
        {
            reason: open_quote_prefix + suffix
            for reason, suffix in suffix_by_reason.items()
        },
    )
    with changed_settings(spark, make_split_config(100)):
        summary = collect_sorted_rows(
            CsvFiles(read_lines(spark, folder), FIELDS).summary()
        )
    assert summary == [
        (reason, 104, None, None, 2, reason) for reason in sorted(suffix_by_reason)
    ]


def test_no_character_is_reserved(spark, tmp_path):
    encoded_to_value = {
        "a\uffffb": "a\uffffb",
        "\uffff": "\uffff",
        '"a\uffff"': "a\uffff",
        '"a\uffffb"': "a\uffffb",
    }
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x11000)
        if not 0xD800 <= code_point < 0xE000
    )
    encoded_to_value[format_csv_line([all_chars])] = all_chars
    folder = write_files(
        tmp_path,
        {
            "f.csv": "header\n"
            + "".join(f"1,{encoded},3\n" for encoded in encoded_to_value)
        },
    )
    records = collect_sorted_rows(
        CsvFiles(read_lines(spark, folder), FIELDS).records(), *FIELDS
    )
    assert records == sorted(("1", value, "3") for value in encoded_to_value.values())


def test_only_records_crossing_split_boundaries_are_shuffled(spark, tmp_path):
    rng = random.Random(7)
    records = [(str(i), rng.randbytes(600).hex("\n", 300), "") for i in range(3_000)]
    folder = write_files(tmp_path, {"tall.csv": serialize_csv(rng, records)})
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 499,
    }
    with changed_settings(
        spark, make_split_config(500_000) | settings
    ), recorded_stages(spark) as stages:
        assert collect_sorted_rows(
            CsvFiles(read_lines(spark, folder), FIELDS).records(), *FIELDS
        ) == sorted(records)
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < 0.02 * (tmp_path / "tall.csv").stat().st_size
    )


def test_handles_byte_order_mark_long_fields_and_missing_trailing_newline(
    spark, tmp_path
):
    long_value = 'a "quoted", word ' * 20_000
    folder = write_files(
        tmp_path,
        {
            "f.csv": '\ufeff"quoted","header"\n'
            + format_csv_line(["\ufeff1", long_value, "3"])
        },
    )
    assert collect_sorted_rows(
        CsvFiles(read_lines(spark, folder), FIELDS).records(), *FIELDS
    ) == [("\ufeff1", long_value, "3")]


def test_preserves_file_names_and_flags_only_top_level_csv_files(spark, tmp_path):
    csv_names = (
        "b (1).csv",
        "a+b.csv",
        "UP.CSV",
        "100%25.csv",
        "é😀.csv",
        "[x].csv",
        "_a [1]+%41é.csv",
        ".b.CSV",
        ".csv",
    )
    skipped_names = ("n.txt", "a.csv.bak", "old/a.csv", "day=1/a.csv")
    folder = write_files(
        tmp_path / "landing zone+é",
        dict.fromkeys((*csv_names, *skipped_names), "header\n"),
    )
    is_csv_by_name = dict(
        collect_sorted_rows(read_lines(spark, folder + "/"), "file_name", "is_csv")
    )
    assert is_csv_by_name == {
        **dict.fromkeys(csv_names, True),
        **dict.fromkeys(skipped_names, False),
    }


def test_non_csv_files_are_not_opened(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": "header\n", "broken.gz": "this is not gzip"}
    )
    assert collect_sorted_rows(
        read_lines(spark, folder).filter("is_csv"), "line_text"
    ) == [("header",)]


def create_shuffled_archive(spark, file_names) -> tuple:
    """Return random contents for the given files and their archive DataFrame, with shuffled rows and line number gaps."""
    rng = random.Random(5)
    contents = {
        name: serialize_csv(rng, generate_random_records(rng, 80))
        for name in file_names
    }
    lines = [
        (row["file_name"], 3 * row["line_no"] - 100, row["line_text"])
        for row in to_archive_rows(contents)
    ]
    return contents, create_literal_df(spark, rng.sample(lines, len(lines)), LINES_DDL)


def test_restore_is_byte_exact_and_overwrites_failed_attempt(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(line_archive, "LINES_PER_BLOCK", 50)
    contents, archive_df = create_shuffled_archive(spark, ("a b.csv", "old/é.csv"))
    write_files(tmp_path, {"a b.csv": "left by an attempt that failed\n" * 1000})
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        line_archive.restore_files(archive_df, str(tmp_path))
    assert {
        name: (tmp_path / name).read_bytes().decode() for name in contents
    } == contents


def test_archive_is_restored_and_read_in_place_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    for method_name in ("matches", "move_to"):
        monkeypatch.delattr(Location, method_name)
    contents, archive_df = create_shuffled_archive(
        spark, ("a=[b] +%41.csv", "old/é.csv", "_a.csv", "b.gz", "")
    )
    with changed_settings(
        spark, {"fs.viewfs.mounttable.archive.link./disk": tmp_path.as_uri()}
    ):
        line_archive.restore_files(archive_df, "viewfs://archive/disk/landing")
        lines_df = read_lines(
            spark, "viewfs://archive/disk/landing", escaped_names=True
        )
        is_csv_by_name = dict(collect_sorted_rows(lines_df, "file_name", "is_csv"))
    assert is_csv_by_name == {
        name: name.endswith(".csv") and "/" not in name for name in contents
    }
    assert sorted(
        path.read_bytes().decode() for path in tmp_path.glob("landing/*/part-*")
    ) == sorted(contents.values())


def test_restore_fails_when_filesystem_is_not_shared_with_executors(spark, tmp_path):
    with pytest.raises(PythonException, match="not shared"):
        line_archive._write_in_parts(
            create_shuffled_archive(spark, ["a.csv"])[1],
            str(tmp_path),
            str(tmp_path / "unseen"),
        )
    assert not list(tmp_path.iterdir())


def test_restore_prevents_path_traversal_and_round_trips_file_names(spark, tmp_path):
    file_names = [
        "../out.csv",
        "/root.csv",
        "_a.csv",
        ".b/.c",
        "d:e.csv",
        "f.gz",
        "g//h",
        "%41.csv",
        "i.csv._COPYING_",
    ]
    folder = str(tmp_path / "landing")
    line_archive.restore_files(
        create_literal_df(spark, ((name, 1, name) for name in file_names), LINES_DDL),
        folder,
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    lines_df = read_lines(spark, folder, escaped_names=True)
    assert collect_sorted_rows(lines_df, "file_name", "line_text") == sorted(
        zip(file_names, file_names, strict=True)
    )
