"""Tests for substring deduplication, checked against a brute-force implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.sessions import changed_settings
from tillhouse.llm import repeats
from tillhouse.llm.substrings import find_longest_repeats, remove_repeated_passages


def brute_force_dedup(rows, window: int) -> list[tuple]:
    first_occurrence = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            first_occurrence.setdefault(
                tuple(words[start : start + window]), (doc_id, start)
            )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_occurrence[tuple(words[start : start + window])] < (doc_id, start)
        )
        removed_indices = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return sort_rows(results)


def build_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text("passage", 60).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 90,
        "a b c " * 30,
        " ".join(rng.choices("ab", k=3_000)),
        generate_text("long", 30_000),
    ]
    for i in range(40):
        start = rng.randrange(30)
        length = rng.choice([4, 10, 19, 20, 21, 30])
        texts.append(
            " ".join(
                [
                    generate_text(i, i),
                    *passage[start : start + length],
                    generate_text(f"end {i}", 3),
                ]
            )
        )
    texts += [texts[-1]] * 25 + [
        replace_random_words(texts[9], 1, 700),
        texts[20].upper(),
        texts[20].replace(" ", "\n\t"),
    ]
    rows = list(
        zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts, strict=True)
    )
    return [*rows, *rows[6:8], rows[30], (None, texts[30]), (None, None)]


@pytest.mark.parametrize(
    ("window", "lot"), [(20, 300), (23, repeats.LOT), (3, repeats.LOT)]
)
def test_dedup_matches_brute_force_on_edge_case_rows(
    spark, as_if_large, monkeypatch, window, lot
):
    monkeypatch.setattr(repeats, "LOT", lot)
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        deduped_rows = remove_repeated_passages(
            create_documents_df(spark, build_corpus(), "n_words"), window
        ).collect()
    actual = sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_rows
    )
    assert actual == brute_force_dedup(build_corpus(), window)
    assert all(
        sum(stop - start for start, stop in row.removed) == row.n_removed
        for row in deduped_rows
    )
    assert {(row.doc_id, row.text) for row in deduped_rows if not row.n_removed} <= set(
        build_corpus()
    )
    assert_columns_preserved(deduped_rows)


def test_dedup_preserves_whitespace_and_distinguishes_texts_with_same_id(spark):
    rows = [
        (1, "x y z"),
        (2, " Title\r\n\nx  y z\tthen é\nx y z"),
        (3, "p q r s"),
        (3, "o p q r"),
        (3, "t u v w"),
    ]
    deduped_rows = collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), window=3),
        "doc_id",
        "text",
        "removed",
    )
    assert deduped_rows[:2] == [
        (1, "x y z", []),
        (2, " Title\r\n\nthen é\n", [(1, 4), (6, 9)]),
    ]
    assert [row[1] for row in deduped_rows[2:]] in (
        ["o ", "p q r s", "t u v w"],
        ["o p q r", "s", "t u v w"],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]],
    ids=["no rows", "no repeats"],
)
def test_rows_without_repeats_are_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(create_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_find_longest_repeats_doubles_window_until_no_repeats_remain(spark):
    rows = [
        (length + copy, generate_text(length, length))
        for length in (2, 5, 19, 45)
        for copy in (0, 1)
    ]
    assert collect_sorted_rows(
        find_longest_repeats(create_documents_df(spark, rows))
    ) == [(5, 5), (6, 5), (19, 10), (20, 10), (45, 40), (46, 40)]


def test_large_bucket_is_processed_in_batches_and_check_hash_resolves_key_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "LOT", 2)

    def build_colliding_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners = batch["owner"].to_numpy()
        zeros = np.zeros(len(batch), np.int32)
        columns = {
            "key": zeros.astype(np.uint64),
            "check": owners % 3,
            "owner": owners,
            "start": zeros,
            "tag": zeros,
        }
        return pa.record_batch(columns)

    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        duplicate_runs_df = repeats.find_duplicate_runs(
            spark.range(60, 0, -1, 3).selectExpr("id AS owner", "'' AS text"),
            build_colliding_occurrences,
            60,
        )
        assert collect_sorted_rows(duplicate_runs_df) == [
            (owner, [(0, 0, 1)]) for owner in range(4, 61)
        ]
