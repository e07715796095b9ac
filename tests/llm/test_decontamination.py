"""Tests for BM25 retrieval against brute-force scoring, and for detecting benchmark leaks in synthetic documents."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import bm25, decontamination, queries
from tillhouse.llm.decontamination import (
    drop_contaminated,
    split_questions_and_answers,
    with_benchmark_matches,
)
from tillhouse.operators.frames import create_literal_df

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def collect_matches(spark, texts, items) -> list[list]:
    matches_df = with_benchmark_matches(
        create_documents_df(spark, enumerate(texts)),
        create_literal_df(spark, items, ITEMS_SCHEMA),
    )
    return [
        row.matches for row in sorted(matches_df.select("doc_id", "matches").collect())
    ]


@pytest.mark.parametrize("deferred", [0, 0.25, 1.0])
@pytest.mark.parametrize("threshold", [0.2, 0.6, 1.0])
def test_bm25_search_matches_brute_force_scores(monkeypatch, threshold, deferred):
    monkeypatch.setattr(bm25, "_BOUNDS_AT_ONCE", 2_000)
    rng = np.random.default_rng(6)
    entries = [rng.zipf(1.4, rng.integers(1, 25)).astype(np.uint64) for _ in range(90)]
    text = np.concatenate([rng.zipf(1.4, 900).astype(np.uint64), *entries[:20]])
    starts = np.arange(0, len(text), 20)
    stops = np.minimum(starts + 40, len(text))

    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean([*map(len, entries)])
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / avg_length)
        weights = {
            term: math.log(1 + (90.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * count
            / (count + length_norm)
            for term, count in Counter(entry).items()
        }
        for query, (start, stop) in enumerate(zip(starts, stops, strict=True)):
            score = sum(
                weights[term] for term in weights.keys() & set(text[start:stop])
            ) / sum(weights.values())
            if score >= threshold - 1e-9:
                expected[query, entry_id] = score
    index = bm25.InvertedIndex(
        np.concatenate(entries), np.array([*map(len, entries)]), deferred
    )
    actual = {
        (query, entry): score
        for query, entry, score in index.search(text, starts, stops, threshold)
    }
    assert expected and actual == pytest.approx(expected)
    best_scores = {
        (i, entry): index.best(text[starts[i] : stops[i]], range(entry, entry + 1))
        for i, entry in expected
    }
    assert best_scores == pytest.approx(expected)


def test_retrieves_entry_that_needs_deferred_terms_to_reach_threshold():
    common = np.arange(30)
    rare = np.arange(100, 140).reshape(20, 2)
    entries = [
        np.append(common, unique_terms) if i < 17 else unique_terms
        for i, unique_terms in enumerate(rare)
    ]
    index = bm25.InvertedIndex(
        np.concatenate(entries).astype(np.uint64),
        np.array([*map(len, entries)]),
        deferred=0.55,
    )

    def search_entries(*terms: np.ndarray) -> list[int]:
        text = np.concatenate(terms).astype(np.uint64)
        return [
            entry
            for _, entry, _ in index.search(
                text, np.array([0]), np.array([len(text)]), 0.9
            )
        ]

    assert (
        search_entries(common),
        search_entries(rare[9]),
        search_entries(common, rare[9]),
    ) == ([], [], [9])


@pytest.mark.parametrize(
    "index_bytes", [decontamination.INDEX_BYTES, 5_000], ids=["one index", "several"]
)
def test_flags_only_contaminated_documents_in_edge_cases(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    items = [
        (item_id, generate_text(f"q{item_id}", 30), generate_text(f"a{item_id}", 10))
        for item_id in range(30)
    ]
    items += [
        items[1],
        (31, *items[2][1:]),
        (32, generate_text("q", 300), "42"),
        (33, "ba", None),
        (34, None, None),
    ]
    items += [(None, generate_text("no id", 20), None)]
    item_texts = {
        item_id: f"{question} {answer}" for item_id, question, answer in items
    }
    expected = {
        text: []
        for text in (
            *EDGE_CASE_TEXTS,
            generate_text("clean", 2_000),
            " ".join(sorted(item_texts[0].split())),
        )
    }
    expected |= {
        f"{generate_text(offset, offset)} {item_texts[1]} {generate_text(-offset, 70)}": [
            (1, 1, 1)
        ]
        for offset in range(0, 140, 9)
    }
    expected |= {
        generate_text("long", 200_000) + "\n" + item_texts[2]: [(2, 1, 1), (31, 1, 1)],
        "Q: "
        + ", ".join(items[3][1].upper().split())
        + "?\nThe answer is “"
        + items[3][2]
        + "”": [(3, 1, 1)],
        f"{items[4][1]} {generate_text('other answer', 10)}": [(4, 1, 0)],
        item_texts[5].replace(f" {item_texts[5].split()[14]} ", " changed ", 1): [
            (5, 29 / 30, 1)
        ],
        replace_random_words(generate_text("filler", 99), 0, 1)
        + " "
        + item_texts[32]: [(32, 1, 1)],
        generate_text("no id", 20): [(None, 1, 0)],
    }
    rows = [*enumerate(expected), (None, item_texts[1]), (None, item_texts[1])]
    expected[item_texts[1]] = [(1, 1, 1)]
    benchmark_df = with_conflicting_columns(
        create_literal_df(spark, items, ITEMS_SCHEMA)
    )
    actual = with_benchmark_matches(
        create_documents_df(spark, rows, "matches"), benchmark_df
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            (match.item_id, match.question, match.answer) for match in row.matches
        ] == expected[row.text]
        assert row.contaminated == bool(row.matches)
    assert_columns_preserved(actual)


def test_matches_question_or_answer_independently(spark):
    items = [
        (1, generate_text("q1", 15), generate_text("a1", 45)),
        (2, generate_text("q2", 50), generate_text("a2", 8)),
    ]
    # Synthetic edit: changing the middle word leaves no matching n-gram longer than seven words.
    reworded = " ".join(
        "changed" if position == 7 else word
        for position, word in enumerate(items[0][1].split())
    )
    texts = [
        f"{generate_text('before', 100)} {leak} {generate_text('after', 100)}"
        for leak in (items[0][1], items[1][2], reworded)
    ]
    actual = collect_matches(spark, texts, items)
    assert actual[:2] == [[(1, 1, 1, 0)], [(2, 1, 0, 1)]]
    assert [(match.item_id, match.question, match.answer) for match in actual[2]] == [
        (1, 14 / 15, 0)
    ]


@pytest.mark.parametrize(
    ("length", "expected"), [(12, []), (13, [1]), (20, [1]), (110, [1])]
)
def test_detects_13_gram_overlap_at_any_offset(spark, length, expected):
    question = generate_text("q", 200)
    answer = generate_text("a", 40)
    words = f"{question} {answer}".split()
    excerpts = [
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]
    texts = [
        f"{generate_text(i, i)} quote {text} unquote {generate_text(~i, i % 3 * 70)}"
        for i, text in enumerate(excerpts)
    ]
    actual = collect_matches(
        spark, texts, [(0, generate_text("other", 20), ""), (1, question, answer)]
    )
    assert [[match.item_id for match in matches] for matches in actual] == [
        expected
    ] * len(texts)
    assert all(0 < match.score <= 1 for matches in actual for match in matches)


def test_shared_ngram_matches_every_item_but_not_across_documents(spark):
    common = generate_text("common", 13).split()
    items = [
        (item_id, f"{generate_text(item_id, 40)} {' '.join(common)}", "")
        for item_id in range(20)
    ]
    full_matches, *split_matches = collect_matches(
        spark, [" ".join(part) for part in (common, common[:9], common[9:])], items
    )
    assert [match.item_id for match in full_matches] == list(
        range(20)
    ) and split_matches == [[], []]
    assert all(0 < match.score < 0.1 for match in full_matches)


def test_single_pass_and_multi_pass_scores_match(spark, monkeypatch):
    items = [
        (
            i,
            f"{generate_text('stock', 6)} own{i} {generate_text(i, 15 + i)}",
            generate_text(f"a{i}", i % 12),
        )
        for i in range(30)
    ]
    # Synthetic edit: replace each question's unique word so that no score reaches 1.
    texts = [question.replace(f"own{i}", "changed") for i, question, _ in items]
    single_pass = collect_matches(spark, texts, items)
    assert all(single_pass) and all(
        match.score < 1 for matches in single_pass for match in matches
    )
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 3_000)
    assert collect_matches(spark, texts, items) == single_pass


def test_handles_pass_with_no_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 100)
    assert collect_matches(
        spark, [generate_text(1, 20)], [(1, generate_text(1, 20), "")]
    ) == [[(1, 1, 1, 0)]]


@pytest.mark.parametrize(
    "index_bytes", [decontamination.INDEX_BYTES, 60], ids=["one index", "several"]
)
def test_short_item_requires_contiguous_question_and_answer(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    # The quiz items and texts are synthetic.
    items = [
        (1, "Who wrote Middlemarch?", "George Eliot"),
        (2, "Au?", "Gold"),
        (3, "Name the longest river", None),
    ]
    expected = {
        f"{generate_text(1, 126)} WHO wrote “Middlemarch”?\nGeorge Eliot. {generate_text(2, 200)}": [
            (1, 1, 1, 1)
        ],
        "Au: gold": [(2, 1, 1, 1)],
        "Name the longest river. Au? Gold!": [(2, 1, 1, 1), (3, 1, 1, 0)],
        "George Eliot, who wrote Middlemarch": [],
        "Who wrote Middlemarch?": [],
        "George Eliot": [],
    }
    assert collect_matches(spark, expected, items) == list(expected.values())


def test_warns_about_items_too_short_to_search(spark):
    with pytest.warns(UserWarning, match=r"not searched: \[1, 2\]"):
        assert collect_matches(
            spark, ["ba ke"], [(1, "ba", None), (2, None, "?"), (3, "ba", "li")]
        ) == [[]]


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = create_documents_df(spark, [(1, generate_text(1, 20))])
    items_df = create_literal_df(spark, [(1, generate_text(1, 20), "")], ITEMS_SCHEMA)
    assert drop_contaminated(docs_df, items_df.limit(0)).collect() == docs_df.collect()
    assert drop_contaminated(docs_df.limit(0), items_df).collect() == []


def test_splits_items_after_question_or_falls_back_to_last_third(spark):
    texts = enumerate(["Who? Why?\nBecause, no?", "a b c d e f?", None])
    actual = collect_sorted_rows(
        split_questions_and_answers(
            create_literal_df(spark, texts, "item_id int, text string")
        )
    )
    assert actual == [
        (0, "Who? Why?", "Because, no?"),
        (1, "a b c d", "e f?"),
        (2, "", ""),
    ]


def test_flags_only_sample_documents_containing_benchmark_items(spark, test_data):
    def load_normalized_texts(table: str) -> list[tuple]:
        rows = queries.table(spark, str(test_data / "sf0.01"), table).collect()
        return [
            (row[0], "".join(filter(str.isalnum, row.text.lower()))) for row in rows
        ]

    items = load_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in load_normalized_texts("documents")
        for item_id, passage in items
        if passage in text
    ]
    leaks_df = queries.benchmark_leaks(spark, str(test_data / "sf0.01"))
    assert expected and collect_sorted_rows(
        leaks_df.selectExpr("doc_id", "explode(matches.item_id)")
    ) == sorted(expected)
