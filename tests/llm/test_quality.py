"""Tests for quality signals, the label model and its verdicts on labelled documents. Junk texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    split_words,
)
from tillhouse.llm import quality, queries
from tillhouse.operators.frames import create_literal_df


def brute_force_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_signals_match_brute_force_on_edge_cases(spark):
    repeated_ngram = "a b c d e " * 2
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n\na\na \na\r\n \n \na",
        "<#> $1 & 2% |*",
        "z " * 6,
        "z z z",
        "z z z",
        repeated_ngram,
    ]
    texts += [
        repeated_ngram + generate_text(1, 39),
        repeated_ngram + generate_text(1, 40),
        generate_text(2, 9),
        generate_text(2, 10),
        generate_text(3, 200_000) + repeated_ngram,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, repeated_ngram)]
    verdicts = quality.with_quality_verdicts(
        quality.with_signals(create_documents_df(spark, rows, "kept", "n_words"))
    ).collect()
    columns = *list(quality.SIGNALS)[:5], "base_failed"
    actual = sort_rows(
        (row.doc_id, *(row[name] for name in columns)) for row in verdicts
    )
    assert actual == sort_rows(
        (doc_id, *brute_force_signals(text)) for doc_id, text in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.quality >= 0.5) for row in verdicts
    )
    assert_columns_preserved(verdicts)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.7)
    rules = [
        quality.Rule(name, bad=f"{name} < 0", good=f"{name} > 0") for name in "abcde"
    ]
    model = quality.fit_label_model(
        create_literal_df(spark, votes.tolist(), "a int, b int, c int, d int, e int"),
        rules,
    )
    assert [model.prior, *model.accuracies.values()] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


@pytest.mark.parametrize("junk_each", [0, 3, 40])
def test_drops_junk_and_tolerates_one_failed_rule_across_junk_ratios(spark, junk_each):
    clean_texts = [generate_text(seed, 12 + 9 * seed) for seed in range(60)] + [
        generate_text("song", 200) + "\nOh!" * 3
    ]
    noise_templates = "{}### ", "{} | ", "{0} {0} {0} "
    junk_texts = [
        "".join(map(template.format, generate_text(seed, 90).split()))
        for template in noise_templates
        for seed in range(junk_each)
    ]
    junk_texts += [
        generate_text(seed, 90).upper().replace(" ", "!! ") for seed in range(junk_each)
    ]
    actual = quality.drop_low_quality(
        create_documents_df(spark, enumerate(clean_texts + junk_texts), "quality")
    ).collect()
    assert sorted(row[:2] for row in actual) == list(enumerate(clean_texts))
    assert actual[0].quality == "quality"
    assert_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert quality.drop_low_quality(create_documents_df(spark, [])).isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    verdicts_df = (
        queries.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(
            verdicts_df.join(queries.table(spark, data_dir, "labels"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.03 * confusion_matrix[0, False]
