"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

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
from tillhouse.llm import near_duplicates
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.shingles import SimilarityConfig

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def brute_force_groups(rows, similarity: SimilarityConfig) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        length = similarity.shingle_words
        return {
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, 1))
        } - {()}

    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    min_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    return sort_rows(
        (
            doc_id,
            len(get_shingles(text)),
            min_ids.get(doc_id),
            min_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    )


def build_corpus() -> list[tuple]:
    """Build exact duplicates, a transitive chain, pairs at the threshold, and pairwise-linked variants of one text."""
    base = generate_text("base", 150)
    numbers = [str(number) for number in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        "ONE",
        "two words",
        "Two\nwords",
        "É a b",
        "é a b",
        *[generate_text("copied", 40)] * 60,
    ]
    texts += [" ".join(numbers[start : start + 100]) for start in range(0, 70, 7)]
    texts += [
        " ".join(numbers[start:stop])
        for start, stop in ((200, 222), (200, 219), (250, 271), (250, 268))
    ]
    variants = [replace_random_words(base, seed, 1 + seed % 7) for seed in range(42)]
    texts += [
        base,
        *variants,
        *(replace_random_words(text, f"twin{i}", 2) for i, text in enumerate(variants)),
    ]
    texts += [
        generate_text("long", 40_000),
        replace_random_words(generate_text("long", 40_000), 0, 300),
        generate_text("long", 20_000),
    ]
    rows = list(
        zip(random.Random(2).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    return [*rows, rows[0], rows[20], rows[100], (None, base), (None, None)]


@pytest.mark.parametrize(
    ("similarity", "block_nodes"),
    [(STRICT_SIMILARITY, 3), (SimilarityConfig(), near_duplicates.BLOCK_NODES)],
)
def test_groups_match_brute_force_on_edge_cases(
    spark, monkeypatch, similarity, block_nodes
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block_nodes)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, build_corpus()), similarity
    )
    assert collect_sorted_rows(groups_df.drop("text_hash")) == brute_force_groups(
        build_corpus(), similarity
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, as_if_large):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (3, other_text),
        (4, replace_random_words(text, 1, 1)),
        (5, None),
        (6, None),
        (None, text),
    ]
    actual = drop_near_duplicates(
        create_documents_df(spark, rows + [(doc_id, text) for doc_id in range(10, 99)])
    ).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [(3, text), (3, other_text), (5, None), (6, None), (None, text)]
    )
    assert_columns_preserved(actual)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [20, 200, 5_000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, np.uint64)
        full_signature, subset_signature = (
            STRICT_SIMILARITY.signature(np.sort(hashes))
            for hashes in (union, union[: size * 85 // 100])
        )
        assert np.isin(full_signature, union).all()
        assert (
            (full_signature == subset_signature)
            .reshape(STRICT_SIMILARITY.bands, -1)
            .all(axis=1)
            .any()
        )
        estimates.append(np.mean(full_signature == subset_signature))
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.01)


def test_near_duplicate_block_yields_spanning_tree_instead_of_all_pairs():
    texts = [
        replace_random_words(generate_text(1, 300), seed, 1) for seed in range(200)
    ]
    assert (
        len(
            STRICT_SIMILARITY.links(
                pa.table({"node": range(200), "label": range(200), "text": texts})
            )
        )
        == 199
    )


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=10)
