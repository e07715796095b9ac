"""Tests for the CRF (against enumeration) and the toxicity tagger (on held-out documents). The insults are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.crf import NUM_WEIGHTS, Chain, Field
from tillhouse.llm.sampling import collect_training_sample
from tillhouse.llm.toxicity import fit_tagger, with_toxicity
from tillhouse.llm.words import Words
from tillhouse.operators.frames import create_literal_df

INSULTS = ("grumblor", "snarfgix", "drökfex")


def test_crf_marginals_match_brute_force_enumeration():
    texts = ["a b c a d e f", "", "g", "b b h i j k l m n o"]
    crf = Field(
        np.random.default_rng(0).normal(size=NUM_WEIGHTS).astype(np.float32),
        bias=-1.0,
        cohesion=1.7,
    )
    chain = Chain.of(Words(pa.array(texts)))
    unary_marginals, pairwise_marginals = crf.marginals(chain)
    scores = (
        crf.weights[chain.features].sum(axis=0, dtype=float)[chain.forms] + crf.bias
    )
    for start, stop in ((0, 7), (7, 8), (8, 18)):
        tag_sequences = np.array(list(product([0, 1], repeat=stop - start)))
        pair_indicators = tag_sequences[:, :-1] * tag_sequences[:, 1:]
        weights = np.exp(
            tag_sequences @ scores[start:stop]
            + crf.cohesion * pair_indicators.sum(axis=1)
        )
        assert unary_marginals[start:stop] == pytest.approx(
            weights @ tag_sequences / weights.sum()
        )
        assert pairwise_marginals[start : stop - 1] == pytest.approx(
            weights @ pair_indicators / weights.sum()
        )


@pytest.mark.parametrize(
    "annotated", [False, True], ids=["verdicts only", "marked spans"]
)
def test_detects_toxic_spans_in_edge_case_rows(spark, annotated):
    rng = random.Random(5)
    training_rows = [(900, None)]
    labels = [(900, 0, None), (None, 1, None), (3, None, None)]
    for doc_id in range(200):
        prefix = generate_text(doc_id, 30) + " "
        insult = " ".join(rng.choices(INSULTS, k=2)) if doc_id % 5 == 0 else ""
        training_rows.append(
            (doc_id, f"{prefix}{insult} {generate_text(-doc_id - 999, 30)}")
        )
        spans = (
            [{"start": len(prefix), "stop": len(prefix + insult)}]
            if annotated
            else None
        )
        labels.append((doc_id, int(bool(insult)), spans))
    schema = (
        "doc_id bigint, toxic int, spans array<struct<start: bigint, stop: bigint>>"
    )
    tagger = fit_tagger(
        create_documents_df(spark, training_rows * 2),
        create_literal_df(spark, labels * 2, schema),
    )

    toxic_text = "😀 İß “Grumblor DRÖKFEX”, ba snarfgix!"
    long_text = generate_text("long", 200_000) + " snarfgix grumblor drökfex"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, generate_text("clean", 500)),
        (8, toxic_text),
        (8, toxic_text),
        (None, toxic_text),
        (9, long_text),
    ]
    scored_rows = with_toxicity(
        create_documents_df(spark, rows, "score"), tagger
    ).collect()
    expected = {
        toxic_text: ["Grumblor DRÖKFEX", "snarfgix"],
        long_text: ["snarfgix grumblor drökfex"],
    }
    for row in scored_rows:
        assert [row.text[span.start : span.stop] for span in row.spans] == expected.get(
            row.text, []
        )
        assert 0.5 < row.score <= 1 if row.spans else 0 <= row.score < 0.1
    assert (
        len(scored_rows) == len(rows)
        and len({row.score for row in scored_rows if row.text == toxic_text}) == 1
    )
    assert_columns_preserved(scored_rows)


def test_tagger_fit_without_labels_flags_nothing_and_handles_empty_input(spark):
    tagger = fit_tagger(
        create_documents_df(spark, []),
        create_literal_df(spark, [], "doc_id bigint, toxic int"),
    )
    (row,) = with_toxicity(
        create_documents_df(spark, [(1, "grumblor")]), tagger
    ).collect()
    assert row.score < 0.05 and row.spans == []
    assert with_toxicity(create_documents_df(spark, []), tagger).collect() == []


def test_error_rates_are_low_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted_rows(
            held_out_df.join(queries.table(spark, data_dir, "labels"), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert (
        confusion_matrix[1, 0] < 0.06 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.06 * confusion_matrix[1, 1]
    )


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "size"), [(5, 999, 5), (99, 75, 7), (99, 39, 0)]
)
def test_training_sample_respects_row_and_byte_limits_regardless_of_partitioning(
    spark, max_rows, max_bytes, size
):
    dfs = (
        spark.range(0, 50, 1, num_partitions).selectExpr("id div 2")
        for num_partitions in (1, 4)
    )
    samples = [collect_training_sample(df, "10", max_rows, max_bytes) for df in dfs]
    assert samples[0] == samples[1] and len(samples[0]) == size
