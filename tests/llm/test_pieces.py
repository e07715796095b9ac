"""Tests for tokenization against the SentencePiece library and brute force, and for the encode/decode round trip."""

import os
import random
from itertools import product

import pytest
import sentencepiece

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)
from tillhouse.llm import pieces, queries
from tillhouse.llm.lattice import Vocabulary
from tillhouse.operators.frames import create_literal_df


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.MODEL_NAME)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, monkeypatch, library, vocabulary
):
    monkeypatch.setattr(pieces, "TRIE_BYTES", 2_000)
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    fragments = [*vocabulary.ids, *[" ", "  ", "\n", "\r\n", "\t", "𐍈", "<s>"] * 1_000]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 100,
        " lead and trail ",
        generate_text(1, 100_000),
        "x = 1;\r\n" * 3,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]

    encoded_df = pieces.encode(
        create_documents_df(spark, rows, "token_ids"), vocabulary, verify=True
    )
    actual = pieces.decode(
        encoded_df.withColumnRenamed("text", "original"), vocabulary
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    for row in actual:
        assert row.token_ids == (
            None if row.original is None else library.encode(row.original)
        )
        assert row.n_tokens == len(row.token_ids or []) and row.round_trip
    assert_columns_preserved(actual)


def test_preserves_literal_space_marker_and_replaces_invalid_utf8(spark, vocabulary):
    docs_df = spark.sql(
        "SELECT explode(array('a\u2581b \u2581', string(X'61FF'))) AS text"
    )
    decoded_df = pieces.decode(pieces.encode(docs_df, vocabulary), vocabulary)
    assert collect_sorted_rows(decoded_df, "text") == [
        ("a\u2581b \u2581",),
        ("a\ufffd",),
    ]


def test_decodes_edge_case_token_ids(spark, library, vocabulary):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = enumerate(
        [[1, *hello_ids, 2], [*hello_ids, None, -5, 2**40], [lead_byte_id], [], None]
    )
    decoded_df = pieces.decode(
        create_literal_df(spark, rows, "id int, token_ids array<bigint>"), vocabulary
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "id", "text")] == [
        "hello",
        "hello ⁇  ⁇  ⁇ ",
        "\ufffd",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        pieces.decode(
            pieces.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


@pytest.fixture
def unigrams() -> Vocabulary:
    """Return a synthetic unigram model over a two-letter alphabet."""
    rng = random.Random(2)
    tokens = [
        "a",
        "b",
        *rng.sample(
            [
                "".join(letters)
                for n in (2, 3, 4)
                for letters in product("ab", repeat=n)
            ],
            14,
        ),
    ]
    ids = {piece: token_id for token_id, piece in enumerate(tokens, 1)}
    return Vocabulary(
        ids,
        {piece: -9 * rng.random() for piece in tokens},
        [b"?", *map(str.encode, tokens)],
        False,
    )


def test_unigram_model_finds_highest_scoring_segmentation(unigrams):
    def compute_best_score(word: str) -> float:
        prefixes = (piece for piece in unigrams.scores if word.startswith(piece))
        return max(
            (
                unigrams.scores[piece] + compute_best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    words = sorted(
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    )
    for word, ids in zip(words, unigrams.segment(words), strict=True):
        tokens = [unigrams.surfaces[token_id].decode() for token_id in ids]
        assert "".join(tokens) == word and sum(
            map(unigrams.scores.get, tokens)
        ) == pytest.approx(compute_best_score(word))
    assert list(unigrams.segment(["axyb"])) == [[1, 0, 2]]


def test_scores_each_trie_node_once(unigrams, monkeypatch):
    original_extend = unigrams._extend_by_score
    scored_nodes = []

    def spy_extend(suffix, forward):
        scored_nodes.append(f"{len(forward)}{suffix[-1]}")
        return original_extend(suffix, forward)

    monkeypatch.setattr(unigrams, "_extend_by_score", spy_extend)
    list(unigrams.segment(["aab", "aaba", "aabb", "ab", "b"]))
    assert scored_nodes == ["1a", "2a", "3b", "4a", "4b", "2b", "1b"]
