"""Per-stage and end-to-end tests for the corpus pipeline on synthetic documents."""

import pytest

import corpus_pipeline
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.sessions import losing_shuffle_output, recorded_stages
from tillhouse.llm import pieces, queries
from tillhouse.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text("item", 18)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)}
CLEAN_DOCS |= {
    30: f"{generate_text(30, 150)}\n{PASSAGE}",
    31: generate_text(31, 60_000),
}
DIRTY_DOCS = {
    40: generate_text(40, 90).replace(" ", "### "),
    41: CLEAN_DOCS[1],
    42: replace_random_words(CLEAN_DOCS[2], 1, 1),
    43: f"{generate_text(43, 150)}\n{PASSAGE}",
    44: f"{generate_text(44, 150)} {ITEM}",
}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS, 50))
ROWS = [
    *(CLEAN_DOCS | DIRTY_DOCS | EDGE_CASE_DOCS).items(),
    (0, CLEAN_DOCS[0]),
    (None, generate_text("no id", 150)),
]


def to_documents_df(spark, rows):
    return create_literal_df(
        spark,
        (
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ),
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    to_documents_df(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    items_df = create_literal_df(
        spark, [(1, ITEM), (2, None)], "item_id bigint, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [40, *EDGE_CASE_DOCS]),
        ("near_dedup", [0, 41, 42]),
        ("substring_dedup", [41]),
        ("decontamination", [44]),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_schema(
    spark, data, name, dropped
):
    docs_df = with_conflicting_columns(
        to_documents_df(spark, ROWS), "kept", "n_words", "removed", "matches"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert sort_rows([row[:1] for row in rows] + list(zip(dropped))) == sort_rows(
        row[:1] for row in ROWS
    )
    changed_ids = {row.doc_id for row in set(rows) - set(docs_df.collect())}
    assert changed_ids == ({42, 43} if name == "substring_dedup" else set())
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert_columns_preserved(rows)


def test_pipeline_encodes_clean_documents_once_despite_shuffle_output_loss(
    spark, data, as_if_large
):
    with recorded_stages(spark) as stages, losing_shuffle_output(spark):
        decoded_df = pieces.decode(
            corpus_pipeline.run(spark, data), queries.load_vocabulary()
        )
    assert any(
        stage.attemptId() > 0 for stage in stages
    ), "no stage had to be run again"
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == sort_rows(
        [*CLEAN_DOCS.items(), (43, generate_text(43, 150) + "\n"), ROWS[-1]]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data, name, stage):
    assert stage(spark, to_documents_df(spark, []), data).collect() == []
