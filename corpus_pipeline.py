"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes documents. Part of ``tillhouse.llm``.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except the
last preserves the input schema. Stages depend only on ``doc_id`` and ``text``, so nulls in other columns and extra
columns of any name pass through. Empty input produces empty output, and texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    near_duplicates,
    pieces,
    quality,
    queries,
    substrings,
)
from tillhouse.llm.frames import materialize_result, unpack_columns, pack_columns


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones. Duplicates get the same verdict."""
    return quality.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate group (80% similarity on five-word shingles).

    Documents with no words or a null id are not grouped and are retained.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 20+ words, recompute ``n_chars``, and drop documents that lose all words.

    Documents with no words or a null id are unchanged. Duplicate rows do not count as repeats of each other.
    """
    deduped_df = substrings.remove_repeated_passages(
        pack_columns(docs, "doc_id", "text")
    )
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" not in docs.columns:
        return unpack_columns(remaining_df, "text")
    updated_n_chars = F.expr("IF(n_removed = 0, row.n_chars, length(text))")
    return unpack_columns(
        remaining_df.withColumn("n_chars", updated_n_chars), "text", "n_chars"
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty ones are kept; duplicates get the same verdict."""
    return decontamination.drop_contaminated(
        docs, queries.load_benchmark_items(spark, sf_dir)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Empty text yields no tokens; null text yields null ids."""
    return pieces.encode(docs, queries.load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", keep_good),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory for the next."""

    def run_stages() -> DataFrame:
        docs = queries.table(spark, sf_dir, "documents")
        *upstream_stages, (_, final_stage) = STAGES
        for _, stage in upstream_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, run_stages)
