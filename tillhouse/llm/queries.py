"""Predefined jobs that run the corpus operators on a data folder. Each is a function of ``(spark, data_dir)``.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    decontamination,
    main_text,
    near_duplicates,
    pieces,
    quality,
    sharding,
    substrings,
    toxicity,
    url_filter,
)
from tillhouse.llm.frames import materialize_result
from tillhouse.llm.lattice import Vocabulary
from tillhouse.llm.shingles import SimilarityConfig

BLOCKED_URLS = "net/", "example.com/de/"
ALLOWED_URLS = "example.net/en/", "org/fr/"
NUM_SHARDS = 256
TOXICITY_THRESHOLD = 0.3
MODEL_NAME = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, split into questions and answers."""
    return decontamination.split_questions_and_answers(
        table(spark, data_dir, "benchmark")
    )


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load the given SentencePiece model, or the default model from ``TOKENIZER_DIR``."""
    return Vocabulary.load(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, falling back to the verdicts of its aliases."""
    pages = table(spark, data_dir, "pages")
    rules = url_filter.build_url_rules(spark, block=BLOCKED_URLS, allow=ALLOWED_URLS)
    classified_df = url_filter.classify_urls(
        pages.select("page_id", "url"), rules, url_filter.extract_page_links(pages)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot and a shard."""
    return sharding.with_shards(
        table(spark, data_dir, "documents").select("doc_id", "n_chars"), NUM_SHARDS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.with_main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, its quality score from the label model, and whether it is kept."""
    signals = materialize_result(
        spark, lambda: quality.with_signals(_texts(spark, data_dir)).drop("text")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.with_quality_verdicts(signals).select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether it round-trips."""
    return pieces.encode(
        _texts(spark, data_dir), load_vocabulary(model_file), verify=True
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding a quarter of the labels out of training."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    docs = _texts(spark, data_dir)
    tagger = toxicity.fit_tagger(
        docs,
        table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~is_held_out),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.with_toxicity(docs, tagger)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, returning each document's removed word count and a digest of the remaining words."""
    deduplicated_df = substrings.remove_repeated_passages(
        _texts(spark, data_dir), window=20
    )
    remaining_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, at 85% of three-word shingles, and whether it is the one kept."""
    groups = near_duplicates.find_near_duplicate_groups(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=3, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is contaminated, and the benchmark items it contains."""
    items = load_benchmark_items(spark, data_dir)
    return decontamination.with_benchmark_matches(_texts(spark, data_dir), items).drop(
        "text"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")
