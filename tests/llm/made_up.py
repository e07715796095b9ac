"""Text and DataFrame generators for the corpus tests. All words and documents are synthetic."""

import random
import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "pé", "ra", "sö", "ti", "vu", "wa", "zo")
VOCABULARY = [
    "".join(parts) for length in (2, 3) for parts in product(SYLLABLES, repeat=length)
]
# Column names that the operators use internally, and names that need quoting in SQL.
CONFLICTING_COLUMNS = (
    "row",
    "owner",
    "runs",
    "node",
    "label",
    "digest",
    "address",
    "message",
    "_key",
    "a.b",
    "odd `name`",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "😀 É é\u00a0x \x1f\0 \v\f end\r\n",
    "x" * 50_000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int | str, length: int) -> str:
    """Generate sentences of synthetic words, mixing in short words to mimic natural language."""
    rng, words = random.Random(seed), []
    for position in range(length):
        word = rng.choice(SYLLABLES if rng.random() < 0.25 else VOCABULARY)
        words.append(
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int | str, num_replacements: int) -> str:
    """Replace randomly chosen words with tokens unique to the seed and position."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def create_documents_df(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string"), *extra_columns
    )


def assert_columns_preserved(rows: list) -> None:
    """Assert that the conflicting columns are unchanged and that no column name is duplicated."""
    assert rows and len(set(rows[0].__fields__)) == len(rows[0])
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
