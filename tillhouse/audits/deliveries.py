"""Audits for incomplete and duplicate file deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import CSV_FIELDS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import find_sequence_gaps
from tillhouse.plans.records import parse_valid_records
from tillhouse.sources.scratch import materialize


def sale_id_gaps(raw_df: DataFrame) -> DataFrame:
    """Return the ranges of sale IDs missing from each file. IDs should be consecutive, starting at 1."""
    gaps_df = find_sequence_gaps(
        parse_valid_records(raw_df, ["id"]), "source_file", "id"
    )
    return gaps_df.selectExpr("*", "bigint(gap_end) - gap_start + 1 AS missing_ids")


def find_duplicate_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return files that duplicate a previously imported file: the same records with the same counts, in any order.

    A file's fingerprint is its record count and the sums of two differently seeded 64-bit hashes of its records.
    Summing avoids sorting or moving a file to one partition, and 128 bits make accidental collisions negligible.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in CSV_FIELDS)
    hash_sums = {
        f"hash_sum_{seed}": f"sum(CAST(xxhash64({seed}, {hash_args}) AS decimal(28,0)))"
        for seed in (1, 2)
    }
    fingerprint_columns = ("record_count", *hash_sums)
    files_df = materialize(
        raw_df.groupBy("source_file").agg(
            F.expr("min(imported_at) AS imported_at"),
            F.expr("count(*) AS record_count"),
            *(F.expr(f"{sql} AS {name}") for name, sql in hash_sums.items()),
        )
    )
    originals_df = (
        files_df.groupBy(*fingerprint_columns)
        .agg(
            F.expr(
                "min(struct(imported_at, source_file)).source_file AS original_file"
            ),
            F.expr("count(*) AS files"),
        )
        .filter("files > 1")
    )
    duplicates_df = lookup_join(files_df, originals_df, fingerprint_columns).filter(
        "source_file <> original_file"
    )
    return duplicates_df.select("source_file", "original_file", "record_count")
