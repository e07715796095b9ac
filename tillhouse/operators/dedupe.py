"""Row deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` for each key. Its nulls are not filled from other rows.

    ``order_by`` must not be null, and rows that tie on it must be exact duplicates. This uses an aggregate rather
    than a window, so each task shuffles at most one row per key regardless of skew.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    first_row = F.min_by(F.expr(f"struct({', '.join(value_cols)})"), order_by).alias(
        "_winner"
    )
    output_cols = [
        column if column in key_cols else f"_winner.{column}" for column in df.columns
    ]
    return df.groupBy(*key_cols).agg(first_row).selectExpr(*output_cols)
