"""Deterministic, size-bounded sampling of labelled rows for model training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize, scratch_scope


def collect_training_sample(
    df: DataFrame, size_expr: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect distinct, untruncated rows in hash order, up to ``max_rows`` and ``max_bytes``.

    ``size_expr`` is a SQL expression for a row's size in bytes. Rows larger than a quarter of ``max_bytes`` are
    skipped so that they cannot dominate the sample. The result is independent of the input partitioning.
    """
    with scratch_scope():
        hashed_df = df.selectExpr(
            "*", "xxhash64(*) AS lot", f"{size_expr} AS size"
        ).filter(F.col("size") <= max_bytes // 4)
        hashed_df = materialize(hashed_df)
        total_bytes, cutoff_hash = 0, None
        for row_hash, row_bytes in (
            hashed_df.select("lot", "size")
            .distinct()
            .orderBy("lot")
            .limit(max_rows)
            .collect()
        ):
            if (total_bytes := total_bytes + row_bytes) <= max_bytes:
                cutoff_hash = row_hash
        sample = (
            hashed_df.filter(F.col("lot") <= F.lit(cutoff_hash))
            .dropDuplicates(["lot"])
            .toArrow()
        )
    return sample.sort_by("lot").drop_columns(["lot", "size"])
