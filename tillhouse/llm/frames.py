"""DataFrame helpers shared by the corpus operators: applying Arrow UDFs, adding columns and materializing results."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.words import PART_BYTES, slice_texts_by_bytes
from tillhouse.sources.scratch import run_in_scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column,
    *other_cols: Column,
    part_bytes: int = PART_BYTES,
) -> Column:
    """Apply ``func`` to the columns as an Arrow UDF, in chunks of about ``part_bytes``. Texts are never split."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in slice_texts_by_bytes(arrays[0], part_bytes):
                yield func(*(array[chunk] for array in arrays))

    # Mark the UDF nondeterministic so the optimiser does not evaluate it once for a filter and again for the result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        text_col, *other_cols
    )


def to_valid_utf8(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = f"_{uuid4().hex}"
    packed_df = df.withColumn(temp_name, struct_col)
    return packed_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in packed_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def pack_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all input columns into the struct ``row`` to avoid name collisions with ``working_cols``."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_columns(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Undo :func:`pack_columns`, retaining the working columns named in ``keep_cols``."""
    temp_names = {column: f"_{uuid4().hex}" for column in keep_cols}
    unpacked_df = df.select(
        "row.*", *(F.col(column).alias(name) for column, name in temp_names.items())
    )
    return unpacked_df.withColumns(
        {column: F.col(name) for column, name in temp_names.items()}
    ).drop(*temp_names.values())


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation and persist only its final result, as a table in the shared directory.

    Shuffle files are released after each step, and scratch tables after the last step.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        return run_in_scratch_scope(spark, compute)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
