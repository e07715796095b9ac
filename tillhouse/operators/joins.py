"""Equi-joins that handle skewed join keys. Null keys never match."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import any_null
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.scratch import materialize

JoinKey = str | tuple[str, ...]

SAMPLE_FRACTION = 0.001
ROWS_PER_SLICE = 100_000
# Caps the broadcast list of hot keys. Any key past the cap is joined unsalted and holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
TILE_SIDE = 512
# Bloom filter size in 64-bit words, which caps its broadcast. The false positive rate is 2% at 30 million keys.
FILTER_WORDS = 1 << 22


def _get_key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``, so Spark broadcasts it."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(df) <= threshold


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: JoinKey, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per key. See :func:`lookup_join_all`."""
    return lookup_join_all(rows, {on: lookup_df}, how)


def lookup_join_all(
    rows: DataFrame,
    tables: Mapping[JoinKey, DataFrame],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to several lookup tables, each on columns of ``rows``; ``how`` is inner, left, semi or anti.

    Small tables are broadcast, so skew does not affect them. For the others, a single sample of ``rows``
    identifies the hot keys, and only those are salted. Sampling affects only the partitioning: every row
    is joined. If ``rows`` is expensive to compute, pass a stored table with the same hot keys as
    ``sample_from``.
    """
    joined_df, sample_df = rows, None
    for key, lookup_df in tables.items():
        on = _get_key_columns(key)
        if fits_broadcast(lookup_df):
            joined_df = joined_df.join(lookup_df, on, how)
            continue
        if sample_df is None:
            key_cols = sorted(
                {column for join_key in tables for column in _get_key_columns(join_key)}
            )
            keys_df = (rows if sample_from is None else sample_from).select(*key_cols)
            sample_df = materialize(keys_df.sample(fraction=SAMPLE_FRACTION, seed=0))
        joined_df = _salted_join(joined_df, lookup_df, on, how, sample_df)
    return joined_df


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: list[str], how: str, sample_df: DataFrame
) -> DataFrame:
    """Join by spreading each hot key's rows across salt buckets and replicating its lookup row to every bucket."""
    hot_keys_df = (
        sample_df.groupBy(*on)
        .agg(
            F.expr(
                f"int(ceil(count(*) / {SAMPLE_FRACTION * ROWS_PER_SLICE})) AS _slices"
            )
        )
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys_df.collect()
    if not hot_keys:
        return rows.join(lookup_df, on, how)

    # Match keys as structs, whose comparison is null-safe, so that skewed null keys are salted too.
    key_expr = f"struct({', '.join(on)}) AS _key"
    buckets_df = F.broadcast(
        create_literal_df(rows.sparkSession, hot_keys, hot_keys_df.schema).selectExpr(
            key_expr, "_slices"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.selectExpr("*", key_expr)
            .join(buckets_df, "_key", "left")
            .selectExpr(*df.columns, salt_expr)
        )

    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is stable across retries.
    salted_df = add_salt(
        rows, "pmod(spark_partition_id(), coalesce(_slices, 1)) AS _salt"
    )
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def selective_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join wide rows with unique keys to a stored table that contains few of those keys.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that
    pass the filter are shuffled.
    """
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, on, how)
    word_index = f"pmod(xxhash64({on}), {FILTER_WORDS}) AS _word"
    bitmask = (
        "("
        + " | ".join(f"shiftleft(1L, hash({on}, {seed}))" for seed in range(4))
        + ")"
    )
    bloom_filter_df = lookup_df.groupBy(F.expr(word_index)).agg(
        F.expr(f"bit_or{bitmask} AS _bits")
    )
    probed_df = rows.selectExpr("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    might_match = F.expr(f"coalesce(_bits, 0) & {bitmask} = {bitmask}")
    joined_df = (
        probed_df.filter(might_match).drop("_word", "_bits").join(lookup_df, on, how)
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        probed_df.filter(~might_match).drop("_word", "_bits"), allowMissingColumns=True
    )


def repartition_by_keys(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Hash-partition rows by key across all shuffle partitions, ahead of a step with high fan-out.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def tiled_join(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join.

    The matches for a hot key are split into tiles of about ``TILE_SIDE`` rows per side, which are distributed
    across tasks. Each input is read twice.
    """
    return _join_tiles(left_df, right_df, on, "true").drop("_left_tile", "_right_tile")


def tiled_self_join(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each unordered pair of distinct rows that share a join key.

    The result has the key columns, plus the remaining columns as structs ``a`` < ``b``. Only the
    :func:`tiled_join` tiles on or above the diagonal are computed.
    """
    value_cols = ", ".join(column for column in rows.columns if column not in on)
    left_df, right_df = (
        rows.selectExpr(*on, f"struct({value_cols}) AS {side}") for side in "ab"
    )
    pairs_df = _join_tiles(left_df, right_df, on, "_left_tile <= _right_tile").filter(
        "_left_tile < _right_tile OR a < b"
    )
    return pairs_df.selectExpr(*on, "least(a, b) AS a", "greatest(a, b) AS b")


def _join_tiles(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], tile_filter: str
) -> DataFrame:
    keys_df = left_df.selectExpr(*on, "true AS _left").unionByName(
        right_df.selectExpr(*on, "false AS _left")
    )
    hot_keys_df = materialize(
        keys_df.groupBy(*on)
        .agg(
            F.expr(f"ceil(count_if(_left) / {TILE_SIDE}) AS _left_tiles"),
            F.expr(f"ceil(count_if(NOT _left) / {TILE_SIDE}) AS _right_tiles"),
        )
        .filter("_left_tiles > 1 OR _right_tiles > 1")
    )
    key_cols = [*on, "_left_tile", "_right_tile"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled_df = lookup_join(
            df.filter(~any_null(*on)), hot_keys_df, tuple(on), "left"
        ).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), greatest({side}_tiles, 1)) AS {side}_tile",
            f"explode(sequence(0L, greatest({other_side}_tiles, 1) - 1)) AS {other_side}_tile",
        )
        # Pack the join keys into one struct so the optimizer cannot rewrite them and trigger another shuffle.
        tile_key = F.struct(*key_cols).cast(
            tiled_df.select(*key_cols).schema.toNullable()
        )
        return repartition_by_keys(
            tiled_df.filter(tile_filter).withColumn("_tile", tile_key), "_tile"
        )

    # Force a sort-merge join even if one side is small, because the output must be distributed across tasks.
    right_tiles_df = (
        partition_by_tile(right_df, "_right", "_left").drop(*key_cols).hint("merge")
    )
    return (
        partition_by_tile(left_df, "_left", "_right")
        .join(right_tiles_df, "_tile")
        .drop("_tile")
    )
