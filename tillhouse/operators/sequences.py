"""Per-group sequence gaps and medians, computed without processing a large group in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_group_totals

# Maximum values per block. Positive 32-bit integers span at most 32,768 blocks.
_BLOCK = 65_536


def find_sequence_gaps(df: DataFrame, group_col: str, sequence_col: str) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each run of missing integers between 1 and the group's maximum."""
    blocks_df = (
        df.filter(f"{sequence_col} >= 1")
        .groupBy(group_col, F.expr(f"{sequence_col} div {_BLOCK} AS block"))
        .agg(F.expr(f"sort_array(collect_set({sequence_col})) AS numbers"))
    )
    within_df = blocks_df.selectExpr(
        group_col,
        """inline(transform(slice(numbers, 2, size(numbers)),
            (number, place) -> named_struct('previous', numbers[place], 'present', number)))""",
    )
    between_df = blocks_df.selectExpr(
        group_col, "block", "numbers[0] AS present", "element_at(numbers, -1) AS last"
    ).selectExpr(
        group_col,
        f"lag(last, 1, 0) OVER (PARTITION BY {group_col} ORDER BY block) AS previous",
        "present",
    )
    gaps_df = within_df.unionByName(between_df).filter("present - previous > 1")
    return gaps_df.selectExpr(
        group_col, "previous + 1 AS gap_start", "present - 1 AS gap_end"
    )


def compute_lower_medians(
    df: DataFrame, group_col: str, value_col: str, block_width: int
) -> DataFrame:
    """Return the exact lower ``median`` of each non-null group: the value at ascending rank ceil(n / 2).

    Equal values are pre-aggregated into counts. ``block_width`` is the range of values that one task then sorts.
    """
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL").groupBy(group_col, value_col).count()
    )
    ranked_df = with_group_totals(
        counts_df,
        F.col("count"),
        group_col,
        F.expr(f"floor({value_col} / {block_width})"),
        [value_col],
    )
    median_rank = "(group_total + 1) div 2"
    return ranked_df.filter(
        f"running_total - count < {median_rank} AND {median_rank} <= running_total"
    ).selectExpr(group_col, f"{value_col} AS median")
