"""Row numbers and running totals that avoid processing a whole table or large group in one task.

Rows are split into consecutive ordered ranges. Each range is summed independently, and the total of the
preceding ranges is added as an offset to the running total within each range.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.sources.scratch import checkpoint_rows

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


class SortedRows:
    """Globally sorted rows, split into as many range partitions as their size requires.

    Range boundaries are sampled, so the ranges are checkpointed: every later pass, and every task
    retried after executor loss, sees the same rows in the same range.

    If ``order_by`` is empty, the rows are neither shuffled nor sorted, and each existing partition is a range.

    The methods return column expressions to select from the ``rows`` attribute.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[Column | str]) -> None:
        partitioned_df = (
            rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
            if order_by
            else rows
        )
        self.rows = checkpoint_rows(
            partitioned_df.selectExpr(
                "*",
                "spark_partition_id() AS _range",
                f"monotonically_increasing_id() % {1 << _ROW_BITS} AS _row",
            )
        )

    def position(self) -> Column:
        """Return the global row number, starting at 1."""
        return self._in_earlier_ranges(F.lit(1)) + F.expr("_row + 1")

    def running_total(self, value: Column) -> Column:
        """Return the cumulative sum of ``value``, including the current row."""
        running_window = (
            Window.partitionBy("_range")
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._in_earlier_ranges(value) + F.sum(value).over(running_window)

    def _in_earlier_ranges(self, value: Column) -> Column:
        """Return the sum of ``value`` over all preceding ranges. Collects one total per range to the driver."""
        if self.rows.filter("_range > 0").isEmpty():
            return F.lit(0)
        range_totals_df = self.rows.groupBy("_range").agg(F.sum(value))
        totals = dict(range_totals_df.collect())
        ordered_totals = (
            totals.get(index) or 0 for index in range(max(totals, default=0))
        )
        # One JSON literal, constant-folded into an array, is far cheaper to build than thousands of literals.
        offsets_json = json.dumps(
            list(accumulate(ordered_totals, initial=0)), default=str
        )
        return F.get(
            F.from_json(
                F.lit(offsets_json), ArrayType(range_totals_df.schema[1].dataType)
            ),
            "_range",
        )


def with_row_number(
    rows: DataFrame, output_col: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Prepend consecutive row numbers starting at ``after + 1``. An empty ``order_by`` keeps the existing order."""
    sorted_rows = SortedRows(rows, order_by)
    return sorted_rows.rows.select(
        (sorted_rows.position() + after).alias(output_col), *rows.columns
    )


def with_group_totals(
    rows: DataFrame,
    value: Column,
    group_col: str,
    block: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value`` within each group, and ``group_total``.

    ``block`` splits a group into ranges and must be non-decreasing in ``order_by`` order, e.g. the leading digits
    of the first sort column. A task then holds one block's rows, or one row per block, but never a whole group.
    Neither ``group_col`` nor ``block`` may be null.
    """
    blocked_df = rows.withColumns({"_block": block, "_value": value})
    group_window = Window.partitionBy(group_col).orderBy("_block")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocked_df.groupBy(group_col, "_block")
        .agg(F.sum("_value").alias("_sum"))
        .withColumns(
            {
                "_earlier": F.sum("_sum").over(group_window) - F.col("_sum"),
                "group_total": F.sum("_sum").over(full_group_window),
            }
        )
    )
    block_window = (
        Window.partitionBy(group_col, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_earlier") + F.sum("_value").over(block_window)
    return blocked_df.join(offsets_df, [group_col, "_block"]).select(
        *rows.columns, running_total.alias("running_total"), "group_total"
    )
