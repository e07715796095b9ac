"""Small helpers for assembling DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``pad``, missing columns are filled with nulls."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=pad)
    return result_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed a few rows in the query plan, so that their size is known and reading them needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_rows(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return one row per DataFrame, with its name in ``label_col`` and its row count in ``count_col``."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.expr(f"count(*) AS {count_col}"))
        for name, df in dfs.items()
    )


def build_aggregate_report(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Build a report in one pass. Each of ``row_specs`` maps column names to SQL aggregates and produces one row.

    With ``by``, the rows are repeated for every group. Without it, they are returned even if ``df`` is empty.
    """
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in spec.items()) + ")"
        for spec in row_specs
    )
    aggregated_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(structs)}) AS _lines")
    )
    return aggregated_df.selectExpr(*by, "inline_outer(_lines)")


def highest_key(df: DataFrame) -> int:
    """Return the maximum value of the first column, or 0 if there is none."""
    return df.selectExpr(f"coalesce(max({df.columns[0]}), 0)").collect()[0][0]
