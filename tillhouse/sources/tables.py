"""Readers for the tables in a data directory, each a Parquet file or directory named ``<name>.parquet``.

* ``landing_lines``: files pending staging, one row per line.
* ``raw_sales``: staged records.
* ``prior_dim_*`` and ``prior_fact_sales``: a legacy warehouse migrated from storage that enforced no constraints.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import RAW_SALES, WAREHOUSE_TABLES
from tillhouse.schema import Table
from tillhouse.sources.store import TableStore

PRIOR_PREFIX = "prior_"
LINES_DDL = "file_name string, line_no bigint, line_text string"


class Warehouse(Mapping[Table, DataFrame]):
    """Mapping of the nine warehouse tables to DataFrames, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[Table], DataFrame]) -> None:
        self._open = cache(open_table)

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in WAREHOUSE_TABLES:
            raise KeyError(table)
        return self._open(table)

    def __iter__(self) -> Iterator[Table]:
        return iter(WAREHOUSE_TABLES)

    def __len__(self) -> int:
        return len(WAREHOUSE_TABLES)


def prior_ddl(table: Table) -> str:
    """Return the table's DDL schema in the legacy warehouse, where all numeric keys and ids are ``bigint``."""
    bigint_columns = {
        field.name
        for field in table.fields
        if field.type == "int" and field.name.endswith(("_key", "_id"))
    }
    return ", ".join(
        f"{field.name} {'bigint' if field.name in bigint_columns else field.type}"
        for field in table.fields
    )


def _read(spark: SparkSession, data_dir: str, name: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(f"{data_dir}/{name}.parquet")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the files pending staging."""
    return _read(spark, data_dir, "landing_lines", LINES_DDL)


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged sales records."""
    return _read(spark, data_dir, RAW_SALES.name, RAW_SALES.ddl)


def read_prior_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the legacy warehouse from the ``prior_*`` tables."""
    return Warehouse(
        lambda table: _read(
            spark, data_dir, PRIOR_PREFIX + table.name, prior_ddl(table)
        )
    )


def with_stored_names(report_df: DataFrame) -> DataFrame:
    """Map a report's ``table_name`` values to the physical table names used in a data directory."""
    prefix_expr = f"IF(table_name = '{RAW_SALES.name}', '', '{PRIOR_PREFIX}')"
    return report_df.withColumn(
        "table_name", F.expr(f"concat({prefix_expr}, table_name)")
    )


def read_published_warehouse(store: TableStore) -> Warehouse:
    """Read a snapshot of the warehouse at the store's current release, isolated from later releases."""
    tables = store.tables
    return Warehouse(lambda table: store.open(tables[table.name]))
