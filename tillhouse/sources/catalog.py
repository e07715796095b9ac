"""Register stored tables and queries as SQL views named ``namespace.name``."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException

from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.store import TableStore


def _get_absolute_root(store: TableStore) -> str:
    """Return the store's absolute root. Views may be queried from other sessions, so paths cannot be relative."""
    return unquote(Location(store.spark, store.root).uri())


def relation_sql(store: TableStore, table_name: str) -> str:
    """Return a SQL relation over a table's published files. A view that uses it is pinned to that release."""
    paths = store.tables[table_name].paths
    path_glob = paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
    location = f"{_get_absolute_root(store)}/{path_glob}".replace("`", "``")
    return f"parquet.`{location}`"


def view_reads_from_store(store: TableStore, view_name: str) -> bool:
    """Return whether the view exists and reads from a release of this store."""
    spark = store.spark
    try:
        view_ddl = (
            spark.sql(f"SHOW CREATE TABLE {view_name}").first()[0]
            if spark.catalog.tableExists(view_name)
            else ""
        )
        return f"`{_get_absolute_root(store)}/" in view_ddl
    except AnalysisException:
        # A concurrent job is replacing the view.
        return False


def create_views(store: TableStore, queries: Mapping[str, str]) -> None:
    """Create or replace a view for each ``namespace.name``, creating any missing namespaces first."""
    spark = store.spark
    for namespace in sorted({name.partition(".")[0] for name in queries}):
        location = f"{_get_absolute_root(store)}/_catalog/{namespace}".replace(
            "\\", "\\\\"
        ).replace("'", "\\'")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION '{location}'")
    statements = (
        f"CREATE OR REPLACE VIEW {name} AS {query}" for name, query in queries.items()
    )
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in statements)
    )
