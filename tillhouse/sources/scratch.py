"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = Lock()
_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. A cluster never does, since its executors
    could not see one another's files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tillhouse/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder that is deleted when the enclosing :func:`scratch_scope`, or the application, exits."""
    path = new_folder_path(spark, prefix)
    folder = Location(spark, path)
    folder.make_folder()
    _register_for_cleanup(folder)
    return path


def _register_for_cleanup(folder: Location) -> None:
    folder.remove_on_exit()
    if (registered_folders := _scoped_folders.get()) is not None:
        registered_folders.append(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders and checkpoints on exit. DataFrames that read them must not outlive it."""
    registered_folders: list[Location] = []
    token = _scoped_folders.set(registered_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in registered_folders:
            folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, in ``spark`` if given or else in the same session.

    Downstream steps benefit from column pruning, and the planner gets accurate size statistics.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(spark, rows, create_scratch_folder(spark, "step"))


def run_in_scratch_scope(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build_df`` in its own :func:`scratch_scope` and keep only its result, as a scratch table."""
    folder = create_scratch_folder(spark, "result")
    with scratch_scope():
        return _write_and_read_back(spark, build_df(), folder)


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, which is cheaper than a scratch table if all columns are read back.

    The checkpoint has the same lifetime as a folder from :func:`create_scratch_folder`.
    """
    get_shared_folder(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    _register_for_cleanup(
        Location(
            rows.sparkSession,
            checkpoint_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get(),
        )
    )
    return checkpoint_df
