"""Built-in jobs that run on a data folder (see :mod:`tillhouse.sources.tables`).

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``, the root of a table store, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from tillhouse.jobs import (
    analytics,
    audits,
    ingest,
    learning,
    loads,
    marts,
    quality,
    streams,
)
from tillhouse.jobs.registry import JOBS

__all__ = [
    "JOBS",
    "analytics",
    "audits",
    "ingest",
    "learning",
    "loads",
    "marts",
    "quality",
    "streams",
]
