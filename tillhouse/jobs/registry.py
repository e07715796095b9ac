"""The list of jobs."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import apply_query_defaults

Job = Callable[..., DataFrame]
JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List a function in ``JOBS``, and have it :func:`~tillhouse.session.tune` the session that it is given."""

    @wraps(function)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return function(apply_query_defaults(spark), *args, **kwargs)

    JOBS[function.__name__] = run
    return run
