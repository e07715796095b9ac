"""Reference queries for job results, written in plain DuckDB SQL over the tables in a data directory.

The queries in ``sql/<module>/`` favour obvious correctness over speed, and the tests compare each job with its
reference query. They build on the common table expressions (CTEs) in ``sql/shared/``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from tillhouse.jobs.registry import JOBS
from tillhouse.plans.quality import CHECKS

_SQL_DIR = files(__package__) / "sql"
# In dependency order: each CTE may reference earlier ones.
_SHARED_CTES = (
    "landing_records",
    "landing_files",
    "staged_records",
    "raw_values",
    "typed_values",
    "typed_records",
    "defining_records",
    "sale_records",
    "wide_facts",
    "category_totals",
    "fact_links",
    "dimension_members",
)
# In queries that stage files, the staged records shadow the raw table.
_STAGED_AS_RAW_CTE = "raw_sales AS (SELECT *, NULL AS imported_at FROM staged_records)"


def _get_sql_path(job_name: str) -> Traversable:
    module = JOBS[job_name].__module__.rpartition(".")[2]
    return _SQL_DIR / module / f"{job_name}.sql"


def has_plain_sql(job_name: str) -> bool:
    """Return whether the job has a reference query; jobs with approximate, learned or non-unique results do not."""
    return job_name in CHECKS or _get_sql_path(job_name).is_file()


def load_plain_sql(job_name: str) -> str:
    """Return the self-contained reference query for a job."""
    if job_name in CHECKS:
        return f"SELECT * FROM (\n{load_plain_sql('quality_report')}\n) WHERE check_name = '{job_name}'"
    return with_shared_ctes(_get_sql_path(job_name).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on."""
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
            if name == "staged_records":
                ctes.insert(0, _STAGED_AS_RAW_CTE)
            ctes.insert(0, f"{name} AS (\n{body})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query
