"""String expressions. *Blank* means null or the empty string; whitespace is not blank."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_blank(*columns: str) -> Column:
    """Return true when none of the columns is blank. Never evaluates to null, and supports predicate pushdown."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL AND {column} <> ''" for column in columns)
    )


def any_null(*columns: str) -> Column:
    """Return true when at least one of the columns is null."""
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))


def blank_to_null(column: str) -> Column:
    """Replace empty strings with null."""
    return F.expr(f"nullif({column}, '')")


def normalise_for_matching(column: str) -> Column:
    """Trim surrounding spaces and lowercase A-Z; return null if the result is empty.

    Non-ASCII letters keep their case, so that matches do not depend on the locale or Unicode version.
    """
    lowercase_sql = (
        f"translate(trim({column}), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return F.expr(f"CASE WHEN trim({column}) <> '' THEN {lowercase_sql} END")


def natural_key(columns: Iterable[str]) -> Column:
    """Return the hex MD5 of the columns joined by ``|``. Nulls become '', and values are not trimmed or escaped."""
    return F.expr(f"md5(array_join(array({', '.join(columns)}), '|', ''))")


def check_status(passed: Column) -> Column:
    """Return a check's ``status`` column: PASS when ``passed`` is true, otherwise FAIL."""
    return F.when(passed, "PASS").otherwise("FAIL").alias("status")
