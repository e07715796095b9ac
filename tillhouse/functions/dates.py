"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return F.expr(f"year({date}) * 10000 + month({date}) * 100 + day({date})")


def calendar_parts(date: str, *parts: str) -> list[Column]:
    """Extract date parts as smallint columns. Supports year, quarter, month, day and day_of_week (Monday is 1)."""
    extract_fields = {"day_of_week": "dayofweek_iso"}
    return [
        F.expr(
            f"smallint(extract({extract_fields.get(part, part)} FROM {date})) AS {part}"
        )
        for part in parts
    ]


def month_index(date: str) -> Column:
    """Return the months since January of year 0, so that subtracting two indexes counts calendar months."""
    return F.expr(f"year({date}) * 12 + month({date}) - 1")


def month_start(index: str) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.expr(f"add_months(DATE'0001-01-01', {index} - 12)")


def year_and_month(index: str) -> list[Column]:
    """Split a :func:`month_index` into ``year`` and ``month`` columns."""
    return [
        F.expr(f"smallint(floor({index} / 12)) AS year"),
        F.expr(f"smallint(pmod({index}, 12) + 1) AS month"),
    ]


def week_start(date: str) -> Column:
    """Return the Monday on or before the date."""
    return F.expr(f"date_sub({date}, weekday({date}))")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = 86_400_000_000
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"
    )
