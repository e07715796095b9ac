"""Strict parsing of integers, decimals and dates from strings.

Spark's casts are too permissive (``7.0`` as an integer outside ANSI mode, non-ASCII digits, control
characters as padding), so a regex validates the input and the cast only converts it. Invalid values never
raise, and results do not depend on the session's ANSI mode or time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import Bounds

# Accepted formats. Each may be surrounded by ASCII whitespace.
_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_MONTH_DAY_YEAR_PATTERN = r"(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})"

# Decimals that can be cast without normalisation.
_PLAIN_DECIMAL_PATTERN = r"[+-]?\d{1,19}+(?:\.\d{0,19}+)?"
# A digit count that exceeds the precision and scale of every decimal type.
_BEYOND_PRECISION = 40


def _anchor_pattern(pattern: str) -> str:
    return rf"r'^\s*+{pattern}\s*+\z'"


def _normalise_decimal_sql(column: str) -> str:
    """Build SQL that rewrites a decimal in the compact form ``0.<digits>e<magnitude>``, which casts to the same value.

    A direct cast would reject a large exponent or take minutes to process it, even when the mantissa offsets it.
    """

    def extract_sql(pattern: str) -> str:
        return f"regexp_extract({column}, r'{pattern}')"

    sign, mantissa, fraction, exponent = map(
        extract_sql, (r"^\s*(-?)", r"([\d.]+)", r"\.(\d*)", r"[eE](\S+)")
    )
    digits = f"trim(LEADING '0' FROM replace({mantissa}, '.'))"
    magnitude = f"coalesce(try_cast({exponent} AS double), 0) + length({digits}) - length({fraction})"
    clamped_magnitude = f"IF({digits} = '', 0, int(greatest(-{_BEYOND_PRECISION}, least({magnitude}, {_BEYOND_PRECISION}))))"
    return f"concat({sign}, '0.', left({digits}, {_BEYOND_PRECISION}), 'e', {clamped_magnitude})"


def _get_pattern_and_cast(column: str, data_type: str) -> tuple[str, str]:
    """Return the regex for a type's standard format and the SQL that casts a matching string."""
    if data_type == "date":
        iso_date = f"regexp_replace({column}, {_anchor_pattern(_MONTH_DAY_YEAR_PATTERN)}, '$3-$1-$2')"
        return _MONTH_DAY_YEAR_PATTERN, f"try_cast({iso_date} AS date)"
    if data_type in ("smallint", "int", "bigint"):
        return _INTEGER_PATTERN, f"try_cast({column} AS {data_type})"
    if data_type.startswith("decimal"):
        return _PLAIN_DECIMAL_PATTERN, f"try_cast({column} AS {data_type})"
    raise ValueError(f"no text format is defined for {data_type}")


def parse(column: str, data_type: str, bounds: Bounds | None = None) -> Column:
    """Parse a string column as ``data_type``; return null if it is blank, malformed, too large or outside ``bounds``.

    Decimals are rounded half away from zero before the bounds check. Dates are month/day/year.
    """

    def build_when_clause(pattern: str, cast_sql: str) -> str:
        validated_sql = (
            f"CASE WHEN {bounds.condition(cast_sql)} THEN {cast_sql} END"
            if bounds
            else cast_sql
        )
        return f"WHEN {column} RLIKE {_anchor_pattern(pattern)} THEN {validated_sql}"

    when_clauses = build_when_clause(*_get_pattern_and_cast(column, data_type))
    if data_type.startswith("decimal"):
        when_clauses += " " + build_when_clause(
            _DECIMAL_PATTERN,
            f"try_cast({_normalise_decimal_sql(column)} AS {data_type})",
        )
    return F.expr(f"CASE {when_clauses} END")
