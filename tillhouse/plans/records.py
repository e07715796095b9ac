"""Parse and validate the string fields of raw records.

A typed field is *blank*, *unparseable* (reported as ``unreadable``), *out of range* or *valid*. Unparseable and
out-of-range values are *invalid*. Only a valid field yields a non-null value.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse
from tillhouse.functions.text import any_null, natural_key, non_blank
from tillhouse.model import NATURAL_KEYS, TYPED_FIELDS
from tillhouse.operators.frames import build_aggregate_report

LINEAGE_COLUMNS = ("raw_row_id", "source_file", "source_row_number")


def has_both_categories() -> Column:
    """Return a condition that is true when both categories are non-blank, as required to define a product."""
    return non_blank("product_category", "pet_category")


def _values(source_columns: Iterable[str]) -> dict[str, Column]:
    """Map each typed field or natural key in ``source_columns`` to the expression that computes it."""
    value_exprs = {}
    for name in source_columns:
        if field := TYPED_FIELDS.get(name):
            value_exprs[name] = parse(name, field.type, field.bounds)
        elif name in NATURAL_KEYS:
            value_exprs[name] = natural_key(NATURAL_KEYS[name])
    return value_exprs


def with_parsed_values(raw_df: DataFrame, source_columns: Iterable[str]) -> DataFrame:
    """Replace each typed field in ``source_columns`` with its parsed value, and add any natural keys listed."""
    value_exprs = _values(source_columns)
    return raw_df.withColumns(value_exprs) if value_exprs else raw_df


def parse_valid_records(raw_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Replace the given typed fields with their parsed values, keeping only records in which all are valid."""
    value_exprs = _values(fields)
    # The generator blocks predicate pushdown. Spark would push the filter below a projection and parse twice.
    generator_expr = F.stack(F.lit(1), *value_exprs.values()).alias(*value_exprs)
    return raw_df.select(
        F.expr(f"* EXCEPT ({', '.join(value_exprs)})"), generator_expr
    ).filter(~any_null(*value_exprs))


def with_cast_columns(
    raw_df: DataFrame, fields: Iterable[str] = TYPED_FIELDS
) -> DataFrame:
    """Add a ``<field>_read`` column with each typed field's parsed value, without applying range checks.

    The four ``is_*`` functions and :func:`valid_value_sql` build SQL over the result. The predicates are never
    null, and are true if any of the given fields matches.
    """
    return raw_df.withColumns(
        {f"{name}_read": parse(name, TYPED_FIELDS[name].type) for name in fields}
    )


def _any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def is_blank(*fields: str) -> str:
    return _any_of(f"({name} <> '') IS NOT TRUE" for name in fields)


def is_unparseable(*fields: str) -> str:
    return _any_of(f"{name}_read IS NULL AND NOT {is_blank(name)}" for name in fields)


def is_out_of_range(*fields: str) -> str:
    field_bounds = ((name, TYPED_FIELDS[name].bounds) for name in fields)
    return _any_of(
        bounds.condition(f"{name}_read") + " IS FALSE"
        for name, bounds in field_bounds
        if bounds
    )


def is_invalid(*fields: str) -> str:
    return _any_of([is_unparseable(*fields), is_out_of_range(*fields)])


def valid_value_sql(field: str) -> str:
    return f"IF({is_out_of_range(field)}, NULL, {field}_read)"


def _invalid_names_sql(fields: Iterable[str]) -> str:
    name_exprs = (f"IF({is_invalid(name)}, '{name}', NULL)" for name in fields)
    return f"concat_ws(',', {', '.join(name_exprs)})"


def typed_records(raw_df: DataFrame) -> DataFrame:
    """Return each record's fifteen typed values and a comma-separated list of its invalid fields."""
    value_exprs = (f"{valid_value_sql(name)} AS {name}" for name in TYPED_FIELDS)
    return with_cast_columns(raw_df).selectExpr(
        "raw_row_id",
        *value_exprs,
        f"{_invalid_names_sql(TYPED_FIELDS)} AS invalid_fields",
    )


def invalid_fields_sql(fields: Collection[str]) -> str:
    """Build SQL listing the ``column_name``, ``raw_value`` and ``problem`` of each invalid field (null if none)."""
    error_exprs = (
        f"""CASE WHEN {is_invalid(name)} THEN ('{name}' AS column_name, {name} AS raw_value,
            IF({name}_read IS NULL, 'unreadable', 'out_of_range') AS problem) END"""
        for name in fields
    )
    return f"CASE WHEN {is_invalid(*fields)} THEN array_except(array({', '.join(error_exprs)}), array(NULL)) END"


def invalid_values(
    raw_df: DataFrame, fields: Collection[str] = TYPED_FIELDS
) -> DataFrame:
    """Return one row per invalid value in the given fields, with its lineage, column, raw value and ``problem``."""
    return with_cast_columns(raw_df, fields).selectExpr(
        *LINEAGE_COLUMNS, f"inline({invalid_fields_sql(fields)})"
    )


def build_cast_summary(raw_df: DataFrame) -> DataFrame:
    """For each typed field, count the records in each validation state and report the first invalid row ID."""
    row_specs = (
        {
            "column_name": f"'{name}'",
            "blank_values": f"count_if({is_blank(name)})",
            "unreadable_values": f"count_if({is_unparseable(name)})",
            "out_of_range_values": f"count_if({is_out_of_range(name)})",
            "valid_values": f"count({valid_value_sql(name)})",
            "first_invalid_row_id": f"min(IF({is_invalid(name)}, raw_row_id, NULL))",
        }
        for name in TYPED_FIELDS
    )
    return build_aggregate_report(with_cast_columns(raw_df), row_specs)
