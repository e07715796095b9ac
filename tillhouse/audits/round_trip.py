"""Round-trip audit of the dimensional model: rebuild each sale from the warehouse and compare it with its source.

Both sides are reduced to a 64-bit hash per field. A record has six *field groups* (``part``): the fact's own fields,
and those reached through each of its foreign keys. A sale is shuffled once, with one digest per group. Sales with the
same dimension member and the same source text for it form a *variant*, whose fields are shuffled and compared once.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import CSV_FIELDS, FACT_SALES, TYPED_FIELDS
from tillhouse.operators.frames import build_aggregate_report, union_all
from tillhouse.operators.joins import lookup_join_all, selective_lookup_join
from tillhouse.plans.records import with_cast_columns, is_blank, valid_value_sql
from tillhouse.schema import Table, Tables
from tillhouse.sources.scratch import materialize, run_in_scratch_scope

# The CSV field names in each group, starting with the fact table's own fields.
FieldGroups = Sequence[Sequence[str]]

# Sentinel hash for a blank field.
_BLANK_HASH = "0L"
_DIFF_COLUMNS = ("lost_values", "filled_values", "replaced_values")


def compare_with_source(
    raw_df: DataFrame, rejected_df: DataFrame, warehouse: Tables
) -> DataFrame:
    """Count unchanged, lost, filled and replaced values per CSV field, and report the first differing row.

    ``warehouse`` must be loaded from ``raw_df``, and ``rejected_df`` must hold the records that load quarantined.
    Typed fields are compared by parsed value, and invalid values never match.
    """

    def build_report() -> DataFrame:
        dimension_dfs = {
            link.column: _fields(link.parent, warehouse) for link in FACT_SALES.links
        }
        field_groups = [
            list(_stored_hashes_sql(FACT_SALES)),
            *(df.drop(key).columns for key, df in dimension_dfs.items()),
        ]
        members_df = union_all(
            df.selectExpr(
                f"{index} AS part",
                f"bigint({key}) AS member",
                f"array({', '.join(field_groups[index])}) AS held",
            )
            for index, (key, df) in enumerate(dimension_dfs.items(), 1)
        )
        variants_df = materialize(
            _build_variants(raw_df, rejected_df, warehouse[FACT_SALES], field_groups)
        )
        source_df = selective_lookup_join(
            _hash_field_groups(raw_df, field_groups), variants_df, "origin"
        )
        # The planner sizes an array as a single element, so without the hint it would broadcast oversized dimensions.
        comparison_df = lookup_join_all(
            source_df,
            {("part", "member"): members_df.hint("merge")},
            "left",
            sample_from=variants_df,
        )
        return _summarize_by_field(
            variants_df.filter("part = 0"),
            _find_field_differences(comparison_df, field_groups),
        )

    return run_in_scratch_scope(raw_df.sparkSession, build_report)


def _source_hashes_sql(
    field_names: Sequence[str], typed: Collection[str] = TYPED_FIELDS
) -> str:
    """Build a SQL list of source field hashes, using the cast value for ``typed`` fields and the raw text otherwise."""
    # Invalid values become null, whose hash does not match that of any valid value.
    value_exprs = {
        name: valid_value_sql(name) if name in typed else name for name in field_names
    }
    return ", ".join(
        f"IF({is_blank(name)}, {_BLANK_HASH}, xxhash64({expr}))"
        for name, expr in value_exprs.items()
    )


def _stored_hashes_sql(table: Table) -> dict[str, str]:
    """Map each CSV field stored directly in the table to its SQL hash expression."""
    # Skip the product's price, because the sale's own price takes precedence.
    stored_fields = (
        field
        for field in table.fields
        if field.source in CSV_FIELDS and field.name != "price"
    )
    return {
        field.source: f"IF(string({field.name}) <> '', xxhash64({field.name}), {_BLANK_HASH})"
        for field in stored_fields
    }


def _fields(table: Table, warehouse: Tables) -> DataFrame:
    """Return a dimension's primary key and the hash of each CSV field stored in it or its parent dimensions."""
    hash_exprs = (f"{sql} AS {name}" for name, sql in _stored_hashes_sql(table).items())
    hashed_df = warehouse[table].selectExpr(
        table.primary_key, *(link.column for link in table.links), *hash_exprs
    )
    parent_dfs = {link.column: _fields(link.parent, warehouse) for link in table.links}
    joined_df = lookup_join_all(hashed_df, parent_dfs, "left").drop(*parent_dfs)
    return joined_df.selectExpr(
        *(f"coalesce({name}, {_BLANK_HASH}) AS {name}" for name in joined_df.columns)
    )


def _build_variants(
    raw_df: DataFrame,
    rejected_df: DataFrame,
    facts_df: DataFrame,
    field_groups: FieldGroups,
) -> DataFrame:
    """Return each variant's ``part``, ``member``, ``sales`` count and ``origin`` (first raw row id and field group).

    The fact's field group has no member and stores its hashes in ``own``. That column is null when the fields match
    the source, so all matching sales collapse into one variant.
    """
    source_df = with_cast_columns(raw_df).selectExpr(
        "raw_row_id",
        "source_file",
        "id_read AS source_sale_id",
        f"xxhash64({_source_hashes_sql(field_groups[0])}) AS digest_0",
        *(
            f"xxhash64({_source_hashes_sql(names, typed=())}) AS digest_{index}"
            for index, names in enumerate(field_groups[1:], 1)
        ),
    )
    # Use a sort-merge join: both sides have a row per sale, too many to broadcast however well the files compress.
    sales_df = source_df.join(rejected_df, "raw_row_id", "anti").join(
        facts_df.hint("merge"), list(FACT_SALES.business_key)
    )
    stack_rows = [
        "0, NULL, nullif(digest_0, xxhash64(hashes)), IF(digest_0 = xxhash64(hashes), NULL, hashes)",
        *(
            f"{index}, bigint({link.column}), digest_{index}, NULL"
            for index, link in enumerate(FACT_SALES.links, 1)
        ),
    ]
    return (
        sales_df.selectExpr(
            "*",
            f"array({', '.join(_stored_hashes_sql(FACT_SALES).values())}) AS hashes",
        )
        .selectExpr(
            "raw_row_id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (part, member, digest, own)",
        )
        .groupBy("part", "member", "digest", "own")
        .agg(
            F.expr("count(*) AS sales"),
            F.expr("struct(min(raw_row_id) AS raw_row_id, part) AS origin"),
        )
        .drop("digest")
    )


def _hash_field_groups(raw_df: DataFrame, field_groups: FieldGroups) -> DataFrame:
    """Return one row per record and field group, keyed by ``origin``, with the source field hashes in ``given``."""
    stack_args = ", ".join(
        f"{index}, array({_source_hashes_sql(names)})"
        for index, names in enumerate(field_groups)
    )
    stacked_df = with_cast_columns(raw_df).selectExpr(
        "raw_row_id", f"stack({len(field_groups)}, {stack_args}) AS (part, given)"
    )
    return stacked_df.selectExpr("struct(raw_row_id, part) AS origin", "given")


def _find_field_differences(
    comparison_df: DataFrame, field_groups: FieldGroups
) -> DataFrame:
    """Return one row per variant and mismatched field, counting the variant's sales as lost, filled or replaced."""
    positions_sql = ", ".join(
        f"array({', '.join(str(CSV_FIELDS.index(name)) for name in names)})"
        for names in field_groups
    )
    return (
        comparison_df.filter("part > 0 OR own IS NOT NULL")
        .selectExpr(
            "part",
            "sales",
            "origin.raw_row_id",
            "own",
            "held",
            "posexplode(given) AS (index, given)",
        )
        .withColumn(
            "rebuilt", F.expr(f"coalesce(own[index], held[index], {_BLANK_HASH})")
        )
        .filter("given <> rebuilt")
        .selectExpr(
            f"array({positions_sql})[part][index] AS place",
            f"IF(rebuilt = {_BLANK_HASH}, sales, 0) AS lost_values",
            f"IF(given = {_BLANK_HASH}, sales, 0) AS filled_values",
            f"IF({_BLANK_HASH} IN (given, rebuilt), 0, sales) AS replaced_values",
            "raw_row_id",
        )
    )


def _summarize_by_field(sales_df: DataFrame, differences_df: DataFrame) -> DataFrame:
    """Aggregate the differences per field, in CSV column order. Sales with no difference count as ``same_values``."""
    report_rows = (
        {"place": str(position), "sales": "coalesce(sum(sales), 0)"}
        for position in range(len(CSV_FIELDS))
    )
    count_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("sales", *_DIFF_COLUMNS)
    )
    return (
        union_all(
            [build_aggregate_report(sales_df, report_rows), differences_df], pad=True
        )
        .groupBy("place")
        .agg(*count_exprs, F.expr("min(raw_row_id) AS first_differing_row_id"))
        .repartition(1)
        .sortWithinPartitions("place")
        .selectExpr(
            f"array({', '.join(map(repr, CSV_FIELDS))})[place] AS column_name",
            f"sales - {' - '.join(_DIFF_COLUMNS)} AS same_values",
            *_DIFF_COLUMNS,
            "first_differing_row_id",
        )
    )
