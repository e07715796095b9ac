"""Pre-load profiling of the raw table: column statistics, dependencies, cardinalities, hot keys and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import distinct_sketch, sketch_merge_bucket
from tillhouse.model import CSV_FIELDS, NATURAL_KEYS
from tillhouse.operators.frames import (
    create_literal_df,
    build_aggregate_report,
    union_all,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_group_totals
from tillhouse.plans import dimensions
from tillhouse.plans.quality import MEMBER_NAMES
from tillhouse.plans.records import LINEAGE_COLUMNS, with_parsed_values
from tillhouse.sources.scratch import checkpoint_rows

DETERMINANTS = ("sale_customer_id", "sale_seller_id", "sale_product_id")


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return each CSV field's null and empty counts, plus the cardinality, max length and mode of its other values."""
    values_df = raw_df.selectExpr(
        f"posexplode(array({', '.join(CSV_FIELDS)})) AS (field, value)"
    )
    counts_df = values_df.groupBy("field", "value").count()
    all_fields_df = create_literal_df(
        raw_df.sparkSession,
        ((index, None, 0) for index in range(len(CSV_FIELDS))),
        counts_df.schema,
    )
    non_blank_filter = "FILTER (WHERE value <> '')"
    return (
        counts_df.union(all_fields_df)
        .groupBy("field")
        .agg(
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_values"),
            F.expr("sum(IF(value = '', count, 0)) AS empty_values"),
            F.expr(f"count(*) {non_blank_filter} AS distinct_values"),
            F.expr(f"max(length(value)) {non_blank_filter} AS max_length"),
            F.expr(f"min(struct(-count AS rarity, value)) {non_blank_filter} AS top"),
        )
        .selectExpr(
            f"array{CSV_FIELDS}[field] AS column_name",
            "* EXCEPT (field, top)",
            "top.value AS top_value",
            "coalesce(-top.rarity, 0) AS top_count",
        )
    )


def profile_functional_dependencies(raw_df: DataFrame) -> DataFrame:
    """Measure how consistently each file-scoped id determines every other field.

    A member is tested if it has at least two non-blank values for the field, and conflicts if those values differ.
    Strings are compared by their 64-bit hashes, which can be aggregated without sorting the records.
    """
    hash_exprs = (
        f"IF({name} <> '', xxhash64({name}), NULL) AS {name}_hash"
        for name in CSV_FIELDS
    )
    conflict_flags = (
        F.expr(
            f"IF(count({name}_hash) > 1, min({name}_hash) <> max({name}_hash), NULL) AS {name}"
        )
        for name in CSV_FIELDS
    )
    member_conflicts_df = (
        with_parsed_values(raw_df.selectExpr("*", *hash_exprs), DETERMINANTS)
        .selectExpr(
            "*", f"posexplode(array({', '.join(DETERMINANTS)})) AS (kind, member)"
        )
        .filter("member IS NOT NULL")
        .groupBy("member", "kind", "source_file")
        .agg(*conflict_flags)
    )
    all_determinants_df = create_literal_df(
        raw_df.sparkSession, ([index] for index in range(len(DETERMINANTS))), "kind int"
    )
    report_rows = (
        {
            "column_name": f"'{name}'",
            "tested_members": f"count({name})",
            "conflicting_members": f"count_if({name})",
        }
        for name in CSV_FIELDS
    )
    return (
        build_aggregate_report(
            union_all([member_conflicts_df, all_determinants_df], pad=True),
            report_rows,
            by=["kind"],
        )
        .selectExpr(
            f"array{DETERMINANTS}[kind] AS determinant",
            "* EXCEPT (kind)",
            "try_divide(tested_members - conflicting_members, tested_members) AS consistency",
        )
        .filter("determinant <> column_name")
    )


def estimate_dimension_sizes(raw_df: DataFrame) -> DataFrame:
    """Estimate each dimension's row count with HyperLogLog sketches, without shuffling business keys."""
    key_hashes_df = union_all(
        dimensions.candidates(raw_df, table).selectExpr(
            f"{index} AS dimension",
            f"xxhash64({', '.join(table.source_key)}) AS member",
        )
        for index, table in enumerate(MEMBER_NAMES)
    )
    sketches_df = key_hashes_df.groupBy("dimension", sketch_merge_bucket()).agg(
        distinct_sketch("member").alias("sketch")
    )
    estimate_template = "coalesce(hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE dimension = {})), 0)"
    report_rows = (
        {"object_name": f"'{name}'", "estimated_count": estimate_template.format(index)}
        for index, name in enumerate(MEMBER_NAMES.values())
    )
    return build_aggregate_report(sketches_df, report_rows)


def find_heavy_hitters(raw_df: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the stores, suppliers and files with at least ``min_percent`` of the records, with exact counts."""
    stack_args = "'store', store_natural_key, 'supplier', supplier_natural_key, 'file', source_file"
    return (
        with_parsed_values(raw_df, NATURAL_KEYS)
        .selectExpr(f"stack(3, {stack_args}) AS (entity, key_value)")
        .groupBy("entity", "key_value")
        .agg(F.expr("count(*) AS estimated_records"))
        .filter(f"estimated_records * 100 >= {min_percent * raw_df.count()}")
    )


def sample_per_file(raw_df: DataFrame, one_in_n: int = 50) -> DataFrame:
    """Sample ``ceil(records / one_in_n)`` records from each file, taking those with the lowest lineage MD5.

    Each file's sample is deterministic and independent of other files. ``sample_weight`` is the number of records
    that each sampled record represents.
    """
    hashed_df = raw_df.selectExpr(
        *LINEAGE_COLUMNS, "md5(concat(source_file, '|', source_row_number)) AS draw"
    )
    # To sort fewer rows, pre-filter to twice the sampling fraction of the hash range, which almost always contains
    # the sample. Files with too few rows below the threshold fall back to a full sort.
    below_threshold = f"draw < '{min(2 * 16**8 // one_in_n, 16**8 - 1):08x}'"
    file_counts_df = hashed_df.groupBy("source_file").agg(
        F.expr("count(*) AS records"),
        F.expr(f"(count(*) + {one_in_n - 1}) div {one_in_n} AS wanted"),
        F.expr(f"count_if({below_threshold}) AS low"),
    )
    candidates_df = checkpoint_rows(
        lookup_join(hashed_df, file_counts_df, "source_file").filter(
            f"{below_threshold} OR low < wanted"
        )
    )
    ranked_df = with_group_totals(
        candidates_df,
        F.lit(1),
        "source_file",
        F.expr("left(draw, 5)"),
        ["draw", "raw_row_id"],
    )
    return ranked_df.filter("running_total <= wanted").selectExpr(
        *LINEAGE_COLUMNS, "records / wanted AS sample_weight"
    )
