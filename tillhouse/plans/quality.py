"""The fourteen standard data quality checks and the row count reports. Failed checks are reported, not raised."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.functions.text import any_null, check_status
from tillhouse.model import FACT_SALES
from tillhouse.operators.constraints import ForeignKeys, count_duplicate_keys
from tillhouse.operators.frames import count_rows, union_all
from tillhouse.plans import marts
from tillhouse.schema import Tables

QUALITY_REPORT = "report_quality"

ROW_COUNT_CHECK = "raw_to_fact_row_count"
_NULL_FOREIGN_KEY_CHECK = "fact_required_links_are_not_null"
_ORPHAN_CHECKS = {fk: f"fact_orphan_{fk.column}s" for fk in FACT_SALES.links}
_ENTITIES = (
    model.DIM_CUSTOMER,
    model.DIM_SELLER,
    model.DIM_PRODUCT,
    model.DIM_STORE,
    model.DIM_SUPPLIER,
)
_DUPLICATE_CHECKS = {
    FACT_SALES: "fact_business_key_duplicates",
    **{table: f"{table.name}_business_key_duplicates" for table in _ENTITIES},
    **dict.fromkeys(
        (model.DIM_PRODUCT_CATEGORY, model.DIM_PET_CATEGORY), "dim_category_duplicates"
    ),
}
CHECKS = frozenset(
    {
        ROW_COUNT_CHECK,
        _NULL_FOREIGN_KEY_CHECK,
        *_ORPHAN_CHECKS.values(),
        *_DUPLICATE_CHECKS.values(),
    }
)

# Label for each dimension in the row count reports.
MEMBER_NAMES = {
    model.DIM_CUSTOMER: "customers",
    model.DIM_SELLER: "sellers",
    model.DIM_PRODUCT: "products",
    model.DIM_STORE: "stores",
    model.DIM_SUPPLIER: "suppliers",
    model.DIM_PRODUCT_CATEGORY: "product_categories",
    model.DIM_PET_CATEGORY: "pet_categories",
}


def count_table_rows(raw_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Count the rows in the raw and fact tables, labelled with their catalog names."""
    return count_rows(
        {marts.RAW_VIEW: raw_df, f"dw.{FACT_SALES.name}": facts_df},
        "table_name",
        "row_count",
    )


def rows_per_file(raw_df: DataFrame) -> DataFrame:
    """Count the records loaded from each source file, sorted by file name."""
    return (
        raw_df.groupBy("source_file")
        .agg(F.expr("count(*) AS rows_loaded"))
        .orderBy("source_file")
    )


def count_dimension_members(warehouse: Tables) -> DataFrame:
    """Count the members of each dimension except the date dimension."""
    return count_rows(
        {name: warehouse[table] for table, name in MEMBER_NAMES.items()},
        "object_name",
        "count",
    )


def _check_row_counts(raw_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    tagged_df = raw_df.selectExpr("true AS is_raw").union(facts_df.selectExpr("false"))
    counts_df = tagged_df.selectExpr(
        "count_if(is_raw) AS raw", "count_if(NOT is_raw) AS fact"
    )
    return counts_df.select(
        F.expr(f"'{ROW_COUNT_CHECK}' AS check_name"),
        check_status(F.expr("raw = fact")),
        F.expr("concat('raw=', raw, ', fact=', fact) AS details"),
    )


def _check_zero_count(
    counts_df: DataFrame, check_name_expr: str, count_column: str
) -> DataFrame:
    """Build report rows for checks that pass when ``count_column`` is 0. ``check_name_expr`` is a SQL expression."""
    return counts_df.select(
        F.expr(f"{check_name_expr} AS check_name"),
        check_status(F.expr(f"{count_column} = 0")),
        F.expr(f"concat('{count_column}=', {count_column}) AS details"),
    )


def _build_case_sql(column: str, mapping: Mapping[str, str]) -> str:
    return (
        f"CASE {column} "
        + " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in mapping.items())
        + " END"
    )


def quality_report(
    raw_df: DataFrame, warehouse: Tables, checks: Collection[str] = CHECKS
) -> DataFrame:
    """Return ``check_name``, ``status`` and ``details`` for the given checks (all by default), sorted by name.

    A fact with a null foreign key counts as an orphan, and the duplicate checks use null-safe equality.
    """
    if unknown_checks := set(checks) - CHECKS:
        raise ValueError(f"unknown checks: {sorted(unknown_checks)}")
    facts_df, report_dfs = warehouse[FACT_SALES], []

    if ROW_COUNT_CHECK in checks:
        report_dfs.append(_check_row_counts(raw_df, facts_df))

    if _NULL_FOREIGN_KEY_CHECK in checks:
        null_fk_df = facts_df.filter(any_null(*(fk.column for fk in FACT_SALES.links)))
        report_dfs.append(
            _check_zero_count(
                null_fk_df.selectExpr("count(*) AS bad_rows"),
                repr(_NULL_FOREIGN_KEY_CHECK),
                "bad_rows",
            )
        )

    if orphan_checks := {
        fk: name for fk, name in _ORPHAN_CHECKS.items() if name in checks
    }:
        orphan_counts_df = (
            ForeignKeys(warehouse, list(orphan_checks))
            .violations()
            .selectExpr("*", "violations + null_rows AS orphans")
        )
        check_name_expr = _build_case_sql(
            "column_name", {fk.column: name for fk, name in orphan_checks.items()}
        )
        report_dfs.append(
            _check_zero_count(orphan_counts_df, check_name_expr, "orphans")
        )

    if duplicate_checks := {
        table: name for table, name in _DUPLICATE_CHECKS.items() if name in checks
    }:
        check_name_expr = _build_case_sql(
            "table_name", {table.name: name for table, name in duplicate_checks.items()}
        )
        duplicate_counts_df = (
            count_duplicate_keys(
                {table: warehouse[table] for table in duplicate_checks},
                ["business"],
                nulls_match=True,
            )
            .groupBy(F.expr(f"{check_name_expr} AS name"))
            .agg(F.expr("sum(duplicate_keys) AS duplicate_keys"))
        )
        report_dfs.append(
            _check_zero_count(duplicate_counts_df, "name", "duplicate_keys")
        )

    # The report has at most fourteen rows, so sort in one partition to avoid the sampling pass of a global sort.
    return union_all(report_dfs).repartition(1).sortWithinPartitions("check_name")


def build_verification_reports(
    raw_df: DataFrame, warehouse: Tables
) -> dict[str, DataFrame]:
    """Build the post-load reports, keyed by table name: row counts, quality checks and top categories."""
    return {
        "report_row_counts": count_table_rows(raw_df, warehouse[FACT_SALES]),
        "report_rows_per_file": rows_per_file(raw_df),
        QUALITY_REPORT: quality_report(raw_df, warehouse),
        "report_top_categories": marts.top_categories(
            marts.sales_by_category(warehouse)
        ),
    }
