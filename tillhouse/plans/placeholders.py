"""Backfill placeholder dimension members for null or orphaned foreign keys, so that joins do not drop sales."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.measures import measure_totals, sales_measures
from tillhouse.model import DIM_DATE, DIM_PRODUCT, FACT_SALES, LINKS
from tillhouse.operators.constraints import ConstraintViolation, ForeignKeys
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.plans import marts
from tillhouse.plans.refresh import Load
from tillhouse.schema import Link, Table, Tables
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableStore

ADDED_MEMBERS = "report_added_members"


def backfill_members(store: TableStore, warehouse: Tables) -> DataFrame:
    """Publish a copy of the warehouse, and its views, in which every foreign key matches a dimension member.

    Each key missing from its dimension gets a placeholder member. Null foreign keys map to one unknown member per
    dimension, which takes the highest unused negative key. Returns each added member with its sales totals. Nothing
    is published unless all foreign keys resolve and both marts count every fact.
    """
    load = Load(store)
    with scratch_scope():
        added_df = union_all(
            _backfill_references(load, warehouse, FACT_SALES, warehouse[FACT_SALES])
        )
        repaired_warehouse = load.outcome()
        write_report = partial(
            load.write,
            ADDED_MEMBERS,
            partial(_with_sales, added_df, repaired_warehouse),
        )
        run_concurrently(
            store.spark,
            write_report,
            partial(_check_links, repaired_warehouse),
            partial(_check_marts, repaired_warehouse),
        )
    load.publish()
    marts.publish_views(store)
    return store.read(ADDED_MEMBERS)


def _backfill_references(
    load: Load, warehouse: Tables, table: Table, df: DataFrame
) -> list[DataFrame]:
    """Recursively backfill parent tables, write the table with null foreign keys filled, and return added members."""

    def backfill_parent(fk: Link) -> tuple[Column, list[DataFrame]]:
        members_df = warehouse[fk.parent]
        key_column = fk.column
        missing_keys_df = materialize(
            df.select(key_column).distinct().join(members_df, key_column, "anti")
        )
        filled_key = F.coalesce(
            key_column,
            F.lit(
                _find_unused_negative_key(
                    members_df.select(key_column).union(missing_keys_df)
                )
            ),
        )
        placeholders_df = _build_placeholder_members(
            missing_keys_df.select(
                F.col(key_column).alias("missing_key"), filled_key.alias(key_column)
            ),
            fk.parent,
        )
        report_df = placeholders_df.selectExpr(
            f"'{fk.parent.name}' AS table_name",
            "bigint(missing_key) AS missing_key",
            f"bigint({key_column}) AS member_key",
            "full_date" if fk.parent is DIM_DATE else "date(NULL) AS full_date",
        )
        return filled_key, [
            report_df,
            *_backfill_references(
                load,
                warehouse,
                fk.parent,
                members_df.union(placeholders_df.to(members_df.schema)),
            ),
        ]

    results = run_concurrently(
        load.store.spark, *(partial(backfill_parent, fk) for fk in table.links)
    )
    fk_exprs = {
        fk.column: expr for fk, (expr, _) in zip(table.links, results, strict=True)
    }
    load.write(table.name, lambda: df.withColumns(fk_exprs) if fk_exprs else df)
    return [report_df for _, report_dfs in results for report_df in report_dfs]


def _find_unused_negative_key(used_keys_df: DataFrame) -> int:
    """Return the highest unused negative key, which is either -1 or one less than an existing key."""
    negative_keys_df = used_keys_df.toDF("key").filter("key < 0")
    candidates_df = create_literal_df(
        used_keys_df.sparkSession, [(-1,)], "key bigint"
    ).union(negative_keys_df.selectExpr("try_subtract(key, 1)"))
    return (
        candidates_df.join(negative_keys_df, "key", "anti").agg(F.max("key")).first()[0]
    )


def _build_placeholder_members(keys_df: DataFrame, table: Table) -> DataFrame:
    """Build members with a synthetic business key and null attributes; derive dates from valid yyyyMMdd keys."""
    if table is DIM_DATE:
        date_expr = "try_cast(printf('%04d-%d-%d', date_key div 10000, date_key div 100 % 100, date_key % 100) AS date)"
        dates_df = keys_df.selectExpr(
            "*",
            f"IF(date_key BETWEEN 10101 AND 99991231, {date_expr}, NULL) AS full_date",
        )
        return dates_df.select("*", *calendar_parts("full_date", *table.columns[2:]))
    name_column, *numeric_columns = table.business_key
    key_exprs = {
        name_column: f"'(missing ' || {table.primary_key} || ')'",
        **dict.fromkeys(numeric_columns, "0"),
    }
    attribute_exprs = (
        f"CAST({key_exprs.get(field.name, 'NULL')} AS {field.type}) AS {field.name}"
        for field in table.fields[1:]
    )
    return keys_df.selectExpr("*", *attribute_exprs)


def _with_sales(added: DataFrame, warehouse: Tables) -> DataFrame:
    facts_df = warehouse[FACT_SALES]
    product_sales_df = (
        facts_df.groupBy("product_key")
        .agg(*sales_measures())
        .join(warehouse[DIM_PRODUCT], "product_key")
    )
    measures = "sales_count", "total_sales_amount"

    def select_member_measures(fk: Link) -> DataFrame:
        sales_df = facts_df.selectExpr(
            "*", "1 AS sales_count", "sale_total_amount AS total_sales_amount"
        )
        key_exprs = (
            f"'{fk.parent.name}' AS table_name",
            f"bigint({fk.column}) AS member_key",
        )
        return (sales_df if fk.child is FACT_SALES else product_sales_df).selectExpr(
            *key_exprs, *measures
        )

    totals_df = (
        union_all(map(select_member_measures, LINKS))
        .groupBy("table_name", "member_key")
        .agg(*measure_totals(*measures))
    )
    return (
        added.join(totals_df, ["table_name", "member_key"], "left")
        .select(*added.columns, *measures)
        .fillna(0, measures)
    )


def _check_links(warehouse: Tables) -> None:
    if (
        failures := ForeignKeys(warehouse, LINKS)
        .violations()
        .filter("violations + null_rows > 0")
        .collect()
    ):
        raise ConstraintViolation(failures)


def _check_marts(warehouse: Tables) -> None:
    counts_df = union_all(
        build_mart(warehouse).selectExpr(
            f"'{build_mart.__name__}' AS mart",
            "coalesce(sum(sales_count), 0) AS sales_count",
        )
        for build_mart in (marts.sales_by_month, marts.sales_by_category)
    )
    if failures := counts_df.filter(
        F.col("sales_count") != warehouse[FACT_SALES].count()
    ).collect():
        raise ConstraintViolation(failures)
