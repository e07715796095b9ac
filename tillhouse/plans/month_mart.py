"""A materialized monthly mart that is updated incrementally, without rescanning the facts.

A ledger table tracks each source file's contribution to each month. When a file is loaded, its previous ledger
entries are subtracted from the mart and its new ones are added, so late-arriving and corrected sales need no
special handling and updates are idempotent.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.measures import MEASURE_TYPES, measure_totals, sales_measures
from tillhouse.model import FACT_SALES
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import sales, star
from tillhouse.schema import Tables
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore

MONTH_MART = "mart_sales_by_month"
LEDGER = "mart_sales_by_month_and_file"


def _build_ledger_entries(
    df: DataFrame, date_column: str, amount_column: str
) -> DataFrame:
    return df.groupBy("source_file", *calendar_parts(date_column, "year", "month")).agg(
        *sales_measures(amount_column)
    )


def _aggregate_by_month(entries_df: DataFrame) -> DataFrame:
    return (
        entries_df.groupBy("year", "month")
        .agg(*measure_totals())
        .filter("sales_count > 0")
    )


def build_month_mart(store: TableStore, warehouse: Tables) -> None:
    """Publish the mart and its ledger for all dated facts of a warehouse."""
    dated_facts_df = star.with_date(warehouse[FACT_SALES], warehouse)
    ledger_version = store.write(
        LEDGER, _build_ledger_entries(dated_facts_df, "full_date", "sale_total_amount")
    )
    store.publish(
        {
            LEDGER: ledger_version,
            MONTH_MART: store.write(
                MONTH_MART, _aggregate_by_month(store.open(ledger_version))
            ),
        }
    )


def update_month_mart(store: TableStore, raw_df: DataFrame) -> DataFrame:
    """Subtract the previous contributions of the batch's source files and add their current sales.

    Returns the updated mart, with each month's previous count in ``sales_count_before``.
    """
    previous_mart_df = store.read(MONTH_MART)
    source_files_df = raw_df.select("source_file").distinct()
    sales_df = sales.sales(raw_df, sales.defined_products(raw_df), *sales.SALE_VALUES)
    additions_df = materialize(
        _build_ledger_entries(sales_df, "sale_date", "sale_total_price")
    )
    retractions_df = lookup_join(
        store.read(LEDGER), source_files_df, "source_file", "semi"
    ).selectExpr("year", "month", *(f"-{name} AS {name}" for name in MEASURE_TYPES))
    ledger_version, mart_version = run_concurrently(
        store.spark,
        lambda: store.swap_rows(LEDGER, source_files_df, additions_df),
        lambda: store.write(
            MONTH_MART,
            _aggregate_by_month(
                union_all(
                    [previous_mart_df, retractions_df, additions_df.drop("source_file")]
                )
            ),
        ),
    )
    store.publish({LEDGER: ledger_version, MONTH_MART: mart_version})
    previous_counts_df = previous_mart_df.selectExpr(
        "year", "month", "sales_count AS sales_count_before"
    )
    return (
        store.read(MONTH_MART)
        .join(previous_counts_df, ["year", "month"], "left")
        .fillna(0, ["sales_count_before"])
    )
