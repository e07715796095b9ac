"""Erase the personally identifiable information (PII) of lapsed buyers.

Lapsed buyers are identified from row keys, dates and e-mail hashes, in scratch space that is deleted afterwards.
Each table is written once, with the PII already erased, so no intermediate copy of it remains.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalise_for_matching
from tillhouse.model import DIM_CUSTOMER, FACT_SALES, RAW_SALES
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, selective_lookup_join
from tillhouse.plans import star
from tillhouse.plans.records import with_parsed_values
from tillhouse.plans.refresh import Load
from tillhouse.schema import Table, Tables
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableStore

ERASED_ROWS = "report_erased_rows"
PII_COLUMNS = ("first_name", "last_name", "email", "postal_code", "pet_name")
_PII_COLUMNS_BY_TABLE = {
    DIM_CUSTOMER: PII_COLUMNS,
    RAW_SALES: [DIM_CUSTOMER.sources[column] for column in PII_COLUMNS],
}


def erase_lapsed_buyer_pii(
    store: TableStore, raw: DataFrame, warehouse: Tables, cutoff_date: date
) -> DataFrame:
    """Null out the ``PII_COLUMNS`` of lapsed buyers in the raw and customer tables, and publish both atomically.

    Rows in either table belong to the same buyer if their normalised e-mail addresses match; a row without one is
    treated as a separate buyer. A buyer is lapsed if they have no record or fact dated on or after ``cutoff_date``.
    Returns the key, ``erased`` flag and PII columns of every published row. Earlier releases are not modified.
    """
    load = Load(store)
    tables = {RAW_SALES: raw, DIM_CUSTOMER: warehouse[DIM_CUSTOMER]}
    with scratch_scope():
        lapsed_rows = load.write(
            ERASED_ROWS, lambda: _find_lapsed_buyer_rows(raw, warehouse, cutoff_date)
        )

    def with_erased_flag(table: Table, df: DataFrame) -> DataFrame:
        lapsed_keys = lapsed_rows.filter(f"table_name = '{table.name}'")
        lapsed_keys = lapsed_keys.selectExpr(
            f"row_key AS {table.primary_key}", "true AS erased"
        )
        return selective_lookup_join(df, lapsed_keys, table.primary_key, "left").fillna(
            False, "erased"
        )

    def erase_pii(table: Table) -> DataFrame:
        masked_columns = {
            column: F.expr(f"IF(erased, NULL, {column})")
            for column in _PII_COLUMNS_BY_TABLE[table]
        }
        return (
            with_erased_flag(table, tables[table])
            .withColumns(masked_columns)
            .select(*tables[table].columns)
        )

    load.written |= store.write_all({table.name: erase_pii(table) for table in tables})
    load.publish()
    return union_all(
        with_erased_flag(table, store.read(table.name))
        .select(
            F.lit(table.name),
            table.primary_key,
            "erased",
            *_PII_COLUMNS_BY_TABLE[table],
        )
        .toDF("table_name", "row_key", "erased", *PII_COLUMNS)
        for table in tables
    )


def _find_lapsed_buyer_rows(
    raw: DataFrame, warehouse: Tables, cutoff_date: date
) -> DataFrame:
    """Return the ``table_name`` and ``row_key`` of every row that belongs to a lapsed buyer."""

    def select_activity(
        table: Table, df: DataFrame, email_column: str, is_recent: Column
    ) -> DataFrame:
        email_hash = F.unhex(F.sha2(normalise_for_matching(email_column), 256))
        selected = df.select(
            F.lit(table.name), table.primary_key, email_hash, is_recent.eqNullSafe(True)
        )
        return selected.toDF("table_name", "row_key", "buyer", "recent")

    recent_dates = star.get_dates(warehouse).filter(F.col("full_date") >= cutoff_date)
    recent_facts = lookup_join(
        warehouse[FACT_SALES].select("date_key", "customer_key"),
        recent_dates,
        "date_key",
        "semi",
    )
    active_customers = recent_facts.selectExpr(
        "customer_key", "true AS recent"
    ).distinct()
    raw_activity = select_activity(
        RAW_SALES,
        with_parsed_values(raw, ["sale_date"]),
        "customer_email",
        F.col("sale_date") >= cutoff_date,
    )
    customers = warehouse[DIM_CUSTOMER].join(active_customers, "customer_key", "left")
    activity = materialize(
        raw_activity.union(
            select_activity(DIM_CUSTOMER, customers, "email", F.col("recent"))
        )
    )
    active_buyers = activity.filter("recent").select("buyer").distinct()
    return lookup_join(
        activity.filter("NOT recent"), active_buyers, "buyer", "anti"
    ).select("table_name", "row_key")
