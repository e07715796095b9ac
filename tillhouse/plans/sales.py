"""Derive sales from raw records and assign a rejection reason to the remaining records.

A record is *complete* if its four ids, date, quantity and total are valid. It *qualifies* if its product is also
defined by a record in the same file. Qualifying records are deduplicated by file and id, keeping the first as the sale.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_key
from tillhouse.model import (
    DIM_DATE,
    DIM_PET_CATEGORY,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    FACT_SALES,
)
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.joins import fits_broadcast, lookup_join, selective_lookup_join
from tillhouse.plans.dimensions import (
    select_table_columns,
    get_first_records,
    with_parent_keys,
)
from tillhouse.plans.records import (
    LINEAGE_COLUMNS,
    has_both_categories,
    with_cast_columns,
    invalid_fields_sql,
    is_blank,
    is_invalid,
    valid_value_sql,
    parse_valid_records,
    with_parsed_values,
)
from tillhouse.schema import Table, Tables
from tillhouse.sources.scratch import materialize

SALE_IDS = ("id", "sale_customer_id", "sale_seller_id", "sale_product_id")
SALE_VALUES = ("sale_date", "sale_quantity", "sale_total_price")
_SALE_FIELDS = (*SALE_IDS, *SALE_VALUES, "product_price")


def get_complete_records(raw: DataFrame) -> DataFrame:
    """Return the complete records, with the sale fields parsed and the store's natural key added."""
    return with_parsed_values(
        parse_valid_records(raw, (*SALE_IDS, *SALE_VALUES)),
        ("product_price", "store_natural_key"),
    )


def defined_products(raw: DataFrame) -> DataFrame:
    """Return the ``source_file`` and ``sale_product_id`` of every product defined in the raw records."""
    return get_first_records(raw, DIM_PRODUCT)


def sales(raw: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Return each sale's ``source_file``, ``id`` and ``raw_row_id``, plus ``columns`` from its record or product."""
    record_columns = (
        name
        for name in (*FACT_SALES.source_key, "raw_row_id", *columns)
        if name not in products.columns
    )
    complete = get_complete_records(raw).select(
        *DIM_PRODUCT.source_key, *record_columns
    )
    # Without a broadcast the lookup join reads its input twice, so materialize it to avoid parsing twice.
    return _get_first_qualifying_records(
        complete if fits_broadcast(products) else materialize(complete),
        products,
        *columns,
    )


def _get_first_qualifying_records(
    complete: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    key = FACT_SALES.source_key
    qualifying = lookup_join(complete, products, DIM_PRODUCT.source_key)
    return deduplicate_by_key(
        qualifying.select(*key, "raw_row_id", *columns), key, "raw_row_id"
    )


def facts(records: DataFrame, dimensions: Tables) -> DataFrame:
    """Build fact rows from :meth:`ParsedRecords.complete`, with ``raw_row_id`` but no surrogate key yet.

    The unit price comes from the record, not the product dimension. The total is copied, never recomputed.
    """
    parents = {
        link.parent: dimensions[link.parent]
        for link in FACT_SALES.links
        if link.parent is not DIM_DATE
    }
    keyed_records = with_parent_keys(records, parents).withColumn(
        "date_key", date_key("sale_date")
    )
    qualifying = select_table_columns(
        keyed_records.filter("product_key IS NOT NULL"), FACT_SALES, "raw_row_id"
    )
    return deduplicate_by_key(qualifying, FACT_SALES.business_key, "raw_row_id")


class ParsedRecords:
    """The sale fields a load needs, parsed in one scan of the raw table and materialized as a narrow scratch table.

    Also captures the invalid values of the typed fields in ``reported``. With ``whole_rejects``, incomplete
    records retain all their raw columns, as required by :meth:`rejected`.
    """

    DIMENSIONS = (DIM_DATE, DIM_PRODUCT_CATEGORY, DIM_PET_CATEGORY)

    def __init__(
        self,
        raw: DataFrame,
        reported: Collection[str] = (),
        *,
        whole_rejects: bool = True,
    ) -> None:
        fault_sql = f"""CASE
            WHEN {is_blank(*SALE_IDS)} THEN 'blank_id' WHEN {is_invalid(*SALE_IDS)} THEN 'invalid_id'
            WHEN {is_blank(*SALE_VALUES)} THEN 'blank_value' WHEN {is_invalid(*SALE_VALUES)} THEN 'invalid_value'
            END AS fault"""
        parsed = with_cast_columns(
            with_parsed_values(raw, ["store_natural_key"]), (*_SALE_FIELDS, *reported)
        ).selectExpr("*", fault_sql)
        self._raw = raw
        self.rows = materialize(
            parsed.selectExpr(
                *LINEAGE_COLUMNS,
                *(f"{valid_value_sql(name)} AS {name}" for name in _SALE_FIELDS),
                *("store_natural_key", "product_category", "pet_category", "fault"),
                *(
                    [
                        f"IF(fault IS NULL, NULL, struct({', '.join(raw.columns)})) AS record"
                    ]
                    if whole_rejects
                    else []
                ),
                *([f"{invalid_fields_sql(reported)} AS invalid"] if reported else []),
            )
        )

    def complete(self) -> DataFrame:
        """Return the complete records, projected to ``raw_row_id`` and the columns the fact table needs."""
        return self.rows.filter("fault IS NULL").select(
            "raw_row_id", *FACT_SALES.needed_sources
        )

    def member_records(self, table: Table) -> DataFrame:
        """Return the equivalent of :func:`tillhouse.plans.dimensions.member_records` for a table in ``DIMENSIONS``."""
        if table is DIM_DATE:
            return self.rows.select("sale_date").dropna().distinct()
        return get_first_records(self.rows, table)

    def defined_products(self) -> DataFrame:
        """Return the equivalent of :func:`defined_products` from the parsed records."""
        return (
            self.rows.filter(has_both_categories())
            .select(*DIM_PRODUCT.source_key)
            .dropna()
            .distinct()
        )

    def sales(self, products: DataFrame, *columns: str) -> DataFrame:
        """Return the equivalent of :func:`sales` from the parsed records."""
        return _get_first_qualifying_records(self.complete(), products, *columns)

    def invalid_values(self) -> DataFrame:
        """Return the equivalent of :func:`tillhouse.plans.records.invalid_values` for the reported fields."""
        return self.rows.selectExpr(*LINEAGE_COLUMNS, "inline(invalid)")

    def rejected(self, products: DataFrame, accepted: DataFrame) -> DataFrame:
        """Return every full record whose ``raw_row_id`` is not in ``accepted``, with the first applicable ``reason``.

        Only rejected records that are complete need to be fetched from the raw table, which is not shuffled.
        """
        product_lookup = products.selectExpr(*DIM_PRODUCT.source_key, "true AS defined")
        reason_sql = """CASE WHEN fault IN ('blank_id', 'invalid_id') THEN fault WHEN defined IS NULL THEN 'no_product'
            ELSE coalesce(fault, 'repeated_id') END AS reason"""
        key_columns = "raw_row_id", *DIM_PRODUCT.source_key
        complete_rejects = (
            self.complete().select(*key_columns).join(accepted, "raw_row_id", "anti")
        )
        incomplete_rejects = self.rows.filter("fault IS NOT NULL").select(
            *key_columns, "fault", "record"
        )
        rejects = materialize(
            incomplete_rejects.unionByName(complete_rejects, allowMissingColumns=True)
        )

        def select_with_reason(condition: str, column: str) -> DataFrame:
            return lookup_join(
                rejects.filter(condition),
                product_lookup,
                DIM_PRODUCT.source_key,
                "left",
            ).selectExpr(column, reason_sql)

        fetched_rejects = selective_lookup_join(
            self._raw,
            materialize(select_with_reason("fault IS NULL", "raw_row_id")),
            "raw_row_id",
        )
        return select_with_reason("fault IS NOT NULL", "record.*").unionByName(
            fetched_rejects
        )
