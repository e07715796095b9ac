"""Export the warehouse as one denormalized table for reporting tools that cannot join."""

from pyspark.sql import DataFrame

from tillhouse import model
from tillhouse.operators.joins import lookup_join_all
from tillhouse.plans import star
from tillhouse.schema import Table, Tables
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableStore

FLAT_SALES = "flat_sales"

_MEASURES = ("sale_quantity", "unit_price", "sale_total_amount")
# Maps output column names to source attributes for each dimension, in output column order.
_ATTRIBUTES = {
    model.DIM_DATE: {"full_date": "full_date"},
    model.DIM_CUSTOMER: {"customer_email": "email", "customer_country": "country"},
    model.DIM_SELLER: {"seller_email": "email"},
    model.DIM_STORE: {"store_name": "store_name", "store_country": "country"},
    model.DIM_PRODUCT: {"product_name": "product_name", "brand": "brand"},
    model.DIM_PRODUCT_CATEGORY: {"product_category": "category_name"},
    model.DIM_PET_CATEGORY: {"pet_category": "category_name"},
    model.DIM_SUPPLIER: {
        "supplier_name": "supplier_name",
        "supplier_country": "country",
    },
}


def _join_parents(df: DataFrame, table: Table, warehouse: Tables) -> DataFrame:
    parents = {
        fk.column: _denormalize_dimension(fk.parent, warehouse) for fk in table.links
    }
    return lookup_join_all(df, parents, "left", sample_from=warehouse[table]).drop(
        *parents
    )


def _denormalize_dimension(table: Table, warehouse: Tables) -> DataFrame:
    """Add parent attributes to a dimension, so they are joined once per member rather than once per sale."""
    attribute_exprs = (
        f"{attribute} AS {name}" for name, attribute in _ATTRIBUTES[table].items()
    )
    dimension_df = warehouse[table].selectExpr(
        table.primary_key, *attribute_exprs, *(fk.column for fk in table.links)
    )
    return (
        materialize(_join_parents(dimension_df, table, warehouse))
        if table.links
        else dimension_df
    )


def build_flat_sales(warehouse: Tables) -> DataFrame:
    """Return one row per sale with attributes from all eight dimensions, null where a foreign key has no match."""
    sales_df = star.get_distinct_sales(
        warehouse, *(fk.column for fk in model.FACT_SALES.links), *_MEASURES
    )
    attribute_cols = (
        name for attributes in _ATTRIBUTES.values() for name in attributes
    )
    return _join_parents(sales_df, model.FACT_SALES, warehouse).select(
        "sale_key", *attribute_cols, *_MEASURES
    )


def export_flat_sales(store: TableStore, warehouse: Tables) -> DataFrame:
    """Publish the flat table partitioned by ``sale_month`` (``YYYY-MM`` or ``undated``) and return its rows."""
    month_expr = "IF(full_date IS NULL, 'undated', printf('%04d-%02d', year(full_date), month(full_date))) AS sale_month"
    with scratch_scope():
        flat_df = build_flat_sales(warehouse)
        # Rebalancing coalesces a small month into one file and splits a large one across many tasks.
        rebalanced_df = flat_df.selectExpr("*", month_expr).hint(
            "rebalance", "sale_month"
        )
        store.publish(
            {
                FLAT_SALES: store.write(
                    FLAT_SALES, rebalanced_df, partition_by=["sale_month"]
                )
            }
        )
    return store.read(FLAT_SALES).select(*flat_df.columns)
