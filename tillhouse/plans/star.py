"""Narrow dimension projections for lookup joins with facts. Each has a join key and the columns reports need."""

from pyspark.sql import DataFrame

from tillhouse.functions.text import normalise_for_matching, non_blank
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_PRODUCT_CATEGORY,
    FACT_SALES,
)
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.schema import Table, Tables


def get_distinct_sales(warehouse: Tables, *columns: str) -> DataFrame:
    """Return ``sale_key`` and the given columns, deduplicated. Stored rows that share a key are exact duplicates."""
    return warehouse[FACT_SALES].select("sale_key", *columns).distinct()


def get_dates(warehouse: Tables) -> DataFrame:
    """Return ``date_key`` and ``full_date`` for dimension rows with a non-null date."""
    return (
        warehouse[DIM_DATE]
        .filter("full_date IS NOT NULL")
        .select("date_key", "full_date")
    )


def get_buyers(warehouse: Tables) -> DataFrame:
    """Return ``customer_key`` and ``buyer``, the normalised e-mail address that identifies a customer across files."""
    customers_with_email = warehouse[DIM_CUSTOMER].filter("trim(email) <> ''")
    return customers_with_email.select(
        "customer_key", normalise_for_matching("email").alias("buyer")
    )


def get_named_products(warehouse: Tables, *columns: str) -> DataFrame:
    """Return ``product_key``, ``product_name`` and the given columns for products with a non-blank name."""
    return (
        warehouse[DIM_PRODUCT]
        .filter(non_blank("product_name"))
        .select("product_key", "product_name", *columns)
    )


def get_category_names(warehouse: Tables, table: Table) -> DataFrame:
    """Return each named category's key and its name, aliased as ``product_category`` or ``pet_category``."""
    named_categories = warehouse[table].filter("category_name IS NOT NULL")
    return named_categories.selectExpr(
        table.primary_key, f"category_name AS {table.sources['category_name']}"
    )


def with_product_category(
    facts: DataFrame, warehouse: Tables, *product_columns: str
) -> DataFrame:
    """Add ``product_category`` and the given product columns, dropping facts without a named category."""
    products = warehouse[DIM_PRODUCT].select(
        "product_key", "product_category_key", *product_columns
    )
    categories = get_category_names(warehouse, DIM_PRODUCT_CATEGORY)
    return lookup_join(
        lookup_join(facts, products, "product_key"), categories, "product_category_key"
    )


def with_date(facts: DataFrame, warehouse: Tables) -> DataFrame:
    """Add ``full_date``, dropping facts without a matching date."""
    return lookup_join(facts, get_dates(warehouse), "date_key")


def with_buyer_and_date(facts: DataFrame, warehouse: Tables) -> DataFrame:
    """Add ``buyer`` and ``full_date``, dropping facts that lack either."""
    return lookup_join_all(
        facts, {"date_key": get_dates(warehouse), "customer_key": get_buyers(warehouse)}
    )
