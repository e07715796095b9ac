"""Entity resolution: find dimension members that represent the same customer, store or supplier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import measure_totals, sales_measures
from tillhouse.functions.text import any_null, normalise_for_matching
from tillhouse.operators.components import group_by_shared_tokens
from tillhouse.operators.joins import lookup_join, tiled_join, tiled_self_join
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.sources.scratch import materialize


def customer_identities(customers: DataFrame) -> DataFrame:
    """Map each customer to a master key, the lowest transitively matched by e-mail or by name and postal code."""
    address_cols = ("first_name", "last_name", "postal_code")
    tokens = {
        "email": F.col("email"),
        "address": F.when(~any_null(*address_cols), F.to_json(F.array(*address_cols))),
    }
    normalised = customers.withColumns(
        {name: normalise_for_matching(name) for name in ("email", *address_cols)}
    )
    grouped = group_by_shared_tokens(normalised, "customer_key", tokens)
    group_summary = grouped.groupBy("group").agg(
        F.expr("min(customer_key) AS master_customer_key"),
        F.expr("count(*) AS group_size"),
    )
    return lookup_join(grouped, materialize(group_summary), "group").drop("group")


def conformed_stores(stores: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row, with sales totals, per group of stores transitively matched by phone digits or e-mail.

    Each group takes the name of the member with the most facts, with ties broken by the lowest store key.
    """
    tokens = {
        "phone": F.expr("nullif(regexp_replace(phone, '[^0-9]', ''), '')"),
        "email": normalise_for_matching("email"),
    }
    sort_key_sql = "struct(-coalesce(sales_count, 0), store_key)"
    return (
        group_by_shared_tokens(stores, "store_key", tokens)
        .join(stores.select("store_key", "store_name"), "store_key")
        .join(facts.groupBy("store_key").agg(*sales_measures()), "store_key", "left")
        .groupBy("group")
        .agg(
            F.expr("min(store_key) AS master_store_key"),
            F.expr(f"min_by(store_name, {sort_key_sql}) AS store_name"),
            F.expr("count(*) AS member_count"),
            *measure_totals("sales_count", "total_sales_amount"),
        )
        .drop("group")
    )


def find_similar_suppliers(suppliers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all supplier pairs in the same city whose normalised names are within edit distance ``max_edits``.

    Only distinct names are compared; the matches are then joined back to their suppliers.
    """
    match_cols = ("country", "city", "supplier_name")
    supplier_names = (
        suppliers.withColumns(
            {name: normalise_for_matching(name) for name in match_cols}
        )
        .filter(~any_null(*match_cols))
        .selectExpr(
            "supplier_key", "struct(country, city) AS group", "supplier_name AS text"
        )
    )
    pairs = find_similar_texts(supplier_names, max_edits)
    for side in "ab":
        supplier_lookup = supplier_names.selectExpr(
            "group", f"text AS text_{side}", f"supplier_key AS {side}"
        )
        pairs = tiled_join(
            materialize(pairs), supplier_lookup, ["group", f"text_{side}"]
        )
    fuzzy_matches = pairs.selectExpr(
        "least(a, b) AS supplier_key_a",
        "greatest(a, b) AS supplier_key_b",
        "edit_distance",
    )
    return fuzzy_matches.union(
        tiled_self_join(supplier_names, ["group", "text"]).selectExpr(
            "a.supplier_key", "b.supplier_key", "0"
        )
    )
