"""Product recommendations based on popularity among similar buyers.

A buyer's *audience* is the most common pet category among their purchased products. Products are ranked by buyer
count within the audience, then by global buyer count. For a buyer who has purchased n products, the top k new
ones are within the first n + k of the audience and global rankings. The top-k result is therefore exact, and
the cost scales with the number of purchases rather than with buyers times products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import FACT_SALES
from tillhouse.operators.joins import lookup_join, lookup_join_all, repartition_by_keys
from tillhouse.operators.ordering import with_row_number
from tillhouse.plans import star
from tillhouse.schema import Tables
from tillhouse.sources.scratch import materialize

_GLOBAL_AUDIENCE = "'everyone'"
# Candidate positions are exploded in chunks of this size to avoid skew from buyers with many products.
_RUN = 10_000


def get_purchases(warehouse: Tables) -> DataFrame:
    """Return the facts that join to a ``buyer``, ``product_name`` and ``full_date``, with ``pet_category_key``."""
    facts_df = warehouse[FACT_SALES].select("customer_key", "product_key", "date_key")
    lookups = {
        "date_key": star.get_dates(warehouse),
        "product_key": star.get_named_products(warehouse, "pet_category_key"),
        "customer_key": star.get_buyers(warehouse),
    }
    return lookup_join_all(facts_df, lookups).drop(*lookups)


def exclude_last_days(purchases_df: DataFrame, days: int) -> DataFrame:
    """Drop purchases in the last ``days`` days, counting back from the latest purchase date."""
    purchases_df = materialize(purchases_df)
    latest_day = purchases_df.selectExpr(
        "coalesce(max(unix_date(full_date)), 0)"
    ).collect()[0][0]
    return purchases_df.filter(f"unix_date(full_date) <= {latest_day - days}")


def _build_buyer_profiles(buyer_products_df: DataFrame) -> DataFrame:
    """Return each buyer's ``audience`` and number of distinct ``products`` purchased."""
    return (
        buyer_products_df.groupBy("buyer", "pet")
        .count()
        .groupBy("buyer")
        .agg(
            F.expr(
                "coalesce(string(min_by(pet, struct(pet IS NULL, -count, pet))), 'unknown') AS audience"
            ),
            F.expr("sum(count) AS products"),
        )
    )


def _rank_products_by_audience(
    buyer_products_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Rank products by popularity per audience and globally; each ranking has a contiguous ``position`` range."""
    by_audience = lookup_join(buyer_products_df, profiles_df, "buyer").groupBy(
        "audience", "product_name"
    )
    counts_df = materialize(by_audience.agg(F.expr("count(*) AS fans")))
    global_counts_df = counts_df.groupBy("product_name").agg(
        F.expr("sum(fans) AS buyers")
    )
    global_audience_df = global_counts_df.selectExpr(
        "*", f"{_GLOBAL_AUDIENCE} AS audience", "0L AS fans"
    )
    scores_df = lookup_join(counts_df, global_counts_df, "product_name").unionByName(
        global_audience_df
    )
    return materialize(
        with_row_number(
            scores_df,
            "position",
            ["audience", F.desc("fans"), F.desc("buyers"), "product_name"],
        )
    )


def offers(purchases_df: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend ``top_k`` unpurchased products per buyer, ranked by ``offer_rank``; fewer only if no more exist."""
    buyer_products_df = materialize(
        purchases_df.groupBy("buyer", "product_name").agg(
            F.expr("min(pet_category_key) AS pet")
        )
    )
    profiles_df = materialize(_build_buyer_profiles(buyer_products_df))
    rankings_df = _rank_products_by_audience(buyer_products_df, profiles_df)
    bounds_df = rankings_df.groupBy("audience").agg(
        F.expr("min(position) AS first"), F.expr("max(position) AS last")
    )

    audiences_df = profiles_df.selectExpr(
        "buyer", "products", f"explode(array(audience, {_GLOBAL_AUDIENCE})) AS audience"
    )
    chunks_df = (
        lookup_join(audiences_df, bounds_df, "audience")
        .selectExpr(
            "buyer", "first", f"least(last, first + products + {top_k - 1}) AS last"
        )
        .selectExpr("buyer", "last", f"explode(sequence(first, last, {_RUN})) AS first")
    )
    positions_sql = (
        f"explode(sequence(first, least(last, first + {_RUN - 1}))) AS position"
    )
    candidates_df = repartition_by_keys(chunks_df, "buyer", "first").selectExpr(
        "buyer", positions_sql
    )
    # Offset global positions so they sort last; a product in both rankings keeps its audience position.
    sort_key = f"IF(audience = {_GLOBAL_AUDIENCE}, position + {2**62}, position)"
    return (
        lookup_join(candidates_df, rankings_df, "position")
        .groupBy("buyer", "product_name")
        .agg(F.expr(f"min({sort_key}) AS place"))
        .join(buyer_products_df, ["buyer", "product_name"], "anti")
        .selectExpr(
            "buyer",
            "row_number() OVER (PARTITION BY buyer ORDER BY place) AS offer_rank",
            "product_name",
        )
        .filter(f"offer_rank <= {top_k}")
    )
