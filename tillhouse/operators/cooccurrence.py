"""Exact co-occurrence counts for item pairs that share at least two baskets.

Enumerating the pairs of every basket is quadratic in the size of the largest. To avoid that without capping
basket size, each item is excluded from the largest basket that contains it. A pair that shares two or more
baskets is still generated for all of them except possibly the largest, which is checked afterwards with a lookup.
As a result, the largest basket overall generates no pairs, and the second largest only pairs that are in the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, tiled_self_join
from tillhouse.sources.scratch import materialize


def find_frequent_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Return ``item_a`` < ``item_b``, ``basket_count`` and ``lift``, given non-null ``basket`` and ``item`` rows.

    Lift is the ratio of a pair's observed co-occurrence to that expected if the items were bought independently.
    """
    basket_items_df = materialize(basket_items_df.select("basket", "item").distinct())
    basket_sizes_df = basket_items_df.groupBy("basket").agg(F.expr("count(*) AS size"))
    items_df = materialize(
        lookup_join(basket_items_df, basket_sizes_df, "basket")
        .groupBy("item")
        .agg(
            F.expr("count(*) AS baskets"),
            F.expr("max(struct(size, basket)) AS largest"),
        )
        .filter("baskets > 1")
    )
    pruned_df = materialize(
        lookup_join(basket_items_df, items_df, "item").filter(
            "basket <> largest.basket"
        )
    )

    # If either item's largest basket contains both items, it is the smaller of their two largest baskets.
    pairs_df = materialize(
        tiled_self_join(pruned_df.select("basket", *items_df.columns), ["basket"])
        .selectExpr(
            *(
                f"{side}.{column} AS {column}_{side}"
                for side in "ab"
                for column in items_df.columns
            )
        )
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b", "largest_a", "largest_b")
        .count()
        .withColumn("basket", F.expr("least(largest_a, largest_b).basket"))
        .withColumn("item", F.expr("IF(largest_a < largest_b, item_b, item_a)"))
    )
    pair_counts_df = lookup_join(
        pairs_df,
        basket_items_df.selectExpr("*", "1 AS unlisted"),
        ("basket", "item"),
        "left",
    )
    return (
        pair_counts_df.selectExpr("*", "count + coalesce(unlisted, 0) AS basket_count")
        .filter("basket_count > 1")
        .selectExpr(
            "item_a",
            "item_b",
            "basket_count",
            f"double(basket_count) * {basket_sizes_df.count()} / (double(baskets_a) * baskets_b) AS lift",
        )
    )
