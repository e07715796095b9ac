"""Tests for the generic operators: correctness against brute force and behaviour under data skew."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows
from tests.sessions import changed_settings
from tillhouse.operators import components, joins, similarity
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import (
    lookup_join,
    selective_lookup_join,
    tiled_join,
    tiled_self_join,
)
from tillhouse.operators.ordering import SortedRows, with_group_totals, with_row_number
from tillhouse.operators.sequences import compute_lower_medians, find_sequence_gaps

NON_ADAPTIVE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}
ADAPTIVE_SHUFFLE_CONF = NON_ADAPTIVE_SHUFFLE_CONF | {
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.coalescePartitions.enabled": True,
}
MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
parametrize_aqe = pytest.mark.parametrize(
    "shuffles",
    [NON_ADAPTIVE_SHUFFLE_CONF, ADAPTIVE_SHUFFLE_CONF],
    ids=["unaided", "adaptive"],
)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_deduplicate_keeps_first_row_including_nulls(spark):
    rows = [("k", 2, "later"), ("k", -1, None), (None, 5, "b"), (None, 4, "a")]
    df = create_literal_df(spark, rows, "key string, place int, value string")
    assert collect_sorted_rows(deduplicate_by_key(df, ["key"], "place")) == [
        (None, 4, "a"),
        ("k", -1, None),
    ]


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_row_numbers_follow_code_point_order_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    names = ["😀", "～", "", "a", "B", "é", *(f"name {i}" for i in range(40))]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        numbered_df = with_row_number(
            create_literal_df(spark, zip(names), "name string"),
            "key",
            ["name"],
            after=2**40,
        )
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(names), 2**40 + 1))


def test_row_numbering_avoids_skew_on_hot_leading_column(spark):
    df = spark.range(50_000).selectExpr("'one file' AS file", "id")
    with changed_settings(spark, NON_ADAPTIVE_SHUFFLE_CONF):
        numbered_df = with_row_number(df, "key", ["file", "id"])
        assert max_partition_fraction(numbered_df) < 0.15
    assert numbered_df.filter("key <> id + 1").isEmpty()


def test_running_totals_are_exact_across_range_partitions(spark, as_if_large):
    amounts = [Decimal("12345678901234567.89") + i for i in range(30)]
    ordered = SortedRows(
        create_literal_df(spark, zip(amounts), "amount decimal(22,2)"), ["amount"]
    )
    assert collect_sorted_rows(
        ordered.rows.select(ordered.running_total(F.col("amount")))
    ) == list(zip(accumulate(amounts)))


def test_group_totals_accumulate_across_blocks(spark):
    df = spark.range(-20, 40).selectExpr("pmod(id, 2) AS side", "id")
    totals_df = with_group_totals(
        df, F.col("id"), "side", F.expr("floor(id / 7)"), ["id"]
    )
    expected = [
        (n % 2, n, sum(range(n, -21, -2)), sum(range(n % 2 - 20, 40, 2)))
        for n in range(-20, 40)
    ]
    assert collect_sorted_rows(totals_df) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    keys = [("a", 1), ("a", None), ("absent", 1)] * 100 + [("b", i) for i in range(20)]
    df = create_literal_df(spark, keys, "file string, id int")
    lookup_rows = [
        ("a", 1, "hot"),
        ("a", None, "null"),
        ("b", 3, "cold"),
        ("c", 1, "unused"),
    ]
    lookup_df = create_literal_df(
        spark, lookup_rows, "file string, id bigint, label string"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ("file", "id"), how)
    ) == collect_sorted_rows(df.join(lookup_df, ["file", "id"], how))


@parametrize_aqe
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_avoids_skew_on_identical_hot_key_rows(spark, hot_key, shuffles):
    df = spark.range(0, 3_000_000, 1, 32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id % 1001) AS key"
    )
    lookup_df = spark.range(1001).selectExpr("id AS key", "-id AS value")
    # These rows are highly compressible, so scale the AQE partition sizes down to match.
    with changed_settings(
        spark,
        shuffles
        | {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            MIN_PARTITION_SIZE_KEY: "1k",
        },
    ):
        assert max_partition_fraction(lookup_join(df, lookup_df, "key", "left")) < 0.2


def test_tiled_join_matches_plain_join(spark, as_if_large):
    left_df = create_literal_df(
        spark,
        [(key, n % 9) for n, key in enumerate([1] * 30 + [2, 3, None] * 5)],
        "key int, a int",
    )
    right_df = create_literal_df(
        spark,
        [(key, n) for n, key in enumerate([1] * 11 + [2, None] + [4] * 9)],
        "key int, b int",
    )
    assert collect_sorted_rows(
        tiled_join(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


@parametrize_aqe
def test_tiled_joins_avoid_skew_on_single_join_key(spark, shuffles):
    df = spark.range(6_000).selectExpr("'only' AS key", "id")
    with changed_settings(spark, shuffles):
        assert (
            max_partition_fraction(
                tiled_join(df, df.withColumnRenamed("id", "other"), ["key"])
            )
            < 0.2
        )
        assert max_partition_fraction(tiled_self_join(df, ["key"])) < 0.2


def test_tiled_self_join_returns_each_pair_once(spark, as_if_large):
    rows = [(key, n) for n, key in enumerate([1] * 30 + [2, 3, None] * 3 + [4])]
    expected = [
        (a[0], a[1:], b[1:])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] is not None
    ]
    assert collect_sorted_rows(
        tiled_self_join(create_literal_df(spark, rows, "key int, n int"), ["key"])
    ) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "words", [2, joins.FILTER_WORDS], ids=["full filter", "empty filter"]
)
def test_selective_lookup_join_matches_plain_join(
    spark, as_if_large, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(-200, 200).selectExpr("nullif(id, 0) AS key", "id")
    lookup_df = spark.range(-21, 300, 7).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        selective_lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("edges_at_once", [3, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_edges(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    chain, star = range(-150, 150), range(1000, 1500)
    edges = [
        *pairwise(chain),
        *((1250, leaf) for leaf in star),
        (5000, 5001),
        (5001, 5000),
        (6000, None),
    ]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once}
    ):
        labels_df = components.connected_components(
            create_literal_df(spark, edges, "a bigint, b bigint")
        )
    nodes_by_component = defaultdict(set)
    for node, label in labels_df.collect():
        nodes_by_component[label].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        {5000, 5001},
    ]


def test_frequent_pairs_match_brute_force(spark, as_if_large):
    rng = random.Random(2)
    baskets = [
        rng.choices(range(60), k=size) for size in [90, 40, 40, 12, *[1, 2, 3] * 30]
    ]
    baskets.append(baskets[3])
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (a, b, n, n * len(baskets) / (item_counts[a] * item_counts[b]))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert collect_sorted_rows(
        find_frequent_pairs(
            create_literal_df(spark, basket_items, "basket int, item int")
        )
    ) == sort_rows(expected)


def test_frequent_pairs_avoid_pair_explosion_on_large_basket(spark):
    """Every item also appears in a second basket, so no support threshold could prune the five billion pairs."""
    items_df = spark.range(100_000).selectExpr("id AS item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, IF(item < 2, 0, item))) AS basket", "item"
    )
    assert collect_sorted_rows(
        find_frequent_pairs(basket_items_df), "item_a", "item_b", "basket_count"
    ) == [(0, 1, 2)]


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    previous_costs[j] + (char_a != char_b),
                    previous_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(("max_edits", "crowded"), [(2, 64), (2, 3), (1, 3)])
def test_similar_texts_match_brute_force(spark, monkeypatch, max_edits, crowded):
    monkeypatch.setattr(similarity, "CROWDED", crowded)
    rng = random.Random(3)
    prefixes = ("".join(rng.choices("ab😀é", k=rng.randrange(7))) for _ in range(260))
    texts = [
        (rng.choice([1, 1, 2]), prefix + rng.choice(["", " ltd.", " ltd.", "ltd"]))
        for prefix in prefixes
    ]
    pairs = (
        (group_a, a, b)
        for (group_a, a), (group_b, b) in combinations(sorted(set(texts)), 2)
        if group_a == group_b
    )
    expected = [
        (*pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair[1:])) <= max_edits
    ]
    actual_df = similarity.find_similar_texts(
        create_literal_df(spark, texts, "group int, text string"), max_edits
    )
    assert collect_sorted_rows(actual_df) == expected


def test_long_texts_are_compared_without_truncation(spark):
    prefix = "x" * 5_000
    texts_df = create_literal_df(
        spark,
        [(1, prefix + suffix) for suffix in ("abc", "abd", "uvw")],
        "group int, text string",
    )
    assert collect_sorted_rows(similarity.find_similar_texts(texts_df, 2)) == [
        (1, prefix + "abc", prefix + "abd", 1)
    ]


def test_finds_sequence_gaps_within_and_across_blocks(spark):
    numbers = [4, 4, 5, 65_535, 65_536, 65_538, 2**31 - 1, 0, -3, None]
    df = create_literal_df(
        spark,
        [*(("a", n) for n in numbers), ("b", 1), ("b", 2), ("c", -1)],
        "file string, n int",
    )
    gaps = [(1, 3), (6, 65_534), (65_537, 65_537), (65_539, 2**31 - 2)]
    assert collect_sorted_rows(find_sequence_gaps(df, "file", "n")) == [
        ("a", *gap) for gap in gaps
    ]


def test_lower_medians_match_sorting(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(-40, 40) for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    medians_df = compute_lower_medians(
        create_literal_df(spark, rows, "size int, value int"),
        "size",
        "value",
        block_width=10,
    )
    assert collect_sorted_rows(medians_df) == [
        (size, sorted(values)[(size - 1) // 2]) for size, values in groups.items()
    ]
