"""Tests for the ML models: accuracy on held-out data and behaviour on small synthetic datasets."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest

from tests.comparing import connect, sort_rows, collect_sorted_rows
from tests.made_up import create_raw_sales_df, make_record
from tillhouse.jobs import learning
from tillhouse.jobs.plain_sql import with_shared_ctes
from tillhouse.learning import categories, forecast, offers, segments
from tillhouse.operators.frames import create_literal_df


def query(data_dir, sql: str) -> list[tuple]:
    return connect(data_dir).sql(with_shared_ctes(sql)).fetchall()


def test_category_predictions_are_accurate_on_held_out_records(spark, test_data):
    data_dir = test_data / "sf0.1"
    true_labels = dict(
        query(
            data_dir,
            """SELECT raw_row_id, nullif(product_category, '') AS label FROM raw_sales
            WHERE label IS NULL OR left(md5(coalesce(product_name, '')), 1) IN ('0', '1', '2', '3')""",
        )
    )
    predictions = learning.predict_product_category(spark, str(data_dir)).collect()
    expected_subsets = [
        (row_id, "held_out" if label else "unlabelled")
        for row_id, label in true_labels.items()
    ]
    assert sorted(row[:2] for row in predictions) == sorted(expected_subsets)
    assert (
        np.mean(
            [
                true_labels[row_id] == label
                for row_id, subset, label in predictions
                if subset == "held_out"
            ]
        )
        > 0.85
    )


def test_held_out_labels_do_not_leak_and_blank_text_gets_a_prediction(spark):
    null_text_fields = dict.fromkeys(categories.TEXT_FIELDS)
    # The MD5 of "a" starts with 0, so it is held out; the hashes of the other names and of '' do not.
    rows = [
        ("ball", "Toy"),
        ("broth", "Food"),
        ("a", "Secret"),
        ("BALL!", None),
        (None, ""),
    ]
    raw_df = create_raw_sales_df(
        spark,
        *(
            make_record(
                **null_text_fields | {"product_name": name}, product_category=category
            )
            for name, category in rows
        ),
    )
    held_out, ball, blank = collect_sorted_rows(categories.propose_categories(raw_df))
    assert ball == (4, "unlabelled", "Toy")
    assert held_out[1] == "held_out" and {held_out[2], blank[2]} <= {"Toy", "Food"}


@pytest.mark.parametrize("known", ["Toy", None])
def test_prediction_falls_back_to_the_only_category_or_null(spark, known):
    raw_df = create_raw_sales_df(
        spark,
        make_record(product_name="ball", product_category=known),
        make_record(product_category=""),
    )
    assert set(
        collect_sorted_rows(categories.propose_categories(raw_df), "predicted_category")
    ) == {(known,)}


def test_tokens_do_not_collide_at_high_category_cardinality(spark):
    text_exprs = (
        "concat('word', id) AS product_name",
        "'' AS product_material",
        "'' AS product_description",
    )
    labelled_df = spark.range(5_000).selectExpr(
        "string(id) AS product_category", *text_exprs
    )
    predictions_df = categories.predict_categories(labelled_df, labelled_df)
    assert (
        predictions_df.filter("predicted_category = product_category").count() == 5_000
    )


def test_segmentation_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    with pytest.warns(RuntimeWarning, match="not settled"):
        segments.segment_buyers(
            spark.range(99).selectExpr(
                *(f"id AS {feature}" for feature in segments.RFM_FEATURES)
            )
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_buyer_segments_are_compact(spark, test_data, scale):
    buyers = collect_sorted_rows(learning.cluster_buyers(spark, str(test_data / scale)))
    rfm_sql = """SELECT buyer, max(max(full_date)) OVER () - max(full_date), count(DISTINCT full_date), sum(amount)
        FROM (SELECT DISTINCT * FROM wide_facts WHERE amount > 0 AND buyer IS NOT NULL AND full_date IS NOT NULL)
        GROUP BY buyer"""
    assert [row[:4] for row in buyers] == sort_rows(query(test_data / scale, rfm_sql))

    features = np.log1p(np.array([row[1:4] for row in buyers], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in buyers]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        > 0.97
    )
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_buyers_share_a_segment_with_few_distinct_feature_vectors(
    spark, kinds
):
    rows = [(str(i), 0, 1, Decimal("0.10") + i % kinds) for i in range(30)]
    schema = "buyer string, recency_days int, purchase_days bigint, total_sales_amount decimal(22,2)"
    assignments = set(
        collect_sorted_rows(
            segments.segment_buyers(create_literal_df(spark, rows, schema)),
            "total_sales_amount",
            "segment",
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_forecast_is_accurate_on_held_out_months(spark, test_data):
    rows = learning.forecast_category_sales(spark, str(test_data / "sf0.1")).collect()
    monthly_sales_sql = """SELECT product_category, year(full_date), month(full_date), count(DISTINCT sale_key)
        FROM wide_facts WHERE product_category IS NOT NULL AND full_date IS NOT NULL GROUP BY ALL"""
    actual_sales = {
        row[:3]: row[3] for row in query(test_data / "sf0.1", monthly_sales_sql)
    }
    held_out_months = sorted({key[1:] for key in actual_sales})[-3:]
    expected_keys = {
        (key[0], *month)
        for key in actual_sales
        if key[1:] < held_out_months[0]
        for month in held_out_months
    }
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, actual_sales.get(key, 0)) for key in expected_keys
    )
    assert sum(abs(row[4] - row[3]) for row in rows) < 0.10 * sum(
        row[3] for row in rows
    )


def run_backtest(spark, sales: dict[str, list[int]]) -> list[tuple]:
    rows = [
        (category, 2020 * 12 + month, n)
        for category, series in sales.items()
        for month, n in enumerate(series)
        if n
    ]
    monthly_df = create_literal_df(
        spark, rows, "product_category string, month_index int, sales bigint"
    )
    return collect_sorted_rows(forecast.backtest(monthly_df))


def test_forecast_learns_trend_and_seasonality_without_data_leakage(spark):
    series = [
        (10_000 + 100 * month) * (2 if month % 12 == 11 else 1) for month in range(36)
    ]
    declining_series = [900, 500, 100] + [0] * 33
    baseline = run_backtest(spark, {"a": series, "dying": declining_series})
    assert [row[4] for row in baseline[:3]] == pytest.approx(series[-3:], rel=0.02)
    assert all(0 <= row[4] < 10 and row[3] == 0 for row in baseline[3:])
    perturbed = run_backtest(
        spark,
        {
            "a": [*series[:-3], 1, 1, 1],
            "dying": declining_series,
            "new": [0] * 35 + [7],
        },
    )
    assert [row[4] for row in perturbed] == pytest.approx([row[4] for row in baseline])


def test_forecast_uses_oldest_months_of_sixty_month_history(spark):
    flat = [1_000] * 63
    early_peaks = [3_000 if month in (1, 13) else 1_000 for month in range(63)]
    assert [row[4] for row in run_backtest(spark, {"a": flat})] == pytest.approx(
        [1_000] * 3
    )
    january, february, march = (
        row[4] for row in run_backtest(spark, {"a": early_peaks})
    )
    assert february > 1.3 * max(january, march)


def test_forecast_uses_mean_for_short_history_and_is_empty_without_history(spark):
    assert [
        row[4] for row in run_backtest(spark, {"a": [4, 0, 8, 1, 1, 1]})
    ] == pytest.approx([4, 4, 4])
    assert run_backtest(spark, {"a": [1, 1, 1]}) == []


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, test_data
):
    purchases = query(
        test_data / "sf0.1",
        """SELECT buyer, product_name, full_date FROM wide_facts
        WHERE buyer IS NOT NULL AND product_name <> '' AND full_date IS NOT NULL""",
    )
    last_training_day = max(day for _, _, day in purchases) - timedelta(days=90)
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommended = defaultdict(list)
    for buyer, product, day in purchases:
        (train_items if day <= last_training_day else test_items)[buyer].add(product)
    for buyer, rank, product in collect_sorted_rows(
        learning.recommend_products(spark, str(test_data / "sf0.1"))
    ):
        recommended[buyer].append(product)
        assert rank == len(recommended[buyer])

    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    assert recommended.keys() == train_items.keys()
    assert all(
        len({p for p in recommended[buyer] if p in buyer_counts} - train_items[buyer])
        == 5
        for buyer in train_items
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        buyer: list(islice((p for p in bestsellers if p not in train_items[buyer]), 5))
        for buyer in train_items
    }

    def count_hits(recommendations: dict) -> int:
        return sum(
            not test_items[buyer].isdisjoint(products)
            for buyer, products in recommendations.items()
        )

    assert count_hits(recommended) > 1.1 * count_hits(baseline)


def test_recommendations_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(offers, "_RUN", 4)
    rng = random.Random(6)
    pet_categories = {f"p{i:02}": rng.choice([1, 2, 3, None]) for i in range(30)}
    sizes = [30, 28, 12, *[1, 2, 3] * 8]
    purchases = {
        f"b{i}": set(rng.sample(sorted(pet_categories), size))
        for i, size in enumerate(sizes)
    }

    def get_top_pet_category(buyer: str):
        category_counts = Counter(
            pet_categories[product] for product in purchases[buyer]
        )
        return min(
            category_counts,
            key=lambda category: (
                category is None,
                -category_counts[category],
                category,
            ),
        )

    def get_ranking_key(buyer: str, product: str) -> tuple:
        product_buyers = [other for other in purchases if product in purchases[other]]
        return (
            -sum(
                get_top_pet_category(other) == get_top_pet_category(buyer)
                for other in product_buyers
            ),
            -len(product_buyers),
            product,
        )

    top_ranked = {
        buyer: sorted(
            get_ranking_key(buyer, product)
            for product in pet_categories.keys() - purchases[buyer]
        )[:5]
        for buyer in purchases
    }
    expected = [
        (buyer, rank, entry[-1])
        for buyer in purchases
        for rank, entry in enumerate(top_ranked[buyer], 1)
    ]
    rows = [
        (buyer, product, pet_categories[product])
        for buyer in purchases
        for product in purchases[buyer]
    ] * 2
    purchases_df = create_literal_df(
        spark, rows, "buyer string, product_name string, pet_category_key bigint"
    )
    assert collect_sorted_rows(offers.offers(purchases_df)) == sorted(expected)
