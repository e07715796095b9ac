"""Compare approximate aggregates with exact counts and sorted values."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import connect
from tillhouse.jobs import analytics, audits
from tillhouse.jobs.plain_sql import load_plain_sql, with_shared_ctes
from tillhouse.plans.quality import MEMBER_NAMES


@pytest.fixture(params=["sf0.1", "odd rows"])
def data(request, test_data, odd_data):
    return odd_data if request.param == "odd rows" else test_data / request.param


def approx_counts(counts: dict):
    return pytest.approx(counts, rel=0.03, abs=1)


def test_approx_dimension_sizes_are_within_tolerance(spark, data):
    sizes = dict(connect(data).sql(load_plain_sql("warehouse_full_refresh")).fetchall())
    estimates = dict(audits.approx_dimension_sizes(spark, str(data)).collect())
    assert estimates == approx_counts(
        {name: sizes[table.name] for table, name in MEMBER_NAMES.items()}
    )


def test_approx_distinct_buyers_are_within_tolerance(spark, data):
    exact = (
        connect(data)
        .sql(with_shared_ctes("""SELECT period, count(*), count(DISTINCT buyer)
            FROM wide_facts, unnest([strftime(full_date, '%Y-%m'), strftime(full_date, '%Y'), 'all']) AS p (period)
            WHERE buyer IS NOT NULL AND full_date IS NOT NULL GROUP BY period"""))
        .fetchall()
    )
    estimates = analytics.approx_distinct_buyers(spark, str(data)).collect()
    assert sorted(row[:2] for row in estimates) == sorted(row[:2] for row in exact)
    assert {row[0]: row[2] for row in estimates} == approx_counts(
        {row[0]: row[2] for row in exact}
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    query = """SELECT product_category, list(sale_total_amount ORDER BY sale_total_amount) FROM wide_facts
        WHERE product_category IS NOT NULL AND sale_total_amount IS NOT NULL GROUP BY ALL"""
    totals = dict(connect(data).sql(with_shared_ctes(query)).fetchall())
    estimates = analytics.approx_sale_amount_quantiles(spark, str(data)).collect()
    assert sorted(row[:2] for row in estimates) == [
        (name, p) for name in sorted(totals) for p in (25, 50, 75, 90, 99)
    ]
    for category, percentile, count, amount in estimates:
        min_rank = bisect_left(totals[category], amount) + 1
        max_rank = bisect_right(totals[category], amount)
        assert count == len(totals[category]) and min_rank <= max_rank
        assert (
            min_rank - 1 - count / 1000
            <= count * percentile / 100
            <= max_rank + 1 + count / 1000
        )
