"""Tests comparing the corpus jobs with their reference SQL on sample data."""

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.llm import plain_sql, queries


@pytest.mark.parametrize(
    ("job", "sql", "unstated"),
    [
        (queries.url_verdicts, plain_sql.URL_VERDICTS_SQL, ["blocked_alias"]),
        (queries.quality_verdicts, plain_sql.BASE_SIGNALS_SQL, ["kept", "quality"]),
        (queries.repeated_passages, plain_sql.REPEATED_PASSAGES_SQL, []),
        (
            queries.near_duplicate_components,
            plain_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
            [],
        ),
    ],
    ids=["urls", "quality", "passages", "near duplicates"],
)
def test_matches_sql(spark, test_data, job, sql, unstated):
    result_df = job(spark, str(test_data / "sf0.01")).drop(*unstated)
    assert_matches_sql(result_df.dtypes, result_df.collect(), test_data / "sf0.01", sql)
