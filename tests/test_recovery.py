"""Tests that jobs return the same results after repeated loss of shuffle output, as caused by executor failure."""

import pytest

from tests.comparing import assert_matches_sql
from tests.sessions import losing_shuffle_output, recorded_stages
from tillhouse.jobs import JOBS
from tillhouse.jobs.plain_sql import load_plain_sql


@pytest.mark.parametrize("name", ["stage_csv_folder", "load_dim_product"])
def test_job_recovers_from_lost_shuffle_output(spark, odd_data, as_if_large, name):
    with recorded_stages(spark) as stages, losing_shuffle_output(spark):
        result_df = JOBS[name](spark, str(odd_data))
        rows = result_df.collect()
    assert any(
        stage.attemptId() > 0 for stage in stages
    ), "no stage had to be run again"
    assert_matches_sql(result_df.dtypes, rows, odd_data, load_plain_sql(name))
