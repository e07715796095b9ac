"""Tests for the physical plan properties that determine whether a job scales."""

import re
from pathlib import Path

import pytest

from tests.sessions import changed_settings, recorded_plans, recorded_stages
from tillhouse.jobs import JOBS
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT_CATEGORY, DIM_STORE
from tillhouse.operators.constraints import enforce
from tillhouse.plans import dimensions, refresh, sales
from tillhouse.sources.tables import raw_sales


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def data(test_data) -> str:
    return str(test_data / "sf0.01")


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_monthly_mart_prunes_columns_and_aggregates_before_join(spark, data, explain):
    plan = explain(JOBS["sales_by_month"](spark, data))
    assert get_scanned_columns(plan) == {
        "date_key",
        "sale_quantity",
        "sale_total_amount",
        "year",
        "month",
    }
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


def test_blank_category_filter_is_pushed_down(spark, data, explain):
    plan = explain(
        dimensions.member_records(raw_sales(spark, data), DIM_PRODUCT_CATEGORY)
    )
    assert get_scanned_columns(plan) == {"product_category"}
    assert "Not(EqualTo(product_category,))" in plan


def test_deduplication_partially_aggregates_before_single_shuffle(spark, data, explain):
    plan = explain(dimensions.member_records(raw_sales(spark, data), DIM_STORE))
    assert len(get_scanned_columns(plan)) == 8
    assert plan.count(") Exchange") == 1
    assert plan.index("partial_min_by") < plan.index(") Exchange")


def test_filtered_field_is_parsed_once(spark, data, explain):
    plan = explain(
        sales.get_complete_records(raw_sales(spark, data)).select("id", "sale_date")
    )
    assert plan.count("RLIKE(sale_date") == 1


def test_null_and_range_checks_are_pushed_down_for_valid_table(spark, data):
    customers_df = JOBS["load_dim_customer"](spark, data)
    with recorded_plans(spark) as plans:
        enforce({DIM_CUSTOMER: customers_df})
    assert len(plans) == 2
    assert any(
        re.search(r"PushedFilters: .*IsNull\(customer_key\).*LessThan\(age,0\)", plan)
        for plan in plans
    )


def test_full_load_parses_once_without_wide_shuffles_fact_sorts_or_leftover_scratch(
    spark, data, store, tmp_path
):
    # Add a synthetic column that only the quarantine reads, large enough to dominate any shuffle that includes it.
    padding_expr = "concat_ws('', transform(sequence(1, 100), n -> sha2(string(raw_row_id * 100 + n), 256))) AS ballast"
    raw_sales(spark, data).selectExpr("*", padding_expr).write.parquet(
        str(tmp_path / "wide")
    )
    raw_df = spark.read.parquet(str(tmp_path / "wide"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("*/*"))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with recorded_plans(spark) as plans, recorded_stages(spark) as stages:
            refresh.refresh_warehouse(refresh.Load(store), raw_df)

    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < 0.25 * 6_400 * raw_df.count()
    )
    assert not any(
        re.search(r"rangepartitioning\([^)]*source_sale_id", plan) for plan in plans
    )
    for field in ("id", *sales.SALE_VALUES):
        assert sum(f"RLIKE({field}#" in plan for plan in plans) == 1
    assert sum("/wide]" in plan for plan in plans) <= 7
    assert set(checkpoint_dir.glob("*/*")) <= scratch_before


@pytest.mark.parametrize(
    "name", ["top_products_per_category", "top_sellers_per_country"]
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, data, explain, name
):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial", explain(JOBS[name](spark, data))
    )


def test_top_categories_avoids_global_sort(spark, data, explain):
    plan = explain(JOBS["top_categories"](spark, data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["product_abc_classes", "stratified_record_sample", "sale_id_gaps"]
)
def test_order_dependent_jobs_avoid_single_partition_cross_joins_and_python_udfs(
    spark, data, explain, name
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python", explain(JOBS[name](spark, data))
    )
