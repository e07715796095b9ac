"""Tests for the shard lookup table and for assigning rows to shards."""

import re
from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
)
from tillhouse.llm.sharding import (
    DEFAULT_SLOTS,
    _slot_permutation,
    build_lookup_table,
    with_shards,
    write_shards,
)


def test_lookup_table_assigns_slots_round_robin_by_preference():
    shards, slot_to_shard = [2, 5, 11], {}
    preferences = {shard: list(_slot_permutation(shard, 101)) for shard in shards}
    assert all(
        sorted(permutation) == list(range(101)) for permutation in preferences.values()
    )
    for i in range(101):
        shard = shards[i % 3]
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    assert build_lookup_table([11, 2, 5, 2], 101) == [
        slot_to_shard[slot] for slot in range(101)
    ]


def test_slots_are_balanced_and_removing_a_shard_remaps_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table(set(range(50)) - {7})
    assert set(Counter(before).values()) == {
        DEFAULT_SLOTS // 50,
        DEFAULT_SLOTS // 50 + 1,
    }
    assert (
        sum(old != new for old, new in zip(before, after, strict=True) if old != 7)
        < 0.01 * DEFAULT_SLOTS
    )


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (2, 9), (2, 2**31 - 1)])
def test_lookup_table_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_shard_assignment_depends_only_on_key_for_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS[::-1]),
        (None, "a"),
        (None, "a"),
        (None, "b"),
    ]
    sharded_rows = with_shards(
        create_documents_df(spark, rows, "shard"), 5, slots=101
    ).collect()
    lookup_table = build_lookup_table(5, 101)
    assert len(sharded_rows) == len(rows) and all(
        row.shard == lookup_table[row.slot] for row in sharded_rows
    )
    assert (
        len({(row.doc_id, row.slot) for row in sharded_rows})
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert_columns_preserved(sharded_rows)
    assert with_shards(create_documents_df(spark, []), 5).isEmpty()


def test_rows_are_distributed_evenly_without_shuffle_or_python_udf(
    spark, capsys, tmp_path
):
    sharded_df = with_shards(spark.range(40_000), 8, key="id")
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        r"\bExchange|Python|Arrow|RDD", plan
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    shard_counts = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count()
    )
    assert shard_counts == [
        (shard, pytest.approx(5_000, rel=0.05)) for shard in range(8)
    ]
