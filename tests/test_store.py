"""Tests for table store releases and scratch storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tests.sessions import recorded_plans
from tillhouse.session import QUERY_SETTINGS, run_concurrently, apply_query_defaults
from tillhouse.sources import store as stores
from tillhouse.sources.catalog import relation_sql
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import (
    materialize,
    checkpoint_rows,
    scratch_scope,
    get_shared_folder,
)
from tillhouse.sources.store import TableFiles, TableStore


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df, "id")]


def test_publish_is_atomic_and_previous_releases_remain_readable(spark, store):
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    staged_tables = store.write_all({"a": spark.range(2), "b": spark.range(3)})
    reader = TableStore(spark, store.root)
    store.publish(staged_tables)

    assert [ids(reader.read(name)) for name in "ab"] == [[0], [0]]
    assert [ids(TableStore(spark, store.root).read(name)) for name in "ab"] == [
        [0, 1],
        [0, 1, 2],
    ]
    assert ids(TableStore(spark, store.root, release=1).read("b")) == [0]


def test_conflicting_publish_from_concurrent_writer_is_rejected(spark, store):
    concurrent_writer = TableStore(spark, store.root)
    store.replace({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        concurrent_writer.replace({"a": spark.range(5)})
    concurrent_writer.refresh()
    assert ids(concurrent_writer.read("a")) == [0]


def test_unpublished_table_cannot_be_read(spark, store):
    store.write("a", spark.range(1))
    with pytest.raises(KeyError, match="no table a"):
        store.read("a")


def test_swap_rows_rewrites_only_affected_files(spark, store):
    store.replace({"a": spark.range(0, 40, 1, 4)})
    files_before = set(store.read("a").inputFiles())
    store.publish(
        {"a": store.swap_rows("a", spark.range(12, 15), spark.range(100, 101))}
    )

    expected = [*range(12), *range(15, 40), 100]
    assert ids(store.read("a")) == expected
    assert len(files_before & set(store.read("a").inputFiles())) == 3
    assert ids(spark.sql(f"SELECT * FROM {relation_sql(store, 'a')}")) == expected


def test_swap_rows_finds_affected_folders_without_regex(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a" / ("long name " * 20) / "store"))
    store.replace({"a": spark.range(5)})
    store.publish({"a": store.append("a", spark.range(5, 10))})
    unaffected_path, affected_path = store.tables["a"].paths
    with recorded_plans(spark) as plans:
        updated_files = store.swap_rows("a", spark.range(9, 10), spark.range(100, 101))

    assert ids(store.open(updated_files)) == [*range(9), 100]
    assert (
        unaffected_path in updated_files.paths
        and affected_path not in updated_files.paths
    )
    (file_lookup_plan,) = (plan for plan in plans if "file_path" in plan)
    assert "regexp" not in file_lookup_plan and "RLIKE" not in file_lookup_plan


def test_release_metadata_and_view_sql_do_not_grow_with_file_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "LOT_DIGITS", 2)
    folder = Path(store.root, "a", "0" * 32)
    folder.mkdir(parents=True)
    for i in range(2_000):
        pq.write_table(pa.table({"id": [i]}), folder / f"part-{i:05}-made-up.parquet")
    store.publish({"a": TableFiles("id bigint", [f"a/{folder.name}"])})

    df_class, collect_sizes = type(spark.range(1)), []
    original_collect = df_class.collect
    with monkeypatch.context() as patcher:
        patcher.setattr(
            df_class,
            "collect",
            lambda df: collect_sizes.append(len(rows := original_collect(df))) or rows,
        )
        store.publish(
            {"a": store.swap_rows("a", spark.range(7, 9), spark.range(-1, 0))}
        )
    assert max(collect_sizes) == 1 and len(relation_sql(store, "a")) < 1_000
    assert (
        max(path.stat().st_size for path in Path(store.root, "_releases").iterdir())
        < 1_000
    )
    assert ids(store.read("a")) == [*range(-1, 7), *range(9, 2_000)]


def test_swap_rows_keeps_folder_count_within_limit(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 4)
    for i in range(7):
        store.publish(
            {"a": store.swap_rows("a", spark.range(-1, 0), spark.range(i, i + 1))}
        )
        assert len(store.tables["a"].paths) <= 4
    assert ids(store.read("a")) == list(range(7))


def test_release_is_not_overwritten_when_existence_check_is_stale(
    spark, store, monkeypatch
):
    concurrent_writer = TableStore(spark, store.root)
    store.publish({}, {"writer": 1})
    monkeypatch.setattr(Location, "exists", lambda _: False)
    with pytest.raises(FileExistsError):
        concurrent_writer.publish({}, {"writer": 2})
    assert TableStore(spark, store.root).progress == {"writer": 1}


def test_folder_is_unused_only_when_no_retained_release_references_it(spark, store):
    store.replace({"a": spark.range(1)})
    (superseded_path,) = store.tables["a"].paths
    store.replace({"a": spark.range(0, 40, 1, 4)})
    store.publish({"a": store.swap_rows("a", spark.range(1), spark.range(1))})
    Path(store.root, "a", "notes").mkdir()

    assert store.unused_folders(keep_releases=3) == []
    assert store.unused_folders(keep_releases=1) == [
        f"file:{store.root}/{superseded_path}"
    ]
    with pytest.raises(ValueError):
        store.unused_folders(keep_releases=0)


def test_append_casts_rows_to_table_schema(spark, store):
    store.replace({"a": spark.range(1)})
    store.publish(
        {"a": store.append("a", spark.range(1, 2).selectExpr("int(id) AS id"))}
    )
    assert store.read("a").dtypes == [("id", "bigint")]
    assert ids(store.read("a")) == [0, 1]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        Path(urlsplit(file).path).is_relative_to(checkpoint_dir)
        for file in materialize(spark.range(3)).inputFiles()
    )
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint_rows(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert ids(checkpointed_df) == [0, 1, 2]


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    def exists(df) -> bool:
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert exists(scoped_df)
    assert exists(unscoped_df) and not exists(scoped_df)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_query_defaults_do_not_override_user_settings():
    configured_session = Mock(**{"conf.get.return_value": "chosen"})
    default_session = Mock(**{"conf.get.return_value": None})
    assert apply_query_defaults(configured_session).conf.set.call_count == 0
    assert apply_query_defaults(default_session).conf.set.call_count == len(
        QUERY_SETTINGS
    )
