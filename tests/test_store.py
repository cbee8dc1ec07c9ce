"""Test table publishing and the shared scratch directory for intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support.comparison import to_tuples
from transitloom.storage.scratch import (
    materialize,
    materialize_together,
    release,
    shared_folder,
    short_lived_scratch,
)
from transitloom.storage.store import ConcurrentRunError, Store, publish
from transitloom.streaming.upserts import UpsertTable


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


def test_commit_publishes_tables_atomically(spark, store):
    old_snapshot = publish(store, a=spark.range(1), b=spark.range(2), c=spark.range(3))
    run = store.begin()
    run.write_all({"a": spark.range(10), "b": spark.range(20)})
    assert [store.snapshot().read(name).count() for name in "abc"] == [1, 2, 3]

    run.commit(append=["b"])
    assert [store.snapshot().read(name).count() for name in "abc"] == [10, 22, 3]
    assert [store.snapshot().n_rows(name) for name in "abc"] == [10, 22, 3]
    assert [old_snapshot.read(name).count() for name in "abc"] == [1, 2, 3]


def test_conflicting_commit_fails_without_publishing(spark, store):
    stale_run = store.begin()
    stale_run.write("a", spark.range(5))
    publish(store, a=spark.range(1))
    with pytest.raises(ConcurrentRunError):
        stale_run.commit()
    assert store.snapshot().read("a").count() == 1


def test_restart_reuses_completed_tables_only_for_same_input(spark, store):
    store.begin("input").write("a", spark.range(5))
    assert not store.begin("other").resume("a")
    restarted_run = store.begin("input")
    restarted_run.write(
        "a", spark.range(1).selectExpr("raise_error('computed again') AS id")
    )
    assert restarted_run.commit().read("a").count() == 5
    assert not store.begin("input").resume("a")


def test_latest_version_increments_with_each_commit(store):
    for version in range(20):
        assert store.latest_version() == version
        store.begin().commit()
    with pytest.raises(LookupError):
        store.snapshot().read("a")


def test_unused_runs_excludes_current_and_in_progress_runs(spark, store):
    (replaced_folder,) = publish(store, a=spark.range(1)).tables["a"].folders
    publish(store, a=spark.range(2))
    store.begin().write("a", spark.range(3))
    assert store.unused_runs() == [
        store.folder.child(replaced_folder.rpartition("/")[0])
    ]


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, store):
    table, expected = UpsertTable("t", ["key"], visible="value > 0"), {}
    for changes in [
        {"a": 1, None: 2},
        {"a": 0, "b": 3},
        {"a": 0, "b": 3},
        {None: 4},
        {"a": 5},
        {},
    ]:
        table.upsert(
            store, spark.createDataFrame(list(changes.items()), "key string, value int")
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(to_tuples(table.read(store))) == expected
        assert (
            sum(metadata.n_rows for metadata in store.snapshot().tables.values()) <= 5
        )


def test_appends_compact_small_folders_without_rewriting_large_one(
    spark, store, monkeypatch
):
    monkeypatch.setattr("transitloom.storage.store._MOST_FOLDERS", 3)
    (large_folder,) = publish(store, a=spark.range(100)).tables["a"].folders
    for value in range(100, 107):
        run = store.begin()
        run.write("a", spark.range(value, value + 1))
        folders = run.commit(append=["a"]).tables["a"].folders
        assert len(folders) <= 3 and large_folder in folders
    assert sorted(row.id for row in store.snapshot().read("a").collect()) == list(
        range(107)
    )


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path
    first_df, second_df = materialize_together(
        spark.range(1), spark.sql("SELECT 'x' AS name")
    )
    assert (to_tuples(first_df), to_tuples(second_df)) == ([(0,)], [("x",)])


def test_scratch_context_deletes_only_its_own_results(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        path = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists() and outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_retained_result_outlives_scratch_context_until_released(spark):
    with short_lived_scratch(spark) as retain:
        intermediate_df = materialize(spark.range(3, numPartitions=1))
        retained_df = retain(intermediate_df)
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (intermediate_df, retained_df)
        ]
    assert [file.exists() for file in files] == [
        False,
        True,
    ] and retained_df.count() == 3
    release(retained_df)
    assert not files[1].exists()
