"""Tests for shared scratch storage and session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from playmart.session import session_settings, run_concurrently
from playmart.storage import (
    CHECKPOINT_SETTING,
    IterationStore,
    ManagedFolders,
    StoragePath,
    get_checkpoint_dir,
    materialize,
    scratch_scope,
)


def exists(spark, df):
    return all(StoragePath(spark, uri).exists() for uri in df.inputFiles())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        uri.startswith(Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri())
        for uri in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_deletes_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(3), "test")
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(3), "test")
        assert exists(spark, scoped_df)
    assert exists(spark, unscoped_df) and not exists(spark, scoped_df)


def test_iteration_store_retains_last_two_states(spark):
    store = IterationStore("test")
    states = [store.save(spark.range(3)) for _ in range(3)]
    assert [exists(spark, state) for state in states] == [False, True, True]


def test_managed_folders_reject_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolders().make(StoragePath(spark, str(tmp_path)))


def test_control_file_is_never_overwritten(spark, tmp_path):
    control_file = StoragePath(spark, str(tmp_path)) / "note"
    control_file.write_text("café")
    with pytest.raises(FileExistsError):
        control_file.write_text("other")
    assert control_file.read_text() == "café"


def test_settings_are_restored_after_failure(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.test.x": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.test.x", None),
    ) == ("8", None)


def test_run_concurrently_returns_results_in_order_or_raises_first_error(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "quick") == [
        5,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
