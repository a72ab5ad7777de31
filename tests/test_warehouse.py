"""Tests for warehouse writes: constraints, file layout, surrogate keys and versioning."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from playmart.plans import star
from playmart.session import session_settings
from playmart.sources.inputs import Staged, read_staged
from playmart.warehouse.store import MissingTableError, RejectedRowsError, Warehouse
from playmart.warehouse.tables import SONGPLAYS, SONGS, TARGET_TABLES, TIME, USERS
from tests.support.compare import assert_same_rows
from tests.support.rows import make_event, make_df, make_staged_data

ADA = (1, "Ada", "Test", None, "free")
BEN = (2, "Ben", "Test", "M", "paid")
USER_WITHOUT_LAST_NAME = (3, "Cy", None, "X", None)


def users(spark, *rows):
    return make_df(spark, USERS.schema, rows)


def read_column_per_file(df, column):
    return [
        pq.ParquetFile(urlparse(uri).path).read([column])[column].to_pylist()
        for uri in df.inputFiles()
    ]


def test_invalid_rows_are_quarantined_with_rejection_reason(spark, warehouse):
    assert_same_rows(
        warehouse.replace(USERS, users(spark, ADA, USER_WITHOUT_LAST_NAME)), [ADA]
    )
    assert_same_rows(
        warehouse.refused(USERS), [(*USER_WITHOUT_LAST_NAME, "null_value", "last_name")]
    )


def test_strict_write_with_rejected_rows_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(USERS, users(spark, ADA))
    with pytest.raises(
        RejectedRowsError, match="users refuses rows because of last_name"
    ):
        warehouse.replace(USERS, users(spark, BEN, USER_WITHOUT_LAST_NAME), strict=True)
    assert_same_rows(warehouse.read(USERS), [ADA])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(USERS, users(spark, ADA))
    failing_df = warehouse.read(USERS).withColumn(
        "gender", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(USERS, failing_df)
    assert_same_rows(warehouse.read(USERS), [ADA])


def test_table_can_be_replaced_from_itself_and_reopened(spark, warehouse):
    warehouse.replace(USERS, users(spark, ADA, BEN))
    warehouse.replace(USERS, warehouse.read(USERS).filter("level = 'paid'"))
    assert_same_rows(Warehouse(spark, warehouse.root.uri).read(USERS), [BEN])


def test_missing_table_raises_or_reads_as_empty(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(USERS)
    assert warehouse.read_or_empty(USERS).columns == USERS.columns
    assert warehouse.read_or_empty(USERS).isEmpty()


def test_reads_before_and_after_append_see_separate_snapshots(spark, warehouse):
    warehouse.append(USERS, users(spark, ADA))
    before_df = warehouse.read(USERS)
    warehouse.append(USERS, users(spark, BEN))
    after_df = warehouse.read(USERS)

    assert_same_rows(
        before_df.groupBy().count().union(after_df.groupBy().count()), [(1,), (2,)]
    )
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())


@pytest.mark.parametrize("table", [USERS, SONGS], ids=["sorted", "bucketed"])
def test_append_does_not_commit_orphan_files_from_killed_job(spark, warehouse, table):
    candidates_df = star.candidates(table, make_staged_data(spark, [make_event()]))
    [data_file] = (
        Path(urlparse(uri).path)
        for uri in warehouse.replace(table, candidates_df).inputFiles()
    )
    committed_task_dir = (
        data_file.parents[1]
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / data_file.parent.name
    )
    committed_task_dir.mkdir(parents=True)
    shutil.copy(data_file, committed_task_dir / f"killed-{data_file.name}")

    warehouse.append(table, candidates_df)

    assert warehouse.read(table).count() == 2


def test_surrogate_keys_skip_rejected_rows_and_continue_across_appends(
    spark, warehouse
):
    for _ in range(2):
        events = [make_event(userid=1), make_event(userid=None), make_event(userid=2)]
        warehouse.append(
            SONGPLAYS, star.build_songplay_candidates(make_staged_data(spark, events))
        )

    assert_same_rows(
        warehouse.read(SONGPLAYS).select("songplay_id"), [(1,), (2,), (3,), (4,)]
    )
    assert_same_rows(
        warehouse.refused(SONGPLAYS).select("songplay_id", "column_name"),
        [(None, "user_id")] * 2,
    )


def test_surrogate_keys_do_not_depend_on_partitioning(spark, warehouse, awkward_dir):
    staged = read_staged(spark, awkward_dir)
    first_df = warehouse.replace(SONGPLAYS, star.build_songplay_candidates(staged))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        second_df = warehouse.replace(
            SONGPLAYS,
            star.build_songplay_candidates(
                Staged(staged.events.repartition(5), staged.songs)
            ),
        )
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize("table", TARGET_TABLES, ids=lambda table: table.name)
def test_every_file_is_sorted_by_sort_key(spark, warehouse, awkward_dir, table):
    stored_df = warehouse.replace(
        table, star.candidates(table, read_staged(spark, awkward_dir))
    )
    keys_per_file = read_column_per_file(stored_df, table.sort_key)
    assert keys_per_file and all(keys == sorted(keys) for keys in keys_per_file)


@pytest.mark.usefixtures("large_cluster")
def test_sorted_table_files_have_non_overlapping_key_ranges(
    spark, warehouse, awkward_dir
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = warehouse.replace(
            TIME, star.candidates(TIME, read_staged(spark, awkward_dir))
        )
    keys_per_file = sorted(read_column_per_file(stored_df, "start_time"))
    assert len(keys_per_file) > 1 and all(
        prev[-1] < curr[0] for prev, curr in zip(keys_per_file, keys_per_file[1:])
    )


def test_skewed_songplays_get_sequential_ids_across_multiple_tasks(spark, warehouse):
    events = [make_event(userid=user_id) for user_id in range(200)]
    stored_df = warehouse.replace(
        SONGPLAYS, star.build_songplay_candidates(make_staged_data(spark, events))
    )
    assert len(stored_df.inputFiles()) == 4 and sorted(
        row.songplay_id for row in stored_df.collect()
    ) == list(range(1, 201))


@pytest.mark.usefixtures("large_cluster")
def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "'SO1' AS song_id",
        "string(id) AS title",
        "'AR1' AS artist_id",
        "0 AS year",
        "1D AS duration",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        stored_df = Warehouse(spark, str(tmp_path), buckets=2).replace(SONGS, skewed_df)
    assert len(stored_df.inputFiles()) > 1 and stored_df.count() == 20_000


def test_reopened_table_preserves_bucket_count(spark, tmp_path):
    songs_df = star.candidates(SONGS, make_staged_data(spark, []))
    Warehouse(spark, str(tmp_path), buckets=3).replace(SONGS, songs_df)
    reopened = Warehouse(spark, str(tmp_path))
    reopened.append(SONGS, songs_df)

    assert reopened.bucket_count(SONGS) == 3
    assert_same_rows(
        reopened.read_bucketed(SONGS).groupBy("song_id").count(), [("SO1", 2)]
    )


def test_compaction_merges_files_and_preserves_valid_and_rejected_rows(
    spark, warehouse
):
    for row in (BEN, USER_WITHOUT_LAST_NAME, ADA):
        warehouse.append(USERS, users(spark, row))
    warehouse.compact(USERS)

    assert read_column_per_file(warehouse.read(USERS), "user_id") == [[1, 2]]
    assert warehouse.refused(USERS).count() == 1


def test_sql_resolves_unqualified_table_name_to_current_version(spark, warehouse):
    for row in (ADA, BEN):
        warehouse.replace(USERS, users(spark, row))
        assert_same_rows(warehouse.sql("SELECT * FROM users"), [row])
    assert spark.catalog.currentDatabase() == "default"


def test_create_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE DATABASE shared")
    users(spark, ADA).write.saveAsTable("shared.users")

    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path), database="shared").create(USERS)
    assert_same_rows(spark.table("shared.users"), [ADA])


def test_cleanup_only_deletes_versions_written_in_current_run(spark, warehouse):
    warehouse.replace(USERS, users(spark, ADA))
    reopened = Warehouse(spark, warehouse.root.uri)
    for _ in range(3):
        reopened.replace(USERS, users(spark, BEN))
        reopened.free_superseded(USERS)

    assert [
        int(Path(version_dir).name) for version_dir in reopened.superseded_folders()
    ] == [1, 3]


def test_retention_keeps_recent_committed_versions_and_files_from_other_writers(
    spark, warehouse
):
    warehouse.replace(USERS, users(spark, ADA))
    (unrelated_file := warehouse.root / USERS.name / "note").write_text("theirs")
    warehouse_with_retention = Warehouse(spark, warehouse.root.uri, former_copies=1)
    for user_id in (7, 8):
        warehouse_with_retention.replace(USERS, users(spark, (user_id, *BEN[1:])))
    with pytest.raises(RejectedRowsError):
        warehouse_with_retention.replace(
            USERS, users(spark, BEN, USER_WITHOUT_LAST_NAME), strict=True
        )
    warehouse_with_retention.replace(USERS, users(spark, (9, *BEN[1:])))

    assert_same_rows(
        warehouse_with_retention.read_all_copies(USERS).select("user_id"),
        [(1,), (8,), (9,)],
    )
    assert unrelated_file.exists()
