"""Tests for merging and withdrawing deliveries: correctness, idempotency, recovery and incremental reads."""

import pytest

from playmart.plans import increments, loads, merges
from playmart.plans.dated_fact import DatedFactTable
from playmart.sources.inputs import Staged, read_staged
from playmart.storage import StoragePath, materialize
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import ALL_TABLES, SONGPLAYS, STAGING_EVENTS, USERS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    day,
    make_event,
    make_epoch_millis,
    song,
    make_staged_data,
)

FIRST_BATCH = [
    make_event(),
    make_event(song="Later", userid=2, ts=make_epoch_millis(1)),
], [song()]
SECOND_BATCH = [
    make_event(),
    make_event(ts=make_epoch_millis(9), level="paid", log_day=day(9)),
], [song(title="Later", song_id="SO2")]


def get_table_states(warehouse):
    return [warehouse.state(table) for table in ALL_TABLES]


def assert_matches_full_load(warehouse, full_data):
    expected_warehouse = Warehouse.scratch(warehouse.spark)
    loads.load_staged(expected_warehouse, full_data)
    for table in ALL_TABLES:
        assert_same_rows(
            warehouse.offered(table).drop("songplay_id"),
            expected_warehouse.offered(table).drop("songplay_id"),
        )


@pytest.mark.usefixtures("large_cluster")
def test_merge_matches_full_load_preserves_ids_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    full_data = read_staged(spark, awkward_dir)
    in_first_file = "_metadata.file_name = '0.parquet'"
    incremental_data = Staged(
        full_data.events.filter(f"NOT {in_first_file}"),
        full_data.songs.filter(f"NOT {in_first_file}"),
    )
    loads.load_staged(
        warehouse,
        Staged(
            full_data.events.filter(in_first_file),
            full_data.songs.filter(in_first_file),
        ),
    )
    initial_plays_df = warehouse.read(SONGPLAYS)

    merges.merge_staged(warehouse, incremental_data)
    states_after_merge = get_table_states(warehouse)
    merges.merge_staged(Warehouse(spark, warehouse.root.uri), incremental_data)

    assert get_table_states(warehouse) == states_after_merge
    assert_matches_full_load(warehouse, full_data)
    assert initial_plays_df.exceptAll(warehouse.read(SONGPLAYS)).isEmpty()


def test_merge_recovers_from_failures_during_write_and_at_each_commit_step(
    spark, warehouse, monkeypatch
):
    merges.merge_staged(warehouse, make_staged_data(spark, *FIRST_BATCH))
    initial_states = get_table_states(warehouse)
    original_move = StoragePath.move_to
    remaining_moves = []

    def move_or_fail(path, target):
        remaining_moves.pop()
        original_move(path, target)

    with monkeypatch.context() as patch:
        patch.setattr(DatedFactTable, "prepare_copy", lambda *_: 1 / 0)
        with pytest.raises(loads.LoadStepError):
            merges.merge_staged(warehouse, make_staged_data(spark, *SECOND_BATCH))
    assert get_table_states(warehouse) == initial_states

    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "move_to", move_or_fail)
        for attempt in range(40):
            remaining_moves[:] = [1]
            try:
                merges.merge_staged(
                    Warehouse(spark, warehouse.root.uri),
                    make_staged_data(spark, *SECOND_BATCH),
                )
            except IndexError:
                if not any(
                    name.endswith(".json")
                    for name in (warehouse.root / "_commits" / "open").names()
                ):
                    break
    merges.merge_staged(
        Warehouse(spark, warehouse.root.uri), make_staged_data(spark, *SECOND_BATCH)
    )

    assert attempt >= len(ALL_TABLES)
    assert_matches_full_load(
        warehouse,
        make_staged_data(
            spark, FIRST_BATCH[0] + SECOND_BATCH[0], FIRST_BATCH[1] + SECOND_BATCH[1]
        ),
    )
    plays = warehouse.read(SONGPLAYS).orderBy("songplay_id").collect()
    assert [play.songplay_id for play in plays] == [1, 2, 3] and (
        plays[0].user_id,
        plays[0].level,
    ) == (1, "free")


def test_merge_does_not_scan_historical_events_or_unaffected_fact_partitions(
    spark, warehouse, monkeypatch
):
    merges.merge_staged(
        warehouse,
        make_staged_data(
            spark,
            [*FIRST_BATCH[0], make_event(ts=make_epoch_millis(5))],
            FIRST_BATCH[1],
        ),
    )
    existing_data = loads.stored_staging(warehouse)
    unreadable_data = Staged(
        existing_data.events.filter("raise_error('the earlier log was read') IS NULL"),
        existing_data.songs,
    )
    monkeypatch.setattr(warehouse, "last_id", None)

    matches_df = increments.find_new_matches(
        warehouse, unreadable_data, make_staged_data(spark, *SECOND_BATCH)
    )
    new_plays_df = DatedFactTable(warehouse).unknown(materialize(matches_df, "test"))

    scanned_partitions = {
        file.split("/")[-2]
        for file in new_plays_df.inputFiles()
        if "/songplays" in file
    }
    assert new_plays_df.count() == 2 and scanned_partitions == {f"play_date={day(0)}"}
    monkeypatch.setattr(merges, "stored_staging", lambda _: unreadable_data)
    merges.merge_staged(warehouse, make_staged_data(spark, *SECOND_BATCH))


def test_withdraw_keeps_rows_from_other_deliveries_and_is_idempotent(spark, warehouse):
    withdrawn_events = [
        make_event(log_day=day(3)),
        make_event(ts=make_epoch_millis(3), level="paid", log_day=day(3)),
    ]
    retained_events = [
        make_event(),
        make_event(userid=2, song="Other", log_day=day(8)),
        make_event(userid=3, log_day=day(8)),
    ]
    loads.load_staged(
        warehouse,
        make_staged_data(
            spark,
            withdrawn_events + retained_events,
            [song(), song(title="Other", load_day=day(4))],
        ),
    )
    expected_plays = (
        warehouse.read(SONGPLAYS).filter("level = 'free' AND user_id <> 2").collect()
    )

    merges.withdraw(warehouse, day(3), day(4))
    states_after_withdrawal = get_table_states(warehouse)
    merges.withdraw(warehouse, day(3), day(4))

    assert (
        get_table_states(warehouse) == states_after_withdrawal
        and warehouse.read(STAGING_EVENTS).count() == 3
    )
    assert_same_rows(warehouse.read(SONGPLAYS), expected_plays)
    assert_same_rows(
        warehouse.read(USERS).select("user_id", "level"),
        [(1, "free"), (2, "free"), (3, "free")],
    )
