"""Tests that merges into warehouse tables are idempotent and modify only the affected data."""

from playmart.maintenance import dimensions, facts
from playmart.plans import star
from playmart.plans.dated_fact import SONGPLAYS_BY_DATE
from playmart.warehouse.tables import SONGPLAYS, USERS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    day,
    make_event,
    events,
    make_df,
    make_epoch_millis,
    song,
    songs,
    make_staged_data,
)


def test_merge_appends_late_plays_to_their_date_partition_without_rewriting_files(
    spark, warehouse
):
    initial_events = [make_event(location=None), make_event(ts=make_epoch_millis(1))]
    facts.merge_plays(warehouse, make_staged_data(spark, initial_events), "first")
    initial_files = set(warehouse.read(SONGPLAYS_BY_DATE).inputFiles())

    for delivery_name in ("second", "second again"):
        facts.merge_plays(
            warehouse,
            make_staged_data(
                spark, [*initial_events, make_event(userid=2, log_day=day(9))]
            ),
            delivery_name,
        )

    stored_df = warehouse.read(SONGPLAYS_BY_DATE)
    assert_same_rows(
        stored_df.select("play_date", "delivery"),
        [(day(0), "first"), (day(1), "first"), (day(0), "second")],
    )
    [new_file] = set(stored_df.inputFiles()) ^ initial_files
    assert f"play_date={day(0)}" in new_file
    assert (
        warehouse.sql(
            f"SELECT * FROM songplays_by_date WHERE play_date = '{day(0)}'"
        ).count()
        == 2
    )
    assert_same_rows(
        warehouse.read(SONGPLAYS).select("songplay_id"), [(1,), (2,), (3,)]
    )


def test_backfill_inserts_pending_play_exactly_once_when_its_song_arrives(
    spark, warehouse
):
    assert facts.backfill(
        warehouse, make_staged_data(spark, [make_event(), make_event(song="Never")], [])
    ).isEmpty()
    assert warehouse.read(facts.PENDING_PLAYS).count() == 2

    backfilled_df = facts.backfill(
        warehouse, make_staged_data(spark, [], [song(load_day=day(30))])
    )
    facts.backfill(
        warehouse, make_staged_data(spark, [make_event()], [song(load_day=day(30))])
    )

    assert_same_rows(
        backfilled_df.select("song_id", "logged_day", "ready_day"),
        [("SO1", day(0), day(30))],
    )
    assert_same_rows(
        warehouse.read(SONGPLAYS).select("songplay_id", "song_id"), [(1, "SO1")]
    )
    assert_same_rows(warehouse.read(facts.PENDING_PLAYS).select("song"), [("Never",)])


def test_play_deduplication_keeps_first_id_and_is_idempotent(spark, warehouse):
    for _ in range(2):
        warehouse.append(
            SONGPLAYS,
            star.build_songplay_candidates(
                make_staged_data(spark, [make_event(location=None)])
            ),
        )

    assert_same_rows(
        facts.remove_repeated_plays(warehouse).select("songplay_id", "removed"),
        [(1, 1)],
    )
    assert_same_rows(
        facts.remove_repeated_plays(warehouse).select("songplay_id", "removed"),
        [(1, 0)],
    )


def test_user_upsert_takes_all_columns_from_latest_valid_event(spark, warehouse):
    warehouse.replace(
        USERS,
        make_df(
            spark, USERS.schema, [(user, "Ada", "Test", "F", "free") for user in (1, 2)]
        ),
    )
    events_df = events(
        spark,
        make_event(ts=1, gender=None),
        make_event(ts=2, level=None),
        make_event(userid=3),
    )

    merged_df = dimensions.merge_users(warehouse, events_df).select(
        "user_id", "gender", "action"
    )

    assert_same_rows(
        merged_df, [(1, None, "updated"), (2, "F", "unchanged"), (3, "F", "inserted")]
    )
    assert_same_rows(
        dimensions.merge_users(warehouse, events_df).select("action"),
        [("unchanged",)] * 3,
    )


def test_song_upsert_ignores_stale_records(spark, warehouse):
    dimensions.merge_songs(warehouse, songs(spark, song(year=None, load_day=day(5))))
    merged_df = dimensions.merge_songs(
        warehouse,
        songs(spark, song(load_day=day(1)), song(title=None, load_day=day(9))),
    )
    assert_same_rows(
        merged_df.select("year", "load_day", "action"), [(None, day(5), "unchanged")]
    )


def test_golden_artist_record_uses_most_frequent_valid_value_per_attribute(spark):
    minority_record = song(
        artist_name="A", artist_location="Hill", artist_latitude=1.0, song_id="SO2"
    )
    majority_record = song(artist_name="B", artist_location="", artist_latitude=99.0)
    golden_df = dimensions.build_golden_artist_records(
        songs(spark, minority_record, majority_record, majority_record)
    )
    assert_same_rows(golden_df, [("AR1", "B", "Hill", 1.0, -3.5, 2)])


def test_level_periods_alternate_and_ties_resolve_to_paid(spark):
    levels = [
        (1, "free"),
        (2, "free"),
        (3, "free"),
        (3, "paid"),
        (4, "Paid"),
        (5, "free"),
    ]
    periods_df = dimensions.build_level_periods(
        events(spark, *(make_event(ts=ts, level=level) for ts, level in levels))
    )
    assert_same_rows(
        periods_df,
        [(1, 1, "free", 1, 3), (1, 2, "paid", 3, 5), (1, 3, "free", 5, None)],
    )
