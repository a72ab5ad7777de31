"""Tests for the transformations from staging tables to the star schema."""

import pytest

from playmart.plans import star
from playmart.warehouse.tables import ARTISTS, SONGS, TIME, USERS, USERS_MAX_TS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    make_event,
    make_epoch_millis,
    make_timestamp,
    song,
    make_staged_data,
)


@pytest.mark.usefixtures("any_cluster")
def test_fact_table_includes_only_plays_with_exact_song_match(spark):
    mismatches = [
        {"length": 200.501},
        {"song": "first song"},
        {"artist": "The Examples "},
        {"song": None},
    ]
    mismatches += [{"page": "Home"}, {"page": "nextsong"}, {"page": None}]
    log_events = [
        make_event(),
        *(make_event(userid=2, **overrides) for overrides in mismatches),
    ]

    plays_df = star.build_songplay_rows(
        make_staged_data(spark, log_events, [song(), song(song_id="SO2", title=None)])
    )

    assert_same_rows(
        plays_df,
        [
            (
                make_timestamp(),
                1,
                "free",
                "SO1",
                "AR1",
                1,
                "Town, XX",
                make_event()["useragent"],
            )
        ],
    )


@pytest.mark.usefixtures("any_cluster")
def test_play_produces_one_row_per_distinct_song_id(spark):
    plays_df = star.build_songplay_rows(
        make_staged_data(spark, [make_event()], [song(), song(), song(song_id="SO2")])
    )
    assert_same_rows(plays_df.select("song_id"), [("SO1",), ("SO2",)])


def test_plays_are_deduplicated_only_within_same_clock_second(spark):
    log_events = [
        make_event(ts=make_epoch_millis(milliseconds=offset), location=None)
        for offset in (100, 999, 1000)
    ]
    assert_same_rows(
        star.build_songplay_rows(make_staged_data(spark, log_events)).select(
            "start_time"
        ),
        [(make_timestamp(),), (make_timestamp(seconds=1),)],
    )


def test_plays_missing_required_fields_are_candidates_but_not_loaded(spark):
    staged = make_staged_data(
        spark,
        [
            make_event(**{column: None})
            for column in ("ts", "userid", "level", "sessionid", "useragent")
        ],
    )
    assert (
        star.build_songplay_candidates(staged).count(),
        star.build_songplay_rows(staged).count(),
    ) == (5, 0)


def test_users_max_ts_includes_all_pages_and_ignores_null_users_and_timestamps(spark):
    log_events = [
        make_event(ts=1),
        make_event(ts=2, page="Logout"),
        make_event(userid=None, ts=3),
        make_event(userid=2, ts=None),
    ]
    assert_same_rows(
        star.rows(USERS_MAX_TS, make_staged_data(spark, log_events)), [(1, 2)]
    )


@pytest.mark.usefixtures("any_cluster")
def test_user_dimension_keeps_all_ties_at_latest_timestamp(spark):
    latest_event = make_event(ts=2, level="paid", page="Home")
    users_df = star.rows(
        USERS,
        make_staged_data(
            spark,
            [
                make_event(ts=1),
                latest_event,
                latest_event,
                make_event(ts=2, gender=None),
            ],
        ),
    )
    assert_same_rows(
        users_df.select("level", "gender"),
        [("paid", "F"), ("paid", "F"), ("free", None)],
    )


@pytest.mark.usefixtures("any_cluster")
def test_rejected_user_row_does_not_fall_back_to_earlier_event(spark):
    assert star.rows(
        USERS,
        make_staged_data(spark, [make_event(ts=1), make_event(ts=2, lastname=None)]),
    ).isEmpty()


def test_songs_keep_duplicates_and_artist_rows_are_deduplicated(spark):
    staged = make_staged_data(
        spark,
        [],
        [song(), song(), song(artist_name="Examples", year=None), song(artist_id=None)],
    )

    assert_same_rows(
        star.rows(SONGS, staged).select("year"), [(1999,), (1999,), (None,)]
    )
    assert_same_rows(
        star.rows(ARTISTS, staged).select("name"), [("The Examples",), ("Examples",)]
    )


def test_time_dimension_has_one_row_per_second_with_any_event(spark):
    log_events = [
        make_event(),
        make_event(ts=make_epoch_millis(milliseconds=5)),
        make_event(ts=make_epoch_millis(6, hours=7), page="Home"),
        make_event(ts=None),
    ]
    assert_same_rows(
        star.rows(TIME, make_staged_data(spark, log_events)),
        [
            (make_timestamp(), 0, 4, 45, 11, 2024, 1),
            (make_timestamp(6, hours=7), 7, 10, 45, 11, 2024, 0),
        ],
    )
