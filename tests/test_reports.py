"""Tests for reports and data quality checks against hand-computed results."""

from datetime import date

import pytest

from playmart.analytics import audience, charts, growth, sessions
from playmart.maintenance.dimensions import build_level_periods
from playmart.plans import star
from playmart.quality import constraints, deliveries, matching, profiling
from playmart.quality import jobs as quality_jobs
from playmart.sources.raw_files import LOG_LINES_SCHEMA
from playmart.warehouse.tables import SONGPLAYS, SONGS, STAGING_EVENTS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    LOG_MAPPING,
    day,
    make_event,
    events,
    make_df,
    make_log_line,
    make_epoch_millis,
    make_timestamp,
    song,
    songs,
    make_staged_data,
    write_data_folder,
)


def test_top_titles_group_by_title_and_count_plays_per_matching_song_row(spark):
    catalog = [
        song(),
        song(),
        song(song_id="SO2", duration=1.0),
        song(song_id="SO3", title="Other"),
    ]
    staged = make_staged_data(
        spark, [make_event(), make_event(length=1.0), make_event(song="Other")], catalog
    )
    titles_df = charts.get_top_titles(
        star.build_songplay_rows(staged), star.rows(SONGS, staged)
    )
    assert [tuple(row) for row in titles_df.collect()] == [
        ("First Song", 3),
        ("Other", 1),
    ]


def test_chart_gap_resets_previous_rank_but_not_weeks_on_chart(spark):
    plays_df = star.build_songplay_rows(
        make_staged_data(
            spark, [make_event(ts=make_epoch_millis(days)) for days in (6, 7, 21)]
        )
    )
    chart_df = charts.build_weekly_chart(plays_df).select(
        "week_start", "previous_rank", "weeks_on_chart"
    )
    assert_same_rows(chart_df, [(day(0), None, 1), (day(7), 1, 2), (day(21), None, 3)])


def test_rolling_windows_end_after_7_and_28_days(spark):
    event_rows = [
        make_event(userid=user, ts=make_epoch_millis(days))
        for user, days in [(1, 0), (2, 6), (2, 7), (2, 27), (2, 28)]
    ]
    assert_same_rows(
        audience.count_rolling_active_users(events(spark, *event_rows)).drop(
            "stickiness"
        ),
        [
            (day(0), 1, 1, 1),
            (day(6), 1, 2, 2),
            (day(7), 1, 1, 2),
            (day(27), 1, 1, 2),
            (day(28), 1, 1, 1),
        ],
    )


def test_funnel_steps_count_only_in_strict_order(spark):
    step_hours_by_user = {1: (0, 1, 3), 2: (0, 0, 1), 3: (0, 2, 1), 4: (0, 1, 6)}
    event_rows = [
        make_event(userid=user, page=page, ts=make_epoch_millis(hours=hour))
        for user, hours in step_hours_by_user.items()
        for page, hour in zip(["NextSong", "Upgrade", "Confirm Upgrade"], hours)
    ]
    assert_same_rows(
        audience.compute_upgrade_funnel(events(spark, *event_rows)),
        [(day(0), 4, 3, 2, 4.5)],
    )


def test_weekly_growth_counts_new_retained_reactivated_and_churned_users(spark):
    event_rows = [
        make_event(userid=user, ts=make_epoch_millis(days))
        for user, days in [(1, 0), (2, 0), (1, 7), (2, 14), (3, 14)]
    ]
    assert_same_rows(
        growth.compute_weekly_user_growth(events(spark, *event_rows)),
        [(day(0), 2, 2, 0, 0, 0), (day(7), 1, 0, 1, 0, 1), (day(14), 2, 1, 0, 1, 1)],
    )


def test_week_without_events_counts_all_users_as_churned(spark):
    events_df = events(
        spark, make_event(), make_event(userid=2), make_event(ts=make_epoch_millis(21))
    )
    expected = [
        (day(0), 2, 2, 0, 0, 0),
        (day(7), 0, 0, 0, 0, 2),
        (day(21), 1, 0, 0, 1, 0),
    ]
    assert_same_rows(growth.compute_weekly_user_growth(events_df), expected)


def test_single_song_hashes_to_one_bucket_for_any_bucket_count(spark, tmp_path):
    event_rows = [make_event(), make_event(), make_event(userid=2)]
    data_dir = write_data_folder(
        tmp_path, staging_events=event_rows, staging_songs=[song()]
    )

    skew_df = quality_jobs.distribution_skew(spark, data_dir)

    row_counts = {"staging_events": 3, "songs": 1, "songplays": 2}
    expected = [
        (name, n, row_count, row_count, n - 1, float(n))
        for name, row_count in row_counts.items()
        for n in (8, 64, 512, 4096)
    ]
    assert_same_rows(skew_df, expected)


def test_subscriber_counts_reflect_upgrades_and_downgrades(spark):
    levels = [(1, 0, "paid"), (2, 0, "free"), (2, 1, "paid"), (1, 30, "free")]
    events_df = events(
        spark,
        *(
            make_event(userid=user, ts=make_epoch_millis(days), level=level)
            for user, days, level in levels
        ),
    )
    assert_same_rows(
        growth.compute_monthly_subscriber_growth(build_level_periods(events_df)),
        [(date(2024, 11, 1), 1, 1, 0, 2), (date(2024, 12, 1), 0, 0, 1, 1)],
    )


@pytest.mark.usefixtures("any_cluster")
def test_skip_requires_different_track_within_30_seconds(spark):
    plays = [("A", 0), ("A", 10), ("B", 30_009), ("A", 60_009), ("A", 60_009)]
    skip_rates_df = sessions.compute_skip_rates(
        events(spark, *(make_event(song=title, ts=ts) for title, ts in plays))
    )
    assert_same_rows(
        skip_rates_df.select("song", "judged_plays", "skips"),
        [("A", 1, 1), ("B", 1, 0)],
    )


def test_peak_concurrency_includes_active_plays_from_earlier_hours(spark):
    plays = [(3590, 20.0), (3599, 10.5), (3609, 5.0), (3610, 5.0)]
    peaks_df = sessions.compute_hourly_peak_concurrency(
        events(
            spark,
            *(
                make_event(ts=make_epoch_millis(seconds=s), length=length)
                for s, length in plays
            ),
        )
    )
    assert_same_rows(
        peaks_df,
        [
            (make_timestamp(), 2, 2, make_timestamp(seconds=3599)),
            (make_timestamp(hours=1), 2, 3, make_timestamp(seconds=3609)),
        ],
    )


def test_sessions_overlap_if_they_share_a_single_millisecond(spark):
    session_bounds = {
        (1, 1): (0, 10),
        (1, 2): (10, 20),
        (1, 3): (21, 21),
        (2, 1): (0, 10),
        (2, 2): (11, 20),
    }
    event_rows = [
        make_event(userid=user, sessionid=session, ts=ts)
        for (user, session), bounds in session_bounds.items()
        for ts in bounds
    ]
    assert_same_rows(
        sessions.find_shared_accounts(events(spark, *event_rows)), [(1, 3, 2, 2)]
    )


def test_column_widths_are_measured_in_bytes(spark):
    events_df = events(spark, make_event(song="é" * 128), make_event(song="é" * 129))
    counts_df = constraints.count_over_length_values(STAGING_EVENTS, events_df).filter(
        "column_name = 'song'"
    )
    assert_same_rows(counts_df, [("staging_events", "song", 256, 1, 258)])


def test_plays_of_rejected_user_are_orphans(spark):
    staged = make_staged_data(
        spark,
        [make_event(ts=1000), make_event(ts=2000, lastname=None), make_event(userid=2)],
        [song(), song()],
    )
    counts_df = constraints.count_orphans(
        SONGPLAYS, lambda table: star.rows(table, staged)
    ).drop("column_name")
    assert_same_rows(
        counts_df,
        [
            ("time", 3, 0, 0),
            ("users", 3, 2, 1),
            ("songs", 3, 0, 0),
            ("artists", 3, 0, 0),
        ],
    )


def test_fuzzy_matching_ranks_by_edit_distance_before_duration_difference(spark):
    songs_df = songs(
        spark,
        song(song_id="SO1", title="First Songs"),
        song(song_id="SO2", duration=201.5),
    )
    events_df = events(
        spark,
        make_event(song=" first  SONG"),
        make_event(song="Thirst Sang"),
        make_event(song="First Songs", length=199.4),
    )
    assert_same_rows(
        matching.find_fuzzy_matches(events_df, songs_df),
        [("The Examples", " first  SONG", 200.5, "SO2", 0, 1)],
    )


def test_fuzzy_matching_does_not_truncate_long_titles(spark):
    prefix = "la " * 100_000
    events_df = events(
        spark, make_event(song=prefix + "end"), make_event(song=prefix + "xyz")
    )
    matches_df = matching.find_fuzzy_matches(
        events_df, songs(spark, song(title=prefix + "and"))
    )
    assert_same_rows(
        matches_df.selectExpr("right(song, 3)", "title_edits"), [("end", 1)]
    )


@pytest.mark.usefixtures("any_cluster")
def test_session_item_gaps_are_reported_as_zero_based_ranges(spark):
    events_df = events(
        spark,
        *(make_event(iteminsession=item) for item in (2, 3, 3, 200_000, -1, None)),
    )
    assert_same_rows(
        profiling.find_session_item_gaps(events_df),
        [(1, 0, 1, 2), (1, 4, 199_999, 199_996)],
    )


def test_bucket_skew_matches_spark_hash_partitioning(spark):
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 'hit', string(id % 20)) AS song_id"
    )
    partition_sizes = (
        df.repartition(64, "song_id")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    max_size = max(size for _, size in partition_sizes)

    skew_df = profiling.compute_bucket_skew(SONGS, df).filter("buckets = 64")

    assert_same_rows(
        skew_df,
        [("songs", 64, 600, max_size, 64 - len(partition_sizes), max_size * 64 / 600)],
    )


def test_schema_drift_distinguishes_case_mismatches_from_unknown_keys(spark):
    drifted_line = (
        make_log_line().replace("userId", "userid").replace("{", '{"mood": 1, ')
    )
    lines_df = make_df(
        spark,
        LOG_LINES_SCHEMA,
        [(day(0), line) for line in (make_log_line(), drifted_line, drifted_line, "")],
    )
    assert_same_rows(
        deliveries.detect_schema_drift(lines_df, LOG_MAPPING).drop("log_day"),
        [("userId", "missing", 2), ("userid", "wrong_case", 2), ("mood", "unknown", 2)],
    )


def test_daily_volume_check_uses_same_weekday_baseline(spark):
    event_rows = [
        make_event(log_day=day(days))
        for days, event_count in {0: 4, 14: 1, 21: 9}.items()
        for _ in range(event_count)
    ]
    mondays_df = deliveries.check_daily_volumes(events(spark, *event_rows)).filter(
        "weekday(log_day) = 0"
    )
    assert_same_rows(
        mondays_df,
        [
            (day(0), 4, None, "normal"),
            (day(7), 0, 4.0, "missing"),
            (day(14), 1, 4.0, "low"),
            (day(21), 9, 2.5, "high"),
        ],
    )
