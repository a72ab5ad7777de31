"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from playmart.analytics import jobs, sketches, sketches_sql
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.rows import day, make_event, events, make_epoch_millis


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_by_key(result):
    return {row[:-1]: row[-1] for row in collect_sorted_rows(result)}


def test_artist_listener_estimates_are_within_five_percent(spark, folder):
    estimated_counts = collect_by_key(jobs.approx_artist_listeners(spark, folder))
    assert estimated_counts == pytest.approx(
        collect_by_key(run_sql(folder, sketches_sql.ARTIST_LISTENERS_SQL)),
        rel=0.05,
        abs=2,
    )


def test_active_user_estimates_are_within_six_percent_at_every_grain(spark, folder):
    estimated_counts = collect_by_key(jobs.approx_active_users(spark, folder))
    assert estimated_counts == pytest.approx(
        collect_by_key(run_sql(folder, sketches_sql.ACTIVE_USERS_SQL)), rel=0.06, abs=2
    )


def test_sketches_of_late_events_can_be_appended(spark, warehouse):
    for log_events in (
        [make_event(), make_event(ts=make_epoch_millis(1))],
        [make_event(), make_event(userid=2)],
    ):
        warehouse.append(
            sketches.DAILY_USER_SKETCHES,
            sketches.build_daily_user_sketches(events(spark, *log_events)),
        )
    active_users_df = sketches.estimate_active_users(
        warehouse.read(sketches.DAILY_USER_SKETCHES)
    )
    assert_same_rows(
        active_users_df.filter("grain <> 'month'"),
        [("day", day(0), 2), ("day", day(1), 1), ("week", day(0), 2)],
    )


def test_session_quantiles_are_observed_durations_within_rank_tolerance(spark, folder):
    durations = dict(
        collect_sorted_rows(run_sql(folder, sketches_sql.SORTED_SESSION_LENGTHS_SQL))
    )

    quantiles = collect_sorted_rows(jobs.approx_session_quantiles(spark, folder))

    assert [row[:2] for row in quantiles] == [
        (level, p) for level in ("free", "paid") for p in (50, 90, 99)
    ]
    for level, percentile, count, duration in quantiles:
        min_rank = bisect_left(durations[level], duration) + 1
        max_rank = bisect_right(durations[level], duration)
        tolerance = 0.002 * count + 1
        assert count == len(durations[level]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters_include_all_tracks_above_threshold_and_none_far_below(
    spark, folder
):
    exact_counts = collect_by_key(run_sql(folder, sketches_sql.TRACK_PLAY_COUNTS_SQL))
    error_bound = sum(exact_counts.values()) / 1000

    estimated_counts = collect_by_key(jobs.approx_heavy_tracks(spark, folder))

    assert {
        track for track, plays in exact_counts.items() if plays >= 2 * error_bound
    } <= set(estimated_counts)
    assert all(
        exact_counts[track] >= error_bound >= abs(exact_counts[track] - plays)
        for track, plays in estimated_counts.items()
    )
