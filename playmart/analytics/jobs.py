"""Report jobs for a data directory. Star schema tables are read if persisted, or built from staging otherwise."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.analytics import (
    attributes,
    audience,
    breakdowns,
    charts,
    growth,
    networks,
    sessions,
    sketches,
    stored,
)
from playmart.functions.calendar import epoch_millis
from playmart.maintenance.dimensions import build_level_periods
from playmart.operators.ranking import count_by
from playmart.plans import star
from playmart.plans.loads import refresh_table
from playmart.session import run_concurrently
from playmart.sources.inputs import Staged, read_events, read_songs, read_staged
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, SONGS, TIME, USERS, Table


def _read_or_build_star_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(table)
        if warehouse.holds(table)
        else star.rows(table, read_staged(spark, data_dir))
    )


def _load_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_or_build_star_table(spark, data_dir, SONGPLAYS)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played song titles."""
    return charts.get_top_titles(
        _load_songplays(spark, data_dir),
        _read_or_build_star_table(spark, data_dir, SONGS),
    )


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listener locations with the most plays."""
    return charts.top_locations(_load_songplays(spark, data_dir))


def users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user dimension rows by subscription level. A user with tied latest events is counted for each."""
    return count_by(
        _read_or_build_star_table(spark, data_dir, USERS), ["level"], "user_count"
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists with listener counts."""
    return charts.get_top_artists(
        _load_songplays(spark, data_dir),
        attributes.get_artist_names(read_songs(spark, data_dir)),
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten songs with their previous rank and weeks on the chart."""
    return charts.build_weekly_chart(_load_songplays(spark, data_dir))


def top_songs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played songs for each location."""
    return charts.get_top_songs_by_location(_load_songplays(spark, data_dir))


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a song's play count spikes."""
    return charts.find_trending_songs(_load_songplays(spark, data_dir))


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every catalog song by play count."""
    return charts.compute_long_tail(
        _load_songplays(spark, data_dir), read_songs(spark, data_dir)
    )


def colocated_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write songplays and songs with matching bucketing, then compute per-song listening counts from them."""
    warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    run_concurrently(
        spark,
        *(
            partial(refresh_table, warehouse, staged, table)
            for table in (SONGPLAYS, SONGS)
        ),
    )
    return stored.count_plays_per_song(warehouse)


def time_range_plays(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 28),
    end: datetime = datetime(2025, 1, 4),
) -> DataFrame:
    """Write the sorted time dimension and use it to report hourly activity from ``start`` up to ``end``."""
    staged = read_staged(spark, data_dir)
    time_dim = refresh_table(Warehouse.scratch(spark), staged, TIME)
    # Filter on raw ts, with slightly wider bounds, so predicate pushdown can skip the rest of the log.
    ts_filter = col("ts").between(
        epoch_millis(start.date()) - 1000, epoch_millis(end.date() + timedelta(days=1))
    )
    return stored.compute_hourly_activity(
        time_dim,
        star.build_songplay_rows(Staged(staged.events.filter(ts_filter), staged.songs)),
        start,
        end,
    )


def wide_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized songplays table for analysts, with exactly one row per play."""
    return attributes.denormalize_songplays(read_staged(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by weekday and hour."""
    return breakdowns.aggregate_by_weekday_and_hour(_load_songplays(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by day, month, year and all time."""
    return breakdowns.build_calendar_rollup(_load_songplays(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by subscription level and release decade."""
    decades = attributes.get_release_decades(read_songs(spark, data_dir))
    return breakdowns.aggregate_by_release_decade(
        _load_songplays(spark, data_dir), decades
    )


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of paid plays."""
    return breakdowns.compute_paid_artist_shares(_load_songplays(spark, data_dir))


def plays_by_artist_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by the artist's geographic region."""
    coordinates = attributes.get_artist_coordinates(read_songs(spark, data_dir))
    return breakdowns.aggregate_by_artist_region(
        _load_songplays(spark, data_dir), coordinates
    )


def plays_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by client and device."""
    return breakdowns.aggregate_by_device(_load_songplays(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily, trailing 7-day and trailing 28-day active users."""
    return audience.count_rolling_active_users(read_events(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one listening profile per listener."""
    return audience.build_listening_profiles(read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by registration week."""
    return audience.compute_weekly_retention(read_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from first free play to confirmed upgrade."""
    return audience.compute_upgrade_funnel(read_events(spark, data_dir))


def weekly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return growth.compute_weekly_user_growth(read_events(spark, data_dir))


def monthly_subscriber_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly upgrades, downgrades and month-end paid subscribers."""
    return growth.compute_monthly_subscriber_growth(
        build_level_periods(read_events(spark, data_dir))
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per logged session."""
    return sessions.summarize_sessions(read_events(spark, data_dir))


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each track is skipped within thirty seconds."""
    return sessions.compute_skip_rates(read_events(spark, data_dir))


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most likely next tracks for each track."""
    return sessions.get_top_next_tracks(read_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour for capacity planning."""
    return sessions.compute_hourly_peak_concurrency(read_events(spark, data_dir))


def shared_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with overlapping sessions."""
    return sessions.find_shared_accounts(read_events(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist."""
    return sketches.estimate_artist_listeners(read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly active users."""
    daily_sketches = sketches.build_daily_user_sketches(read_events(spark, data_dir))
    return sketches.estimate_active_users(
        Warehouse.scratch(spark).replace(sketches.DAILY_USER_SKETCHES, daily_sketches)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session length per subscription level."""
    return sketches.estimate_session_length_quantiles(read_events(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tracks that account for a significant share of all plays."""
    return sketches.find_heavy_hitter_tracks(read_events(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that likely refer to the same artist."""
    return networks.resolve_artist_identities(read_songs(spark, data_dir))


def track_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by PageRank over the track transition graph."""
    return networks.compute_track_pagerank(read_events(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's five nearest neighbours by session co-occurrence."""
    return networks.find_similar_artists(read_events(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four artists played together, for use as playlist seeds."""
    return networks.find_frequent_artist_sets(read_events(spark, data_dir))
