"""Data quality jobs that run on a data directory. They report violations without failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.calendar import from_epoch_millis
from playmart.operators.unions import union_all
from playmart.plans import star
from playmart.plans.staging import Delivery
from playmart.quality import constraints, deliveries, matching, profiling
from playmart.sources.inputs import (
    read_events,
    read_prior_songplays,
    read_prior_users,
    read_songs,
    read_staged,
)
from playmart.warehouse.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TARGET_TABLES,
    TIME,
    USERS,
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, before a load, the rows that would violate each NOT NULL constraint of the six target tables."""
    staged = read_staged(spark, data_dir)
    return union_all(
        constraints.count_nulls(table, star.candidates(table, staged))
        for table in TARGET_TABLES
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that a load would duplicate in the user, song and artist dimensions."""
    staged = read_staged(spark, data_dir)
    return union_all(
        constraints.find_duplicate_keys(table, star.rows(table, staged))
        for table in (USERS, SONGS, ARTISTS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the four dimensions, count the plays built from staging that have no matching row."""
    staged = read_staged(spark, data_dir)
    # The check deduplicates keys itself, so the timestamps don't need a distinct() first.
    start_times = staged.events.select(from_epoch_millis("ts").alias(TIME.primary_key))
    return constraints.count_orphans(
        SONGPLAYS,
        lambda table: start_times if table is TIME else star.rows(table, staged),
    )


def orphan_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored plays with foreign keys missing from the stored users or the current catalog."""
    return constraints.find_orphan_plays(
        read_prior_songplays(spark, data_dir),
        read_prior_users(spark, data_dir),
        read_songs(spark, data_dir),
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged string values that exceed their column's length limit."""
    events_report = constraints.count_over_length_values(
        STAGING_EVENTS, read_events(spark, data_dir)
    )
    return events_report.unionByName(
        constraints.count_over_length_values(STAGING_SONGS, read_songs(spark, data_dir))
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality and skew of every staging column."""
    events_profile = profiling.profile_columns(
        STAGING_EVENTS, read_events(spark, data_dir)
    )
    return events_profile.unionByName(
        profiling.profile_columns(STAGING_SONGS, read_songs(spark, data_dir))
    )


def distribution_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of the declared distribution keys across 8 to 4,096 buckets."""
    staged = read_staged(spark, data_dir)
    dfs_by_table = {
        STAGING_EVENTS: staged.events,
        SONGS: star.rows(SONGS, staged),
        SONGPLAYS: star.build_songplay_rows(staged),
    }
    return union_all(
        profiling.compute_bucket_skew(table, dfs_by_table[table])
        for table in dfs_by_table
    )


def log_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and wrongly cased JSON keys in each raw daily log."""
    delivery = Delivery.archived_in(data_dir)
    return deliveries.detect_schema_drift(
        delivery.log_lines(spark), delivery.log_mapping(spark)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of event delivery delays in days."""
    return deliveries.compute_event_lateness(read_events(spark, data_dir))


def daily_log_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily logs that are missing, or unusually small or large for their weekday."""
    return deliveries.check_daily_volumes(read_events(spark, data_dir))


def session_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing log records from gaps in each session's sequence numbers."""
    return profiling.find_session_item_gaps(read_events(spark, data_dir))


def match_plays_keep_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play event to at most one catalog song, keeping unmatched plays."""
    return matching.match_plays_to_best_song(
        read_events(spark, data_dir), read_songs(spark, data_dir)
    )


def play_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily log with the fact table."""
    return matching.count_daily_match_outcomes(
        read_events(spark, data_dir), read_songs(spark, data_dir)
    )


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report played recordings with no catalog match, and the reason for each."""
    return matching.find_unmatched_recordings(
        read_events(spark, data_dir), read_songs(spark, data_dir)
    )


def tolerant_track_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays recoverable by fuzzy matching that tolerates case, whitespace, typos and imprecise durations."""
    return matching.find_fuzzy_matches(
        read_events(spark, data_dir), read_songs(spark, data_dir)
    )


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings with multiple song ids, which cause a play to be counted more than once."""
    return matching.find_ambiguous_recordings(
        read_events(spark, data_dir), read_songs(spark, data_dir)
    )
