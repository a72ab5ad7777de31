"""Test that every job expressible in SQL returns the same columns, types and rows as its DuckDB reference query."""

import pytest

from playmart.analytics import (
    attributes_sql,
    audience_sql,
    breakdowns_sql,
    charts_sql,
    growth_sql,
    networks_sql,
    sessions_sql,
    stored_sql,
)
from playmart.analytics import jobs as report_jobs
from playmart.maintenance import dimensions_sql, facts_sql
from playmart.maintenance import jobs as upkeep_jobs
from playmart.plans import loads_sql, staging_sql, star_sql
from playmart.plans import jobs as load_jobs
from playmart.quality import (
    constraints_sql,
    deliveries_sql,
    matching_sql,
    profiling_sql,
)
from playmart.quality import jobs as quality_jobs
from playmart.streaming import loading_sql, monitoring_sql, waiting_sql
from playmart.streaming import jobs as stream_jobs
from tests.support.compare import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    load_jobs.reset_warehouse: loads_sql.RESET_TABLES_SQL,
    load_jobs.etl_json_to_star: loads_sql.FULL_LOAD_COUNTS_SQL,
    load_jobs.load_log_events: staging_sql.LOADED_EVENTS_SQL,
    load_jobs.load_song_files: staging_sql.LOADED_SONGS_SQL,
    load_jobs.load_error_report: staging_sql.LOAD_ERRORS_SQL,
    load_jobs.load_all_or_nothing: staging_sql.FILE_OUTCOMES_SQL,
    load_jobs.load_enforce_widths: staging_sql.WIDTH_OUTCOMES_SQL,
    load_jobs.etl_withdraw_delivery: loads_sql.WITHDRAWN_COUNTS_SQL,
    load_jobs.reclaim_storage: loads_sql.RETAINED_COUNTS_SQL,
    load_jobs.refresh_star: loads_sql.REFRESH_COUNTS_SQL,
    load_jobs.etl_append_delivery: loads_sql.APPEND_COUNTS_SQL,
    load_jobs.etl_merge_delivery: loads_sql.MERGE_COUNTS_SQL,
    load_jobs.etl_stop_on_null: loads_sql.STRICT_STEPS_SQL,
    load_jobs.etl_resume_after_stop: loads_sql.RESUMED_STEPS_SQL,
    load_jobs.build_users_max_ts: star_sql.USERS_MAX_TS_SQL,
    load_jobs.build_users: star_sql.USERS_SQL,
    load_jobs.build_songs: star_sql.SONGS_SQL,
    load_jobs.build_artists: star_sql.ARTISTS_SQL,
    load_jobs.build_time: star_sql.TIME_SQL,
    quality_jobs.check_not_null: constraints_sql.NULL_COUNTS_SQL,
    quality_jobs.check_primary_keys: constraints_sql.DUPLICATE_KEYS_SQL,
    quality_jobs.check_foreign_keys: constraints_sql.ORPHAN_COUNTS_SQL,
    quality_jobs.orphan_songplays: constraints_sql.ORPHAN_PLAYS_SQL,
    quality_jobs.check_text_lengths: constraints_sql.OVER_LENGTH_COUNTS_SQL,
    quality_jobs.profile_staging: profiling_sql.COLUMN_PROFILE_SQL,
    quality_jobs.log_key_drift: deliveries_sql.SCHEMA_DRIFT_SQL,
    quality_jobs.late_arrivals: deliveries_sql.LATENESS_SQL,
    quality_jobs.daily_log_volumes: deliveries_sql.DAILY_VOLUMES_SQL,
    quality_jobs.session_log_gaps: profiling_sql.MISSING_ITEM_RUNS_SQL,
    quality_jobs.match_plays_keep_all: matching_sql.PLAYS_WITH_BEST_SONG_SQL,
    quality_jobs.play_match_audit: matching_sql.DAILY_MATCH_OUTCOMES_SQL,
    quality_jobs.unmatched_tracks: matching_sql.UNMATCHED_RECORDINGS_SQL,
    quality_jobs.tolerant_track_matches: matching_sql.FUZZY_MATCHES_SQL,
    quality_jobs.duplicate_recordings: matching_sql.AMBIGUOUS_RECORDINGS_SQL,
    upkeep_jobs.merge_artist_records: dimensions_sql.GOLDEN_ARTIST_RECORDS_SQL,
    upkeep_jobs.dedupe_events: facts_sql.DISTINCT_EVENTS_SQL,
    upkeep_jobs.incremental_songplays: facts_sql.PLAYS_ADDED_BY_DELIVERY_SQL,
    upkeep_jobs.backfill_late_songs: facts_sql.BACKFILLED_PLAYS_SQL,
    upkeep_jobs.repair_prior_songplays: facts_sql.REPAIRED_PLAYS_SQL,
    upkeep_jobs.upsert_users: dimensions_sql.MERGED_USERS_SQL,
    upkeep_jobs.upsert_songs: dimensions_sql.MERGED_SONGS_SQL,
    upkeep_jobs.user_level_history: dimensions_sql.LEVEL_PERIODS_SQL,
    report_jobs.top_songs: charts_sql.TOP_TITLES_SQL,
    report_jobs.top_locations: charts_sql.TOP_LOCATIONS_SQL,
    report_jobs.users_by_level: audience_sql.USERS_PER_LEVEL_SQL,
    report_jobs.top_artists: charts_sql.TOP_ARTISTS_SQL,
    report_jobs.weekly_song_chart: charts_sql.WEEKLY_CHART_SQL,
    report_jobs.top_songs_per_location: charts_sql.TOP_SONGS_BY_LOCATION_SQL,
    report_jobs.trending_songs: charts_sql.TRENDING_SONGS_SQL,
    report_jobs.catalog_long_tail: charts_sql.LONG_TAIL_SQL,
    report_jobs.colocated_song_plays: stored_sql.PLAYS_PER_SONG_SQL,
    report_jobs.time_range_plays: stored_sql.HOURLY_ACTIVITY_SQL,
    report_jobs.wide_songplays: attributes_sql.DENORMALIZED_SONGPLAYS_SQL,
    report_jobs.plays_by_weekday_hour: breakdowns_sql.BY_WEEKDAY_AND_HOUR_SQL,
    report_jobs.plays_calendar_rollup: breakdowns_sql.CALENDAR_ROLLUP_SQL,
    report_jobs.plays_by_release_decade: breakdowns_sql.BY_RELEASE_DECADE_SQL,
    report_jobs.artist_listening_share: breakdowns_sql.PAID_ARTIST_SHARES_SQL,
    report_jobs.plays_by_artist_region: breakdowns_sql.BY_ARTIST_REGION_SQL,
    report_jobs.plays_by_device: breakdowns_sql.BY_DEVICE_SQL,
    report_jobs.active_users_rolling: audience_sql.ROLLING_ACTIVE_USERS_SQL,
    report_jobs.user_listening_profile: audience_sql.LISTENING_PROFILES_SQL,
    report_jobs.retention_cohorts: audience_sql.WEEKLY_RETENTION_SQL,
    report_jobs.upgrade_funnel: audience_sql.UPGRADE_FUNNEL_SQL,
    report_jobs.weekly_user_flow: growth_sql.WEEKLY_USER_GROWTH_SQL,
    report_jobs.monthly_subscriber_flow: growth_sql.MONTHLY_SUBSCRIBER_GROWTH_SQL,
    report_jobs.session_summary: sessions_sql.SESSION_SUMMARIES_SQL,
    report_jobs.track_skip_rates: sessions_sql.SKIP_RATES_SQL,
    report_jobs.next_track_transitions: sessions_sql.TOP_NEXT_TRACKS_SQL,
    report_jobs.peak_concurrent_plays: sessions_sql.HOURLY_PEAK_CONCURRENCY_SQL,
    report_jobs.shared_account_sessions: sessions_sql.SHARED_ACCOUNTS_SQL,
    report_jobs.artist_identity_groups: networks_sql.ARTIST_IDENTITY_GROUPS_SQL,
    report_jobs.similar_artists: networks_sql.SIMILAR_ARTISTS_SQL,
    report_jobs.frequent_artist_sets: networks_sql.FREQUENT_ARTIST_SETS_SQL,
    stream_jobs.stream_log_ingest: loading_sql.INGEST_COUNTS_SQL,
    stream_jobs.etl_batch_and_stream: loading_sql.REPORTS_AFTER_EACH_LOAD_SQL,
    stream_jobs.stream_songplays: star_sql.SONGPLAYS_SQL,
    stream_jobs.stream_latest_users: dimensions_sql.LATEST_USER_RECORDS_SQL,
    stream_jobs.stream_hourly_plays: monitoring_sql.HOURLY_PLAYS_SQL,
    stream_jobs.stream_error_alerts: monitoring_sql.ERROR_ALERTS_SQL,
    stream_jobs.stream_listening_sessions: monitoring_sql.VISITS_SQL,
    stream_jobs.stream_daily_top_tracks: monitoring_sql.DAILY_CHART_SQL,
    stream_jobs.stream_plays_await_songs: waiting_sql.SETTLED_PLAYS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])


def test_build_songplays_matches_sql_and_assigns_sequential_ids_from_one(
    spark, data_dir
):
    plays_df = load_jobs.build_songplays(spark, data_dir)

    assert_matches_sql(plays_df.drop("songplay_id"), data_dir, star_sql.SONGPLAYS_SQL)
    ids = sorted(play.songplay_id for play in plays_df.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_append_songplays_matches_sql_and_continues_id_sequence(spark, data_dir):
    plays_df = upkeep_jobs.append_songplays(spark, data_dir)

    assert_matches_sql(
        plays_df.drop("songplay_id"), data_dir, facts_sql.APPENDED_PLAYS_SQL
    )
    existing_df = plays_df.filter("NOT is_new").drop("is_new")
    assert_matches_sql(existing_df, data_dir, "SELECT * FROM prior_songplays")
    first_new_id = max(play.songplay_id for play in existing_df.collect()) + 1
    new_ids = sorted(play.songplay_id for play in plays_df.filter("is_new").collect())
    assert new_ids == list(range(first_new_id, first_new_id + len(new_ids)))
