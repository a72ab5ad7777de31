"""Streaming jobs over a data directory. Each replays the directory's history into a new scratch warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import jobs as report_jobs
from playmart.operators.ranking import count_by
from playmart.operators.unions import union_all
from playmart.plans import loads, merges
from playmart.plans.dated_fact import SONGPLAYS_BY_DATE
from playmart.plans.staging import Delivery
from playmart.sources.inputs import Staged, read_events, read_songs, read_staged
from playmart.storage import materialize
from playmart.streaming import loading, monitoring, waiting
from playmart.streaming.replay import Feed, replay_sources
from playmart.streaming.runner import StreamRunner
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import PLAY_COLUMNS, STAGING_EVENTS


def _build_event_feed(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Feed:
    return Feed(
        read_events(spark, data_dir).select(*sorted({"log_day", *columns})), "log_day"
    )


def _replay_events(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    start: Callable[[StreamRunner, DataFrame], None],
) -> StreamRunner:
    runner = StreamRunner(Warehouse.scratch(spark))
    event_source = _build_event_feed(spark, data_dir, columns)
    replay_sources(runner, [event_source], lambda: start(runner, event_source.stream))
    return runner


def etl_batch_and_stream(
    spark: SparkSession,
    data_dir: str,
    merged_from: date = date(2024, 12, 1),
    streamed_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Return the three standard reports after each load stage of one warehouse: full load, merge, stream and refresh."""
    warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    incremental = staged.delivered(lambda day: day >= merged_from)
    is_streamed = staged.events["log_day"] >= streamed_from
    runner = StreamRunner(warehouse)
    event_source = Feed(incremental.events.filter(is_streamed), "log_day")

    loads.load_staged(warehouse, staged.delivered(lambda day: day < merged_from))
    reports = [_materialize_standard_reports(warehouse, stage=1)]
    merges.merge_staged(
        warehouse, Staged(incremental.events.filter(~is_streamed), incremental.songs)
    )
    reports.append(_materialize_standard_reports(warehouse, stage=2))
    replay_sources(
        runner, [event_source], lambda: loading.start_star(runner, event_source.stream)
    )
    reports.append(_materialize_standard_reports(warehouse, stage=3))
    loads.refresh(warehouse, loads.stored_staging(warehouse))
    return union_all([*reports, _materialize_standard_reports(warehouse, stage=4)])


def _materialize_standard_reports(warehouse: Warehouse, stage: int) -> DataFrame:
    """Materialize the reports eagerly, since a later stage may delete their input files."""
    reports_df = union_all(
        report(warehouse.spark, warehouse.root.uri)
        .toDF("label", "total")
        .selectExpr(f"{stage} AS stage", f"'{report.__name__}' AS report", "*")
        for report in (
            report_jobs.top_songs,
            report_jobs.top_locations,
            report_jobs.users_by_level,
        )
    )
    return materialize(reports_df, "reports")


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into staging, and count loaded and rejected records per day and page."""
    runner = StreamRunner(Warehouse.scratch(spark))
    delivery = Delivery.archived_in(data_dir)
    log_source = Feed(delivery.log_lines(spark), "log_day")
    mapping = delivery.log_mapping(spark)
    replay_sources(
        runner,
        [log_source],
        lambda: loading.start_log_ingest(runner, log_source.stream, mapping),
    )

    loaded = loading.read_ingested_events(runner.warehouse).selectExpr(
        "log_day", "'loaded' AS outcome", "page"
    )
    rejected = loading.read_rejected_lines(runner.warehouse).selectExpr(
        "log_day", "'rejected' AS outcome"
    )
    return count_by(
        loaded.unionByName(rejected, allowMissingColumns=True),
        loaded.columns,
        "record_count",
    )


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table from the event stream."""
    start = partial(loading.start_songplays, song_rows=read_songs(spark, data_dir))
    runner = _replay_events(spark, data_dir, loading.SONGPLAY_INPUT_COLUMNS, start)
    return runner.warehouse.read_or_empty(SONGPLAYS_BY_DATE).select(*PLAY_COLUMNS)


def stream_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user in the event stream."""
    runner = _replay_events(
        spark, data_dir, loading.USER_INPUT_COLUMNS, loading.start_current_users
    )
    return runner.warehouse.read_or_empty(loading.CURRENT_USERS)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per hour and level, including events up to three days late."""
    runner = _replay_events(
        spark, data_dir, STAGING_EVENTS.columns, monitoring.start_hourly_plays
    )
    return runner.warehouse.read_or_empty(monitoring.HOURLY_PLAYS)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows with at least three errors and an error rate of at least 10%."""
    runner = _replay_events(
        spark, data_dir, monitoring.ALERT_INPUT_COLUMNS, monitoring.start_error_alerts
    )
    return runner.warehouse.read_or_empty(monitoring.ERROR_ALERTS)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, using a 30-minute inactivity gap."""
    return monitoring.publish_visits(
        _replay_events(
            spark, data_dir, monitoring.VISIT_INPUT_COLUMNS, monitoring.start_visits
        )
    )


def stream_daily_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most played tracks, including all late-arriving plays."""
    runner = _replay_events(
        spark, data_dir, monitoring.CHART_INPUT_COLUMNS, monitoring.start_daily_chart
    )
    return runner.warehouse.read_or_empty(monitoring.DAILY_CHART)


def stream_plays_await_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its song, if that arrived at most a week later, and the wait in days."""
    runner = StreamRunner(Warehouse.scratch(spark))
    events = _build_event_feed(spark, data_dir, waiting.PLAY_INPUT_COLUMNS)
    songs = Feed(read_songs(spark, data_dir), "load_day")
    matcher = waiting.BufferedPlayMatcher(runner)
    replay_sources(
        runner, [events, songs], lambda: matcher.start(events.stream, songs.stream)
    )
    matcher.close()
    return matcher.settled_plays()
