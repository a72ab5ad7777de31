"""Live reports on the event stream: hourly plays, error alerts, visits and the daily chart.

Results are published immediately and updated as late events arrive, so the latest windows
are never delayed. The first three reports expect events in ``log_day`` order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    expr,
    session_window,
    timestamp_millis,
    window,
)

from playmart.analytics.listening import SESSION_KEY, TRACK_KEY, get_play_events
from playmart.functions.calendar import HOUR_MS, from_epoch_seconds, utc_date
from playmart.operators.ranking import count_by, top_n_per_group
from playmart.operators.unions import find_new_rows
from playmart.plans.star import IS_PLAY
from playmart.streaming.runner import StreamRunner
from playmart.warehouse.lookups import read_candidate_matches
from playmart.warehouse.tables import STAGING_EVENTS, Table, nullable_fields

MAX_DAYS_LATE = 3
# Add a day: the latest event seen may be at the very end of its day, and an on-time event at the very start of its own.
_WATERMARK_DELAY = f"{MAX_DAYS_LATE + 1} days"

HOURLY_PLAYS = Table(
    "hourly_plays",
    nullable_fields(
        hour_start="timestamp_ntz",
        level="string",
        play_count="bigint",
        listeners="bigint",
    ),
)
UNTIMELY_EVENTS = Table("untimely_events", STAGING_EVENTS.stored_fields)
ERROR_ALERTS = Table(
    "error_alerts",
    nullable_fields(
        window_start="timestamp_ntz", request_count="bigint", error_count="bigint"
    ),
)
VISITS = Table(
    "visits",
    nullable_fields(
        user_id="bigint",
        start_ts="bigint",
        end_ts="bigint",
        event_count="bigint",
        play_count="bigint",
    ),
)
OPEN_VISITS = Table("open_visits", VISITS.fields)
TRACK_PLAYS = Table(
    "track_plays",
    nullable_fields(
        userid="bigint",
        sessionid="bigint",
        ts="bigint",
        artist="string",
        song="string",
        play_date="date",
    ),
    partition_key="play_date",
)
DAILY_CHART = Table(
    "daily_chart",
    nullable_fields(
        play_date="date",
        chart_rank="int",
        artist="string",
        song="string",
        play_count="bigint",
    ),
)

# Event columns required by the queries. The hourly plays job needs all columns, since it quarantines whole events.
ALERT_INPUT_COLUMNS = ["log_day", "ts", "status"]
VISIT_INPUT_COLUMNS = ["log_day", "ts", "userid", "page"]
CHART_INPUT_COLUMNS = ["page", "userid", "sessionid", "ts", *TRACK_KEY]


def is_on_time() -> Column:
    """Return whether an event occurred on its ``log_day`` or at most ``MAX_DAYS_LATE`` days earlier."""
    return (
        datediff("log_day", utc_date("ts")).between(0, MAX_DAYS_LATE).eqNullSafe(True)
    )


def start_hourly_plays(runner: StreamRunner, events: DataFrame) -> None:
    """Upsert distinct play and listener counts per hour and level into ``hourly_plays``.

    Streaming does not support distinct counts, so each play is expanded into a play key and a listener key,
    which are deduplicated and then counted. Events that are not on time are quarantined in ``untimely_events``.
    """
    count_keys = events.filter(expr(IS_PLAY) & is_on_time()).selectExpr(
        f"ts - pmod(ts, {HOUR_MS}) AS hour",
        "level",
        "userid",
        "stack(2, sessionid, ts, artist, song, NULL, NULL, NULL, NULL) AS (sessionid, ts, artist, song)",
    )
    counts = (
        _with_watermark(_deduplicate_within_batches(count_keys), "hour")
        .dropDuplicates()
        .groupBy("event_time", "level")
        .agg(
            expr("count(ts) AS play_count"),
            expr("count(IF(ts IS NULL, userid, NULL)) AS listeners"),
        )
    )
    hourly_counts = counts.withColumn(
        "hour_start", from_epoch_seconds("unix_seconds(event_time)")
    ).drop("event_time")
    runner.upsert(HOURLY_PLAYS, hourly_counts, ["hour_start", "level"])
    runner.append(
        UNTIMELY_EVENTS, events.filter(~is_on_time()).select(*UNTIMELY_EVENTS.columns)
    )


def start_error_alerts(
    runner: StreamRunner, events: DataFrame, min_errors: int = 3, min_percent: int = 10
) -> None:
    """Upsert one-hour sliding windows meeting both thresholds into ``error_alerts``. Late successes can retract an alert."""
    window_counts = (
        _filter_on_time_events(events)
        .groupBy(window("event_time", "60 minutes", "15 minutes"))
        .agg(
            expr("count(*) AS request_count"),
            expr("count_if(status >= 400) AS error_count"),
        )
        .select(
            from_epoch_seconds("unix_seconds(window.start)").alias("window_start"),
            "request_count",
            "error_count",
        )
    )
    alert_condition = f"error_count >= {min_errors} AND 100 * error_count >= {min_percent} * request_count"
    runner.upsert(ERROR_ALERTS, window_counts, ["window_start"], keep=alert_condition)


def start_visits(
    runner: StreamRunner, events: DataFrame, max_gap: str = "30 minutes"
) -> None:
    """Sessionize each user's events on inactivity longer than ``max_gap``, and append the finalized visits."""
    visits = (
        _filter_on_time_events(events.filter("userid IS NOT NULL"))
        .groupBy("userid", session_window("event_time", max_gap))
        .agg(F.min("ts"), F.max("ts"), count("*"), expr(f"sum(IF({IS_PLAY}, 1, 0))"))
    )
    runner.append(VISITS, _to_visit_schema(visits))


def publish_visits(runner: StreamRunner) -> DataFrame:
    """Write the visits still in the state store to ``open_visits``, and return all visits. Call after the run ends."""
    finalized_visits = runner.warehouse.read(VISITS)
    state = runner.read_state(VISITS.name)
    if state is None:
        return finalized_visits
    return finalized_visits.unionByName(
        runner.replace(OPEN_VISITS, _to_visit_schema(state.select("value.*")))
    )


def start_daily_chart(runner: StreamRunner, events: DataFrame, size: int = 10) -> None:
    """Maintain each date's most played tracks in ``daily_chart``.

    Counts never decrease, so a batch only needs to recount its own tracks and rank them against the current chart.
    """
    warehouse = runner.warehouse

    def rank_top_tracks(counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, ["play_date"], "play_count", TRACK_KEY, size, "chart_rank"
        )

    def update_chart(batch_df: DataFrame, _: int) -> None:
        plays = batch_df.withColumn("play_date", utc_date("ts"))
        chart_keys = ["play_date", *TRACK_KEY]
        warehouse.append(
            TRACK_PLAYS,
            find_new_rows(
                plays,
                read_candidate_matches(warehouse, TRACK_PLAYS, plays, SESSION_KEY),
            ),
        )

        affected_plays = read_candidate_matches(
            warehouse, TRACK_PLAYS, plays, chart_keys
        )
        candidates = rank_top_tracks(
            count_by(affected_plays, chart_keys, "play_count")
        ).unionByName(warehouse.read_or_empty(DAILY_CHART))
        runner.replace(
            DAILY_CHART,
            rank_top_tracks(
                candidates.groupBy(*chart_keys).agg(
                    expr("max(play_count) AS play_count")
                )
            ),
        )

    runner.for_each_batch(DAILY_CHART.name, get_play_events(events), update_chart)


def _filter_on_time_events(events: DataFrame) -> DataFrame:
    """Filter to on-time events before adding the watermark, so that future-dated events cannot advance it."""
    return _with_watermark(events.filter(is_on_time()), "ts")


def _with_watermark(df: DataFrame, epoch_ms_column: str) -> DataFrame:
    return df.withColumn("event_time", timestamp_millis(epoch_ms_column)).withWatermark(
        "event_time", _WATERMARK_DELAY
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch. Streaming deduplication alone would shuffle all copies of a row to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _to_visit_schema(sessions: DataFrame) -> DataFrame:
    """Rename columns by position to match ``VISITS``. The aggregation output and its state share the same column order."""
    return sessions.drop("session_window").toDF(*VISITS.columns)
