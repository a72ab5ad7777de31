"""Reports on sessions, track transitions and concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playmart.analytics.listening import (
    VALID_SESSION_FILTER,
    SESSION_KEY,
    TRACK_KEY,
    get_track_transitions,
)
from playmart.functions.calendar import HOUR_MS, from_epoch_seconds, period_index
from playmart.operators.ranking import count_by, top_n_per_group
from playmart.operators.sequences import SequenceSpec
from playmart.operators.unions import merge_copies
from playmart.plans.star import IS_PLAY

# Cap play durations to avoid overflow. A play this long already ends after every possible timestamp.
_MAX_DURATION_SECONDS = 10**17


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's start time, duration, distinct request and play counts, and entry and exit pages."""
    requests = merge_copies(
        events.filter(VALID_SESSION_FILTER).select(
            *SESSION_KEY, "ts", "iteminsession", "page"
        )
    )
    return requests.groupBy(
        expr("userid AS user_id"), expr("sessionid AS session_id")
    ).agg(
        expr("min(ts) AS start_ts"),
        expr("try_subtract(max(ts), min(ts)) AS duration_ms"),
        expr("count(*) AS request_count"),
        expr(f"count_if({IS_PLAY}) AS play_count"),
        expr("min(struct(ts, iteminsession, page)).page AS entry_page"),
        expr("max(struct(ts, iteminsession, page)).page AS exit_page"),
    )


def compute_skip_rates(events: DataFrame, skip_ms: int = 30_000) -> DataFrame:
    """Compute each track's skip rate: the fraction of its outgoing transitions with a gap under ``skip_ms``."""
    counts = (
        get_track_transitions(events)
        .groupBy(*TRACK_KEY)
        .agg(
            expr("count(*) AS judged_plays"),
            expr(f"count_if(gap_ms < {skip_ms}) AS skips"),
        )
    )
    return counts.selectExpr("*", "skips / judged_plays AS skip_rate")


def count_transitions(events: DataFrame) -> DataFrame:
    """Count the transitions for each ordered pair of different tracks."""
    return count_by(
        get_track_transitions(events),
        [*TRACK_KEY, "next_artist", "next_song"],
        "transitions",
    )


def get_top_next_tracks(events: DataFrame, size: int = 3) -> DataFrame:
    """Return the most frequent next tracks for each track, with their transition probabilities."""
    counts = count_transitions(events)
    outgoing_totals = counts.groupBy(*TRACK_KEY).agg(
        expr("sum(transitions) AS outgoing")
    )
    top_tracks = top_n_per_group(
        counts,
        TRACK_KEY,
        "transitions",
        ["next_artist", "next_song"],
        size,
        "next_rank",
    )
    return top_tracks.join(outgoing_totals, TRACK_KEY).selectExpr(
        *TRACK_KEY,
        "next_rank",
        "next_artist",
        "next_song",
        "transitions",
        "transitions / outgoing AS probability",
    )


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute peak concurrent plays per hour, measured at each second in which a play starts.

    Uses a sweep line: each play emits +1 at its start and -1 at its end. The deltas are aggregated
    per second, and their running sum gives the concurrency.
    """
    plays = (
        events.filter(f"{IS_PLAY} AND ts IS NOT NULL AND length > 0")
        .select(*SESSION_KEY, "ts", "length")
        .distinct()
    )
    deltas = plays.selectExpr(
        f"stack(2, ts div 1000, 1, ts div 1000 + least(ceil(length), {_MAX_DURATION_SECONDS}), -1) AS (second, change)"
    )
    deltas_per_second = (
        deltas.groupBy("second")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS started"))
        .withColumn("hour", expr("second - pmod(second, 3600)"))
    )
    concurrency = SequenceSpec([], ["second"], col("hour")).with_running_sums(
        deltas_per_second, running=col("change")
    )
    return (
        concurrency.filter("started > 0")
        .groupBy(from_epoch_seconds("hour").alias("hour_start"))
        .agg(
            expr("sum(started) AS plays_started"),
            expr("max(running) AS peak_plays"),
            from_epoch_seconds("min(struct(-running, second)).second").alias(
                "peak_time"
            ),
        )
    )


def find_shared_accounts(events: DataFrame) -> DataFrame:
    """Find users with overlapping sessions, using running counts of starts and ends to avoid a self-join.

    A session overlaps every session that started by its end, except those that ended before its start.
    """
    intervals = (
        events.filter(VALID_SESSION_FILTER)
        .groupBy(*SESSION_KEY)
        .agg(expr("min(ts) AS first_ts"), expr("max(ts) AS last_ts"))
    )
    boundaries = intervals.selectExpr(
        *SESSION_KEY, "stack(2, first_ts, 0, last_ts, 1) AS (ts, is_end)"
    )
    spec = SequenceSpec(
        ["userid"], ["ts", "is_end", "sessionid"], period_index("ts", HOUR_MS)
    )
    running_counts = spec.with_running_sums(
        boundaries, started=expr("1 - is_end"), ended=col("is_end")
    )
    sessions = running_counts.groupBy(*SESSION_KEY).agg(
        expr("max(started) - min(ended - is_end) > 1 AS overlaps"),
        expr("max(started - ended) AS open_sessions"),
    )
    users = sessions.groupBy(expr("userid AS user_id")).agg(
        expr("count(*) AS session_count"),
        expr("count_if(overlaps) AS overlapping_sessions"),
        expr("max(open_sessions) AS peak_sessions"),
    )
    return users.filter("overlapping_sessions > 0")
