"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
)

from playmart.analytics.listening import (
    VALID_SESSION_FILTER,
    VALID_TRACK_FILTER,
    SESSION_KEY,
    USER_ACTIVITY_FILTER,
)
from playmart.functions.calendar import utc_date
from playmart.plans.star import IS_PLAY
from playmart.warehouse.tables import Table, nullable_fields

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Roughly the square root of the number of tasks in a 100 TB scan.
MERGE_GROUPS = 1000

DAILY_USER_SKETCHES = Table(
    "daily_user_sketches", nullable_fields(day="date", users="binary")
)


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Estimate the number of distinct listeners per artist name."""
    plays = events.filter(f"{IS_PLAY} AND artist IS NOT NULL AND userid IS NOT NULL")
    estimate = hll_sketch_estimate(hll_sketch_agg("userid", SKETCH_LOG_REGISTERS))
    return plays.groupBy("artist").agg(estimate.alias("listeners"))


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each day's active users. Sketches of late-arriving events can be appended."""
    events_by_day = events.filter(USER_ACTIVITY_FILTER).groupBy(
        utc_date("ts").alias("day")
    )
    return events_by_day.agg(
        hll_sketch_agg("userid", SKETCH_LOG_REGISTERS).alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users using only the daily sketches."""
    periods_expr = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (grain, period_start)"
    estimate = hll_sketch_estimate(hll_union_agg("users"))
    return (
        sketches.selectExpr("users", periods_expr)
        .groupBy("grain", "period_start")
        .agg(estimate.alias("active_users"))
    )


def estimate_session_length_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles for free and paid sessions. A session with any paid event counts as paid."""
    sessions = (
        events.filter(VALID_SESSION_FILTER)
        .groupBy(*SESSION_KEY)
        .agg(
            expr("IF(bool_or(level = 'paid'), 'paid', 'free') AS level"),
            expr("try_subtract(max(ts), min(ts)) AS duration_ms"),
        )
    )
    quantiles = percentile_approx(
        "duration_ms",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    level_stats = sessions.groupBy("level").agg(
        expr("count(*) AS session_count"), quantiles.alias("durations")
    )
    stack_args = ", ".join(
        f"{percentile}, session_count, durations[{index}]"
        for index, percentile in enumerate(percentiles)
    )
    return level_stats.selectExpr(
        "level",
        f"stack({len(percentiles)}, {stack_args}) AS (percentile, session_count, duration_ms)",
    )


def find_heavy_hitter_tracks(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find every track with at least ``share`` of all plays in one pass, excluding any below ``share / 2``.

    The frequent-items sketch has an error below 3 / capacity of total plays. The capacity limits
    this to 0.15 * ``share``, and the threshold is midway between the two bounds.
    """
    capacity = math.ceil(20 / share)
    max_tracks = math.ceil(2 / share)
    plays = events.filter(f"{IS_PLAY} AND {VALID_TRACK_FILTER}")
    # The sketch takes a single string per item. Append the artist name's length so the key can be split later.
    tracks = plays.selectExpr("concat(artist, song, ':', length(artist)) AS track")
    # Merge in two stages so that no single task receives a sketch from every scan task.
    partial_sketches = (
        tracks.withColumn("part", spark_partition_id() % MERGE_GROUPS)
        .groupBy("part")
        .agg(
            expr("count(*) AS plays"),
            expr(f"approx_top_k_accumulate(track, {capacity}) AS sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_tracks}) AS leaders"
    summary = partial_sketches.groupBy(lit("all")).agg(
        expr("sum(plays) AS plays"), expr(top_k_expr)
    )
    heavy_hitters = summary.selectExpr("plays", "inline(leaders)").filter(
        f"`count` >= {0.75 * share}D * plays"
    )
    return heavy_hitters.withColumn("cut", substring_index("item", ":", -1)).selectExpr(
        "left(item, int(cut)) AS artist",
        "substring(left(item, length(item) - length(cut) - 1), int(cut) + 1) AS song",
        "`count` AS play_count",
    )
