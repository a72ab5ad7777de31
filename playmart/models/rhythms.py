"""Listening-time models: listener segmentation and a week-ahead hourly forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, weekday

from playmart.analytics.listening import get_distinct_plays
from playmart.functions.calendar import (
    DAY_MS,
    HOUR_MS,
    WEEK_HOURS,
    epoch_millis,
    from_epoch_seconds,
    period_index,
    utc_date,
)
from playmart.operators.clustering import with_clusters
from playmart.operators.ranking import count_by
from playmart.storage import materialize

# Six-hour buckets of the UTC day, starting at midnight.
DAY_PARTS = ["night", "morning", "afternoon", "evening"]

# Exponential decay per week of forecast history; year-old data has negligible weight.
WEEKLY_DECAY = 0.9
# Fraction of the total weight trimmed from each tail of an hour's play counts.
TRIM_FRACTION = 0.2


def segment_listeners(events: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each listener's share of plays by day part and on weekends, with their k-means ``segment``."""
    play_times = get_distinct_plays(events).select(
        "userid",
        expr(f"pmod(ts, {DAY_MS}) div {DAY_MS // len(DAY_PARTS)} AS day_part"),
        (weekday(utc_date("ts")) >= 5).alias("on_weekend"),
    )
    shares = play_times.groupBy(expr("userid AS user_id")).agg(
        *(
            expr(f"count_if(day_part = {index}) / count(*) AS {part}")
            for index, part in enumerate(DAY_PARTS)
        ),
        expr("count_if(on_weekend) / count(*) AS weekend"),
    )
    features = materialize(shares, "listening-shares").withColumn(
        "shares", array(*DAY_PARTS, "weekend")
    )
    return with_clusters(features, "shares", num_segments, "segment").drop("shares")


def build_hourly_forecast(events: DataFrame, start_date: date) -> DataFrame:
    """Return predicted and actual plays for the 168 hours from ``start_date``, predicting from earlier plays only.

    Each prediction averages the weighted mean for that hour of the week, which is specific but
    noisy, with the mean for the same hour across all weekdays or both weekend days. The means are
    trimmed for robustness to outages, traffic spikes and days with bad timestamps.
    """
    start_hour = epoch_millis(start_date) // HOUR_MS
    plays = get_distinct_plays(
        events.filter(f"ts < {(start_hour + WEEK_HOURS) * HOUR_MS}")
    )
    hourly_plays = count_by(
        plays, [(period_index("ts", HOUR_MS) - start_hour).alias("hour")], "plays"
    )
    hourly_plays = materialize(hourly_plays, "hourly-plays").selectExpr(
        f"floor(hour / {WEEK_HOURS}) AS week",
        f"pmod(hour, {WEEK_HOURS}) AS slot",
        "floor(hour / 24) AS day",
        "plays",
    )
    forecast_week = (
        events.sparkSession.range(WEEK_HOURS)
        .toDF("slot")
        .join(_compute_trimmed_means(hourly_plays.filter("week < 0")), "slot", "left")
        .join(
            hourly_plays.filter("week = 0").selectExpr("slot", "plays AS actual_plays"),
            "slot",
            "left",
        )
        .fillna(0)
    )
    day_type_window = (
        f"PARTITION BY slot % 24, (slot div 24 + {start_date.weekday()}) % 7 >= 5"
    )
    return forecast_week.select(
        from_epoch_seconds(f"({start_hour} + slot) * 3600").alias("hour_start"),
        "actual_plays",
        expr(f"(mean + avg(mean) OVER ({day_type_window})) / 2 AS predicted_plays"),
    )


def _compute_trimmed_means(hourly_plays: DataFrame) -> DataFrame:
    """Compute the weighted trimmed ``mean`` per weekly ``slot`` over days with plays, counting missing hours as 0."""
    active_days = hourly_plays.select("week", "day").distinct()
    slots = active_days.selectExpr(
        "week", "explode(sequence(pmod(day, 7) * 24, pmod(day, 7) * 24 + 23)) AS slot"
    )
    weighted = slots.join(hourly_plays, ["week", "slot"], "left").selectExpr(
        "week",
        "slot",
        "coalesce(plays, 0) AS plays",
        f"pow({WEEKLY_DECAY}D, max(week) OVER (PARTITION BY slot) - week) AS weight",
    )
    cumulative_weights = weighted.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY slot ORDER BY plays, week) AS upto",
        "sum(weight) OVER (PARTITION BY slot) AS total",
    )
    lower_bound = f"{TRIM_FRACTION}D * total"
    upper_bound = f"{1 - TRIM_FRACTION}D * total"
    trimmed_weight = f"greatest(least(upto, {upper_bound}) - greatest(upto - weight, {lower_bound}), 0)"
    return cumulative_weights.groupBy("slot").agg(
        expr(f"sum(plays * {trimmed_weight}) / sum({trimmed_weight}) AS mean")
    )
