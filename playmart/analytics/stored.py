"""Reports that take advantage of bucketing and data skipping in the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from playmart.functions.calendar import calendar_parts, timestamp_literal
from playmart.operators.ranking import count_by
from playmart.operators.skew import find_heavy_values
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, SONGS


def count_plays_per_song(warehouse: Warehouse) -> DataFrame:
    """Count plays and distinct listeners per song ID and title. Duplicate song rows multiply the play count.

    Both tables share the same bucketing, so each bucket is aggregated and joined without a
    shuffle. Hot keys are excluded from the bucketed scan and aggregated across all tasks.
    The files are sorted by song, so each of the two scans skips the other's data.
    """
    songplays = warehouse.read(SONGPLAYS)
    songs = warehouse.read(SONGS)
    song_ids = songplays.select("song_id").unionByName(songs.select("song_id"))
    hot_keys = find_heavy_values(
        song_ids, col("song_id"), tasks=warehouse.bucket_count(SONGPLAYS)
    )
    is_hot_key = col("song_id").isin(sorted(hot_keys))
    bucketed_counts = _aggregate_song_plays(
        *(
            warehouse.read_bucketed(table).filter(~is_hot_key)
            for table in (SONGPLAYS, SONGS)
        )
    )
    if not hot_keys:
        return bucketed_counts
    return bucketed_counts.unionByName(
        _aggregate_song_plays(songplays.filter(is_hot_key), songs.filter(is_hot_key))
    )


def _aggregate_song_plays(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    play_stats = songplays.groupBy("song_id").agg(
        expr("count(*) AS plays"), expr("count(DISTINCT user_id) AS listeners")
    )
    title_counts = count_by(songs, ["song_id", "title"], "copies")
    return play_stats.join(title_counts, "song_id").selectExpr(
        "song_id", "title", "plays * copies AS play_count", "listeners"
    )


def compute_hourly_activity(
    time: DataFrame, songplays: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count active seconds and plays per hour from ``start`` (inclusive) to ``end`` (exclusive)."""
    in_range = (col("start_time") >= timestamp_literal(start)) & (
        col("start_time") < timestamp_literal(end)
    )
    hour_key = ["year", "month", "day", "hour"]
    active_seconds = count_by(
        time.filter(_date_range_filter(start, end) & in_range),
        [*hour_key, "week", "weekday"],
        "active_seconds",
    )
    play_counts = count_by(
        songplays.filter(in_range),
        calendar_parts("start_time", *hour_key),
        "play_count",
    )
    return active_seconds.join(play_counts, hour_key, "left").fillna(0, ["play_count"])


def _date_range_filter(start: datetime, end: datetime) -> Column:
    """Build an inclusive date range predicate on the year, month and day columns.

    Spark can push filters on these integer columns down to Parquet, but not filters on ``TIMESTAMP_NTZ``.
    """
    return expr(
        " AND ".join(
            f"(year {op} {bound.year} OR year = {bound.year}"
            f" AND (month {op} {bound.month} OR month = {bound.month} AND day {op}= {bound.day}))"
            for op, bound in ((">", start), ("<", end))
        )
    )
