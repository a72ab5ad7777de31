"""Aggregations of the songplays fact table by time, subscription level, device, and song and artist attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.calendar import WEEK_HOURS, calendar_parts, month_start
from playmart.functions.geography import floor_to_grid
from playmart.functions.text import extract_client, extract_device
from playmart.operators.joins import splittable_join
from playmart.operators.ranking import count_by


def aggregate_by_weekday_and_hour(songplays: DataFrame) -> DataFrame:
    """Count plays and listeners for each of the 168 hours of the week, zero-filling hours with no plays."""
    counts = songplays.groupBy(*calendar_parts("start_time", "weekday", "hour")).agg(
        expr("count(*) AS play_count"),
        expr("count_if(level = 'free') AS free_plays"),
        expr("count_if(level = 'paid') AS paid_plays"),
        expr("count(DISTINCT user_id) AS listeners"),
    )
    all_hours = songplays.sparkSession.range(WEEK_HOURS).selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS hour"
    )
    return all_hours.join(counts, ["weekday", "hour"], "left").fillna(0)


def build_calendar_rollup(songplays: DataFrame) -> DataFrame:
    """Count plays, listeners and songs by day, month, year and all time, per level and across levels (null).

    Plays are pre-aggregated to one row per day, level and member (a listener or a song). Coarser
    grains are computed from the smaller monthly aggregate.
    """
    date_cols = ["year", "month", "day"]
    members = songplays.select(
        *calendar_parts("start_time", *date_cols),
        "level",
        expr(
            "stack(2, user_id, string(NULL), bigint(NULL), song_id) AS (user_id, song_id)"
        ),
    )
    daily = count_by(members, members.columns, "plays")
    monthly = daily.groupBy("year", "month", "level", "user_id", "song_id").agg(
        expr("sum(plays) AS plays")
    )
    per_period = _rollup_members_by_period(daily, [date_cols]).unionByName(
        _rollup_members_by_period(monthly, [["year", "month"], ["year"], []]),
        allowMissingColumns=True,
    )
    return per_period.groupBy(*date_cols, "level").agg(
        expr("sum(IF(user_id IS NULL, 0, plays)) AS play_count"),
        expr("count(user_id) AS listeners"),
        expr("count(song_id) AS songs_played"),
    )


def _rollup_members_by_period(
    members: DataFrame, periods: Sequence[Sequence[str]]
) -> DataFrame:
    """Sum plays by member and period, per level and across levels. ``periods`` must list the finest grain first."""
    member_cols = ["user_id", "song_id"]
    grouping_sets = [
        [*period, *level, *member_cols]
        for period in periods
        for level in (["level"], [])
    ]
    return members.groupingSets(grouping_sets, *periods[0], "level", *member_cols).agg(
        expr("sum(plays) AS plays")
    )


def aggregate_by_release_decade(songplays: DataFrame, decades: DataFrame) -> DataFrame:
    """Compute each release decade's share of plays per subscription level. Unknown decades are null."""
    song_counts = count_by(songplays, ["level", "song_id"], "plays")
    counts = (
        splittable_join(song_counts, decades, ["song_id"], "left")
        .groupBy("level", "decade")
        .agg(expr("sum(plays) AS play_count"), expr("count(*) AS songs_played"))
    )
    return counts.selectExpr(
        "*", "play_count / sum(play_count) OVER (PARTITION BY level) AS share"
    )


def compute_paid_artist_shares(songplays: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid plays under the two common royalty models.

    ``pooled_share`` (pro rata) weights plays equally; ``listener_share`` (user-centric) weights listeners equally.
    """
    month = month_start(expr("date(start_time)")).alias("month_start")
    user_artist_counts = count_by(
        songplays.filter("level = 'paid'"), [month, "user_id", "artist_id"], "plays"
    )
    listener_totals = user_artist_counts.groupBy("month_start", "user_id").agg(
        expr("sum(plays) AS listener_plays")
    )
    monthly_totals = listener_totals.groupBy("month_start").agg(
        expr("sum(listener_plays) AS month_plays"), expr("count(*) AS month_listeners")
    )
    artist_totals = (
        splittable_join(user_artist_counts, listener_totals, ["month_start", "user_id"])
        .groupBy("month_start", "artist_id")
        .agg(
            expr("sum(plays) AS play_count"),
            expr("sum(plays / listener_plays) AS attention"),
        )
    )
    return splittable_join(artist_totals, monthly_totals, ["month_start"]).selectExpr(
        "month_start",
        "artist_id",
        "play_count",
        "play_count / month_plays AS pooled_share",
        "attention / month_listeners AS listener_share",
    )


def aggregate_by_artist_region(
    songplays: DataFrame, coordinates: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Aggregate plays by the grid cell of each artist's coordinates. Artists with none share the null cell."""
    grid_cells = coordinates.select(
        "artist_id",
        floor_to_grid("position.latitude", cell_degrees).alias("cell_latitude"),
        floor_to_grid("position.longitude", cell_degrees).alias("cell_longitude"),
    )
    user_artist_counts = count_by(songplays, ["artist_id", "user_id"], "plays")
    return (
        splittable_join(user_artist_counts, grid_cells, ["artist_id"], "left")
        .groupBy("cell_latitude", "cell_longitude")
        .agg(
            expr("sum(plays) AS play_count"),
            expr("count(DISTINCT artist_id) AS artist_count"),
            expr("count(DISTINCT user_id) AS listeners"),
        )
    )


def aggregate_by_device(songplays: DataFrame) -> DataFrame:
    """Count plays and listeners by client and device. Each user agent is parsed once per user, not per play."""
    user_agent_counts = songplays.groupBy("user_agent", "user_id").agg(
        expr("count(*) AS plays"), expr("count_if(level = 'paid') AS paid")
    )
    return user_agent_counts.groupBy(
        extract_client("user_agent").alias("client"),
        extract_device("user_agent").alias("device"),
    ).agg(
        expr("sum(plays) AS play_count"),
        expr("sum(paid) AS paid_plays"),
        expr("count(DISTINCT user_id) AS listeners"),
    )
