"""Song, artist and location rankings from the songplays fact table.

Plays are aggregated before joining to dimensions, so popular songs do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, try_divide

from playmart.functions.calendar import week_start
from playmart.operators.joins import splittable_join
from playmart.operators.ranking import count_by, top_n, top_n_per_group
from playmart.operators.sequences import with_ranged_running_sums


def get_top_titles(
    songplays: DataFrame, songs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most played titles. Songs sharing a title are combined, and duplicate song rows each count."""
    song_counts = count_by(songplays, ["song_id"], "plays")
    titles = count_by(songs, ["song_id", "title"], "copies")
    played_titles = splittable_join(titles, song_counts, ["song_id"])
    counts = played_titles.groupBy("title").agg(
        expr("sum(plays * copies) AS play_count")
    )
    return top_n(counts, "play_count", ["title"], limit)


def top_locations(songplays: DataFrame, limit: int = 10) -> DataFrame:
    """Return the listener locations with the most plays. Null locations form their own group."""
    return top_n(
        count_by(songplays, ["location"], "play_count"),
        "play_count",
        ["location"],
        limit,
    )


def get_top_artists(
    songplays: DataFrame, artist_names: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most played artists with listener counts. ``artist_names`` must have one row per artist id."""
    counts = songplays.groupBy("artist_id").agg(
        expr("count(*) AS play_count"),
        expr("count(DISTINCT user_id) AS listeners"),
        expr("count(DISTINCT song_id) AS songs_played"),
    )
    top_artists = artist_names.join(
        broadcast(top_n(counts, "play_count", ["artist_id"], limit)), "artist_id"
    )
    return top_n(
        top_artists.withColumnRenamed("artist_name", "name"),
        "play_count",
        ["artist_id"],
        limit,
    )


def build_weekly_chart(songplays: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top songs with the previous week's rank and cumulative weeks on the chart."""
    counts = count_by(
        songplays,
        [week_start(expr("date(start_time)")).alias("week_start"), "song_id"],
        "play_count",
    )
    song_window = "OVER (PARTITION BY song_id ORDER BY week_start)"
    return top_n_per_group(
        counts, ["week_start"], "play_count", ["song_id"], limit, "chart_rank"
    ).selectExpr(
        "week_start",
        "chart_rank",
        "song_id",
        "play_count",
        f"IF(lag(week_start) {song_window} = date_sub(week_start, 7), lag(chart_rank) {song_window}, NULL) AS previous_rank",
        f"row_number() {song_window} AS weeks_on_chart",
    )


def get_top_songs_by_location(songplays: DataFrame, limit: int = 3) -> DataFrame:
    """Return each location's top songs. ``lift`` is a song's local share of plays divided by its overall share."""
    counts = count_by(songplays, ["location", "song_id"], "play_count")
    location_totals = counts.groupBy(expr("location AS place")).agg(
        expr("sum(play_count) AS place_plays")
    )
    song_totals = counts.groupBy("song_id").agg(expr("sum(play_count) AS song_plays"))
    total_plays = counts.agg(F.sum("play_count")).scalar()

    top_songs = top_n_per_group(
        counts, ["location"], "play_count", ["song_id"], limit, "song_rank"
    )
    with_totals = splittable_join(
        top_songs.join(location_totals, expr("location <=> place")),
        song_totals,
        ["song_id"],
    )
    lift = expr("play_count / place_plays") / (col("song_plays") / total_plays)
    return with_totals.select(
        "location", "song_rank", "song_id", "play_count", lift.alias("lift")
    )


def find_trending_songs(
    songplays: DataFrame, min_plays: int = 5, min_growth: int = 3
) -> DataFrame:
    """Find days when a song's plays reach both ``min_plays`` and ``min_growth`` times its prior 7-day average."""
    daily_counts = count_by(
        songplays, [expr("date(start_time) AS play_date"), "song_id"], "play_count"
    )
    trailing_window = "PARTITION BY song_id ORDER BY unix_date(play_date) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING"
    return (
        daily_counts.selectExpr(
            "*",
            f"coalesce(sum(play_count) OVER ({trailing_window}), 0) AS previous_plays",
        )
        .filter(
            f"play_count >= {min_plays} AND 7 * play_count >= {min_growth} * previous_plays"
        )
        .selectExpr("*", "try_divide(7 * play_count, previous_plays) AS growth")
    )


def compute_long_tail(songplays: DataFrame, song_rows: DataFrame) -> DataFrame:
    """Rank every catalog song by play count and compute the cumulative share of plays at each rank."""
    catalog_songs = song_rows.filter("song_id IS NOT NULL").selectExpr(
        "song_id", "0 AS played"
    )
    counts = (
        catalog_songs.unionByName(songplays.selectExpr("song_id", "1 AS played"))
        .groupBy("song_id")
        .agg(expr("sum(played) AS play_count"))
    )
    ranked = with_ranged_running_sums(
        counts,
        [],
        [desc("play_count"), "song_id"],
        song_rank=lit(1),
        plays_so_far=col("play_count"),
    )
    cumulative_share = try_divide(
        "plays_so_far", ranked.agg(F.sum("play_count")).scalar()
    )
    return ranked.select(
        "song_id", "play_count", "song_rank", cumulative_share.alias("cumulative_share")
    )
