"""Dimension attributes with exactly one row per key, so that joining them never multiplies plays.

Where the staged records of a key disagree, the smallest value wins unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart.functions.calendar import calendar_parts
from playmart.functions.geography import valid_position
from playmart.operators.joins import splittable_join
from playmart.plans import star
from playmart.sources.inputs import Staged
from playmart.storage import materialize
from playmart.warehouse.tables import PLAY_COLUMNS


def get_song_titles(song_rows: DataFrame) -> DataFrame:
    return song_rows.groupBy("song_id").agg(expr("min(title) AS title"))


def get_release_decades(song_rows: DataFrame) -> DataFrame:
    """The decade of each song's latest known release year. The catalog writes 0 for an unknown year."""
    return (
        song_rows.filter("year > 0")
        .groupBy("song_id")
        .agg(expr("int(max(year) div 10 * 10) AS decade"))
    )


def get_artist_names(song_rows: DataFrame) -> DataFrame:
    return song_rows.groupBy("artist_id").agg(expr("min(artist_name) AS artist_name"))


def get_artist_coordinates(song_rows: DataFrame) -> DataFrame:
    position = F.min(valid_position("artist_latitude", "artist_longitude"))
    return song_rows.groupBy("artist_id").agg(position.alias("position"))


def get_latest_user_attributes(events: DataFrame) -> DataFrame:
    """Level and gender at each user's latest event."""
    latest = star.build_user_candidates(events)
    return latest.groupBy("user_id").agg(
        expr("min(level) AS current_level"), expr("min(gender) AS gender")
    )


def denormalize_songplays(staged: Staged) -> DataFrame:
    """The fact with attributes of all four dimensions.

    Song and artist attributes join the catalog before it meets the plays, and calendar parts are
    computed. So only the users can cost a shuffle of the fact. They are stored first, so that their
    true size decides on that and not the size of the log.
    """
    catalog = splittable_join(
        staged.songs,
        get_song_titles(staged.songs).toDF("song_id", "song_title"),
        ["song_id"],
    )
    catalog = splittable_join(
        catalog, get_artist_names(staged.songs).toDF("artist_id", "name"), ["artist_id"]
    )
    described = Staged(staged.events, materialize(catalog, "described-songs"))
    plays = star.build_songplay_rows(described, "song_title", "name")
    users = materialize(get_latest_user_attributes(staged.events), "user-traits")
    return splittable_join(plays, users, ["user_id"], "left").select(
        *PLAY_COLUMNS,
        expr("song_title AS title"),
        expr("name AS artist_name"),
        "current_level",
        "gender",
        *calendar_parts("start_time", "hour", "week", "weekday"),
    )
