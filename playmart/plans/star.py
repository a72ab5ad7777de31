"""Pure transformations that build the star schema from the staging tables.

The ``build_*_candidates`` functions return a table's rows before validation, including those that
violate its NOT NULL constraints. :func:`rows` returns only the valid rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from playmart.functions.calendar import (
    calendar_parts,
    fits_timestamp,
    from_epoch_seconds,
    from_epoch_millis,
)
from playmart.operators.codebook import (
    EMPTY_CODEBOOK,
    Codebook,
    shuffle_with_row_encoding,
)
from playmart.operators.joins import (
    get_hot_key_lookup,
    deduplicate_wide_rows,
    splittable_join,
    tiered_join,
)
from playmart.operators.latest import get_latest_rows, get_latest_times
from playmart.operators.sizes import scale_shuffle_partitions
from playmart.operators.unions import merge_copies
from playmart.sources.inputs import Staged
from playmart.warehouse.layout import filter_valid_rows
from playmart.warehouse.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    USERS_MAX_TS,
    Table,
)

IS_PLAY = "page = 'NextSong'"
# The log has no song id, so these three columns form a recording's join key.
RECORDING_KEYS = ["artist", "song", "length"]
HAS_RECORDING_KEYS = "artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL"
# Event and song fields required by the fact table's NOT NULL constraints.
HAS_REQUIRED_FACT_FIELDS = "ts IS NOT NULL AND userid IS NOT NULL AND level IS NOT NULL AND sessionid IS NOT NULL AND useragent IS NOT NULL"
HAS_IDS = "song_id IS NOT NULL AND artist_id IS NOT NULL"

_TS_IN_WHOLE_SECONDS = "ts - ts % 1000"
_PLAY_DETAIL_COLUMNS = ["ts", "userid", "level", "sessionid", "location", "useragent"]
PLAY_EVENT_COLUMNS = [*RECORDING_KEYS, *_PLAY_DETAIL_COLUMNS]
USER_SELECT_EXPRS = [
    "userid AS user_id",
    "firstname AS first_name",
    "lastname AS last_name",
    "gender",
    "level",
]


def build_users_max_ts_candidates(events: DataFrame) -> DataFrame:
    """Return each user's latest event timestamp across all page types."""
    return get_latest_times(events, "userid", "ts").withColumnRenamed("ts", "mx_ts")


def build_user_candidates(
    events: DataFrame, users_max_ts: DataFrame | None = None
) -> DataFrame:
    """Return the user attributes from each user's latest event. Ties produce multiple rows."""
    latest_times = None if users_max_ts is None else users_max_ts.toDF("user_id", "ts")
    user_details = events.selectExpr(*USER_SELECT_EXPRS, "ts")
    return get_latest_rows(user_details, "user_id", "ts", latest_times).select(
        *USERS.columns
    )


def build_user_candidates_for_append(
    events: DataFrame, users_max_ts: DataFrame
) -> DataFrame:
    """Like :func:`build_user_candidates`, but emit each event once per matching row of an appended ``users_max_ts``."""
    user_details = events.selectExpr(*USER_SELECT_EXPRS, "ts")
    return splittable_join(
        user_details, users_max_ts.toDF("user_id", "ts"), ["user_id", "ts"]
    ).select(*USERS.columns)


def build_song_candidates(song_rows: DataFrame) -> DataFrame:
    """Select the song dimension columns from the staged songs without deduplicating."""
    return song_rows.select(*SONGS.columns)


def build_artist_candidates(song_rows: DataFrame) -> DataFrame:
    """Return the distinct artist records. An artist id may appear more than once."""
    return song_rows.selectExpr(
        "artist_id",
        "artist_name AS name",
        "artist_location AS location",
        "artist_latitude AS latitude",
        "artist_longitude AS longitude",
    ).distinct()


def build_time_candidates(events: DataFrame) -> DataFrame:
    """Return each distinct event second with its calendar parts. Only the epoch second is shuffled."""
    epoch_seconds = events.selectExpr("ts div 1000 AS second").distinct()
    start_times = epoch_seconds.select(from_epoch_seconds("second").alias("start_time"))
    return start_times.select("start_time", *calendar_parts("start_time"))


def select_recordings(song_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the songs' join keys, renamed to match the log, plus ``extra_columns``. Drop rows with a null key."""
    renamed = song_rows.selectExpr(
        "artist_name AS artist", "title AS song", "duration AS length", *extra_columns
    )
    return renamed.filter(HAS_RECORDING_KEYS)


def select_play_events(events: DataFrame) -> DataFrame:
    """Return play events with non-null join keys, keeping only the columns needed for matching."""
    return events.filter(f"{IS_PLAY} AND {HAS_RECORDING_KEYS}").select(
        "page", *PLAY_EVENT_COLUMNS
    )


def get_songplay_columns() -> list[Column | str]:
    """Return the eight songplay columns to select from events joined to songs."""
    return [
        from_epoch_millis("ts").alias("start_time"),
        expr("userid AS user_id"),
        "level",
        "song_id",
        "artist_id",
        expr("sessionid AS session_id"),
        "location",
        expr("useragent AS user_agent"),
    ]


def filter_valid_fact_inputs(staged: Staged) -> Staged:
    """Filter out, before the join, events and songs whose plays the fact table would reject."""
    return Staged(
        staged.events.filter(expr(HAS_REQUIRED_FACT_FIELDS) & fits_timestamp("ts")),
        staged.songs.filter(HAS_IDS),
    )


def play_matches(staged: Staged) -> DataFrame:
    """Return one row per play event and exactly matching song id."""
    return _join_events_to_songs(staged).select(*get_songplay_columns())


def build_songplay_candidates(staged: Staged) -> DataFrame:
    """Return matched plays, deduplicating replays in the same second. A play matching two song ids yields two rows."""

    def deduplicate(matched: DataFrame) -> DataFrame:
        return merge_copies(
            matched.withColumn(
                "ts", when(fits_timestamp("ts"), expr(_TS_IN_WHOLE_SECONDS))
            )
        )

    return _join_events_to_songs(staged, merge=deduplicate).select(
        *get_songplay_columns()
    )


def build_songplay_rows(staged: Staged, *extra_song_columns: str) -> DataFrame:
    """Return the valid fact rows with ``extra_song_columns`` and without the surrogate key.

    Timestamps stay numeric until the final projection, so reports that don't use them skip the conversion.
    """

    def deduplicate(matched: DataFrame) -> DataFrame:
        return merge_copies(matched.withColumn("ts", expr(_TS_IN_WHOLE_SECONDS)))

    return _join_events_to_songs(
        filter_valid_fact_inputs(staged), *extra_song_columns, merge=deduplicate
    ).select(*get_songplay_columns(), *extra_song_columns)


def candidates(
    table: Table, staged: Staged, users_max_ts: DataFrame | None = None
) -> DataFrame:
    """Build the candidate rows for one of the six targets. A stored ``users_max_ts`` saves a scan for ``users``."""
    builders = {
        USERS_MAX_TS: lambda: build_users_max_ts_candidates(staged.events),
        USERS: lambda: build_user_candidates(staged.events, users_max_ts),
        SONGS: lambda: build_song_candidates(staged.songs),
        ARTISTS: lambda: build_artist_candidates(staged.songs),
        TIME: lambda: build_time_candidates(staged.events),
        SONGPLAYS: lambda: build_songplay_candidates(staged),
    }
    return scale_shuffle_partitions(
        staged.songs if table in (SONGS, ARTISTS) else staged.events, builders[table]()
    )


def codebook(table: Table, staged: Staged) -> Codebook:
    """Return the codebook for writing ``table``. Only the fact table has long, repeated strings to encode."""
    return staged.codebook if table is SONGPLAYS else EMPTY_CODEBOOK


def rows(table: Table, staged: Staged) -> DataFrame:
    """Return the rows a load would store in one of the six target tables, without surrogate keys."""
    return (
        build_songplay_rows(staged)
        if table is SONGPLAYS
        else filter_valid_rows(table, candidates(table, staged))
    )


def _join_events_to_songs(
    staged: Staged,
    *extra_song_columns: str,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join play events to songs, deduplicating the songs first to avoid fan-out on popular ones.

    ``merge`` is applied to the matches while frequent strings and the most played songs are dictionary-encoded.
    """
    song_columns = ["song_id", "artist_id", *extra_song_columns]
    plays = select_play_events(staged.events).drop("page")
    recordings = select_recordings(staged.songs, *song_columns)
    encoded_plays = staged.codebook.pack(plays)
    hot_key_lookup = get_hot_key_lookup(plays, recordings.distinct(), RECORDING_KEYS)
    catalog = (
        recordings.distinct()
        if hot_key_lookup is None
        else deduplicate_wide_rows(recordings)
    )
    matched = tiered_join(
        encoded_plays, catalog, RECORDING_KEYS, hot_key_lookup
    ).select(*song_columns, *encoded_plays.drop(*RECORDING_KEYS).columns)
    if merge:
        matched = (
            merge(matched)
            if hot_key_lookup is None
            else shuffle_with_row_encoding(
                matched, hot_key_lookup.select(*song_columns), merge
            )
        )
    return staged.codebook.unpack(matched)
