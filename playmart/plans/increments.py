"""Compute a new delivery's incremental changes to the star schema without rebuilding the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from playmart.operators.joins import (
    prefilter_by_keys,
    splittable_join,
    find_unmatched_rows,
)
from playmart.operators.unions import merge_copies, find_new_rows, union_all
from playmart.plans import star
from playmart.plans.star import PLAY_EVENT_COLUMNS
from playmart.sources.inputs import Staged
from playmart.storage import materialize
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    SONGS,
    STAGING_EVENTS,
    USERS,
    USERS_MAX_TS,
    Table,
)

# Play events that had no matching recording in the catalog at load time.
UNMATCHED_PLAYS = Table(
    "unlisted_plays",
    tuple(
        field
        for field in STAGING_EVENTS.fields
        if field.name in ["page", *PLAY_EVENT_COLUMNS]
    ),
)

_SONG_JOIN_KEYS = ["artist_name", "title", "duration"]
_SONG_MATCH_COLUMNS = [*_SONG_JOIN_KEYS, "song_id", "artist_id"]


def build_user_activity(warehouse: Warehouse, incoming: Staged) -> Staged:
    """Combine the delivery with each stored user's latest event, which replaces reading the full event history."""
    max_ts_df = warehouse.offered(USERS_MAX_TS).toDF("userid", "ts")
    users_df = warehouse.offered(USERS).toDF(
        "userid", "firstname", "lastname", "gender", "level"
    )
    latest_df = splittable_join(users_df, max_ts_df, ["userid"]).unionByName(
        max_ts_df.filter("ts IS NULL"), allowMissingColumns=True
    )
    return Staged(
        latest_df.unionByName(incoming.events.select(*latest_df.columns)),
        incoming.songs,
    )


def get_new_dimension_rows(
    warehouse: Warehouse, table: Table, incoming: Staged
) -> DataFrame:
    """Return the rows a delivery adds to ``songs``, ``artists`` or ``time``. Merges into these are insert-only."""
    candidates_df = star.candidates(table, incoming)
    if table is SONGS:
        return candidates_df
    candidates_df = materialize(candidates_df, table.name)
    stored_df = warehouse.read(table)
    if table is not ARTISTS:
        stored_df = _prune_time_by_date(stored_df, candidates_df)
    existing_df = prefilter_by_keys(stored_df, candidates_df.select(table.primary_key))
    return find_new_rows(
        candidates_df,
        existing_df.unionByName(warehouse.refused(table), allowMissingColumns=True),
    )


def find_unmatched_plays(staged: Staged) -> DataFrame:
    """Return the distinct play events with no matching recording in the catalog."""
    plays_df = star.select_play_events(staged.events)
    recordings_df = star.select_recordings(staged.songs).distinct()
    return staged.codebook.around(
        plays_df,
        lambda encoded_df: merge_copies(find_unmatched_rows(encoded_df, recordings_df)),
    )


def build_combined_catalog(existing: Staged, incoming: Staged) -> DataFrame:
    """Union existing and incoming songs, prefiltered by the titles in the incoming events."""
    catalog_df = existing.songs.select(*_SONG_MATCH_COLUMNS).union(
        incoming.songs.select(*_SONG_MATCH_COLUMNS)
    )
    return prefilter_by_keys(catalog_df, incoming.events.selectExpr("song AS title"))


def find_new_matches(
    warehouse: Warehouse, existing: Staged, incoming: Staged
) -> DataFrame:
    """Match incoming events against the full catalog, and existing events against newly added songs.

    A new recording can match only previously unmatched plays. The event history is read only if a
    recording already in the catalog arrives again under a different id.
    """
    join_inputs = [Staged(incoming.events, build_combined_catalog(existing, incoming))]
    if not incoming.songs.isEmpty():
        new_songs_df = materialize(
            find_new_rows(incoming.songs.select(*_SONG_MATCH_COLUMNS), existing.songs),
            "new-songs",
        )
        relisted_df = materialize(
            splittable_join(new_songs_df, existing.songs, _SONG_JOIN_KEYS, "left_semi"),
            "relisted-songs",
        )
        join_inputs.append(Staged(warehouse.read(UNMATCHED_PLAYS), new_songs_df))
        if not relisted_df.isEmpty():
            join_inputs.append(
                Staged(
                    prefilter_by_keys(
                        existing.events,
                        star.select_recordings(relisted_df).select("song"),
                    ),
                    relisted_df,
                )
            )
    return union_all(map(star.play_matches, join_inputs))


def _prune_time_by_date(time_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Filter the time dimension to the years, months and days present in ``candidates_df``.

    Spark pushes filters down to Parquet for integer columns, but not for timestamps without a time zone.
    Date parts have low cardinality, so the collected lists stay small.
    """
    date_columns = ["year", "month", "day"]
    for column, values in zip(
        date_columns, candidates_df.select(*map(collect_set, date_columns)).first()
    ):
        time_df = time_df.filter(col(column).isin(values))
    return time_df
