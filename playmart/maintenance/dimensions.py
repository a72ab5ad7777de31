"""Dimension maintenance that keeps primary keys unique: artist golden records, upserts and level history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playmart.functions.calendar import MINUTE_MS, period_index
from playmart.functions.geography import valid_position
from playmart.operators.ranking import max_row_per_key
from playmart.operators.sequences import SequenceSpec
from playmart.plans.star import USER_SELECT_EXPRS
from playmart.warehouse.layout import filter_valid_rows
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGS, USERS, Field, Table, nullable_fields

MERGED_ARTISTS = Table(
    "merged_artists",
    nullable_fields(
        artist_id="string",
        name="string",
        location="string",
        latitude="double",
        longitude="double",
        song_count="bigint",
    ),
    primary_key="artist_id",
    sort_key="artist_id",
)

# Song dimension with one row per song, plus the load date of that record.
CURRENT_SONGS = replace(
    SONGS,
    name="current_songs",
    fields=(*SONGS.fields, Field("load_day", "date", required=True)),
)

USER_LEVEL_HISTORY = Table(
    "user_level_history",
    nullable_fields(
        user_id="bigint",
        version="int",
        level="string",
        valid_from="bigint",
        valid_to="bigint",
    ),
    sort_key="user_id",
)

# Tie-breakers for equally recent records with the same key. The record with the highest values is kept.
USER_ATTRIBUTES = ["level", "first_name", "last_name", "gender"]
SONG_ATTRIBUTES = ["title", "artist_id", "duration", "year"]


def build_golden_artist_records(song_rows: DataFrame) -> DataFrame:
    """Return one row per artist ID with the most frequent name, location and coordinates in its song rows.

    Ties resolve to the smallest value. All frequencies are computed in a single aggregation.
    """
    candidates = song_rows.filter("artist_id IS NOT NULL").select(
        "artist_id",
        expr("artist_name AS name"),
        expr("nullif(artist_location, '') AS location"),
        valid_position("artist_latitude", "artist_longitude").alias("position"),
        "song_id",
    )
    columns = ["name", "location", "position", "song_id"]
    value_counts = candidates.groupingSets(
        [["artist_id", column] for column in columns], "artist_id", *columns
    ).agg(expr("count(*) AS votes"))
    golden_records = value_counts.groupBy("artist_id").agg(
        *(
            expr(
                f"min(IF({column} IS NULL, NULL, struct(-votes, {column}))).{column} AS {column}"
            )
            for column in ("name", "location", "position")
        ),
        expr("count(song_id) AS song_count"),
    )
    return golden_records.select(
        "artist_id", "name", "location", "position.*", "song_count"
    )


def get_latest_user_records(events: DataFrame) -> DataFrame:
    """Return each user's latest record that has all required fields, with its event time as ``last_ts``."""
    valid_records = filter_valid_rows(
        USERS, events.filter("ts IS NOT NULL").selectExpr(*USER_SELECT_EXPRS, "ts")
    )
    # User attributes rarely change, so this cheap pre-aggregation leaves few rows for the full-record comparison.
    user_versions = valid_records.groupBy(*USERS.columns).agg(
        expr("max(ts) AS last_ts")
    )
    return max_row_per_key(user_versions, ["user_id"], ["last_ts", *USER_ATTRIBUTES])


def deduplicate_users(users: DataFrame) -> DataFrame:
    return max_row_per_key(users, ["user_id"], USER_ATTRIBUTES)


def merge_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert the latest user records from the event log. Return the table with each row's merge ``action``."""
    existing = warehouse.read_or_empty(USERS)
    candidates = existing.withColumn("is_new", lit(False)).unionByName(
        get_latest_user_records(events).selectExpr(*USERS.columns, "true AS is_new")
    )
    merged = warehouse.replace(
        USERS, max_row_per_key(candidates, ["user_id"], ["is_new", *USER_ATTRIBUTES])
    )
    return with_merge_action(
        merged, deduplicate_users(existing), "user_id", USER_ATTRIBUTES
    )


def merge_songs(warehouse: Warehouse, song_rows: DataFrame) -> DataFrame:
    """Upsert each song's latest record into ``current_songs``. Return the table with each row's merge ``action``."""
    existing = warehouse.read_or_empty(CURRENT_SONGS)
    candidates = existing.unionByName(
        filter_valid_rows(CURRENT_SONGS, song_rows.select(*CURRENT_SONGS.columns))
    )
    merged = warehouse.replace(
        CURRENT_SONGS,
        max_row_per_key(candidates, ["song_id"], ["load_day", *SONG_ATTRIBUTES]),
    )
    return with_merge_action(merged, existing, "song_id", SONG_ATTRIBUTES)


def with_merge_action(
    merged: DataFrame, existing: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Label each merged row as inserted, updated or unchanged. Both inputs must have one row per key."""
    record = f"struct({', '.join(attributes)})"
    action = f"CASE WHEN former IS NULL THEN 'inserted' WHEN former <=> {record} THEN 'unchanged' ELSE 'updated' END"
    joined = merged.join(existing.selectExpr(key, f"{record} AS former"), key, "left")
    return joined.selectExpr(*merged.columns, f"{action} AS action")


def build_level_periods(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's free and paid periods. Timestamp ties resolve to paid."""

    def build_periods(
        level_events: DataFrame, sequence_spec: SequenceSpec
    ) -> DataFrame:
        deduplicated = level_events.groupBy("user_id", "valid_from").agg(
            expr("bool_or(paid) AS paid")
        )
        level_changes = sequence_spec.with_previous(
            deduplicated, "was_paid", "paid"
        ).filter("NOT (paid <=> was_paid)")
        versioned = sequence_spec.with_running_sums(
            sequence_spec.with_next(level_changes, "valid_to", "valid_from"),
            version=lit(1),
        )
        return versioned.selectExpr(
            "user_id",
            "int(version) AS version",
            "IF(paid, 'paid', 'free') AS level",
            "valid_from",
            "valid_to",
        )

    level_events = events.filter(
        "userid IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid')"
    ).selectExpr("userid AS user_id", "ts AS valid_from", "level = 'paid' AS paid")
    return SequenceSpec(
        ["user_id"], ["valid_from"], period_index("valid_from", MINUTE_MS)
    ).apply(level_events, build_periods)
