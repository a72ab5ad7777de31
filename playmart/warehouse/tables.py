"""Definitions of the eight warehouse tables: schemas, constraints and physical layout."""

from __future__ import annotations

from dataclasses import dataclass

# Maximum lengths of string columns, in UTF-8 bytes: free text, catalog ids, and the gender code.
MAX_TEXT_BYTES = 256
MAX_ID_BYTES = 19
MAX_CODE_BYTES = 1


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``required`` is enforced on write; ``max_bytes`` and ``parent`` are audited by the data quality checks.
    """

    name: str
    sql_type: str
    required: bool = False
    max_bytes: int | None = None
    parent: Table | None = None


def text(
    name: str,
    max_bytes: int = MAX_TEXT_BYTES,
    *,
    required: bool = False,
    parent: Table | None = None,
) -> Field:
    return Field(name, "string", required, max_bytes, parent)


def nullable_fields(**sql_types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from ``name="type"`` arguments."""
    return tuple(Field(name, sql_type) for name, sql_type in sql_types.items())


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        primary_key: Declared but not enforced.
        identity: Whether the primary key is a surrogate key generated on write.
        dist_key: The distribution column. A table without one is replicated: joins broadcast it
            as long as it is small enough.
        bucketed: Whether files are bucketed by ``dist_key``, so that joins on it need no shuffle.
        sort_key: The column that files are sorted by, enabling data skipping for filters on it.
        partition_key: The partition column, with one folder per value.
        delivery_day: An extra date column on staging tables that identifies each row's source delivery.
        view: For a merge-on-read table, the SQL that derives its current state from the appended change ``{rows}``.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    identity: bool = False
    dist_key: str | None = None
    bucketed: bool = False
    sort_key: str | None = None
    partition_key: str | None = None
    delivery_day: str | None = None
    view: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def foreign_keys(self) -> dict[str, Table]:
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return (
            (*self.fields, Field(self.delivery_day, "date"))
            if self.delivery_day
            else self.fields
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{field.name}` {field.sql_type}" for field in self.stored_fields
        )


# Distributed by song but not bucketed: song is never the only join key, so bucketing would add a shuffle
# of the largest table without avoiding one.
STAGING_EVENTS = Table(
    "staging_events",
    (
        text("artist"),
        text("auth"),
        text("firstname"),
        text("gender", MAX_CODE_BYTES),
        Field("iteminsession", "int"),
        text("lastname"),
        Field("length", "double"),
        text("level"),
        text("location"),
        text("method"),
        text("page"),
        Field("registration", "bigint"),
        Field("sessionid", "bigint"),
        text("song"),
        Field("status", "int"),
        Field("ts", "bigint"),
        text("useragent"),
        Field("userid", "bigint"),
    ),
    dist_key="song",
    delivery_day="log_day",
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        text("artist_id", MAX_ID_BYTES),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        text("artist_location"),
        text("artist_name"),
        text("song_id", MAX_ID_BYTES),
        text("title"),
        Field("duration", "double"),
        Field("year", "int"),
    ),
    delivery_day="load_day",
)

USERS_MAX_TS = Table(
    "users_max_ts",
    (Field("userid", "bigint", required=True), Field("mx_ts", "bigint", required=True)),
    sort_key="userid",
)

USERS = Table(
    "users",
    (
        Field("user_id", "bigint", required=True),
        text("first_name", required=True),
        text("last_name", required=True),
        text("gender", MAX_CODE_BYTES),
        text("level", required=True),
    ),
    primary_key="user_id",
    sort_key="user_id",
)

SONGS = Table(
    "songs",
    (
        text("song_id", MAX_ID_BYTES, required=True),
        text("title", required=True),
        text("artist_id", MAX_ID_BYTES, required=True),
        Field("year", "int"),
        Field("duration", "double", required=True),
    ),
    primary_key="song_id",
    dist_key="song_id",
    bucketed=True,
    sort_key="song_id",
)

ARTISTS = Table(
    "artists",
    (
        text("artist_id", MAX_ID_BYTES, required=True),
        text("name", required=True),
        text("location"),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    primary_key="artist_id",
    sort_key="artist_id",
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        *(
            Field(part, "int", required=True)
            for part in ("hour", "day", "week", "month", "year", "weekday")
        ),
    ),
    primary_key="start_time",
    sort_key="start_time",
)

# The eight columns that form a song play's natural key.
PLAY_FIELDS = (
    Field("start_time", "timestamp_ntz", required=True, parent=TIME),
    Field("user_id", "bigint", required=True, parent=USERS),
    text("level", required=True),
    text("song_id", MAX_ID_BYTES, required=True, parent=SONGS),
    text("artist_id", MAX_ID_BYTES, required=True, parent=ARTISTS),
    Field("session_id", "bigint", required=True),
    text("location"),
    text("user_agent", required=True),
)
PLAY_COLUMNS = [field.name for field in PLAY_FIELDS]
# Long string columns whose values repeat across plays, as named in the event log and the fact table.
SHARED_PLAY_TEXT_COLUMNS = ("location", "useragent", "user_agent")

SONGPLAYS = Table(
    "songplays",
    (Field("songplay_id", "bigint"), *PLAY_FIELDS),
    primary_key="songplay_id",
    identity=True,
    dist_key="song_id",
    bucketed=True,
    sort_key="song_id",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
# In load order: the helper table before users, and the dimensions before the fact table.
TARGET_TABLES = (USERS_MAX_TS, USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
ALL_TABLES = (*STAGING_TABLES, *TARGET_TABLES)
