"""Factories for test input data. All names and records are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.plans.staging import Delivery
from playmart.sources.inputs import Staged
from playmart.sources.raw_files import (
    LOG_LINES_SCHEMA,
    MAPPING_SCHEMA,
    SONG_FILES_SCHEMA,
)
from playmart.warehouse.tables import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, USERS

SCHEMAS = {
    "staging_events": STAGING_EVENTS.schema,
    "staging_songs": STAGING_SONGS.schema,
    "log_lines": f"line_id bigint, {LOG_LINES_SCHEMA}",
    "song_files": SONG_FILES_SCHEMA,
    "log_paths": MAPPING_SCHEMA,
    "prior_users": USERS.schema,
    "prior_songplays": SONGPLAYS.schema,
}
_CAMEL_CASE = {
    key.lower(): key
    for key in "firstName itemInSession lastName sessionId userAgent userId".split()
}
LOG_KEYS = {
    column: _CAMEL_CASE.get(column, column) for column in STAGING_EVENTS.columns
}
LOG_MAPPING = {column: f"$.{key}" for column, key in LOG_KEYS.items()}

FIRST_MONDAY = date(2024, 11, 4)
FILES_PER_TABLE = 3


def day(offset: int) -> date:
    return FIRST_MONDAY + timedelta(days=offset)


def make_timestamp(days: int = 0, **offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from the start of ``day(0)``."""
    return datetime.combine(FIRST_MONDAY, datetime.min.time()) + timedelta(
        days=days, **offset
    )


def make_epoch_millis(days: int = 0, **offset: float) -> int:
    """Return the result of :func:`make_timestamp` in epoch milliseconds."""
    return (make_timestamp(days, **offset) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def make_event(**changes: object) -> dict:
    """Build a fully populated play event for the default :func:`song`, with optional field overrides."""
    return {
        "artist": "The Examples",
        "auth": "Logged In",
        "firstname": "Ada",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Test",
        "length": 200.5,
        "level": "free",
        "location": "Town, XX",
        "method": "PUT",
        "page": "NextSong",
        "registration": make_epoch_millis(-30),
        "sessionid": 1,
        "song": "First Song",
        "status": 200,
        "ts": make_epoch_millis(),
        "useragent": "Player/1.0 (Phone; System 1) Engine/2",
        "userid": 1,
        "log_day": day(0),
        **changes,
    }


def song(**changes: object) -> dict:
    return {
        "num_songs": 1,
        "artist_id": "AR1",
        "artist_latitude": 10.5,
        "artist_longitude": -3.5,
        "artist_location": "Port, YY",
        "artist_name": "The Examples",
        "song_id": "SO1",
        "title": "First Song",
        "duration": 200.5,
        "year": 1999,
        "load_day": day(0),
        **changes,
    }


def make_log_line(**changes: object) -> str:
    """Serialize a :func:`make_event` record as a raw JSON log line."""
    record = make_event(**changes)
    return json.dumps({key: record[column] for column, key in LOG_KEYS.items()})


def make_song_file(**changes: object) -> str:
    """Serialize a :func:`song` record as the contents of a multiline JSON file."""
    record = song(**changes)
    return json.dumps(
        {column: record[column] for column in STAGING_SONGS.columns}, indent=2
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, STAGING_EVENTS.schema, rows)


def songs(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, STAGING_SONGS.schema, rows)


def make_staged_data(
    spark: SparkSession,
    event_rows: Iterable[Mapping],
    song_rows: Iterable[Mapping] = (song(),),
) -> Staged:
    return Staged(events(spark, *event_rows), songs(spark, *song_rows))


def write_parquet(path: Path, schema: str, rows: Iterable[Mapping | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(schema, rows), path)


def write_data_folder(data_dir: Path, **tables: Sequence[Mapping | Sequence]) -> str:
    """Write each input table as multiple Parquet files. Omitted tables are empty, except for the log mapping."""
    tables = {"log_paths": list(LOG_MAPPING.items()), **tables}
    for table_name, schema in SCHEMAS.items():
        for part in range(FILES_PER_TABLE):
            rows = tables.get(table_name, [])[part::FILES_PER_TABLE]
            write_parquet(
                data_dir / f"{table_name}.parquet" / f"{part}.parquet", schema, rows
            )
    return str(data_dir)


def write_delivery(
    base_dir: Path, logs: Mapping[date, Sequence[str]], song_files: Sequence[str]
) -> Delivery:
    """Write a raw delivery: daily JSON Lines logs and per-song files in nested directories, plus the mapping file."""
    files = {
        f"logs/{log_day:%Y/%m}/{log_day}-events.json": "\n".join(lines)
        for log_day, lines in logs.items()
    }
    files |= {f"songs/A/{i}/song.json": body for i, body in enumerate(song_files)}
    files["mapping.json"] = json.dumps({"jsonpaths": list(LOG_MAPPING.values())})
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_text(content, encoding="utf-8")
    return Delivery(
        str(base_dir / "logs"),
        str(base_dir / "songs"),
        str(base_dir / "mapping.json"),
        day(0),
    )


def _make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
