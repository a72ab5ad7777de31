"""Readers that load raw source files as rows of unparsed text.

A location is a directory of JSON files or, if its name ends in ``.parquet``, a table that archives
such files. An archive avoids the overhead of listing and opening millions of small files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from playmart.storage import StoragePath
from playmart.warehouse.tables import STAGING_EVENTS

LOG_LINES_SCHEMA = "log_day date, line string"
SONG_FILES_SCHEMA = "file_path string, body string"
MAPPING_SCHEMA = "column_name string, json_path string"


def read_log_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read daily JSON Lines files as one ``(log_day, line)`` row per line, taking the date from the file path."""
    return _load_log_lines(spark.read, location)


def stream_log_lines(
    spark: SparkSession, location: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream log files as they arrive, with the same schema as :func:`read_log_lines`.

    ``batch_bytes`` splits a backlog into micro-batches. Spark then processes files in modification
    time order, which must match their date order for queries that expect chronological events.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return _load_log_lines(spark.readStream.options(**options), location)


def read_song_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read single-song files as one ``(file_path, body)`` row each. Spark packs many files into a task."""
    return _load_song_files(spark.read, location)


def stream_song_files(spark: SparkSession, location: str) -> DataFrame:
    """Stream song files as they arrive, with the same schema as :func:`read_song_files`."""
    return _load_song_files(spark.readStream, location)


def read_log_mapping(spark: SparkSession, location: str) -> dict[str, str]:
    """Read the mapping from log column to JSON path.

    A mapping file is a JSON object that either maps columns to paths or lists the paths in
    column order under the key ``jsonpaths``.
    """
    if _is_parquet_path(location):
        entries = spark.read.schema(MAPPING_SCHEMA).parquet(location)
        return _validate_mapping(
            entries.filter(col("column_name").isin(STAGING_EVENTS.columns)).collect()
        )
    document = json.loads(StoragePath(spark, location).read_text())
    if "jsonpaths" in document:
        return _validate_mapping(
            zip(STAGING_EVENTS.columns, document["jsonpaths"], strict=True)
        )
    return _validate_mapping(document.items())


def _validate_mapping(entries: Iterable[tuple[str, str]]) -> dict[str, str]:
    mapping = dict(entries)
    missing = [column for column in STAGING_EVENTS.columns if column not in mapping]
    if missing:
        raise ValueError(f"The log mapping has no path for {', '.join(missing)}")
    return mapping


def _load_log_lines(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    if _is_parquet_path(location):
        return reader.schema(LOG_LINES_SCHEMA).parquet(location)
    path = col("_metadata.file_path")
    day = regexp_extract(path, r".*(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    missing_date_error = raise_error(
        concat(lit("No yyyy-MM-dd date in the log file path "), path)
    )
    lines = reader.text(location, recursiveFileLookup=True)
    return lines.select(
        coalesce(day, missing_date_error).alias("log_day"), col("value").alias("line")
    )


def _load_song_files(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    if _is_parquet_path(location):
        return reader.schema(SONG_FILES_SCHEMA).parquet(location)
    files = reader.text(location, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr("_metadata.file_path AS file_path", "value AS body")


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
