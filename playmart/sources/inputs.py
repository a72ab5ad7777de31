"""Readers for the typed input tables in a data directory.

A data directory is either a warehouse or a directory that stores each table as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.operators.codebook import Codebook, build_codebook
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    SHARED_PLAY_TEXT_COLUMNS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    Table,
)


@dataclass(frozen=True)
class Staged:
    """The two staging tables: the activity log and the song catalog."""

    events: DataFrame
    songs: DataFrame

    def __getitem__(self, table: Table) -> DataFrame:
        return {STAGING_EVENTS: self.events, STAGING_SONGS: self.songs}[table]

    @cached_property
    def codebook(self) -> Codebook:
        """The codebook for dictionary-encoding the log's frequent locations and user agents."""
        return build_codebook(self.events, SHARED_PLAY_TEXT_COLUMNS)

    def delivered(self, predicate: Callable[[Column], Column]) -> Staged:
        """Filter both tables to rows whose delivery date satisfies ``predicate``."""
        return Staged(
            self.events.filter(predicate(col("log_day"))),
            self.songs.filter(predicate(col("load_day"))),
        )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, STAGING_EVENTS, STAGING_EVENTS.name)


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, STAGING_SONGS, STAGING_SONGS.name)


def read_staged(spark: SparkSession, data_dir: str) -> Staged:
    return Staged(read_events(spark, data_dir), read_songs(spark, data_dir))


def read_prior_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user dimension written by previous loads."""
    return _read_table(spark, data_dir, USERS, "prior_users")


def read_prior_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table written by previous loads."""
    return _read_table(spark, data_dir, SONGPLAYS, "prior_songplays")


def _read_table(
    spark: SparkSession, data_dir: str, table: Table, file_name: str
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.holds(table):
        return warehouse.read(table)
    return spark.read.schema(table.schema).parquet(table_path(data_dir, file_name))
