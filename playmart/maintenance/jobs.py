"""Maintenance jobs that read from a data directory. Each works on its own copy in a new scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from playmart.functions.calendar import month_start
from playmart.maintenance import dimensions, facts
from playmart.operators.dates import collect_distinct_dates
from playmart.operators.ranking import count_by
from playmart.operators.sizes import create_session_for_table
from playmart.plans import star
from playmart.plans.dated_fact import SONGPLAYS_BY_DATE
from playmart.sources.inputs import (
    Staged,
    read_events,
    read_prior_songplays,
    read_prior_users,
    read_songs,
    read_staged,
)
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, USERS


def merge_artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an artist table with one golden record per artist ID."""
    golden_records = dimensions.build_golden_artist_records(read_songs(spark, data_dir))
    return Warehouse.scratch(spark).replace(dimensions.MERGED_ARTISTS, golden_records)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with duplicate records removed."""
    events = read_events(
        create_session_for_table(read_events(spark, data_dir)), data_dir
    )
    return Warehouse.scratch(spark).replace(
        facts.CLEAN_EVENTS, facts.distinct_events(events)
    )


def append_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged plays to the existing fact table and return it with new rows flagged by ``is_new``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SONGPLAYS, read_prior_songplays(spark, data_dir))
    previous_max_id = warehouse.last_id(SONGPLAYS)
    staged = read_staged(spark, data_dir)
    warehouse.append(
        SONGPLAYS, star.build_songplay_candidates(staged), codebook=staged.codebook
    )
    return warehouse.read(SONGPLAYS).withColumn(
        "is_new", col("songplay_id") > previous_max_id
    )


def incremental_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events in monthly batches, replaying the last one, and count the rows added per batch and play date."""
    warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    months = collect_distinct_dates(
        staged.events.select(month_start("log_day").alias("month")), "month"
    )
    for month in months + months[-1:]:
        batch_events = staged.events.filter(
            f"log_day BETWEEN date'{month}' AND last_day(date'{month}')"
        )
        facts.merge_plays(warehouse, Staged(batch_events, staged.songs), delivery=month)
    songplays = warehouse.read_or_empty(SONGPLAYS_BY_DATE)
    return count_by(
        songplays, [expr("date(delivery) AS delivery_month"), "play_date"], "rows_added"
    )


def backfill_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table with plays of late-arriving songs and return those plays."""
    return facts.backfill(Warehouse.scratch(spark), read_staged(spark, data_dir))


def repair_prior_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing fact table without the duplicates introduced by repeated loads."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SONGPLAYS, read_prior_songplays(spark, data_dir))
    return facts.remove_repeated_plays(warehouse)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest user records from the event log into the existing users table and return it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        USERS, dimensions.deduplicate_users(read_prior_users(spark, data_dir))
    )
    return dimensions.merge_users(warehouse, read_events(spark, data_dir))


def upsert_songs(
    spark: SparkSession, data_dir: str, first_load: date = date(2024, 10, 14)
) -> DataFrame:
    """Load songs through ``first_load``, upsert all later catalog records and return the merged table."""
    warehouse = Warehouse.scratch(spark)
    song_rows = read_songs(spark, data_dir)
    dimensions.merge_songs(warehouse, song_rows.filter(col("load_day") <= first_load))
    return dimensions.merge_songs(
        warehouse, song_rows.filter(col("load_day") > first_load)
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level (free or paid)."""
    periods = dimensions.build_level_periods(read_events(spark, data_dir))
    return Warehouse.scratch(spark).replace(dimensions.USER_LEVEL_HISTORY, periods)
