"""ETL jobs over a data directory. Each writes to a new scratch warehouse and reports on the stored data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.operators.differences import count_row_changes
from playmart.operators.unions import union_all
from playmart.plans import loads, merges, staging, star
from playmart.plans.journal import LoadJournal
from playmart.plans.staging import Delivery
from playmart.session import run_concurrently
from playmart.sources.inputs import Staged, read_events, read_songs, read_staged
from playmart.storage import materialize
from playmart.warehouse.store import RejectedRowsError, Warehouse
from playmart.warehouse.tables import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TARGET_TABLES,
    TIME,
    USERS,
    USERS_MAX_TS,
    Table,
)

log = logging.getLogger(__name__)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the staging tables, reset the warehouse, and describe the resulting tables."""
    warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    run_concurrently(
        spark,
        lambda: warehouse.replace(STAGING_EVENTS, staged.events),
        lambda: warehouse.replace(STAGING_SONGS, staged.songs),
    )
    counts_before_df = loads.summarize_load(warehouse, STAGING_TABLES).selectExpr(
        "table_name", "rows_written AS rows_before"
    )
    loads.reset(warehouse)
    summary_df = warehouse.database.describe().join(
        counts_before_df, "table_name", "left"
    )
    return summary_df.withColumn("rows_after", col("row_count")).drop("row_count")


def etl_json_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery into all eight tables, and return written and rejected row counts per table."""
    warehouse = Warehouse.scratch(spark)
    loads.load_delivery(warehouse, Delivery.archived_in(data_dir))
    return loads.summarize_load(warehouse)


def load_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log lines into the event staging table and return it."""
    return Warehouse.scratch(spark).replace(
        STAGING_EVENTS, Delivery.archived_in(data_dir).parsed_logs(spark)
    )


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw song files into the song staging table and return it."""
    stored_df = Warehouse.scratch(spark).replace(
        STAGING_SONGS, Delivery.archived_in(data_dir).parsed_songs(spark)
    )
    return stored_df.select(*STAGING_SONGS.columns)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every raw log line and song file that cannot be loaded, with the reason."""
    return staging.report_load_errors(
        Warehouse.scratch(spark), Delivery.archived_in(data_dir)
    )


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each daily log file atomically, and return the outcome per file."""
    return staging.stage_valid_log_files(
        Warehouse.scratch(spark), Delivery.archived_in(data_dir)
    )


def load_enforce_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each log and song file only if all its records are valid and fit the declared column widths."""
    warehouse = Warehouse.scratch(spark)
    delivery = Delivery.archived_in(data_dir, enforce_widths=True)

    def stage_source(source: str, table: Table) -> DataFrame:
        outcomes_df = staging.stage_valid_files(warehouse, delivery, table)
        return outcomes_df.select(lit(source).alias("source"), "*").drop("records")

    return union_all(
        run_concurrently(
            spark,
            partial(stage_source, "log", STAGING_EVENTS),
            partial(stage_source, "song", STAGING_SONGS),
        )
    )


def refresh_star(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Refresh the star schema ``runs`` times, and return the final row and distinct key counts per table."""
    warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    for _ in range(runs):
        loads.refresh(warehouse, staged)
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {table.primary_key or table.sort_key}) AS key_count",
        )
        for table in TARGET_TABLES
    )


def refused_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema, and return the rows rejected by its NOT NULL constraints."""
    warehouse = Warehouse.scratch(spark)
    loads.refresh(warehouse, read_staged(spark, data_dir))
    return loads.refused_rows(warehouse)


def etl_append_delivery(
    spark: SparkSession, data_dir: str, second_from: date = date(2024, 12, 1)
) -> DataFrame:
    """Append the staged rows as two deliveries without a reset, and return table row counts after each."""
    return _load_twice(spark, data_dir, second_from, loads.append_staged)


def etl_merge_delivery(
    spark: SparkSession, data_dir: str, second_from: date = date(2024, 12, 1)
) -> DataFrame:
    """Merge the staged rows as two deliveries without reinserting rows, and return table row counts after each."""
    return _load_twice(spark, data_dir, second_from, merges.merge_staged)


def _load_twice(
    spark: SparkSession,
    data_dir: str,
    second_from: date,
    load: Callable[[Warehouse, Staged], None],
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    load(warehouse, staged.delivered(lambda day: day < second_from))
    first_counts_df = loads.summarize_load(warehouse).selectExpr(
        "table_name", "rows_written AS rows_after_first"
    )
    load(warehouse, staged.delivered(lambda day: day >= second_from))
    second_counts_df = loads.summarize_load(warehouse).selectExpr(
        "table_name", "rows_written AS rows_after_second"
    )
    return first_counts_df.join(second_counts_df, "table_name")


def etl_withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 1),
    last_day: date = date(2024, 11, 30),
) -> DataFrame:
    """Load all staged rows, delete those delivered in a date range, and count the row changes per table."""
    warehouse = Warehouse.scratch(spark)
    loads.load_staged(warehouse, read_staged(spark, data_dir))
    snapshots = {table: warehouse.read(table) for table in ALL_TABLES}
    merges.withdraw(warehouse, first_day, last_day)
    return union_all(
        _count_table_changes(table, snapshots[table], warehouse.read(table))
        for table in ALL_TABLES
    )


def _count_table_changes(
    table: Table, before: DataFrame, after: DataFrame
) -> DataFrame:
    date_expr = (
        "date(start_time)" if "start_time" in table.columns else table.delivery_day
    )
    return count_row_changes(before, after, date_expr).select(
        lit(table.name).alias("table_name"), "*"
    )


def reclaim_storage(
    spark: SparkSession,
    data_dir: str,
    second_from: date = date(2024, 11, 1),
    third_from: date = date(2024, 12, 1),
) -> DataFrame:
    """Run three cumulative loads and a reset, and return live and stored row counts after each.

    The loads retain one previous table version; the reset retains none.
    """
    warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    first_batch = staged.delivered(lambda day: day < second_from)
    second_batch = staged.delivered(lambda day: day < third_from)
    warehouse.former_copies, summaries = 1, []
    for batch in (first_batch, second_batch, staged):
        loads.load_staged(warehouse, batch)
        summaries.append(materialize(loads.summarize_storage(warehouse), "storage"))
    warehouse.former_copies = 0
    loads.reset(warehouse)
    summaries.append(loads.summarize_storage(warehouse))
    return union_all(
        df.select(lit(run).alias("run"), "*")
        for run, df in enumerate(summaries, start=1)
    )


def etl_stop_on_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict transform into empty tables, and return each step's status and row count."""
    warehouse = Warehouse.scratch(spark)
    loads.reset(warehouse)
    statuses = ["committed"] * len(TARGET_TABLES)
    try:
        loads.refresh_strictly(warehouse, read_staged(spark, data_dir))
    except loads.LoadStepError as error:
        if not isinstance(error.__cause__, RejectedRowsError):
            raise
        log.error("%s", error)
        failed_index = TARGET_TABLES.index(error.table)
        statuses[failed_index:] = ["failed"] + ["skipped"] * (
            len(TARGET_TABLES) - failed_index - 1
        )
    return union_all(
        warehouse.read(table).selectExpr(
            f"{step} AS step",
            f"'{table.name}' AS table_name",
            f"'{status}' AS status",
            "count(*) AS row_count",
        )
        for step, (table, status) in enumerate(zip(TARGET_TABLES, statuses), start=1)
    )


class _FaultInjectingJournal(LoadJournal):
    """A journal that simulates a worst-case failure: after a step's write but before it is recorded."""

    def __init__(self, warehouse: Warehouse, load_id: str, stop_at: str) -> None:
        super().__init__(warehouse, load_id)
        self._stop_at = stop_at

    def record(self, table: Table, run: int) -> None:
        if table.name == self._stop_at:
            raise InterruptedError(table.name)
        super().record(table, run)


def etl_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: str = ARTISTS.name
) -> DataFrame:
    """Interrupt a load, resume it from persisted state only, and report which run completed each table."""
    interrupted_warehouse = Warehouse.scratch(spark)
    staged = read_staged(spark, data_dir)
    with suppress(InterruptedError):
        loads.refresh_resumably(
            interrupted_warehouse,
            staged,
            _FaultInjectingJournal(interrupted_warehouse, "drill", stop_at),
        )

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root.uri)
    journal = LoadJournal(resumed_warehouse, "drill")
    loads.refresh_resumably(resumed_warehouse, staged, journal)
    run_by_table = journal.finished()
    return union_all(
        resumed_warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{run_by_table[table.name]} AS finished_in_run",
            "count(*) AS row_count",
        )
        for table in TARGET_TABLES
    )


def build_users_max_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the helper table with each user's latest event timestamp."""
    return Warehouse.scratch(spark).replace(
        USERS_MAX_TS, star.build_users_max_ts_candidates(read_events(spark, data_dir))
    )


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from the attributes and level in each user's latest event."""
    return Warehouse.scratch(spark).replace(
        USERS, star.build_user_candidates(read_events(spark, data_dir))
    )


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension."""
    return Warehouse.scratch(spark).replace(
        SONGS, star.build_song_candidates(read_songs(spark, data_dir))
    )


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension."""
    return Warehouse.scratch(spark).replace(
        ARTISTS, star.build_artist_candidates(read_songs(spark, data_dir))
    )


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with one row for each second that has an event."""
    return Warehouse.scratch(spark).replace(
        TIME, star.build_time_candidates(read_events(spark, data_dir))
    )


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table with its surrogate key."""
    staged = read_staged(spark, data_dir)
    return Warehouse.scratch(spark).replace(
        SONGPLAYS, star.build_songplay_candidates(staged), codebook=staged.codebook
    )
