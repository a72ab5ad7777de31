"""CLI command handlers. Each returns a DataFrame to display or write, or ``None`` if it has no result."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.maintenance import dimensions, facts
from playmart.operators.unions import union_all
from playmart.plans import loads, merges
from playmart.plans.journal import LoadJournal
from playmart.plans.staging import Delivery
from playmart.quality import constraints
from playmart.registry import JOBS, parse_arguments
from playmart.sources.json_records import parse_log_lines, parse_song_files
from playmart.sources.raw_files import (
    read_log_mapping,
    stream_log_lines,
    stream_song_files,
)
from playmart.streaming import loading, monitoring
from playmart.streaming.runner import StreamRunner
from playmart.streaming.waiting import BufferedPlayMatcher
from playmart.warehouse.commits import CommitLog
from playmart.warehouse.layout import filter_valid_rows
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TARGET_TABLES,
)

CHECKS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "refused": loads.refused_rows,
    "primary-keys": lambda warehouse: union_all(
        constraints.find_duplicate_keys(table, warehouse.read(table))
        for table in TARGET_TABLES
        if table.primary_key
    ),
    "foreign-keys": lambda warehouse: constraints.count_orphans(
        SONGPLAYS, warehouse.read
    ),
    "text-lengths": lambda warehouse: union_all(
        constraints.count_over_length_values(table, warehouse.read(table))
        for table in STAGING_TABLES
    ),
}

MAINTENANCE_TASKS: dict[str, Callable[[Warehouse], object]] = {
    "merge-users": lambda warehouse: dimensions.merge_users(
        warehouse, warehouse.read(STAGING_EVENTS)
    ),
    "merge-songs": lambda warehouse: dimensions.merge_songs(
        warehouse, warehouse.read(STAGING_SONGS)
    ),
    "merge-plays": lambda warehouse: facts.merge_plays(
        warehouse, loads.stored_staging(warehouse), str(date.today())
    ),
    "backfill": lambda warehouse: facts.backfill(
        warehouse, loads.stored_staging(warehouse)
    ),
    "repair": facts.remove_repeated_plays,
    "compact": loads.compact,
}

STREAMS: dict[str, Callable[[StreamRunner, DataFrame], None]] = {
    "star": loading.start_star,
    "songplays": lambda runner, events: loading.start_songplays(
        runner, events, runner.warehouse.read(STAGING_SONGS)
    ),
    "users": loading.start_current_users,
    "hourly-plays": monitoring.start_hourly_plays,
    "error-alerts": monitoring.start_error_alerts,
    "visits": monitoring.start_visits,
    "daily-chart": monitoring.start_daily_chart,
}


def reset(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop the eight warehouse tables and recreate them empty."""
    warehouse = _warehouse(spark, options)
    loads.reset(warehouse)
    return warehouse.database.describe()


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a raw delivery into staging, then into the star schema."""
    warehouse = _warehouse(spark, options)
    delivery = Delivery(
        options.logs,
        options.songs,
        options.mapping,
        options.day,
        options.enforce_widths,
    )
    if options.stage_only:
        loads.stage_delivery(warehouse, delivery)
        return loads.summarize_load(warehouse, STAGING_TABLES)
    if options.append:
        loads.append_delivery(warehouse, delivery)
    elif options.merge:
        merges.merge_delivery(warehouse, delivery, options.name)
    else:
        loads.load_delivery(warehouse, delivery, strict=options.strict)
    return loads.summarize_load(warehouse)


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the star schema from the staging tables."""
    warehouse = _warehouse(spark, options)
    staged = loads.stored_staging(warehouse)
    if options.streamed:
        staged = loading.with_ingested_events(warehouse, staged)
    if options.resume:
        loads.refresh_resumably(
            warehouse, staged, LoadJournal(warehouse, options.resume)
        )
    elif options.strict:
        loads.refresh_strictly(warehouse, staged)
    else:
        loads.refresh(warehouse, staged)
    return loads.summarize_load(warehouse, TARGET_TABLES)


def withdraw(spark: SparkSession, options: Namespace) -> DataFrame:
    """Delete the rows delivered within a date range from all eight tables."""
    warehouse = _warehouse(spark, options)
    merges.withdraw(warehouse, options.first_day, options.last_day)
    return loads.summarize_load(warehouse)


def check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report violations of the selected constraint type in the warehouse tables."""
    return CHECKS[options.rule](_warehouse(spark, options))


def maintain(spark: SparkSession, options: Namespace) -> None:
    """Run a maintenance task: merge staged rows, backfill, deduplicate or compact."""
    warehouse = _warehouse(spark, options)
    CommitLog(warehouse).finish()
    MAINTENANCE_TASKS[options.task](warehouse)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the directories of superseded table versions, which can be deleted."""
    for directory in _warehouse(spark, options).superseded_folders():
        print(directory)


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL statement against the warehouse using unqualified table names."""
    return _warehouse(spark, options).sql(options.statement)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run streaming queries that update tables as log files arrive in a directory."""
    if {"star", "songplays"} <= set(options.queries):
        raise ValueError(
            "The streams star and songplays both write the fact, which takes one writer at a time"
        )
    runner = StreamRunner(_warehouse(spark, options), options.interval)
    lines = stream_log_lines(spark, options.logs, options.batch_bytes)
    mapping = read_log_mapping(spark, options.mapping)
    for name in options.queries:
        if name == "ingest":
            loading.start_log_ingest(runner, lines, mapping)
        else:
            STREAMS[name](
                runner,
                filter_valid_rows(STAGING_EVENTS, parse_log_lines(lines, mapping)),
            )
    runner.wait()
    if "visits" in options.queries:
        monitoring.publish_visits(runner)


def match(spark: SparkSession, options: Namespace) -> DataFrame:
    """Match the available plays to the available songs and return all plays finalized so far.

    A song's delivery date is the date of the first run that reads it. Unmatched plays are buffered for up to seven days.
    """
    runner = StreamRunner(_warehouse(spark, options))
    events = parse_log_lines(
        stream_log_lines(spark, options.logs), read_log_mapping(spark, options.mapping)
    )
    songs = parse_song_files(stream_song_files(spark, options.songs))
    matcher = BufferedPlayMatcher(runner)
    matcher.start(
        filter_valid_rows(STAGING_EVENTS, events),
        filter_valid_rows(STAGING_SONGS, songs),
    )
    runner.wait()
    return matcher.settled_plays()


def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named job on a data directory without modifying the input."""
    job = JOBS[options.job]
    return job(spark, options.data, **parse_arguments(job, dict(options.set)))


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database, options.buckets)
