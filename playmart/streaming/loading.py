"""Streaming loads for staging, the songplays fact table and the user dimension.

Plays and users are deduplicated against the stored tables rather than streaming state, so late
events are never dropped, state cannot grow unbounded, and batch retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.maintenance.dimensions import USER_ATTRIBUTES, get_latest_user_records
from playmart.maintenance.facts import merge_plays
from playmart.operators.dates import collect_distinct_dates, build_date_filter
from playmart.plans.dated_fact import SONGPLAYS_BY_DATE
from playmart.plans.merges import merge_staged
from playmart.plans.star import IS_PLAY, PLAY_EVENT_COLUMNS
from playmart.sources.inputs import Staged
from playmart.sources.json_records import parse_log_lines
from playmart.streaming.runner import StreamRunner
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    USERS_MAX_TS,
    Field,
    Table,
    nullable_fields,
)

# Loaded and rejected records are two partitions of one table, so that a batch commits both atomically.
STREAMED_LOG = Table(
    "streamed_log",
    (
        *STAGING_EVENTS.stored_fields,
        *nullable_fields(
            reason="string", column_name="string", raw_text="string", verdict="string"
        ),
    ),
    partition_key="verdict",
)
CURRENT_USERS = replace(
    USERS,
    name="current_users",
    fields=(*USERS.fields, Field("last_ts", "bigint", required=True)),
    view=f"""
        SELECT user_id, newest.first_name, newest.last_name, newest.gender, newest.level, newest.last_ts
        FROM (SELECT user_id, max(struct(last_ts, {", ".join(USER_ATTRIBUTES)})) AS newest FROM {{rows}} GROUP BY 1)""",
)

# Event columns required by the queries.
SONGPLAY_INPUT_COLUMNS = ["page", *PLAY_EVENT_COLUMNS]
USER_INPUT_COLUMNS = ["userid", "ts", "firstname", "lastname", "gender", "level"]


def start_log_ingest(
    runner: StreamRunner, lines: DataFrame, mapping: Mapping[str, str]
) -> None:
    """Parse incoming lines once, and append them to ``streamed_log`` as loaded or rejected."""
    parsed = parse_log_lines(lines, mapping).withColumn(
        "verdict", expr("IF(reason IS NULL, 'loaded', 'rejected')")
    )
    runner.append(STREAMED_LOG, parsed.select(*STREAMED_LOG.columns))


def read_ingested_events(warehouse: Warehouse) -> DataFrame:
    """Read the staged events loaded by :func:`start_log_ingest`."""
    return (
        warehouse.read(STREAMED_LOG)
        .filter("verdict = 'loaded'")
        .select(*STAGING_EVENTS.columns, "log_day")
    )


def with_ingested_events(warehouse: Warehouse, staged: Staged) -> Staged:
    """Union the staged and stream-ingested events without double-counting those present in both."""
    ingested = read_ingested_events(warehouse)
    in_overlap = build_date_filter(
        "log_day",
        sorted(
            {*collect_distinct_dates(ingested, "log_day")}
            & {*collect_distinct_dates(staged.events, "log_day")}
        ),
    )
    new_events = ingested.filter(~in_overlap).union(
        ingested.filter(in_overlap).exceptAll(staged.events.filter(in_overlap))
    )
    return Staged(staged.events.union(new_events), staged.songs)


def read_rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Read the invalid lines rejected by :func:`start_log_ingest`."""
    rejected = warehouse.read(STREAMED_LOG).filter("verdict = 'rejected'")
    return rejected.select("log_day", "raw_text", "reason", "column_name")


def start_star(runner: StreamRunner, events: DataFrame) -> None:
    """Merge each micro-batch into staging and the six target tables shared with batch loads and reports."""
    warehouse = runner.warehouse

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        merge_staged(
            warehouse,
            Staged(batch_df, warehouse.no_rows(STAGING_SONGS)),
            f"batch {batch_id} of stream {query_id}",
        )
        for table in (USERS_MAX_TS, USERS):
            warehouse.free_superseded(table)

    runner.for_each_batch(
        "star", events.select(*STAGING_EVENTS.columns, "log_day"), merge_batch
    )


def start_songplays(
    runner: StreamRunner, events: DataFrame, song_rows: DataFrame
) -> None:
    """Merge each micro-batch's plays into the fact table and its date-partitioned copy, using a static song catalog."""
    runner.for_each_batch(
        SONGPLAYS_BY_DATE.name,
        events.filter(IS_PLAY).select(*SONGPLAY_INPUT_COLUMNS),
        lambda batch_df, batch_id: merge_plays(
            runner.warehouse, Staged(batch_df, song_rows), delivery=f"batch {batch_id}"
        ),
    )


def start_current_users(runner: StreamRunner, events: DataFrame) -> None:
    """Maintain each user's latest attributes in ``current_users``. An older event never overwrites a newer one."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        runner.warehouse.append(CURRENT_USERS, get_latest_user_records(batch_df))
        runner.warehouse.compact_if_doubled(CURRENT_USERS)

    runner.for_each_batch(
        CURRENT_USERS.name, events.select(*USER_INPUT_COLUMNS), merge_batch
    )
