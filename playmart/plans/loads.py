"""Warehouse load orchestration: reset, full load, refresh, append, strict and resumable loads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json

from playmart.operators.unions import union_all
from playmart.plans import star
from playmart.plans.journal import LoadJournal
from playmart.plans.staging import Delivery
from playmart.session import run_concurrently
from playmart.sources.inputs import Staged
from playmart.warehouse.commits import CommitLog
from playmart.warehouse.store import PendingWrite, Warehouse
from playmart.warehouse.tables import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TARGET_TABLES,
    TIME,
    USERS,
    USERS_MAX_TS,
    Table,
)

log = logging.getLogger(__name__)

# Each table depends on the previous one in its chain. Chains are independent of each other and
# are committed in the order listed: dimensions before the fact table.
STAGING_CHAINS = ((STAGING_EVENTS,), (STAGING_SONGS,))
DIMENSION_CHAINS = ((USERS_MAX_TS, USERS), (SONGS,), (ARTISTS,), (TIME,))
TARGET_CHAINS = (*DIMENSION_CHAINS, (SONGPLAYS,))

Chains = Sequence[Sequence[Table]]
# Prepares a write to a table, given the pending rows of the upstream table in its chain.
Preparer = Callable[[Table, DataFrame | None], PendingWrite]


class LoadStepError(RuntimeError):
    """Raised when a write to ``table`` fails and aborts the run. No further writes are committed."""

    def __init__(self, table: Table, cause: Exception) -> None:
        super().__init__(f"Loading {table.name} failed: {cause}")
        self.table = table


def reset(warehouse: Warehouse) -> None:
    """Drop the eight tables and recreate them empty. Other tables are unaffected."""

    def create_table(table: Table) -> None:
        with _load_step(table):
            warehouse.create(table)

    warehouse.database.create()
    run_concurrently(
        warehouse.spark, *(partial(create_table, table) for table in ALL_TABLES)
    )


def load_delivery(
    warehouse: Warehouse, delivery: Delivery, *, strict: bool = False
) -> None:
    """Rebuild all eight tables from a raw delivery.

    Invalid records and rejected rows are quarantined; with ``strict``, the first one aborts the run.
    """
    stage_delivery(warehouse, delivery, strict=strict)
    if strict:
        refresh_strictly(warehouse, stored_staging(warehouse))
    else:
        refresh(warehouse, stored_staging(warehouse))


def stage_delivery(
    warehouse: Warehouse, delivery: Delivery, *, strict: bool = False
) -> None:
    """Replace the two staging tables with the records of a raw delivery."""
    _write_staging_tables(warehouse, delivery.parsed(warehouse.spark), strict)


def load_staged(warehouse: Warehouse, staged: Staged) -> None:
    """Rebuild all eight tables from typed staging rows."""
    _write_staging_tables(warehouse, staged, strict=False)
    refresh(warehouse, stored_staging(warehouse))


def append_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    """Parse a raw delivery and append it with :func:`append_staged`."""
    append_staged(warehouse, delivery.parsed(warehouse.spark))


def append_staged(warehouse: Warehouse, delivered: Staged) -> None:
    """Append rows to staging, then transform all staging data and append the results to every target.

    Results are not deduplicated against stored rows, so rows from earlier deliveries are inserted again.
    :func:`playmart.plans.merges.merge_staged` avoids this.
    """
    _write_chains(
        warehouse,
        STAGING_CHAINS,
        lambda table, _: warehouse.prepare_append(table, delivered[table]),
    )
    staged = stored_staging(warehouse)

    def prepare_write(table: Table, new_max_ts_df: DataFrame | None) -> PendingWrite:
        if table is USERS:
            max_ts_df = warehouse.read_or_empty(USERS_MAX_TS).union(new_max_ts_df)
            return warehouse.prepare_append(
                table, star.build_user_candidates_for_append(staged.events, max_ts_df)
            )
        return warehouse.prepare_append(
            table, star.candidates(table, staged), codebook=star.codebook(table, staged)
        )

    _write_chains(warehouse, TARGET_CHAINS, prepare_write)


def refresh(warehouse: Warehouse, staged: Staged) -> None:
    """Replace all six target tables, or none if any of them cannot be written.

    The refresh is deterministic: the same staged rows produce the same tables, including surrogate keys.
    """

    def prepare_write(table: Table, max_ts_df: DataFrame | None) -> PendingWrite:
        candidates_df = star.candidates(table, staged, max_ts_df)
        if codebook := star.codebook(table, staged):
            return warehouse.prepare_replace(table, candidates_df, codebook=codebook)
        return warehouse.prepare_replace(table, candidates_df)

    _write_chains(warehouse, TARGET_CHAINS, prepare_write)


def refresh_strictly(warehouse: Warehouse, staged: Staged) -> None:
    """Replace the target tables sequentially, failing on the first NOT NULL constraint violation."""
    for table in TARGET_TABLES:
        with _load_step(table):
            refresh_table(warehouse, staged, table, strict=True)


def refresh_resumably(
    warehouse: Warehouse, staged: Staged, journal: LoadJournal
) -> None:
    """Replace the target tables sequentially, skipping those the journal marks as completed.

    A step interrupted before it was recorded is rerun and overwrites its earlier output. A step is
    also rerun if its table or the staged files have changed since it completed.
    """
    run = journal.start_run(staged)
    completed_steps = journal.finished()
    for table in TARGET_TABLES:
        if table.name not in completed_steps:
            with _load_step(table):
                refresh_table(warehouse, staged, table)
            journal.record(table, run)


def refresh_table(
    warehouse: Warehouse, staged: Staged, table: Table, *, strict: bool = False
) -> DataFrame:
    """Replace one target table and return its stored rows. ``users`` requires an up-to-date ``users_max_ts``."""
    max_ts_df = warehouse.read(USERS_MAX_TS) if table is USERS else None
    candidates_df = star.candidates(table, staged, max_ts_df)
    return warehouse.replace(
        table, candidates_df, strict=strict, codebook=star.codebook(table, staged)
    )


def compact(warehouse: Warehouse) -> None:
    """Compact the six target tables into as few files as their size allows, restoring sort order after appends."""
    _write_chains(
        warehouse, TARGET_CHAINS, lambda table, _: warehouse.prepare_compact(table)
    )


def stored_staging(warehouse: Warehouse) -> Staged:
    """Complete any interrupted delivery commit, then read the staging tables."""
    CommitLog(warehouse).finish()
    return Staged(warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS))


def summarize_load(
    warehouse: Warehouse, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Return the current written and rejected row counts per table. Only file footers are read."""
    return union_all(
        warehouse.read_outcomes(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(outcome = 'stored') AS rows_written",
            "count_if(outcome = 'refused') AS rows_rejected",
        )
        for table in tables
    )


def summarize_storage(warehouse: Warehouse) -> DataFrame:
    """Return each table's live row count and its total across all files, including previous versions."""

    def count_rows(table: Table) -> DataFrame:
        live_df = warehouse.read(table)
        all_versions_df = warehouse.read_all_copies(table)
        flags_df = live_df.selectExpr("true AS live").union(
            all_versions_df.selectExpr("false")
        )
        name_col = lit(table.name).alias("table_name")
        return flags_df.select(
            name_col,
            expr("count_if(live) AS live_rows"),
            expr("count_if(NOT live) AS stored_rows"),
        )

    return union_all(map(count_rows, ALL_TABLES))


def refused_rows(warehouse: Warehouse) -> DataFrame:
    """Return every row rejected by a target, with its first null required column and its other values as JSON."""
    return union_all(
        warehouse.refused(table).select(
            lit(table.name).alias("table_name"),
            "column_name",
            to_json(struct(*table.columns)).alias("content"),
        )
        for table in TARGET_TABLES
    )


def prepare_chains(
    warehouse: Warehouse, chains: Chains, prepare_write: Preparer
) -> dict[Table, PendingWrite]:
    """Write the chains concurrently without committing. The first failure aborts them all, and no new step starts."""
    pending_writes, failure_event = {}, Event()

    def prepare_chain(chain: Sequence[Table]) -> None:
        for upstream, table in zip([None, *chain], chain):
            if not failure_event.is_set():
                with _load_step(table, on_failure=failure_event.set):
                    pending_writes[table] = prepare_write(
                        table,
                        upstream
                        and warehouse.read_prepared(upstream, pending_writes[upstream]),
                    )

    run_concurrently(
        warehouse.spark, *(partial(prepare_chain, chain) for chain in reversed(chains))
    )
    return {table: pending_writes[table] for chain in chains for table in chain}


def _write_staging_tables(warehouse: Warehouse, records: Staged, strict: bool) -> None:
    def prepare_write(table: Table, _: None) -> PendingWrite:
        return warehouse.prepare_replace(table, records[table], strict=strict)

    _write_chains(warehouse, STAGING_CHAINS, prepare_write)


def _write_chains(
    warehouse: Warehouse, chains: Chains, prepare_write: Preparer
) -> None:
    CommitLog(warehouse).finish()
    for table, pending_write in prepare_chains(
        warehouse, chains, prepare_write
    ).items():
        with _load_step(table, "Committing"):
            warehouse.commit(pending_write)


@contextmanager
def _load_step(
    table: Table, action: str = "Writing", on_failure: Callable[[], None] = lambda: None
) -> Iterator[None]:
    log.info("%s %s", action, table.name)
    try:
        yield
    except Exception as cause:
        on_failure()
        raise LoadStepError(table, cause) from cause
