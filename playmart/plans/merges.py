"""Merge a delivery into a loaded warehouse, or roll one back. Both preserve the ids of unaffected plays.

Writes for all tables are prepared first, then applied in a single commit of the
:class:`~playmart.warehouse.commits.CommitLog`, so either operation is safe to retry after a failure at any point.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from playmart.operators.unions import merge_copies
from playmart.plans import increments, star
from playmart.plans.dated_fact import SONGPLAYS_BY_DATE, DatedFactTable
from playmart.plans.increments import UNMATCHED_PLAYS
from playmart.plans.loads import (
    DIMENSION_CHAINS,
    STAGING_CHAINS,
    TARGET_CHAINS,
    prepare_chains,
    stored_staging,
)
from playmart.plans.staging import Delivery
from playmart.sources.inputs import Staged
from playmart.storage import materialize
from playmart.warehouse.commits import CommitLog
from playmart.warehouse.layout import filter_valid_rows
from playmart.warehouse.store import PendingWrite, Warehouse
from playmart.warehouse.tables import (
    ALL_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    USERS,
    USERS_MAX_TS,
    Table,
)

log = logging.getLogger(__name__)

_MERGE_CHAINS = (
    *STAGING_CHAINS,
    *DIMENSION_CHAINS,
    (UNMATCHED_PLAYS,),
    (SONGPLAYS, SONGPLAYS_BY_DATE),
)


def merge_delivery(
    warehouse: Warehouse, delivery: Delivery, name: str | None = None
) -> None:
    """Parse a raw delivery once and merge it with :func:`merge_staged`."""
    parsed = delivery.parsed(warehouse.spark)
    merge_staged(
        warehouse,
        Staged(
            materialize(parsed.events, "parsed"), materialize(parsed.songs, "parsed")
        ),
        name,
    )


def merge_staged(
    warehouse: Warehouse, delivered: Staged, name: str | None = None
) -> None:
    """Append rows to staging and incrementally update up-to-date targets to match a full refresh.

    The merge is idempotent: a delivery is identified by ``name``, or else by a content fingerprint, and
    is skipped if already merged since the last full load. The first merge after any other kind of load
    builds two helper tables from all stored rows. Later merges avoid full scans of the log and fact table.
    """
    commit_log = CommitLog(warehouse)
    commit_log.finish()
    for table in ALL_TABLES:
        warehouse.ensure(table)
    existing = stored_staging(warehouse)
    _index_staging(warehouse, existing)
    name = name or _fingerprint_delivery(delivered)
    if commit_log.notes(_build_commit_name(warehouse, name)) is not None:
        log.info("The delivery %s is merged already", name)
        return

    valid_batch = Staged(
        *(filter_valid_rows(table, delivered[table]) for table in STAGING_TABLES)
    )
    fact_table = DatedFactTable(warehouse, valid_batch.codebook)
    user_activity = increments.build_user_activity(warehouse, valid_batch)

    def prepare_write(table: Table, upstream_df: DataFrame | None) -> PendingWrite:
        if table in STAGING_TABLES:
            return warehouse.prepare_append(table, delivered[table])
        if table in (USERS_MAX_TS, USERS):
            return warehouse.prepare_replace(
                table, star.candidates(table, user_activity, upstream_df)
            )
        if table is UNMATCHED_PLAYS:
            catalog = increments.build_combined_catalog(existing, valid_batch)
            return warehouse.prepare_append(
                table,
                increments.find_unmatched_plays(Staged(valid_batch.events, catalog)),
            )
        if table is SONGPLAYS:
            matches = materialize(
                increments.find_new_matches(warehouse, existing, valid_batch), "matches"
            )
            return fact_table.prepare_fact(fact_table.unknown(matches))
        if table is SONGPLAYS_BY_DATE:
            return fact_table.prepare_copy(upstream_df, name)
        return warehouse.prepare_append(
            table, increments.get_new_dimension_rows(warehouse, table, valid_batch)
        )

    commit_log.commit(
        _build_commit_name(warehouse, name),
        prepare_chains(warehouse, _MERGE_CHAINS, prepare_write).values(),
    )
    commit_log.commit(_build_staging_state_key(warehouse))
    fact_table.note_in_step()


def withdraw(warehouse: Warehouse, first_day: date, last_day: date) -> None:
    """Delete staged rows delivered from ``first_day`` to ``last_day``, and target rows derived only from them.

    Users revert to their latest remaining event. Parquet files are immutable, so all tables are
    rewritten. The delivery stays marked as merged and can only be merged again under a new name.
    """
    staged = stored_staging(warehouse)
    withdrawn = staged.delivered(lambda day: day.between(first_day, last_day))
    if withdrawn.events.isEmpty() and withdrawn.songs.isEmpty():
        return
    rejected = Staged(*map(warehouse.refused, STAGING_TABLES))
    remaining, remaining_rejected = (
        data.delivered(lambda day: ~day.between(first_day, last_day) | day.isNull())
        for data in (staged, rejected)
    )

    def prepare_write(table: Table, users_max_ts: DataFrame | None) -> PendingWrite:
        if table in STAGING_TABLES and remaining_rejected[table].isEmpty():
            # With no rejected rows, the write can skip sorting by validation outcome.
            df = remaining[table]
        elif table in STAGING_TABLES:
            df = remaining[table].unionByName(
                remaining_rejected[table], allowMissingColumns=True
            )
        elif table is SONGPLAYS:
            df = _filter_plays_in_staging(warehouse.offered(SONGPLAYS), remaining)
        else:
            df = star.candidates(table, remaining, users_max_ts)
        return warehouse.prepare_replace(
            table, df, is_correction=True, codebook=star.codebook(table, remaining)
        )

    pending_writes = prepare_chains(
        warehouse, (*STAGING_CHAINS, *TARGET_CHAINS), prepare_write
    )
    CommitLog(warehouse).commit(
        f"withdrawal of {first_day} to {last_day}, {uuid.uuid4().hex}",
        pending_writes.values(),
    )


def _filter_plays_in_staging(existing_plays: DataFrame, staged: Staged) -> DataFrame:
    """Return the existing plays that can still be derived from staging, preserving their ids."""
    matches = star.play_matches(staged).withColumn("is_given", lit(True))
    combined = existing_plays.withColumn("is_known", lit(True)).unionByName(
        matches, allowMissingColumns=True
    )
    aggregations = {
        name: F.min(name) for name in ("songplay_id", "is_known", "is_given")
    }
    return staged.codebook.around(
        combined, lambda encoded: merge_copies(encoded, **aggregations)
    ).filter("is_known AND is_given")


def _index_staging(warehouse: Warehouse, staged: Staged) -> None:
    """Rebuild the unmatched plays table and mark staged data as merged, unless staging is unchanged since a merge."""
    commit_log = CommitLog(warehouse)
    if commit_log.notes(_build_staging_state_key(warehouse)) is None:
        warehouse.replace(UNMATCHED_PLAYS, increments.find_unmatched_plays(staged))
        commit_log.commit(
            _build_commit_name(
                warehouse,
                _fingerprint_delivery(Staged(*map(warehouse.offered, STAGING_TABLES))),
            )
        )
        commit_log.commit(_build_staging_state_key(warehouse))


def _build_staging_state_key(warehouse: Warehouse) -> str:
    return f"indexed staging {[warehouse.state(table) for table in (*STAGING_TABLES, UNMATCHED_PLAYS)]}"


def _build_commit_name(warehouse: Warehouse, delivery: str) -> str:
    return f"merge of {delivery} into load {warehouse.origin(STAGING_EVENTS)}"


def _fingerprint_delivery(delivered: Staged) -> str:
    """Return the row count and sum of row hashes. The songs' load day is excluded, as it may just be the run date."""
    hashes = delivered.events.select(
        xxhash64(*STAGING_EVENTS.columns, "log_day").alias("hash")
    ).union(delivered.songs.select(xxhash64(*STAGING_SONGS.columns)))
    row_count, hash_sum = hashes.selectExpr(
        "count(*)", "sum(CAST(hash AS decimal(38, 0)))"
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
