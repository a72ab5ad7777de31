"""Handle late-arriving events, duplicates and late-arriving songs in the event log and songplays fact table."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from playmart.operators.joins import (
    prefilter_by_keys,
    salted_join,
    splittable_join,
    find_unmatched_rows,
)
from playmart.operators.unions import merge_copies, find_new_rows
from playmart.plans import star
from playmart.plans.dated_fact import DatedFactTable
from playmart.plans.star import (
    HAS_REQUIRED_FACT_FIELDS,
    HAS_IDS,
    IS_PLAY,
    HAS_RECORDING_KEYS,
    PLAY_EVENT_COLUMNS,
    RECORDING_KEYS,
)
from playmart.sources.inputs import Staged
from playmart.storage import materialize
from playmart.warehouse.commits import CommitLog
from playmart.warehouse.layout import filter_valid_rows
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    PLAY_COLUMNS,
    SONGPLAYS,
    STAGING_EVENTS,
    Field,
    Table,
)

CLEAN_EVENTS = Table(
    "clean_events", (*STAGING_EVENTS.stored_fields, Field("copies", "bigint"))
)

PENDING_PLAYS = replace(
    STAGING_EVENTS,
    name="pending_plays",
    fields=tuple(
        field for field in STAGING_EVENTS.fields if field.name in PLAY_EVENT_COLUMNS
    ),
)


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``log_day`` and counting occurrences in ``copies``."""
    return merge_copies(events, log_day=F.min("log_day"), copies=count("*"))


def merge_plays(warehouse: Warehouse, staged: Staged, delivery: str) -> None:
    """Append a batch's deduplicated plays to ``songplays`` and the date-partitioned ``songplays_by_date``.

    Only the affected dates are read, and no existing files are rewritten. The call is idempotent,
    and rerunning it completes an interrupted attempt.
    """
    valid_inputs = star.filter_valid_fact_inputs(staged)
    fact_table = DatedFactTable(warehouse, valid_inputs.codebook)
    prepared_fact = fact_table.prepare_fact(
        fact_table.unknown(materialize(star.play_matches(valid_inputs), "matches"))
    )
    prepared_copy = fact_table.prepare_copy(
        warehouse.read_prepared(SONGPLAYS, prepared_fact), delivery
    )
    CommitLog(warehouse).commit(
        f"plays of {delivery}, {uuid.uuid4().hex}", [prepared_fact, prepared_copy]
    )
    fact_table.note_in_step()


def backfill(warehouse: Warehouse, staged: Staged) -> DataFrame:
    """Backfill ``songplays`` with plays of late-arriving songs and return those plays.

    Plays that are still unmatched are written to ``pending_plays`` and retried on the next call.
    ``logged_day`` is the date a play was first logged, and ``ready_day`` is the first date on which
    both the play and its song were available.
    """
    pending_plays = warehouse.read_or_empty(PENDING_PLAYS)
    new_plays = staged.events.filter(
        f"{IS_PLAY} AND {HAS_RECORDING_KEYS} AND {HAS_REQUIRED_FACT_FIELDS}"
    ).select(*pending_plays.columns)
    catalog = star.select_recordings(
        staged.songs.filter(HAS_IDS), "song_id", "artist_id", "load_day"
    )
    # Songs loaded on or before the earliest log date cannot be late for any play in this batch.
    min_log_day = staged.events.agg(F.min("log_day")).first()[0]
    late_song_ids = (
        catalog.filter(col("load_day") > lit(min_log_day)).select("song_id").distinct()
    )
    late_songs = materialize(
        splittable_join(catalog, late_song_ids, ["song_id"], "left_semi"), "late-songs"
    )

    matched_plays = (
        _match_plays_with_load_dates(
            prefilter_by_keys(new_plays, late_songs.select(*RECORDING_KEYS)),
            late_songs,
            was_pending=False,
        )
        .unionByName(
            _match_plays_with_load_dates(pending_plays, catalog, was_pending=True)
        )
        .groupBy(*PLAY_COLUMNS)
        .agg(
            expr("min(log_day) AS logged_day"),
            expr("min(greatest(log_day, load_day)) AS ready_day"),
            expr("bool_or(was_pending) AS was_pending"),
        )
    )
    recovered_plays = materialize(
        matched_plays.filter("ready_day > logged_day OR was_pending").drop(
            "was_pending"
        ),
        "recovered",
    )
    existing_plays = prefilter_by_keys(
        warehouse.read_or_empty(SONGPLAYS), recovered_plays.select("song_id")
    )
    # Write the fact table first, so a failure between the two writes leaves plays pending instead of losing them.
    warehouse.append(
        SONGPLAYS, find_new_rows(recovered_plays.select(*PLAY_COLUMNS), existing_plays)
    )
    unmatched_plays = find_unmatched_rows(
        new_plays.unionByName(pending_plays), catalog.select(*RECORDING_KEYS).distinct()
    )
    warehouse.replace(
        PENDING_PLAYS, staged.codebook.around(unmatched_plays, merge_copies)
    )
    return recovered_plays


def _match_plays_with_load_dates(
    plays: DataFrame, catalog: DataFrame, was_pending: bool
) -> DataFrame:
    """Join plays to the catalog and return fact rows with their ``log_day`` and the song's earliest ``load_day``."""
    first_loads = catalog.groupBy(*RECORDING_KEYS, "song_id", "artist_id").agg(
        expr("min(load_day) AS load_day")
    )
    matches = salted_join(plays, first_loads, RECORDING_KEYS).select(
        *star.get_songplay_columns(), "log_day", "load_day"
    )
    return filter_valid_rows(SONGPLAYS, matches).withColumn(
        "was_pending", lit(was_pending)
    )


def remove_repeated_plays(warehouse: Warehouse) -> DataFrame:
    """Deduplicate ``songplays``, keeping the lowest ID for each play.

    Return the remaining rows with the number of dropped duplicates in ``removed``.
    """
    grouped = merge_copies(
        warehouse.read(SONGPLAYS),
        songplay_id=F.min("songplay_id"),
        removed=count("*") - 1,
    )
    deduplicated = materialize(
        grouped.select(*SONGPLAYS.columns, "removed"), "kept-plays"
    )
    warehouse.replace(SONGPLAYS, deduplicated)
    return deduplicated
