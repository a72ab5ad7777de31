"""Join the event stream to the song catalog stream, buffering plays to match late-arriving songs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from playmart.operators.joins import prefilter_by_keys, salted_join
from playmart.plans.star import (
    IS_PLAY,
    HAS_RECORDING_KEYS,
    RECORDING_KEYS,
    select_recordings,
)
from playmart.session import run_concurrently
from playmart.storage import materialize
from playmart.streaming.runner import StreamRunner
from playmart.warehouse.commits import CommitLog
from playmart.warehouse.store import PendingWrite
from playmart.warehouse.tables import Table, nullable_fields

_RECORDING_FIELDS = nullable_fields(artist="string", song="string", length="double")
_DETAIL_FIELDS = nullable_fields(ts="bigint", userid="bigint", sessionid="bigint")
_LOG_DAY = nullable_fields(log_day="date")

# The earliest-loaded song per recording, with ties broken by the smallest id. ``seen_day`` is
# later than ``load_day`` only for a song that arrived out of order.
FIRST_ARRIVALS = Table(
    "first_arrivals",
    (
        *_RECORDING_FIELDS,
        *nullable_fields(load_day="date", song_id="string", seen_day="date"),
    ),
    view="""
        SELECT artist, song, length, min(load_day) AS load_day,
               min(struct(load_day, song_id)).song_id AS song_id, min(seen_day) AS seen_day
        FROM {rows} GROUP BY artist, song, length""",
)
# Every play that was ever buffered. Only those in the most recent partitions can still be pending.
WAITING_PLAYS = Table(
    "waiting_plays",
    (*_RECORDING_FIELDS, *_DETAIL_FIELDS, *_LOG_DAY),
    partition_key="log_day",
)
MATCHED_PLAYS = Table(
    "matched_plays",
    (
        *_RECORDING_FIELDS,
        *_LOG_DAY,
        *_DETAIL_FIELDS,
        *nullable_fields(song_id="string", wait_days="int"),
    ),
)
# One row: the last batch id and the watermark (``frontier``), the latest day seen on either stream.
MATCH_PROGRESS_TABLE = Table(
    "match_progress", nullable_fields(batch_id="bigint", frontier="date")
)

# Event columns required by the query.
PLAY_INPUT_COLUMNS = ["page", *WAITING_PLAYS.columns]


class BufferedPlayMatcher:
    """Matches each play to its song, timing out after ``max_wait_days``, and writes the result exactly once.

    Logs and songs must arrive together, in date order. A day is complete once either stream has
    advanced past it, so plays are finalized even while the song stream is idle. A play's ``decisive_day``
    is the earlier of its song's arrival and its deadline; the batch that completes that day finalizes it.
    Each batch appends to all data tables in one commit, so a restart neither loses nor duplicates plays.
    """

    def __init__(self, runner: StreamRunner, max_wait_days: int = 7) -> None:
        self._runner = runner
        self._warehouse = runner.warehouse
        self._max_wait_days = max_wait_days

    def start(self, events: DataFrame, song_rows: DataFrame) -> None:
        plays = events.filter(f"{IS_PLAY} AND {HAS_RECORDING_KEYS}").select(
            *WAITING_PLAYS.columns
        )
        songs = select_recordings(song_rows, "load_day", "song_id").filter(
            "song_id IS NOT NULL"
        )
        self._runner.for_each_batch(
            MATCHED_PLAYS.name,
            plays.unionByName(songs, allowMissingColumns=True),
            self._admit,
        )

    def close(self) -> None:
        """Finalize all pending plays. Call once no more songs will arrive."""
        _, watermark = self._progress()
        match_results = self._judged(
            self._waiting(watermark), self._warehouse.read_or_empty(FIRST_ARRIVALS)
        )
        prepare_flush = partial(
            self._warehouse.prepare_append,
            MATCHED_PLAYS,
            match_results.filter(col("decisive_day") >= watermark),
        )
        self._commit(
            prepare_flush, partial(self._warehouse.prepare_empty, WAITING_PLAYS)
        )

    def settled_plays(self) -> DataFrame:
        """Return the finalized plays, with null ``song_id`` and ``wait_days`` for those left unmatched."""
        return self._warehouse.read_or_empty(MATCHED_PLAYS).drop(*RECORDING_KEYS)

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse, (last_batch_id, prev_watermark) = self._warehouse, self._progress()
        if last_batch_id >= batch_id:
            return
        prev_watermark_col = lit(prev_watermark).cast("date")
        watermark = batch_df.agg(
            greatest(F.max("log_day"), F.max("load_day"), prev_watermark_col)
        ).first()[0]
        songs = batch_df.filter("song_id IS NOT NULL").withColumn(
            "seen_day", greatest("load_day", prev_watermark_col)
        )
        plays = batch_df.filter("song_id IS NULL").selectExpr(
            *WAITING_PLAYS.columns, "true AS is_new"
        )
        if watermark != prev_watermark:
            plays = plays.unionByName(
                self._waiting(prev_watermark).withColumn("is_new", lit(False))
            )

        known_songs = prefilter_by_keys(
            warehouse.read_or_empty(FIRST_ARRIVALS), plays.select("artist", "song")
        )
        catalog = warehouse.spark.sql(
            FIRST_ARRIVALS.view,
            rows=known_songs.union(songs.select(*known_songs.columns)),
        )
        is_final = col("decisive_day") < watermark
        was_pending = col("decisive_day") >= prev_watermark
        match_results = materialize(
            self._judged(plays, catalog).filter(col("is_new") | was_pending & is_final),
            "judged",
        )
        progress = warehouse.spark.sql(
            "SELECT ? AS batch_id, ? AS frontier", [batch_id, watermark]
        )
        self._commit(
            partial(warehouse.prepare_append, FIRST_ARRIVALS, songs),
            partial(
                warehouse.prepare_append, WAITING_PLAYS, match_results.filter(~is_final)
            ),
            partial(
                warehouse.prepare_append, MATCHED_PLAYS, match_results.filter(is_final)
            ),
            partial(warehouse.prepare_replace, MATCH_PROGRESS_TABLE, progress),
        )
        warehouse.free_superseded(MATCH_PROGRESS_TABLE)
        warehouse.compact_if_doubled(FIRST_ARRIVALS)

    def _judged(self, plays: DataFrame, catalog: DataFrame) -> DataFrame:
        deadline = f"date_add(log_day, {self._max_wait_days})"
        return salted_join(plays, catalog, RECORDING_KEYS, "left").selectExpr(
            *plays.columns,
            f"IF(load_day <= {deadline}, song_id, NULL) AS song_id",
            f"IF(load_day <= {deadline}, greatest(datediff(load_day, log_day), 0), NULL) AS wait_days",
            f"least(seen_day, {deadline}) AS decisive_day",
        )

    def _waiting(self, watermark: date | None) -> DataFrame:
        """Read the buffered plays whose deadline is on or after ``watermark``."""
        days = (
            [
                str(watermark - timedelta(offset))
                for offset in range(self._max_wait_days + 1)
            ]
            if watermark
            else []
        )
        return self._warehouse.read_dates(WAITING_PLAYS, days)

    def _progress(self) -> tuple[int, date | None]:
        CommitLog(self._warehouse).finish()
        return self._warehouse.read_or_empty(MATCH_PROGRESS_TABLE).first() or (-1, None)

    def _commit(self, *prepare_steps: Callable[[], PendingWrite]) -> None:
        pending_writes = run_concurrently(self._warehouse.spark, *prepare_steps)
        CommitLog(self._warehouse).commit(
            f"{MATCHED_PLAYS.name} {uuid.uuid4().hex}", pending_writes
        )
