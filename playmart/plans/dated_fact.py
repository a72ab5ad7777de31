"""Incremental appends to the songplays fact table without a full table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date, xxhash64

from playmart.operators.codebook import EMPTY_CODEBOOK, Codebook, build_codebook
from playmart.operators.joins import prefilter_by_keys
from playmart.operators.unions import find_new_rows
from playmart.warehouse.commits import CommitLog
from playmart.warehouse.lookups import read_candidate_matches
from playmart.warehouse.store import PendingWrite, Warehouse
from playmart.warehouse.tables import (
    PLAY_FIELDS,
    SHARED_PLAY_TEXT_COLUMNS,
    SONGPLAYS,
    Field,
    Table,
)

# Date-partitioned copy of the fact table for frequent merges. The eight play columns form the natural key,
# and ``delivery`` identifies the merge that inserted the row.
SONGPLAYS_BY_DATE = Table(
    "songplays_by_date",
    (
        *PLAY_FIELDS,
        Field("delivery", "string"),
        Field("play_date", "date", required=True),
    ),
    partition_key="play_date",
    sort_key="song_id",
)


class DatedFactTable:
    """Maintains ``songplays`` (clustered by song), its date-partitioned copy and its maximum id.

    Merges keep all three in sync. The copy is rebuilt after any other write to either table.
    ``codebook`` is the codebook for the incoming plays.
    """

    def __init__(
        self, warehouse: Warehouse, codebook: Codebook = EMPTY_CODEBOOK
    ) -> None:
        self._warehouse = warehouse
        self._commits = CommitLog(warehouse)
        self._codebook = codebook
        self._commits.finish()
        if commit_metadata := self._commits.notes(self._states()):
            self._last_id = commit_metadata["last_id"]
        elif warehouse.holds(SONGPLAYS):
            plays_df = warehouse.read(SONGPLAYS)
            warehouse.replace(
                SONGPLAYS_BY_DATE,
                _with_delivery_and_play_date(plays_df, None),
                codebook=build_codebook(plays_df, SHARED_PLAY_TEXT_COLUMNS),
            )
            self._last_id = warehouse.last_id(SONGPLAYS)
            self.note_in_step()
        else:
            self._last_id = 0

    def unknown(self, matches_df: DataFrame) -> DataFrame:
        """Return the distinct plays in the materialized ``matches_df`` that were not already stored or rejected."""
        existing_df = read_candidate_matches(
            self._warehouse,
            SONGPLAYS_BY_DATE,
            _with_delivery_and_play_date(matches_df, None),
            ["user_id", "session_id"],
        )
        if self._warehouse.holds(SONGPLAYS):
            key_hash = xxhash64("start_time", "user_id").alias("key")
            rejected_df = prefilter_by_keys(
                self._warehouse.refused(SONGPLAYS).select("*", key_hash),
                matches_df.select(key_hash),
            )
            existing_df = existing_df.unionByName(rejected_df, allowMissingColumns=True)
        return self._codebook.around(
            matches_df,
            lambda encoded_df: find_new_rows(
                encoded_df, self._codebook.pack(existing_df)
            ),
        )

    def prepare_fact(self, plays_df: DataFrame) -> PendingWrite:
        return self._warehouse.prepare_append(
            SONGPLAYS, plays_df, self._last_id, codebook=self._codebook
        )

    def prepare_copy(self, prepared_df: DataFrame, delivery_id: str) -> PendingWrite:
        """Prepare an append to the date-partitioned copy. ``prepared_df`` holds the fact table's pending rows."""
        self._last_id += prepared_df.count()
        return self._warehouse.prepare_append(
            SONGPLAYS_BY_DATE,
            _with_delivery_and_play_date(prepared_df, delivery_id),
            codebook=self._codebook,
        )

    def note_in_step(self) -> None:
        """Record that the two tables are in sync. Call this after both writes are committed."""
        self._commits.commit(self._states(), last_id=self._last_id)

    def _states(self) -> str:
        return f"dated fact {self._warehouse.state(SONGPLAYS)} {self._warehouse.state(SONGPLAYS_BY_DATE)}"


def _with_delivery_and_play_date(
    plays_df: DataFrame, delivery_id: str | None
) -> DataFrame:
    return plays_df.withColumns(
        {"delivery": lit(delivery_id), "play_date": to_date("start_time")}
    )
