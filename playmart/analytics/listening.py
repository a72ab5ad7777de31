"""Play events from the log, including tracks that are missing from the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from playmart.functions.calendar import MINUTE_MS, period_index
from playmart.operators.sequences import SequenceSpec
from playmart.operators.unions import merge_copies
from playmart.plans.star import IS_PLAY

# Session IDs are not unique across users, so the key includes the user ID.
SESSION_KEY = ["userid", "sessionid"]
TRACK_KEY = ["artist", "song"]
VALID_SESSION_FILTER = "userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL"
VALID_TRACK_FILTER = "artist IS NOT NULL AND song IS NOT NULL"
USER_ACTIVITY_FILTER = "userid IS NOT NULL AND ts IS NOT NULL"


def get_play_events(events: DataFrame) -> DataFrame:
    """Return each play's session key, timestamp and track key, dropping rows with nulls. Duplicates are kept."""
    return events.filter(
        f"{IS_PLAY} AND {VALID_SESSION_FILTER} AND {VALID_TRACK_FILTER}"
    ).select(*SESSION_KEY, "ts", *TRACK_KEY)


def get_distinct_plays(events: DataFrame) -> DataFrame:
    """Return the deduplicated output of :func:`get_play_events`."""
    return merge_copies(get_play_events(events))


def session_order() -> SequenceSpec:
    """Return the sequence spec that orders plays within a session."""
    return SequenceSpec(SESSION_KEY, ["ts", *TRACK_KEY], period_index("ts", MINUTE_MS))


def get_track_transitions(events: DataFrame) -> DataFrame:
    """Return consecutive plays of different tracks within a session, with the time between them as ``gap_ms``."""

    def find_transitions(plays: DataFrame, spec: SequenceSpec) -> DataFrame:
        # Duplicate plays are adjacent and add no transitions, so deduplicate only to avoid skewed slices.
        plays, spec = spec.in_ranges(plays.distinct() if spec.sliced else plays)
        plays_with_next = spec.with_next(plays, "next", struct("ts", *TRACK_KEY))
        return plays_with_next.filter(
            "next.artist <> artist OR next.song <> song"
        ).selectExpr(
            *TRACK_KEY,
            "next.artist AS next_artist",
            "next.song AS next_song",
            "try_subtract(next.ts, ts) AS gap_ms",
        )

    return session_order().apply(get_play_events(events), find_transitions)
