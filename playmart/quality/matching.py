"""Audits of the exact join between plays and the catalog: unmatched plays, duplicate matches and fuzzy matches.

Where the result allows it, events are pre-aggregated by recording before joining to the catalog, so a
popular song contributes a single row to those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    isnull,
    sequence,
    when,
    xxhash64,
)

from playmart.functions.text import normalize_text
from playmart.operators.fuzzy import (
    bounded_edit_distance,
    build_probe_keys,
    build_segment_keys,
)
from playmart.operators.joins import (
    get_hot_key_lookup,
    salted_join,
    splittable_join,
    tiered_join,
)
from playmart.operators.ranking import count_by
from playmart.plans.star import (
    HAS_REQUIRED_FACT_FIELDS,
    HAS_IDS,
    IS_PLAY,
    HAS_RECORDING_KEYS,
    RECORDING_KEYS,
    select_recordings,
)
from playmart.storage import materialize

# Blocks (artist and duration bucket) with up to this many titles are compared directly, which is cheaper than segment keys.
MAX_DIRECT_TITLES = 16


def match_plays_to_best_song(
    events: DataFrame, song_rows: DataFrame, *, keep_unmatched: bool = True
) -> DataFrame:
    """Return one row per logged play, with the number of matching song ids and the smallest one.

    If ``keep_unmatched`` is false, unmatched plays are dropped and plays with hot keys are not shuffled.
    """
    per_song = (
        select_recordings(song_rows, "song_id", "artist_id")
        .filter("song_id IS NOT NULL")
        .groupBy(*RECORDING_KEYS, "song_id")
        .agg(expr("min(artist_id) AS artist_id"))
    )
    best_songs = per_song.groupBy(*RECORDING_KEYS).agg(
        expr("int(count(*)) AS candidates"),
        expr("min(struct(song_id, artist_id)) AS best"),
    )
    plays = events.filter(IS_PLAY).select("ts", "userid", "sessionid", *RECORDING_KEYS)
    if keep_unmatched:
        matched = salted_join(plays, best_songs, RECORDING_KEYS, "left")
    else:
        best_songs = materialize(best_songs, "best-songs")
        matched = tiered_join(
            plays,
            best_songs,
            RECORDING_KEYS,
            get_hot_key_lookup(plays, best_songs, RECORDING_KEYS),
        )
    return matched.selectExpr(
        *plays.columns,
        "coalesce(candidates, 0) AS candidates",
        "best.song_id",
        "best.artist_id",
    )


def count_daily_match_outcomes(events: DataFrame, song_rows: DataFrame) -> DataFrame:
    """Count the events in each daily file by outcome: loaded as a play, or the reason for exclusion."""
    flagged_events = events.selectExpr(
        "log_day",
        *RECORDING_KEYS,
        f"coalesce({IS_PLAY}, false) AS is_play",
        f"{HAS_REQUIRED_FACT_FIELDS} AS complete",
    )
    match_counts = count_by(
        select_recordings(song_rows, "song_id", "artist_id").filter(HAS_IDS).distinct(),
        RECORDING_KEYS,
        "matches",
    )
    outcomes = {
        "not_plays": "NOT is_play",
        "unmatched": "is_play AND matches IS NULL",
        "refused": "is_play AND matches > 0 AND NOT complete",
        "matched_once": "is_play AND matches = 1 AND complete",
        "matched_many": "is_play AND matches > 1 AND complete",
    }
    daily_counts = (
        splittable_join(
            count_by(flagged_events, flagged_events.columns, "events"),
            match_counts,
            RECORDING_KEYS,
            "left",
        )
        .groupBy("log_day")
        .agg(
            expr("sum(events) AS event_count"),
            *(
                expr(f"sum(IF({condition}, events, 0)) AS {name}")
                for name, condition in outcomes.items()
            ),
        )
    )
    return daily_counts.withColumn(
        "loaded_share",
        expr("try_divide(matched_once + matched_many, event_count - not_plays)"),
    )


def find_unmatched_recordings(events: DataFrame, song_rows: DataFrame) -> DataFrame:
    """Return played recordings that have no catalog match, with the likely cause and play and listener counts."""
    plays = events.filter(IS_PLAY).select(*RECORDING_KEYS, "userid")
    unmatched = (
        salted_join(
            plays, select_recordings(song_rows).distinct(), RECORDING_KEYS, "left_anti"
        )
        .groupBy(*RECORDING_KEYS)
        .agg(
            expr("count(*) AS event_count"), expr("count(DISTINCT userid) AS listeners")
        )
    )
    tracks = song_rows.selectExpr(
        "artist_name AS artist", "title AS song", "true AS track_known"
    ).distinct()
    titles = song_rows.selectExpr("title AS song", "true AS title_known").distinct()
    joined = splittable_join(
        splittable_join(unmatched, tracks, ["artist", "song"], "left"),
        titles,
        ["song"],
        "left",
    )
    reason = f"""
        CASE WHEN NOT ({HAS_RECORDING_KEYS}) THEN 'missing_field'
             WHEN track_known THEN 'duration_differs'
             WHEN title_known THEN 'artist_differs'
             ELSE 'unknown_title' END"""
    return joined.selectExpr(
        *RECORDING_KEYS, f"{reason} AS reason", "event_count", "listeners"
    )


def find_fuzzy_matches(
    events: DataFrame,
    song_rows: DataFrame,
    max_edits: int = 2,
    max_seconds: float = 1.0,
) -> DataFrame:
    """Return the closest catalog song for each played recording that has no exact match.

    After normalizing case and whitespace, a candidate has the same artist, a title within ``max_edits``
    and a duration within ``max_seconds``. Candidates rank by edit distance, then duration gap, then song id.
    The join is blocked on artist and duration bucket. Large blocks also require a shared title segment,
    which avoids all-pairs comparison for artists with many titles. Blocking never drops a valid candidate.
    """
    play_counts = count_by(
        events.filter(f"{IS_PLAY} AND {HAS_RECORDING_KEYS}"),
        RECORDING_KEYS,
        "event_count",
    )
    unmatched = splittable_join(
        play_counts,
        select_recordings(song_rows).distinct(),
        RECORDING_KEYS,
        "left_anti",
    ).withColumns(
        {"plain_artist": normalize_text("artist"), "plain_song": normalize_text("song")}
    )
    catalog = (
        select_recordings(song_rows, "song_id")
        .filter("song_id IS NOT NULL")
        .groupBy(
            normalize_text("artist").alias("plain_artist"),
            normalize_text("song").alias("plain_title"),
            expr("length AS duration"),
        )
        .agg(expr("min(song_id) AS song_id"))
    )

    # Pad the tolerance so that floating-point error cannot exclude a duration bucket.
    padded_tolerance = max_seconds + 0.001

    def get_duration_bucket(seconds: Column) -> Column:
        return floor(seconds / (2 * padded_tolerance))

    block_key = xxhash64("plain_artist", "cell")
    bucketed_catalog = materialize(
        catalog.withColumn("cell", get_duration_bucket(col("duration"))), "plain-titles"
    )
    large_blocks = count_by(
        bucketed_catalog, [block_key.alias("place")], "titles"
    ).filter(col("titles") > MAX_DIRECT_TITLES)
    large_blocks = materialize(large_blocks, "crowded-cells")

    def explode_join_keys(df: DataFrame, segments: Column) -> DataFrame:
        blocked = splittable_join(
            df.withColumn("place", block_key), large_blocks, ["place"], "left"
        )
        segment_keys = when(isnull("titles"), expr("array(0L)")).otherwise(segments)
        join_key = xxhash64("place", "segment").alias("meeting_point")
        return blocked.withColumn("segment", explode(segment_keys)).select(
            *df.drop("cell").columns, join_key
        )

    nearby_buckets = explode(
        sequence(
            get_duration_bucket(col("length") - padded_tolerance),
            get_duration_bucket(col("length") + padded_tolerance),
        )
    )
    probes = explode_join_keys(
        unmatched.withColumn("cell", nearby_buckets),
        build_probe_keys("plain_song", max_edits),
    )
    catalog_index = explode_join_keys(
        bucketed_catalog, build_segment_keys("plain_title", max_edits)
    )
    catalog_index = catalog_index.withColumnRenamed("plain_artist", "listed_artist")
    candidates = (
        splittable_join(probes, catalog_index, ["meeting_point"])
        .withColumn("gap", expr("abs(duration - length)"))
        .withColumn(
            "title_edits", bounded_edit_distance("plain_song", "plain_title", max_edits)
        )
        .filter(
            f"listed_artist = plain_artist AND gap <= {max_seconds}D AND title_edits <= {max_edits}"
        )
    )
    best_matches = candidates.groupBy(*RECORDING_KEYS, "event_count").agg(
        expr("min(struct(title_edits, gap, song_id)) AS best")
    )
    return best_matches.select(
        *RECORDING_KEYS, "best.song_id", "best.title_edits", "event_count"
    )


def find_ambiguous_recordings(events: DataFrame, song_rows: DataFrame) -> DataFrame:
    """Return recordings with multiple song ids in the catalog, and the number of plays affected by the join fan-out."""
    recordings = (
        select_recordings(song_rows, "song_id").filter("song_id IS NOT NULL").distinct()
    )
    ambiguous = (
        recordings.groupBy(*RECORDING_KEYS)
        .agg(expr("sort_array(collect_list(song_id)) AS song_ids"))
        .filter("size(song_ids) > 1")
    )
    play_counts = count_by(events.filter(IS_PLAY), RECORDING_KEYS, "plays")
    return ambiguous.join(play_counts, RECORDING_KEYS, "left").selectExpr(
        "song AS title",
        "artist AS artist_name",
        "length AS duration",
        "song_ids",
        "coalesce(plays, 0) AS plays_affected",
    )
