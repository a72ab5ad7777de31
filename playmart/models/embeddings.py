"""Song embeddings trained on play sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from playmart.analytics.listening import VALID_SESSION_FILTER, SESSION_KEY
from playmart.functions.calendar import MINUTE_MS, period_index
from playmart.functions.vectors import l2_normalize
from playmart.operators.factorization import ALSConfig, train_item_vectors
from playmart.operators.joins import salted_join, splittable_join
from playmart.operators.numbering import with_temporary_ids
from playmart.operators.sequences import SequenceSpec
from playmart.quality.matching import match_plays_to_best_song
from playmart.sources.inputs import Staged
from playmart.storage import materialize

DIMENSIONS = 24

_SONG_MATCH_COLUMNS = ["artist_id", "artist_name", "title", "duration"]


def build_song_embeddings(staged: Staged, dimensions: int = DIMENSIONS) -> DataFrame:
    """Build an L2-normalized ``embedding`` per song. Songs played close together have high cosine similarity.

    The co-occurrence matrix is factorized with ALS. Unlike MLlib's Word2Vec, this never holds the
    vectors for the whole catalog on one machine. Trained vectors have ``basis`` set to ``plays``.
    A cold-start song with no co-occurrences falls back to its artist's mean vector, with ``basis``
    set to ``artist``, and is omitted if that is also unavailable.
    """
    valid_songs = staged.songs.filter("song_id IS NOT NULL")
    # Shuffle plays and pairs with integer codes instead of song IDs. Both sort alike, so tie-breaking is unchanged.
    catalog = with_temporary_ids(
        valid_songs.groupBy("song_id")
        .agg(expr("min(artist_id) AS artist_id"))
        .sort("song_id"),
        "code",
    )
    id_mapping = catalog.select("song_id", "code")
    encoded_songs = salted_join(valid_songs, id_mapping, ["song_id"]).selectExpr(
        "code AS song_id", *_SONG_MATCH_COLUMNS
    )
    cooccurrences = _count_cooccurrences(
        Staged(staged.events, materialize(encoded_songs, "coded-songs"))
    )
    song_vectors = train_item_vectors(
        cooccurrences,
        "context",
        "song_id",
        "closeness",
        ALSConfig(dimensions),
        id_mapping,
    )

    cold_start_songs = materialize(
        catalog.drop("code").join(song_vectors, "song_id", "left_anti"), "lone-songs"
    )
    same_artist_songs = salted_join(
        catalog,
        cold_start_songs.select("artist_id").distinct(),
        ["artist_id"],
        "left_semi",
    )
    mean_sql = ", ".join(f"avg(vector[{index}])" for index in range(dimensions))
    artist_vectors = (
        same_artist_songs.join(song_vectors, "song_id")
        .groupBy("artist_id")
        .agg(expr(f"array({mean_sql}) AS best"))
    )
    all_vectors = song_vectors.selectExpr(
        "song_id", "CAST(vector AS array<double>) AS best", "'plays' AS basis"
    ).union(
        splittable_join(cold_start_songs, artist_vectors, ["artist_id"]).selectExpr(
            "song_id", "best", "'artist' AS basis"
        )
    )
    return all_vectors.select(
        "song_id", l2_normalize("best").alias("embedding"), "basis"
    )


def _count_cooccurrences(staged: Staged) -> DataFrame:
    """Count song co-occurrences within sessions, weighting adjacent plays by 1 and plays two apart by 0.5."""

    def build_context_pairs(plays: DataFrame, sequence_spec: SequenceSpec) -> DataFrame:
        plays, sequence_spec = sequence_spec.in_ranges(plays.distinct())
        with_next_songs = sequence_spec.with_next(
            sequence_spec.with_next(plays, "next", "song_id"), "after_next", "next"
        )
        weighted_pairs = with_next_songs.selectExpr(
            "song_id AS earlier",
            "stack(2, next, 1D, after_next, 0.5D) AS (later, closeness)",
        )
        return weighted_pairs.filter("later <> earlier")

    matched_plays = match_plays_to_best_song(
        staged.events.filter(VALID_SESSION_FILTER), staged.songs, keep_unmatched=False
    )
    sequence_spec = SequenceSpec(
        SESSION_KEY, ["ts", "song_id"], period_index("ts", MINUTE_MS)
    )
    # Co-occurrence is symmetric, so each pair is counted and stored in one direction only.
    pair_weights = (
        sequence_spec.apply(
            materialize(
                matched_plays.select(*SESSION_KEY, "ts", "song_id"), "song-sequences"
            ),
            build_context_pairs,
        )
        .groupBy(
            least("earlier", "later").alias("one"),
            greatest("earlier", "later").alias("other"),
        )
        .agg(expr("sum(closeness) AS closeness"))
    )
    symmetric_pairs_sql = "stack(2, one, other, other, one) AS (song_id, context)"
    return materialize(pair_weights, "contexts").selectExpr(
        symmetric_pairs_sql, "closeness"
    )
