"""Top-N song recommendations that avoid scoring the full catalog for every listener.

Songs are clustered by their listeners; each cluster is called a scene. A song's score is the
probability that the listener picks its cluster, multiplied by the song's popularity within that
cluster. The ranking within a cluster is therefore the same for all listeners, so only the
top-ranked songs of each cluster are candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, expr, lit

from playmart.models.scenes import cluster_by_listeners
from playmart.operators.factorization import ALSConfig
from playmart.operators.joins import salted_join, splittable_join
from playmart.operators.ranking import count_by, top_n_per_group
from playmart.operators.sequences import with_ranged_running_sums
from playmart.session import get_shuffle_partitions
from playmart.storage import materialize

NUM_SONG_CLUSTERS = 12
SONG_ALS_CONFIG = ALSConfig(dimensions=12, confidence=1.0, regularization=0.1)
# Weight of the prior that smooths each listener's cluster preferences toward the global distribution.
GLOBAL_PRIOR_WEIGHT = 2.0


def recommend(
    songplays: DataFrame, size: int = 10, scenes: int = NUM_SONG_CLUSTERS
) -> DataFrame:
    """Return each listener's ``size`` highest-scoring unheard songs, among songs with at least one play."""
    play_counts = materialize(
        count_by(songplays, ["user_id", "song_id"], "plays"), "heard"
    )
    songs = cluster_by_listeners(play_counts, "song_id", scenes, SONG_ALS_CONFIG)
    return rank_unheard_songs(
        play_counts,
        songs.selectExpr("song_id", "cluster AS scene", "weight"),
        scenes,
        size,
    )


def rank_unheard_songs(
    play_counts: DataFrame, songs: DataFrame, scenes: int, size: int
) -> DataFrame:
    """Compute exact top-N lists from materialized ``(user_id, song_id, plays)`` and ``(song_id, scene, weight)``.

    Each cluster's ranking is split into pages of ``2 * size`` songs. First pages are always scored;
    a later page is scored only if the previous one has fewer than ``size`` songs the listener has not
    heard. Cost scales with the number of listeners and their listening history, not with their product.
    """
    weight_by_cluster = dict(songs.groupBy("scene").sum("weight").collect())
    weights = [weight_by_cluster.get(cluster_id, 0.0) for cluster_id in range(scenes)]
    ranked_songs = with_ranged_running_sums(
        songs, ["scene"], [desc("weight"), "song_id"], place=lit(1)
    )
    rankings = ranked_songs.select(
        "song_id",
        "scene",
        expr(f"(place - 1) div {2 * size} AS page"),
        (col("weight") / lit(weights)[col("scene")]).alias("popularity"),
    )
    rankings = materialize(rankings, "charts")
    page_stats = salted_join(play_counts, rankings, ["song_id"]).groupBy(
        "user_id", "scene", "page"
    )
    page_stats = materialize(
        page_stats.agg(expr("count(*) AS songs"), expr("sum(log1p(plays)) AS weight")),
        "pages-heard",
    )
    preferences = _compute_cluster_preferences(page_stats, weights)

    candidates = _score_first_page_candidates(
        play_counts, rankings, preferences
    ).unionByName(
        _score_next_page_candidates(
            play_counts, rankings, preferences, page_stats.filter(f"songs > {size}")
        )
    )
    top_songs = top_n_per_group(
        candidates, ["user_id"], "score", ["song_id"], size, "rec_rank"
    )
    return top_songs.select("user_id", "rec_rank", "song_id", "score")


def _compute_cluster_preferences(
    page_stats: DataFrame, cluster_weights: list[float]
) -> DataFrame:
    """Compute the ``tastes`` array: each listener's probability of picking each cluster, including unheard ones."""
    total_weight = sum(cluster_weights) or 1.0
    probabilities = [
        (
            expr(f"sum(IF(scene = {cluster_id}, weight, 0))")
            + GLOBAL_PRIOR_WEIGHT * weight / total_weight
        )
        / (F.sum("weight") + GLOBAL_PRIOR_WEIGHT)
        for cluster_id, weight in enumerate(cluster_weights)
    ]
    return page_stats.groupBy("user_id").agg(array(*probabilities).alias("tastes"))


def _score_first_page_candidates(
    play_counts: DataFrame, rankings: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Score first pages with a broadcast join. One page per cluster bounds the broadcast and the ``known`` array."""
    first_pages = broadcast(rankings.filter("page = 0"))
    heard_songs = (
        play_counts.join(first_pages, "song_id")
        .groupBy("user_id")
        .agg(expr("collect_list(song_id) AS known"))
    )
    # Each listener fans out to hundreds of rows, so partitions must not be coalesced based on input size.
    listeners = preferences.join(heard_songs, "user_id", "left").repartition(
        get_shuffle_partitions(play_counts.sparkSession)
    )
    return (
        listeners.selectExpr("user_id", "known", "posexplode(tastes) AS (scene, taste)")
        .join(first_pages, "scene")
        .filter("known IS NULL OR NOT array_contains(known, song_id)")
        .selectExpr("user_id", "song_id", "taste * popularity AS score")
    )


def _score_next_page_candidates(
    play_counts: DataFrame,
    rankings: DataFrame,
    preferences: DataFrame,
    mostly_heard_pages: DataFrame,
) -> DataFrame:
    """Score the page after each of ``mostly_heard_pages``, which have too few unheard songs to fill the list."""
    next_pages = splittable_join(
        mostly_heard_pages.selectExpr("user_id", "scene", "page + 1 AS page"),
        preferences,
        ["user_id"],
    )
    scored = splittable_join(next_pages, rankings, ["scene", "page"]).selectExpr(
        "user_id", "song_id", "tastes[scene] * popularity AS score"
    )
    return scored.join(play_counts, ["user_id", "song_id"], "left_anti")
