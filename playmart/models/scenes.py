"""Cluster artists or songs by shared listeners. The clusters (scenes) are a proxy for genre, which the catalog lacks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from playmart.functions.vectors import l2_normalize
from playmart.operators.clustering import with_clusters
from playmart.operators.factorization import ALSConfig, train_item_vectors
from playmart.operators.joins import salted_join, splittable_join
from playmart.operators.ranking import count_by, max_row_per_key
from playmart.plans.star import IS_PLAY
from playmart.storage import materialize

ARTIST_ALS_CONFIG = ALSConfig(dimensions=12)


def cluster_by_listeners(
    play_counts: DataFrame, item_col: str, num_clusters: int, factors: ALSConfig
) -> DataFrame:
    """Return a materialized table of each item's ``cluster``, ``listeners`` count and play ``weight``.

    ``play_counts`` is a materialized table of ``plays`` per ``user_id`` and item.
    """
    item_stats = play_counts.groupBy(item_col).agg(
        expr("count(*) AS listeners"), expr("sum(log1p(plays)) AS weight")
    )
    vectors = train_item_vectors(play_counts, "user_id", item_col, "plays", factors)
    features = materialize(
        vectors.withColumn("vector", l2_normalize("vector")).join(item_stats, item_col),
        "tastes",
    )
    clustered = with_clusters(
        features, "vector", num_clusters, "cluster", weight="listeners"
    )
    return materialize(clustered.drop("vector"), "clusters")


def detect_artist_communities(
    events: DataFrame, max_communities: int = 32
) -> DataFrame:
    """Assign every artist with a known listener to a ``community`` based on shared listeners.

    Artists are embedded by their listeners and split into ``max_communities`` small clusters.
    Clusters are then merged while modularity increases, so the number of communities depends on
    the data. A final pass reassigns each artist to its best-fitting community. Communities are
    numbered from 0 by descending audience, and each is labeled with the artist that has the most
    listeners as ``headliner``.
    """
    plays = events.filter(f"{IS_PLAY} AND artist IS NOT NULL AND userid IS NOT NULL")
    play_counts = materialize(
        count_by(plays, [expr("userid AS user_id"), "artist"], "plays"), "heard"
    )
    artists = cluster_by_listeners(
        play_counts, "artist", max_communities, ARTIST_ALS_CONFIG
    )

    weights = _build_co_listening_matrix(
        salted_join(play_counts, artists, ["artist"]), max_communities
    )
    cluster_mapping = merge_by_modularity(weights)
    merged = artists.withColumn("cluster", lit(cluster_mapping)[col("cluster")])
    degrees = np.bincount(cluster_mapping, weights.sum(axis=1)).tolist()
    members = materialize(
        _reassign_to_best_cluster(play_counts, merged, degrees), "communities"
    )
    community_stats = members.groupBy("cluster").agg(
        expr("count(*) AS community_size"),
        expr("sum(listeners) AS audience"),
        expr("min(struct(-listeners, artist)).artist AS headliner"),
    )
    # At most max_communities rows, so the unpartitioned window and the broadcast are safe.
    communities = community_stats.selectExpr(
        "*", "row_number() OVER (ORDER BY audience DESC, headliner) - 1 AS community"
    )
    return members.join(broadcast(communities), "cluster").select(
        "artist", "community", "headliner", "community_size", "listeners"
    )


def merge_by_modularity(weights: np.ndarray) -> list[int]:
    """Greedily merge the nodes of a small weighted graph while modularity increases. Return each node's group."""
    groups = np.arange(len(weights))
    degrees = weights.sum(axis=1)
    modularity_matrix = weights - np.outer(degrees, degrees) / (degrees.sum() or 1.0)
    while True:
        membership = np.eye(len(groups))[groups]
        gains = np.triu(membership.T @ modularity_matrix @ membership, k=1)
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= 0:
            return groups.tolist()
        groups[groups == source] = target


def _reassign_to_best_cluster(
    play_counts: DataFrame, artists: DataFrame, degrees: list[float]
) -> DataFrame:
    """Reassign each artist to the cluster with the highest modularity gain, given the clusters' ``degrees``."""
    clustered_plays = salted_join(play_counts, artists, ["artist"])
    edges = (
        splittable_join(
            clustered_plays,
            _build_listener_cluster_counts(clustered_plays),
            ["user_id"],
        )
        .selectExpr(
            "artist", "cluster AS own", "others", "inline(mix) AS (best, artists)"
        )
        .groupBy("artist", "own", "best")
        .agg(expr("sum((artists - int(best = own)) / others) AS weight"))
        .withColumn("degree", expr("sum(weight) OVER (PARTITION BY artist)"))
    )
    expected_share = (lit(degrees)[col("best")] - expr("IF(best = own, degree, 0)")) / (
        sum(degrees) or 1.0
    )
    gains = edges.withColumn("gain", col("weight") - col("degree") * expected_share)
    reassigned = artists.join(
        max_row_per_key(gains, ["artist"], ["gain", "best"]), "artist", "left"
    )
    return reassigned.selectExpr(
        "artist", "listeners", "coalesce(best, cluster) AS cluster"
    )


def _build_listener_cluster_counts(clustered_plays: DataFrame) -> DataFrame:
    """Count artists per cluster for each listener with multiple artists, which bounds the cost of heavy users.

    Each of a listener's artists distributes an edge weight of 1 evenly across the ``others``.
    """
    return (
        count_by(clustered_plays, ["user_id", "cluster"], "artists")
        .groupBy("user_id")
        .agg(
            expr("collect_list(struct(cluster, artists)) AS mix"),
            expr("sum(artists) - 1 AS others"),
        )
        .filter("others > 0")
    )


def _build_co_listening_matrix(
    clustered_plays: DataFrame, num_clusters: int
) -> np.ndarray:
    """Build the cluster adjacency matrix, weighted by shared listeners."""
    edges = (
        _build_listener_cluster_counts(clustered_plays)
        .selectExpr("*", "explode(mix) AS one")
        .selectExpr("one", "others", "explode(mix) AS two")
        .groupBy("one.cluster", "two.cluster")
        .agg(
            expr(
                "sum(one.artists / others * (two.artists - int(one.cluster = two.cluster)))"
            )
        )
    )
    weights = np.zeros((num_clusters, num_clusters))
    for source, target, weight in edges.collect():
        weights[source, target] = weight
    return weights
