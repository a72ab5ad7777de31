"""K-means clustering that reseeds empty clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

# K-means stops once no centroid moves farther than this. It always converges, so iterations are not capped.
TOLERANCE = 1e-4
_NO_LIMIT = 2**31 - 1


def with_clusters(
    points: DataFrame,
    vector_col: str,
    num_clusters: int,
    output_col: str,
    weight: str = "1",
    seed: int = 1,
) -> DataFrame:
    """Fit k-means on materialized ``points`` and add the zero-based index of the nearest centroid as ``output_col``.

    K-means can leave a cluster empty. Its centroid is then reseeded at the point farthest from any
    centroid, so every cluster is used if there are at least ``num_clusters`` distinct points.
    """
    if points.isEmpty():
        return points.withColumn(output_col, lit(0))
    features = points.select(
        array_to_vector(col(vector_col)).alias("features"),
        expr(f"double({weight}) AS weight"),
    )
    model = KMeans(
        k=num_clusters, weightCol="weight", tol=TOLERANCE, maxIter=_NO_LIMIT, seed=seed
    ).fit(features)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    while True:
        assigned = _with_nearest_centroid(points, vector_col, centroids, output_col)
        used_clusters, farthest = assigned.selectExpr(
            f"collect_set({output_col})", f"max(struct(_distance, {vector_col}))"
        ).first()
        distance, point = farthest
        if len(used_clusters) == num_clusters or distance == 0:
            return assigned.drop("_distance")
        centroids = [
            *(centroids[cluster_id] for cluster_id in sorted(used_clusters)),
            point,
        ]


def _with_nearest_centroid(
    points: DataFrame,
    vector_col: str,
    centroids: Sequence[Sequence[float]],
    output_col: str,
) -> DataFrame:
    centroid_literals = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    squared_distance = f"aggregate(zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x)"
    distances_df = points.withColumn(
        "_distances",
        expr(f"transform(array({centroid_literals}), centre -> {squared_distance})"),
    )
    return distances_df.selectExpr(
        *points.columns,
        f"int(array_position(_distances, array_min(_distances)) - 1) AS {output_col}",
        "array_min(_distances) AS _distance",
    )
