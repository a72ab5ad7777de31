"""Train item vectors from an interaction table using alternating least squares (ALS) for implicit feedback.

See Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (ICDM 2008).
The vectors stay distributed throughout.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame

from playmart.operators.joins import salted_join
from playmart.operators.least_squares import ALSConfig, fit_column_vectors
from playmart.operators.numbering import with_dense_ids
from playmart.operators.sizes import fits_broadcast
from playmart.session import run_concurrently
from playmart.storage import get_checkpoint_dir, materialize

# Number of ALS iterations between checkpoints, which truncate the lineage of the vectors.
CHECKPOINT_INTERVAL = 4
# A block of interactions must be large enough to justify a task and small enough to fit in its memory.
MIN_BLOCK_ROWS = 25_000
MAX_BLOCK_ROWS = 20_000_000


def train_item_vectors(
    interactions: DataFrame,
    context_col: str,
    item_col: str,
    count_col: str,
    factors: ALSConfig,
    name_lookup: DataFrame | None = None,
) -> DataFrame:
    """Return a materialized ``(item, vector)`` table in which items that share contexts have high cosine similarity.

    ``interactions`` is a materialized table with one row per context and item. Counts are log-scaled so that
    repeated plays do not dominate. If ``name_lookup``, a materialized ``(item, code)`` table, is given, both
    key columns hold its codes, and the result is the same as training on the decoded names.
    """
    spark = interactions.sparkSession
    num_rows = interactions.count()
    if num_rows == 0:
        return (
            interactions if name_lookup is None else name_lookup.limit(0)
        ).selectExpr(item_col, "CAST(NULL AS array<float>) AS vector")

    def build_id_mapping(key_col: str, id_col: str) -> DataFrame:
        keys = interactions.select(key_col).distinct()
        if name_lookup is None:
            return materialize(with_dense_ids(keys, id_col), "factor-ids")
        used_names = materialize(
            name_lookup.toDF("_name", key_col).join(keys, key_col, "left_semi"),
            "factor-names",
        )
        return materialize(
            with_dense_ids(used_names.select("_name"), id_col).join(
                used_names, "_name"
            ),
            "factor-ids",
        )

    context_ids, item_ids = run_concurrently(
        spark,
        lambda: build_id_mapping(context_col, "_row"),
        lambda: build_id_mapping(item_col, "_column"),
    )
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / MIN_BLOCK_ROWS)
    )
    num_blocks = max(target_parallelism, math.ceil(num_rows / MAX_BLOCK_ROWS))
    # MLlib is faster per iteration as long as its replicated vectors are few or small.
    use_mllib = (
        num_blocks == 1 or fits_broadcast(interactions) or not factors.iterations
    )
    if use_mllib or name_lookup is None:
        indexed = salted_join(
            salted_join(interactions, context_ids, [context_col]), item_ids, [item_col]
        )
        context_id_col, item_id_col = "_row", "_column"
    else:
        indexed = interactions
        context_id_col = context_col
        item_id_col = item_col
    ratings = indexed.selectExpr(
        f"{context_id_col} AS _row",
        f"{item_id_col} AS _column",
        f"log1p({count_col}) AS rating",
    )
    if use_mllib:
        vectors = _fit_als(ratings, factors, num_blocks).itemFactors
    else:
        initial_vectors = _initialize_vectors(
            context_ids, factors, num_blocks
        ).selectExpr(f"{context_id_col} AS id", "features")
        vectors = fit_column_vectors(
            ratings, num_rows, initial_vectors, factors, num_blocks
        )
    labels = item_ids.select(
        item_id_col, item_col if name_lookup is None else "_name"
    ).toDF("id", item_col)
    return materialize(
        vectors.join(labels, "id").selectExpr(item_col, "features AS vector"), "vectors"
    )


def _initialize_vectors(
    context_ids: DataFrame, factors: ALSConfig, num_blocks: int
) -> DataFrame:
    """Add MLlib's random initial vectors as ``features``. They depend on the IDs but not on the ratings."""
    diagonal = context_ids.selectExpr("_row", "_row AS _column", "1 AS rating")
    untrained_model = _fit_als(diagonal, replace(factors, iterations=0), num_blocks)
    return context_ids.join(
        untrained_model.userFactors.toDF("_row", "features"), "_row"
    )


def _fit_als(ratings: DataFrame, factors: ALSConfig, num_blocks: int) -> ALSModel:
    get_checkpoint_dir(ratings.sparkSession)
    return ALS(
        userCol="_row",
        itemCol="_column",
        rank=factors.dimensions,
        maxIter=factors.iterations,
        regParam=factors.regularization,
        implicitPrefs=True,
        alpha=factors.confidence,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=CHECKPOINT_INTERVAL,
        seed=factors.seed,
    ).fit(ratings)
