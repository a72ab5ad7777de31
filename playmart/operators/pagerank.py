"""Weighted PageRank, solved to a given tolerance.

Random jumps and dangling nodes both contribute uniformly to all nodes, so the scores are proportional
to the solution of ``x = 1 + damping * inflow(x)``. That solution is the sum of a series of deltas: 1 for
each node initially, then the previous delta propagated along the edges. The series converges
slowly, so each pass runs a few steps and then extrapolates to the weighted combination of their results
that minimizes the residual. See Sidi, "Vector extrapolation methods with applications to solution
of large systems of equations and to PageRank computations" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from playmart.operators.joins import salted_join
from playmart.operators.skew import SALT_COLUMN, HeavyKeys, find_heavy_keys
from playmart.operators.unions import union_all
from playmart.session import bind_to_session, clone_session, get_shuffle_partitions
from playmart.storage import IterationStore, materialize

STEPS_PER_PASS = 8
# Five passes are usually enough. If extrapolation stalls, fall back to plain iteration, which always converges.
EXTRAPOLATION_PASSES = 15
MAX_PASSES = 100
MIN_ROWS_PER_TASK = 40_000
# Every task in every step reports metrics for the whole pass, so a core only gets a second task above this size.
MAX_ROWS_PER_TASK = 4_000_000

_DELTA_COLUMNS = [f"change{step}" for step in range(STEPS_PER_PASS + 1)]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the ``score`` of every ``node``, normalized to sum to 1. Dangling nodes distribute theirs uniformly.

    ``edges`` is a materialized table of distinct ``(source, target)`` pairs with a ``weight``. Iteration stops
    when the relative change in every score is at most ``tolerance``.
    """
    if nodes.isEmpty():
        return nodes.selectExpr("node", "0D AS score")
    spark = nodes.sparkSession
    edges = edges.withColumnRenamed("source", "node")
    heavy_keys = find_heavy_keys(edges, ["node"])
    step_session = clone_session(spark, _build_step_settings(nodes, edges))
    transitions = _build_transitions(edges, damping, heavy_keys)
    state = nodes.selectExpr("node", "1D AS score", "1D AS change")
    store = IterationStore("pagerank")

    for pass_index in range(MAX_PASSES):
        history = bind_to_session(
            spark,
            store.save(
                bind_to_session(
                    step_session, _run_steps(state, transitions, heavy_keys)
                )
            ),
        )
        state = _extrapolate_state(
            history,
            (
                _solve_extrapolation_weights(history)
                if pass_index < EXTRAPOLATION_PASSES
                else np.eye(len(_DELTA_COLUMNS))[-1]
            ),
        )
        residual, total_score = state.selectExpr(
            "max(abs(change) / greatest(score, 1))", "sum(score)"
        ).first()
        if residual <= tolerance:
            return state.select("node", (col("score") / total_score).alias("score"))
    raise ArithmeticError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_PASSES} passes"
    )


def _build_step_settings(nodes: DataFrame, edges: DataFrame) -> dict[str, str]:
    """Fix the partition count and disable AQE, since all steps are alike and replanning takes longer than a step."""
    spark = edges.sparkSession
    num_rows = nodes.count() + edges.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / MIN_ROWS_PER_TASK)
    )
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(parallelism, math.ceil(num_rows / MAX_ROWS_PER_TASK)),
    )
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _build_transitions(
    edges: DataFrame, damping: float, heavy_keys: HeavyKeys
) -> DataFrame:
    """Compute the ``share`` of its score that each ``node`` sends to each ``target``, salting high-degree nodes."""
    out_weights = edges.groupBy("node").agg(expr("sum(weight) AS outgoing"))
    shares = salted_join(edges, out_weights, ["node"], heavy=heavy_keys).selectExpr(
        "node", "target", f"{damping}D * weight / outgoing AS share"
    )
    transitions = materialize(
        heavy_keys.scatter(shares) if heavy_keys else shares, "pagerank-moves"
    )
    # Explicit null checks let all steps in a pass reuse one shuffle of the transitions.
    return transitions.filter("node IS NOT NULL AND target IS NOT NULL")


def _run_steps(
    state: DataFrame, transitions: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    """Return each node's ``score``, the delta it already includes, and the deltas of the subsequent steps."""
    deltas = [state]
    for _ in range(STEPS_PER_PASS):
        deltas.append(_propagate_deltas(deltas[-1], transitions, heavy_keys))
    value_dfs = [
        state.selectExpr("node", "score AS change"),
        *(step.select("node", "change") for step in deltas),
    ]
    return (
        union_all(
            df.withColumn("place", lit(index)) for index, df in enumerate(value_dfs)
        )
        .groupBy("node")
        .agg(
            *(
                expr(f"sum(IF(place = {n}, change, 0)) AS {name}")
                for n, name in enumerate(["score", *_DELTA_COLUMNS])
            )
        )
    )


def _propagate_deltas(
    deltas: DataFrame, transitions: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    lookup, keys = (
        (heavy_keys.repeat(deltas), ["node", SALT_COLUMN])
        if heavy_keys
        else (deltas, ["node"])
    )
    contributions = transitions.join(lookup.hint("shuffle_hash"), keys)
    return contributions.groupBy(expr("target AS node")).agg(
        expr("sum(share * change) AS change")
    )


def _solve_extrapolation_weights(history: DataFrame) -> np.ndarray:
    """Solve for step weights that sum to 1 and minimize the norm of the combined relative deltas."""
    scored = history.withColumn(
        "reached", expr(f"greatest(score + {' + '.join(_DELTA_COLUMNS[1:])}, 1)")
    )
    relative_deltas = scored.selectExpr(
        *(f"{name} / reached AS {name}" for name in _DELTA_COLUMNS)
    )
    rows, columns = np.triu_indices(len(_DELTA_COLUMNS))
    gram = np.zeros((len(_DELTA_COLUMNS), len(_DELTA_COLUMNS)))
    dot_products = relative_deltas.selectExpr(
        *(f"sum(change{row} * change{column})" for row, column in zip(rows, columns))
    ).first()
    gram[rows, columns] = gram[columns, rows] = dot_products

    # Scaling and a small ridge term keep the system solvable when deltas are nearly collinear or zero.
    scale = np.sqrt(np.diag(gram)) + 1e-100
    weights = (
        np.linalg.solve(
            gram / np.outer(scale, scale) + 1e-14 * np.eye(len(scale)), 1 / scale
        )
        / scale
    )
    return weights / weights.sum()


def _extrapolate_state(history: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the weighted mean of the steps' scores and deltas. Each delta counts in its own and all later scores."""
    cumulative_weights = weights[::-1].cumsum()[::-1]
    return history.selectExpr(
        "node",
        f"score + {_weighted_sum_sql(cumulative_weights[1:], _DELTA_COLUMNS[1:])} AS score",
        f"{_weighted_sum_sql(weights, _DELTA_COLUMNS)} AS change",
    )


def _weighted_sum_sql(weights: np.ndarray, columns: Iterable[str]) -> str:
    return " + ".join(
        f"{weight!r}D * {column}" for weight, column in zip(weights.tolist(), columns)
    )
