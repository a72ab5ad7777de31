"""Exact top-k inner product join using pivot-based Voronoi partitioning.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (VLDB 2012). Their
bounds require a metric, so candidates are mapped onto a sphere with an extra coordinate and queries are
normalized onto it. A larger inner product then corresponds to a smaller distance.

Per-cell statistics give each query cell a search radius around its pivot that contains all its top-k results.
Query cells are combined into groups, and each group receives only the candidates within the search radius
of one of its cells. Both sides are split into blocks of bounded size, regardless of cell skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    forall,
    lit,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from playmart.llm.corpus import stored
from playmart.llm.ragged import Ragged
from playmart.llm.tasks import Batches, map_batches, slice_batches
from playmart.operators.ranking import top_n_per_group
from playmart.session import get_shuffle_partitions

MAX_PIVOTS = 1024
BLOCK_ROWS = 16_384

# Margin added to distances on the unit sphere, well above their rounding error.
_TOLERANCE = 1e-5
_MIN_BLOCK_ROWS = 256
_MAX_SCORES_PER_BATCH = 2**21
_VECTOR_SCHEMA = "id bigint, vector array<bigint>"

# Pairs of (row indices within a batch, destination block ids).
_Routes = Iterator[tuple[np.ndarray, np.ndarray]]


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to the long range, or null if any is null or non-finite."""
    is_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_pivots: int = MAX_PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``id``, ``score`` and ``rank`` of the top ``k`` candidates per ``query_id``, excluding self-matches.

    Both inputs have an ``id`` and an integer ``vector``. Ties go to the smaller id. Rows with a null in
    either column are dropped, as are duplicate rows. Different vectors with the same query id share one
    ranking. Shorter vectors are zero-padded, and scores are clamped to the long range. Other
    columns are ignored, and the result is empty if either input is.
    """
    spark = candidates.sparkSession
    queries = stored(_clean_vectors(queries), "queries")
    candidates = stored(_clean_vectors(candidates), "candidates")
    if queries.isEmpty() or candidates.isEmpty():
        return spark.createDataFrame(
            [], "query_id bigint, rank int, id bigint, score bigint"
        )
    cells = _VoronoiCells.around_sample(candidates, max_pivots)
    assigned_queries = stored(
        _assign_cells(queries, cells, is_query=True), "query-cells"
    )
    plan = _BlockJoinPlan.of(
        cells,
        assigned_queries,
        stored(_assign_cells(candidates, cells).drop("vector"), "cells"),
        k,
        block_rows,
    )
    broadcast_plan = spark.sparkContext.broadcast(plan)

    def assign_blocks(
        df: DataFrame,
        route: Callable[[_BlockJoinPlan, pa.RecordBatch], _Routes],
        schema: str,
    ) -> DataFrame:
        def route_batches(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "vector"):
                for row_indices, block_ids in route(broadcast_plan.value, batch):
                    yield batch.drop_columns("draw").take(row_indices).append_column(
                        "block", pa.array(block_ids)
                    )

        return map_batches(
            df.withColumn("draw", xxhash64("id", "vector")),
            route_batches,
            f"{schema}, block bigint",
        )

    def compute_block_top_k(
        block_queries: pa.Table, block_candidates: pa.Table
    ) -> pa.Table:
        return broadcast_plan.value.solve(block_queries, block_candidates, k)

    query_blocks = assign_blocks(
        assigned_queries.drop("distance"),
        _BlockJoinPlan.route_queries,
        f"{_VECTOR_SCHEMA}, cell bigint",
    ).groupBy("block")
    candidate_blocks = assign_blocks(
        candidates, _BlockJoinPlan.route_candidates, _VECTOR_SCHEMA
    ).groupBy("block")
    block_top_k = query_blocks.cogroup(candidate_blocks).applyInArrow(
        compute_block_top_k, "query_id bigint, id bigint, score bigint"
    )
    return top_n_per_group(
        block_top_k, ["query_id"], "score", ["id"], k, "rank"
    ).select("query_id", "rank", "id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed_df.filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()


@dataclass(frozen=True)
class _VoronoiCells:
    """Pivots on the unit sphere, for candidates with at most ``width`` dimensions and a norm of at most ``radius``."""

    width: int
    radius: float
    pivots: np.ndarray

    @classmethod
    def around_sample(cls, candidates: DataFrame, max_pivots: int) -> _VoronoiCells:
        norm = sqrt(
            aggregate("vector", lit(0.0), lambda total, x: total + x.cast("double") * x)
        )
        n_rows, width, radius = candidates.agg(
            F.count("*"), F.max(size("vector")), F.max(norm)
        ).first()
        sample = (
            candidates.orderBy(xxhash64("id", "vector"))
            .limit(min(max_pivots, int(n_rows**0.5)))
            .toArrow()
        )
        sphere = cls(width, max(radius, 1.0), np.zeros(0))
        return replace(
            sphere,
            pivots=np.unique(sphere.points(sphere.matrix(sample["vector"])), axis=0),
        )

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Zero-pad or truncate vectors to ``width`` columns. Truncated components would only be multiplied by zero."""
        rows = Ragged.from_lists(
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        return rows.padded(int(rows.lengths.max(initial=self.width)), 0)[
            :, : self.width
        ]

    def points(self, matrix: np.ndarray, is_query: bool = False) -> np.ndarray:
        """Project vectors onto the unit sphere. A zero query stays at the origin, equidistant from all candidates."""
        norms = np.linalg.norm(matrix.astype(np.float64), axis=1, keepdims=True)
        if is_query:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                matrix / self.radius,
                np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0)),
            ]
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each pivot."""
        squared_distances = -2 * points @ self.pivots.T
        squared_distances += (points**2).sum(axis=1, keepdims=True) + 1
        return np.sqrt(
            np.maximum(squared_distances, 0, out=squared_distances),
            out=squared_distances,
        )


def _assign_cells(
    df: DataFrame, cells: _VoronoiCells, is_query: bool = False
) -> DataFrame:
    """Add the ``cell`` of the nearest pivot and the ``distance`` to it."""

    def assign_nearest_pivot(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "vector"):
            distances = cells.distances(
                cells.points(cells.matrix(batch["vector"]), is_query)
            )
            batch_with_cell = batch.append_column(
                "cell", pa.array(distances.argmin(axis=1))
            )
            yield batch_with_cell.append_column(
                "distance", pa.array(distances.min(axis=1))
            )

    return map_batches(
        df, assign_nearest_pivot, f"{_VECTOR_SCHEMA}, cell bigint, distance double"
    )


@dataclass(frozen=True)
class _BlockJoinPlan:
    """A plan for routing rows to join blocks. Its size scales with the number of pivots and groups.

    Queries are ordered by cell, with cell offsets in ``line``, and split into groups of ``block_rows``. Each
    group's candidates are hash-partitioned into ``slices``, and each (group, slice) pair is a block.
    """

    cells: _VoronoiCells
    reach: np.ndarray
    line: np.ndarray
    slices: np.ndarray
    block_rows: int

    @classmethod
    def of(
        cls,
        cells: _VoronoiCells,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        block_rows: int,
    ) -> _BlockJoinPlan:
        (query_counts, query_radii), (candidate_counts, candidate_radii) = (
            _compute_cell_stats(queries, cells),
            _compute_cell_stats(candidates, cells),
        )
        pivot_distances = cells.distances(cells.pivots)
        # Each bound covers k + 1 distinct ids around a pivot, so every query has k results other than itself.
        nearest_cells, nearest_distances = _find_nearest_to_pivots(candidates, k + 1)
        knn_bounds = [
            (
                np.partition(row[nearest_cells] + nearest_distances, k)[k]
                if len(nearest_cells) > k
                else np.inf
            )
            for row in pivot_distances
        ]
        # Applying the triangle inequality twice, a query's results lie within the bound plus two cell radii of the pivot.
        search_radii = knn_bounds + 2 * query_radii + _TOLERANCE

        cell_offsets = np.concatenate([[0], np.cumsum(query_counts)])
        is_in_range = pivot_distances - candidate_radii <= search_radii[:, None]
        candidates_per_group = np.array(
            [
                candidate_counts[is_in_range[group_cells].any(axis=0)].sum()
                for group_cells in _iter_group_cells(cell_offsets, block_rows)
            ]
        )
        rows_per_partition = candidates_per_group.sum() // get_shuffle_partitions(
            queries.sparkSession
        )
        return cls(
            cells,
            search_radii,
            cell_offsets,
            candidates_per_group
            // min(max(rows_per_partition, _MIN_BLOCK_ROWS), block_rows)
            + 1,
            block_rows,
        )

    def route_queries(self, batch: pa.RecordBatch) -> _Routes:
        """Hash each query to a position in its cell's offset range and replicate it to every slice of that group."""
        cells = batch["cell"].to_numpy()
        groups = (
            self.line[cells] + batch["draw"].to_numpy() % np.diff(self.line)[cells]
        ) // self.block_rows
        for slice_index in range(self.slices[groups].max()):
            row_indices = np.flatnonzero(self.slices[groups] > slice_index)
            yield row_indices, groups[row_indices] << 32 | slice_index

    def route_candidates(self, batch: pa.RecordBatch) -> _Routes:
        """Route each candidate to one slice of every group with a search radius that covers it."""
        is_in_range = (
            self.cells.distances(self.cells.points(self.cells.matrix(batch["vector"])))
            <= self.reach
        )
        for group, group_cells in enumerate(
            _iter_group_cells(self.line, self.block_rows)
        ):
            row_indices = np.flatnonzero(is_in_range[:, group_cells].any(axis=1))
            yield row_indices, group << 32 | batch["draw"].to_numpy()[
                row_indices
            ] % self.slices[group]

    def solve(self, queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
        """Return each query's top ``k`` in a block, scoring only the candidates within its cell's search radius."""
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        vectors = self.cells.matrix(candidates["vector"])
        query_ids = queries["id"].to_numpy()
        query_vectors = self.cells.matrix(queries["vector"])
        points = self.cells.points(vectors)
        query_cells = queries["cell"].to_numpy()
        results = [np.zeros((3, 0), np.int64)]
        for cell in np.unique(query_cells):
            query_indices = np.flatnonzero(query_cells == cell)
            candidate_indices = np.flatnonzero(
                2 - 2 * (points @ self.cells.pivots[cell]) <= self.reach[cell] ** 2
            )
            for chunk in np.array_split(
                query_indices,
                len(query_indices) * len(candidate_indices) // _MAX_SCORES_PER_BATCH
                + 1,
            ):
                results.append(
                    _select_top_k(
                        query_ids[chunk],
                        ids[candidate_indices],
                        _compute_inner_products(
                            query_vectors[chunk], vectors[candidate_indices]
                        ),
                        k,
                    )
                )
        return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _iter_group_cells(
    cell_offsets: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Yield the indices of the cells that contribute queries to each group."""
    starts, ends = cell_offsets[:-1], cell_offsets[1:]
    for group_start in range(0, cell_offsets[-1], block_rows):
        yield np.flatnonzero(
            (starts < ends) & (starts < group_start + block_rows) & (ends > group_start)
        )


def _find_nearest_to_pivots(
    assignments: DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells and distances of the ``count`` rows nearest the pivot in each cell, deduplicated by id."""
    nearest = top_n_per_group(
        assignments.selectExpr("*", "-distance AS nearness"),
        ["cell"],
        "nearness",
        ["id"],
        count,
        "rank",
    )
    ids, cells, distances = (
        column.to_numpy()
        for column in nearest.select("id", "cell", "distance").toArrow().columns
    )
    _, first_indices = np.unique(ids, return_index=True)
    return cells[first_indices], distances[first_indices]


def _compute_cell_stats(
    assignments: DataFrame, cells: _VoronoiCells
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (maximum distance to its pivot)."""
    counts = np.zeros(len(cells.pivots), np.int64)
    radii = np.zeros(len(cells.pivots))
    for cell, count, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if all partial sums stay below 2**53 and Python integers otherwise."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return query ids, candidate ids and scores for each query's top ``k``. ``ids`` must be sorted so ties go to the smaller id."""
    keep_mask = query_ids[:, None] != ids
    if len(ids) > k:
        kth_score = np.partition(np.where(keep_mask, scores, -(2**63)), -k, axis=1)[
            :, [-k]
        ]
        is_above = keep_mask & (scores > kth_score)
        is_tied = keep_mask & (scores == kth_score)
        keep_mask = is_above | is_tied & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
    rows, columns = np.nonzero(keep_mask)
    return np.stack([query_ids[rows], ids[columns], scores[rows, columns]])
