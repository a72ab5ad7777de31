"""Alternating least squares (ALS) for implicit feedback, with factor vectors shared between tasks.

In every step, MLlib shuffles a copy of each vector to every block that needs it. Here, blocks are
organized into groups called teams, and a vector is written once per team that needs it. Each task scans
its team's files and keeps the vectors for its own matrix cells. This trades more reads for far fewer writes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod

from playmart.llm.tasks import map_batches
from playmart.operators.unions import union_all
from playmart.session import bind_to_session, clone_session
from playmart.storage import IterationStore, materialize

# A task holds its cells in memory, plus at most one vector per cell.
MAX_TASK_CELLS = 8_000_000
# A task scans the vectors for at most this many blocks. Each block takes one bit of an int bitmask.
MAX_TEAM_BLOCKS = 30
# Number of cells per batched matrix multiplication.
BATCH_CELLS = 4096

# Each row holds either a vector with a bitmask of the team's blocks that read it, or one block's Gram matrix.
_STATE_SCHEMA = "id long, vector binary, gram binary, readers int, team int"
# Spark would otherwise run a union of single-partition branches as a single task.
_UNION_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}


@dataclass(frozen=True)
class ALSConfig:
    """Model and training hyperparameters.

    ``confidence`` is the extra weight of an observed interaction relative to a missing one. Each of the
    ``iterations`` solves once for all item vectors and once for all context vectors.
    """

    dimensions: int
    confidence: float = 40.0
    regularization: float = 1.0
    iterations: int = 8
    seed: int = 1


def fit_column_vectors(
    cells: DataFrame,
    num_cells: int,
    initial_vectors: DataFrame,
    factors: ALSConfig,
    min_blocks: int,
) -> DataFrame:
    """Fit ALS on ``num_cells`` cells ``(_row, _column, rating)`` and return the column vectors ``(id, features)``.

    ``initial_vectors`` holds the starting vector of every row, with the same schema. IDs can be any integers.
    """
    spark = clone_session(cells.sparkSession, _UNION_SETTINGS)
    blocks = max(min_blocks, math.ceil(num_cells / MAX_TASK_CELLS))
    teams = math.ceil(blocks / MAX_TEAM_BLOCKS)
    row_blocks, column_blocks = _partition_cells_by_block(
        bind_to_session(spark, cells), blocks
    )
    store = IterationStore("factors")

    def save_state(
        partitions: DataFrame, vectors_of: Callable[[_Block], np.ndarray]
    ) -> DataFrame:
        return store.save(
            map_batches(
                partitions,
                partial(_emit_routed_vectors, vectors_of, blocks, teams),
                _STATE_SCHEMA,
            ),
            "team",
        )

    def is_read_by(block: int) -> Column:
        return expr(f"team = {block % teams} AND readers & {1 << block // teams} <> 0")

    solve_block = partial(_Block.solved, factors=factors)
    initial_state = materialize(
        map_batches(
            bind_to_session(spark, initial_vectors),
            _serialize_vector_batches,
            "id long, vector binary",
        ),
        "first-factors",
    )
    state = save_state(
        _build_block_partitions(
            row_blocks, initial_state, lambda block: pmod("id", blocks) == block
        ),
        _Block.given,
    )
    for side in [column_blocks, row_blocks] * (factors.iterations - 1):
        state = save_state(
            _build_block_partitions(side, state, is_read_by), solve_block
        )
    column_vectors = map_batches(
        _build_block_partitions(column_blocks, state, is_read_by),
        partial(_emit_feature_vectors, solve_block),
        "id long, features array<float>",
    )
    return bind_to_session(cells.sparkSession, store.save(column_vectors))


def _partition_cells_by_block(
    cells: DataFrame, blocks: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the cells of each row block and each column block. Cells are materialized once, as tiles."""
    partitioned = cells.selectExpr(
        "bigint(_row) AS _row",
        "bigint(_column) AS _column",
        "float(rating) AS rating",
    ).repartitionById(
        blocks**2,
        expr(f"int(pmod(_row, {blocks}) * {blocks} + pmod(_column, {blocks}))"),
    )
    partition_cols = {
        f"block{side}": pmod(side, blocks) for side in ("_row", "_column")
    }
    tiles = materialize(
        partitioned.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, "_row"
        ),
        "cells",
        *partition_cols,
    )

    def split_into_blocks(id_col: str, other_col: str) -> list[DataFrame]:
        columns = [f"{id_col} AS id", f"{other_col} AS other", "rating"]
        return [
            tiles.filter(f"block{id_col} = {block}").selectExpr(*columns)
            for block in range(blocks)
        ]

    return split_into_blocks("_row", "_column"), split_into_blocks("_column", "_row")


def _build_block_partitions(
    blocks: list[DataFrame], vectors: DataFrame, is_read_by: Callable[[int], Column]
) -> DataFrame:
    """Build one partition per block, containing its cells and the vectors it reads, without a shuffle."""
    return union_all(
        cells.unionByName(
            vectors.filter(is_read_by(block)).drop("readers", "team"), True
        ).coalesce(1)
        for block, cells in enumerate(blocks)
    )


class _Block:
    """One partition from :func:`_build_block_partitions`, loaded into memory. Rows may arrive in any order."""

    def __init__(self, batches: Iterator[pa.RecordBatch]) -> None:
        ids = []
        other_ids = []
        ratings = []
        vector_ids = []
        vectors = []
        grams = {}
        for batch in batches:
            cells = batch.select(["id", "other", "rating"]).drop_null()
            for chunks, column in zip((ids, other_ids, ratings), cells.columns):
                chunks.append(column.to_numpy().copy())
            if vector_rows := batch.select(["id", "vector"]).drop_null():
                vector_ids.append(vector_rows["id"].to_numpy().copy())
                vector_bytes = b"".join(
                    vector_rows["vector"].to_numpy(zero_copy_only=False)
                )
                vectors.append(
                    np.frombuffer(vector_bytes, np.float32).reshape(
                        len(vector_rows), -1
                    )
                )
            if "gram" in batch.schema.names:
                grams.update(
                    zip(*batch.select(["id", "gram"]).drop_null().to_pydict().values())
                )

        self._gram = sum(np.frombuffer(grams[block]) for block in sorted(grams))
        self._vectors = _concat_and_clear(vectors)
        self._known, self._places = np.unique(
            _concat_and_clear(vector_ids), return_index=True
        )
        ids = _concat_and_clear(ids)
        other_ids = _concat_and_clear(other_ids)
        order = np.lexsort((other_ids, ids))
        self.others = other_ids[order]
        self._ratings = _concat_and_clear(ratings)[order]
        self.ids, self._sizes = np.unique(ids, return_counts=True)
        self.starts = np.cumsum(self._sizes) - self._sizes

    def given(self) -> np.ndarray:
        """Return the input vectors for ``ids`` unchanged."""
        return self._vectors_of(self.ids)

    def solved(self, factors: ALSConfig) -> np.ndarray:
        """Solve for the vectors of ``ids`` with the other side fixed, batching IDs that have the same cell count."""
        vectors = np.empty((len(self.ids), factors.dimensions), np.float32)
        size_order = np.argsort(self._sizes)
        for size_group in np.split(
            size_order, np.flatnonzero(np.diff(self._sizes[size_order])) + 1
        ):
            num_cells = self._sizes[size_group[0]]
            batch_size = max(1, BATCH_CELLS // max(num_cells, factors.dimensions))
            for batch in np.split(
                size_group, range(batch_size, len(size_group), batch_size)
            ):
                vectors[batch] = self._solve(self.starts[batch], num_cells, factors)
        return vectors

    def _solve(
        self, starts: np.ndarray, num_cells: int, factors: ALSConfig
    ) -> np.ndarray:
        """Solve the normal equations. As in MLlib, regularization scales with the number of positive ratings."""
        lhs = self._gram.reshape(factors.dimensions, -1)
        rhs = 0
        positive_counts = 0
        for offset in range(0, num_cells, BATCH_CELLS):
            cell_indices = starts[:, None] + np.arange(
                offset, min(num_cells, offset + BATCH_CELLS)
            )
            fixed_vectors = self._vectors_of(self.others[cell_indices]).astype(
                np.float64
            )
            ratings = self._ratings[cell_indices][..., None].astype(np.float64)
            weights = factors.confidence * np.abs(ratings)
            lhs = lhs + fixed_vectors.swapaxes(1, 2) @ (weights * fixed_vectors)
            rhs = rhs + fixed_vectors.swapaxes(1, 2) @ ((1 + weights) * (ratings > 0))
            positive_counts = positive_counts + (ratings > 0).sum(axis=1)
        diagonal = np.arange(factors.dimensions)
        lhs[:, diagonal, diagonal] += factors.regularization * positive_counts
        return np.linalg.solve(lhs, rhs)[..., 0]

    def _vectors_of(self, ids: np.ndarray) -> np.ndarray:
        return self._vectors[self._places[np.searchsorted(self._known, ids)]]


def _emit_routed_vectors(
    vectors_of: Callable[[_Block], np.ndarray],
    blocks: int,
    teams: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a block's rows of the next state, routing each vector to the blocks whose cells reference it."""
    block = _Block(batches)
    if not len(block.ids):
        return
    vectors = vectors_of(block)
    chunks = np.split(vectors, range(BATCH_CELLS, len(vectors), BATCH_CELLS))
    gram = sum(chunk.T @ chunk.astype(np.float64) for chunk in chunks).tobytes()
    bit_positions, reader_teams = np.divmod(
        (block.others % blocks).astype(np.int32), teams
    )
    for team in range(teams):
        yield _build_state_batch(team, block.ids[:1], [None], [gram], [-1])
        reader_masks = np.bitwise_or.reduceat(
            (reader_teams == team) << bit_positions, block.starts
        )
        routed_indices = np.flatnonzero(reader_masks)
        for batch in np.split(
            routed_indices, range(BATCH_CELLS, len(routed_indices), BATCH_CELLS)
        ):
            yield _build_state_batch(
                team,
                block.ids[batch],
                _vectors_to_binary(vectors[batch]),
                [None] * len(batch),
                reader_masks[batch],
            )


def _emit_feature_vectors(
    vectors_of: Callable[[_Block], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = _Block(batches)
    if len(block.ids):
        vectors = vectors_of(block)
        features = pa.FixedSizeListArray.from_arrays(
            vectors.ravel(), vectors.shape[1]
        ).cast(pa.list_(pa.float32()))
        yield from pa.table({"id": block.ids, "features": features}).to_batches(
            BATCH_CELLS
        )


def _serialize_vector_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
        yield pa.record_batch(
            {"id": batch["id"].cast(pa.int64()), "vector": _vectors_to_binary(vectors)}
        )


def _build_state_batch(team: int, *columns: object) -> pa.RecordBatch:
    types = {
        "id": pa.int64(),
        "vector": pa.binary(),
        "gram": pa.binary(),
        "readers": pa.int32(),
        "team": pa.int32(),
    }
    return pa.record_batch(
        [*columns, np.full(len(columns[0]), team)], schema=pa.schema(types)
    )


def _vectors_to_binary(vectors: np.ndarray) -> pa.Array:
    row_type = pa.binary(vectors.itemsize * vectors.shape[1])
    return pa.Array.from_buffers(
        row_type, len(vectors), [None, pa.py_buffer(vectors.tobytes())]
    ).cast(pa.binary())


def _concat_and_clear(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the chunks and clear the input list to avoid keeping two copies in memory."""
    combined = np.concatenate(chunks) if chunks else np.empty(0)
    chunks.clear()
    return combined
