"""Run NumPy and Arrow helpers inside Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from playmart.storage import StoragePath, get_checkpoint_dir

# The helpers allocate intermediate arrays tens of times larger than their input, so keep slices small.
SLICE_BYTES = 2**20

_PACKAGE = "playmart"
_PACKAGE_ARCHIVE = "playmart-for-workers.zip"

Batches = Iterator[pa.RecordBatch]


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a string, binary or array column, producing one value per row."""
    _ship_package(SparkSession.active())

    def map_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in slices(array):
                yield func(array[row_slice])

    return arrow_udf(map_slices, return_type)(column)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slices(array: pa.Array) -> list[slice]:
    """Return contiguous row slices, each with at most ``SLICE_BYTES`` bytes or list items excluding its last row."""
    sizes = (
        pc.list_value_length(array)
        if pa.types.is_list(array.type)
        else pc.binary_length(array)
    )
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(array)]
        )
    ]


def slice_batches(batches: Batches, column: str) -> Batches:
    """Split batches into smaller ones based on the size of the values in ``column``."""
    return (
        batch[row_slice] for batch in batches for row_slice in slices(batch[column])
    )


def aggregate_counts(
    df: DataFrame,
    column: str,
    update_counts: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Build a count matrix over all rows by calling ``update_counts`` on batches sliced by ``column``.

    Each task keeps its own counters and Spark sums them by position, so the driver collects
    a single matrix regardless of the number of tasks.
    """
    count_cols = [f"counter_{i}" for i in range(shape[0])]

    def count_partition(batches: Batches) -> Batches:
        counters = np.zeros(shape, np.int64)
        for batch in slice_batches(batches, column):
            update_counts(batch, counters)
        nonzero = np.flatnonzero(counters.any(axis=0))
        yield pa.record_batch(
            [nonzero, *map(np.ascontiguousarray, counters[:, nonzero])],
            ["position", *count_cols],
        )

    partial_counts = map_batches(
        df,
        count_partition,
        ", ".join(f"{name} bigint" for name in ["position", *count_cols]),
    )
    positions, *sums = (
        partial_counts.groupBy("position").sum(*count_cols).toArrow().columns
    )
    totals = np.zeros(shape, np.int64)
    totals[:, positions.to_numpy()] = [column.to_numpy() for column in sums]
    return totals


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that it only needs to be installed on the driver."""
    sc = spark.sparkContext
    if any(name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    pending = [(resources.files(_PACKAGE), _PACKAGE)]
    with zipfile.ZipFile(buffer, "w") as archive:
        while pending:
            entry, name = pending.pop()
            if entry.is_dir():
                pending += [
                    (child, f"{name}/{child.name}") for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = (
        StoragePath(spark, get_checkpoint_dir(spark))
        / f"playmart-code-{uuid.uuid4().hex}"
        / _PACKAGE_ARCHIVE
    )
    path.write_bytes(buffer.getvalue())
    sc.addPyFile(path.qualified().uri)
