"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from playmart.operators.codebook import EMPTY_CODEBOOK, Codebook
from playmart.operators.sequences import SequenceSpec
from playmart.session import get_shuffle_partitions
from playmart.storage import materialize

SLICES_PER_TASK = 16
MAX_ROWS_PER_SPLIT = 10_000_000


def with_dense_ids(
    rows: DataFrame, name: str, first: int = 1, where: Column | None = None
) -> DataFrame:
    """Number distinct rows ``first``, ``first + 1``, ... Rows that fail ``where`` get null.

    Rows are numbered in the order of their hash. The ids therefore depend on the set of rows
    alone, not on partitioning or task retries, and no value of any column can crowd one task.
    Only one count per slice of the hash range is brought together.
    """
    slice_bits = (
        SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    by_hash = SequenceSpec(
        [], ["_row_hash", *rows.columns], shiftright("_row_hash", 64 - slice_bits)
    )
    counted = lit(True) if where is None else where
    numbered = by_hash.with_running_sums(
        rows.withColumn("_row_hash", xxhash64(*rows.columns)),
        _position=counted.cast("int"),
    )
    return numbered.select(
        when(counted, col("_position") + (first - 1)).alias(name), *rows.columns
    )


def with_dense_ids_by_bucket(
    rows: DataFrame,
    name: str,
    key: str,
    buckets: int,
    first: int = 1,
    where: Column | None = None,
    codebook: Codebook = EMPTY_CODEBOOK,
) -> DataFrame:
    """Like :func:`with_dense_ids`, but by one shuffle that also gathers the rows into ``buckets`` by ``key``.

    A bucket of over twice the mean size is numbered, and so written, in pieces. In a session with
    several shuffle partitions per bucket, each takes one range of a piece's hashes, which changes no id.
    Only one count per bucket and per range is brought together and broadcast.
    """
    tasks = max(buckets, get_shuffle_partitions(rows.sparkSession))
    ranges = tasks // buckets
    place = ["_bucket", "_piece", "_range"]
    derived = {
        "_row_hash": xxhash64(*rows.columns),
        "_counted": (lit(1) if where is None else where).cast("int"),
    }
    # Keys that cannot be null get no inferred filters, which would keep the three reads of ``rows`` from being shared.
    bucketed = rows.withColumns(
        {"_bucket": coalesce(pmod(F.hash(key), buckets), lit(0)), **derived}
    )
    piece_rows = f"least(2 * sum(count) OVER () / {buckets}, {MAX_ROWS_PER_SPLIT})"
    pieces = (
        bucketed.groupBy("_bucket")
        .count()
        .selectExpr("_bucket", f"ceil(count / {piece_rows}) AS _pieces")
    )
    cut = bucketed.join(broadcast(pieces), "_bucket").selectExpr(
        "*", "nvl(pmod(_row_hash, _pieces), 0) AS _piece"
    )
    cut = cut.withColumn(
        "_range",
        expr(f"shiftright((shiftright(_row_hash, 32) + {2**31}) * {ranges}, 32)"),
    )
    sizes = cut.groupBy(*place).agg(expr("sum(_counted) AS size"))
    offsets = sizes.selectExpr(
        *place, f"sum(size) OVER (ORDER BY {', '.join(place)}) - size AS _offset"
    )

    dealt = cut.withColumn(
        "_task",
        expr(
            f"int(((_bucket + _piece * {buckets + 1}) * {ranges} + _range) % {tasks})"
        ),
    )
    # Similar rows compress well side by side. A hash does not compress at all, so it is computed again.
    alike = [key, *(column for column, sql_type in rows.dtypes if sql_type == "bigint")]
    gathered = codebook.around(
        dealt.drop("_pieces", *derived),
        lambda packed: packed.sortWithinPartitions(*alike).repartitionById(
            tasks, "_task"
        ),
    )
    by_hash = SequenceSpec(["_task", *place], ["_row_hash", *rows.columns])
    numbered = by_hash.with_running_sums(
        gathered.withColumns(derived), _position=col("_counted")
    )
    number = expr(f"IF(_counted = 1, _offset + _position + {first - 1}, NULL)")
    return numbered.join(broadcast(offsets), place).select(
        number.alias(name), *rows.columns
    )


def with_temporary_ids(rows: DataFrame, name: str) -> DataFrame:
    """Store rows with a unique number each, to stand in for a wide key during one job.

    The numbers have gaps, and rise along the order of sorted input.
    """
    return materialize(rows.withColumn(name, monotonically_increasing_id()), "codes")
