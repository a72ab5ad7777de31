"""Data skew handling: detect and salt heavy keys, which have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from playmart.session import get_shuffle_partitions

# A key is heavy if it has at least a quarter of an average task's rows.
SPLITS_PER_TASK = 4
# Keys below this row count are never heavy, since splitting them costs more than it saves.
MIN_ROWS_SETTING = "spark.playmart.heavyKey.minRows"
DEFAULT_MIN_ROWS = 50_000

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HeavyKeys:
    """Heavy values of ``keys``. ``pieces`` maps each value's hash to its number of salt buckets.

    A key whose hash collides with a heavy key is also treated as heavy, which does not affect results.
    """

    keys: tuple[str, ...]
    pieces: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a heavy key."""
        if not self.pieces:
            return lit(False)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        return expr(f"xxhash64({', '.join(self.keys)}) IN ({hashes})")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN`` to distribute the rows of each heavy key across its salt buckets."""
        # Hashing the partition id spreads exact duplicates across buckets. A retried task computes the same salts.
        bucket = pmod(F.hash(*df.columns, spark_partition_id()), col("_pieces"))
        salt = when(isnull("_pieces"), 0).otherwise(bucket)
        return self._with_pieces(df).select(*df.columns, salt.alias(SALT_COLUMN))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, replicating the rows of each heavy key once per salt bucket."""
        salts = expr(f"explode(sequence(0, coalesce(_pieces, 1) - 1)) AS {SALT_COLUMN}")
        return self._with_pieces(lookup_df).select(*lookup_df.columns, salts)

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        values = ", ".join(
            f"({key_hash}L, {num_buckets})"
            for key_hash, num_buckets in self.pieces.items()
        )
        bucket_counts_df = df.sparkSession.sql(
            f"VALUES {values} AS heavy(_key_hash, _pieces)"
        )
        return df.join(
            broadcast(bucket_counts_df),
            xxhash64(*self.keys) == col("_key_hash"),
            "left",
        )


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> HeavyKeys:
    """Count rows per key, reading only the key columns, and return the heavy keys.

    Each heavy key has at least ``1 / (SPLITS_PER_TASK * tasks)`` of all rows, so at most
    ``SPLITS_PER_TASK * tasks`` keys are returned, regardless of input size.
    """
    return HeavyKeys(tuple(keys), find_heavy_values(df, xxhash64(*keys), tasks))


def find_heavy_values(
    df: DataFrame, key_expr: Column, tasks: int | None = None
) -> dict[Any, int]:
    """Map each heavy value of ``key_expr`` to its number of salt buckets.

    Unlike :func:`find_heavy_keys`, this does not hash the values, so filters on them can skip Parquet data.
    """
    spark = df.sparkSession
    total_splits = SPLITS_PER_TASK * (tasks or get_shuffle_partitions(spark))
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    counts_df = df.groupBy(key_expr.alias("value")).count()
    weight = col("count") / counts_df.agg(F.sum("count")).scalar() * total_splits
    return dict(
        counts_df.filter((col("count") >= min_rows) & (weight >= 1))
        .select("value", ceil(weight))
        .collect()
    )
