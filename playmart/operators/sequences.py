"""Window functions for ordered groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from playmart.operators.skew import find_heavy_keys
from playmart.storage import materialize


@dataclass(frozen=True)
class SequenceSpec:
    """A window specification that groups rows by non-null ``keys`` and sorts them by ``order``.

    ``slice_by`` is a non-null expression that is non-decreasing in that order, such as the minute of
    a timestamp. Each operation runs first within slices and then across one or two rows per
    slice, so no task processes a whole group. Without it, the operations use plain windows.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_by: Column | None = None

    @property
    def sliced(self) -> bool:
        return self.slice_by is not None

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, SequenceSpec], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to materialized rows, incurring the cost of slicing only for heavy keys.

        The remaining groups are shuffled once by ``keys``, and all aggregations and windows
        in ``transform`` reuse that partitioning.
        """
        heavy_keys = find_heavy_keys(rows, self.keys)
        unsliced_result = transform(
            rows.filter(~heavy_keys.holds_row()).repartition(*self.keys),
            replace(self, slice_by=None),
        )
        return (
            unsliced_result.unionByName(
                transform(rows.filter(heavy_keys.holds_row()), self)
            )
            if heavy_keys
            else unsliced_result
        )

    def in_ranges(self, rows: DataFrame) -> tuple[DataFrame, SequenceSpec]:
        """Return the rows and a spec sliced by range partition, for when many rows may share a ``slice_by`` value.

        The rows are materialized because range boundaries vary between runs. This is a no-op for an unsliced spec.
        """
        if not self.sliced:
            return rows, self
        partitioned = rows.repartitionByRange(*self.keys, *self.order).withColumn(
            "_range", spark_partition_id()
        )
        return materialize(partitioned, "ranges"), replace(self, slice_by=col("_range"))

    def with_next(
        self, rows: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        """Add the next row's ``value``, or null for the last row in a group."""
        return self._with_neighbour(rows, output_col, value, lead, lag)

    def with_previous(
        self, rows: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        """Add the previous row's ``value``, or null for the first row in a group."""
        return self._with_neighbour(rows, output_col, value, lag, lead)

    def with_running_sums(self, rows: DataFrame, **amounts: Column) -> DataFrame:
        """Add a running sum of each non-null amount, named after its keyword and including the current row."""
        if not self.sliced:
            running_window = self._window().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return rows.withColumns(
                {
                    name: F.sum(amount).over(running_window)
                    for name, amount in amounts.items()
                }
            )

        sliced = rows.withColumn("_slice", self.slice_by)
        slice_keys = [*self.keys, "_slice"]
        totals = sliced.groupBy(*slice_keys).agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()]
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = totals.select(
            *slice_keys,
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in amounts]
            ).alias("_carried"),
        )
        local_sums = SequenceSpec(slice_keys, self.order).with_running_sums(
            sliced, **amounts
        )
        return local_sums.join(offsets, slice_keys).select(
            *rows.columns,
            *[
                expr(f"{name} + coalesce(_carried.{name}, 0) AS {name}")
                for name in amounts
            ],
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _with_neighbour(
        self,
        rows: DataFrame,
        output_col: str,
        value: Column | str,
        offset_fn: Callable,
        reverse_fn: Callable,
    ) -> DataFrame:
        if not self.sliced:
            return rows.withColumn(output_col, offset_fn(value).over(self._window()))

        slice_window = self._window("_slice")
        # A group's slice boundary rows share the window partition with a null ``_lane``; the rest stay partitioned by slice.
        annotated = rows.withColumn("_slice", self.slice_by).withColumns(
            {
                "_near": offset_fn(value).over(slice_window),
                "_has_near": offset_fn("_slice").over(slice_window).isNotNull(),
                "_lane": when(
                    offset_fn("_slice").over(slice_window).isNotNull(),
                    reverse_fn("_slice").over(slice_window),
                ),
            }
        )
        cross_slice_value = offset_fn(value).over(self._window("_lane"))
        return annotated.select(
            *rows.columns,
            when(col("_has_near"), col("_near"))
            .otherwise(cross_slice_value)
            .alias(output_col),
        )


def with_ranged_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add per-key or global running sums, using range partitions for a total order with no natural slices."""
    partitioned, spec = SequenceSpec(keys, order, lit(0)).in_ranges(rows)
    return spec.with_running_sums(partitioned, **amounts).drop("_range")
