"""Replay historical data through a streaming job to backfill its tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_date

from playmart.operators.unions import union_all
from playmart.session import session_settings, get_shuffle_partitions
from playmart.storage import new_scratch_path
from playmart.streaming.runner import StreamRunner

# Approximate cap on rows per task in a delivery, which also limits the size of the query state.
MAX_ROWS_PER_TASK = 1_000_000
# Spark never coalesces state partitions, and each has a state store to open and commit.
MIN_ROWS_PER_TASK = 100_000


class Feed:
    """Replays a stored table as a file-based ``stream``, ordered by the ``day`` column."""

    def __init__(self, rows: DataFrame, day: str) -> None:
        self._rows, self._day = rows, day
        scratch_dir = new_scratch_path(rows.sparkSession, "feed")
        self._waiting = scratch_dir / "waiting"
        self._inbox = scratch_dir / "inbox"
        self._inbox.make_folder()
        reader = rows.sparkSession.readStream.schema(rows.schema)
        self.stream = reader.parquet(self._inbox.uri, recursiveFileLookup=True)

    def days(self) -> DataFrame:
        return self._rows.select(unix_date(self._day).alias("day"))

    def cut(self, start_days: Sequence[int]) -> None:
        """Write all rows partitioned by delivery in one pass. Each of ``start_days`` starts a new delivery."""
        delivery_id = sum(
            (
                (unix_date(self._day) >= start_day).cast("int")
                for start_day in start_days
            ),
            lit(0),
        )
        self._rows.withColumn("delivery", delivery_id).write.partitionBy(
            "delivery"
        ).parquet(self._waiting.uri)

    def deliver(self, delivery_id: int) -> None:
        partition_dir = self._waiting / f"delivery={delivery_id}"
        if partition_dir.exists():
            partition_dir.move_to(self._inbox / str(delivery_id))


def replay_sources(
    runner: StreamRunner,
    sources: Sequence[Feed],
    start_queries: Callable[[], None],
    min_deliveries: int = 2,
) -> None:
    """Replay all rows of the sources in deliveries of consecutive whole days.

    For each delivery, ``start_queries`` restarts the job's queries. They resume from their
    checkpoints, process the available data and terminate, as in a scheduled run.
    """
    spark = runner.warehouse.spark
    # The collect is bounded: it returns only one row per day.
    daily_counts = dict(
        union_all(source.days() for source in sources).groupBy("day").count().collect()
    )
    total_rows = sum(daily_counts.values())
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, total_rows // MIN_ROWS_PER_TASK),
    )
    start_days = _get_delivery_start_days(
        daily_counts,
        min(math.ceil(total_rows / min_deliveries), MAX_ROWS_PER_TASK * num_partitions),
    )

    for source in sources:
        source.cut(start_days)
    for delivery_id in range(len(start_days) + 1):
        for source in sources:
            source.deliver(delivery_id)
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            start_queries()
        runner.wait()


def _get_delivery_start_days(
    daily_counts: Mapping[int, int], target_rows: int
) -> list[int]:
    """Return the days on which a new delivery starts because the previous one has reached ``target_rows``."""
    start_days, row_count = [], 0
    for day in sorted(daily_counts):
        if row_count >= target_rows:
            start_days.append(day)
            row_count = 0
        row_count += daily_counts[day]
    return start_days
