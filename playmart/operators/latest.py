"""Select the latest rows for each key, including ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, rank, spark_partition_id

from playmart.operators.joins import splittable_join
from playmart.operators.sizes import fits_broadcast
from playmart.storage import materialize


def get_latest_times(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the maximum ``time_col`` for each non-null key, or null if all of its times are null."""
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.max(time_col).alias(time_col))
    )


def get_latest_rows(
    df: DataFrame, key: str, time_col: str, latest_times: DataFrame | None = None
) -> DataFrame:
    """Return all rows at each key's latest time. ``latest_times`` reuses a materialized :func:`get_latest_times` result."""
    if latest_times is None:
        latest_times = get_latest_times(df, key, time_col)
        # Spark estimates an aggregate's size from its input. Materializing it exposes the actual size.
        latest_times = (
            latest_times
            if fits_broadcast(latest_times)
            else materialize(latest_times, "latest-times")
        )
    if fits_broadcast(latest_times):
        # A sorted write reads its input twice. Shuffling the few remaining rows avoids a second scan.
        return df.join(broadcast(latest_times), [key, time_col], "left_semi").hint(
            "rebalance"
        )
    candidates = _keep_latest_per_partition(
        df.filter(f"{key} IS NOT NULL AND {time_col} IS NOT NULL"), key, time_col
    )
    return splittable_join(candidates, latest_times, [key, time_col], "left_semi")


def _keep_latest_per_partition(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keep the latest rows per key within each input partition. Spark applies this filter before the shuffle."""
    window = Window.partitionBy(key, "_origin").orderBy(desc(time_col))
    ranked = df.withColumn("_origin", spark_partition_id()).withColumn(
        "_rank", rank().over(window)
    )
    return ranked.filter("_rank = 1").drop("_origin", "_rank")
