"""Partitioning and broadcast decisions based on estimated DataFrame size. Estimates use file sizes, so no job is run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from playmart.session import bind_to_session, clone_session, get_shuffle_partitions

# Below this many compressed bytes per core, a Parquet table has too few row groups to keep the cores busy.
_MIN_BYTES_PER_CORE = 8 * 2**20
# Smaller partitions are not worth the overhead of a separate task.
_MIN_BYTES_PER_TASK = 2**18
# Full rows take about 15 times their Parquet size in a task's hash table.
MAX_HELD_BYTES = 8 * 2**20
# Maximum Parquet input that a task can sort without spilling.
MAX_SORTED_BYTES = 24 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``rows.explain("cost")``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def create_session_for_table(table_df: DataFrame) -> SparkSession:
    """Clone the table's session with scan and shuffle partitions sized to fit in task memory.

    Larger tables get more partitions rather than larger ones. The table must be reread through the new session.
    """
    spark = table_df.sparkSession
    partition_bytes = min(
        MAX_HELD_BYTES,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    required_partitions = math.ceil(estimate_size_bytes(table_df) / partition_bytes)
    settings = {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.shuffle.partitions": max(
            required_partitions, get_shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * partition_bytes,
    }
    return clone_session(spark, {key: str(value) for key, value in settings.items()})


def scale_shuffle_partitions(source: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``rows`` with a multiple of the session's shuffle partitions if the stored ``source`` needs more.

    A partition that exceeds task memory spills to disk in every sort and aggregation.
    """
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(source)
    num_partitions = get_shuffle_partitions(spark)
    conf = spark._jsparkSession.sessionState().conf()
    if size_bytes <= num_partitions * MAX_SORTED_BYTES or not _is_single_file_scan(
        source
    ):
        return rows
    settings = {
        "spark.sql.shuffle.partitions": num_partitions
        * math.ceil(size_bytes / (num_partitions * MAX_SORTED_BYTES)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": MAX_SORTED_BYTES,
        "spark.sql.files.maxPartitionBytes": min(
            2 * MAX_SORTED_BYTES, conf.filesMaxPartitionBytes()
        ),
    }
    return bind_to_session(
        clone_session(spark, {key: str(value) for key, value in settings.items()}), rows
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table across cores before expensive per-row work. Large tables are returned unchanged."""
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_BYTES_PER_CORE
        else rows
    )


def _is_single_file_scan(rows: DataFrame) -> bool:
    """Return whether the plan has one file-based source. Joins and other sources have inflated size estimates."""
    return (
        rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
        and bool(rows.inputFiles())
    )
