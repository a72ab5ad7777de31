"""Spark session setup and helpers that depend on the session configuration."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Tuning only: every job returns the same rows without these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each sort and aggregation in a task first zeroes a memory page, and the default page size is up to 64 MB.
    "spark.buffer.pageSize": "4m",
    # One load generates more than the 100 classes Spark caches by default, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, but with isolation enabled each compilation still requests them from the driver.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for this session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` without affecting the original session's queries."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` so that it is planned and executed by another session in the same application."""
    view = f"playmart_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that one step's straggler tasks do not leave the cluster idle.

    On the first failure, keep cancelling the other steps' Spark jobs until all steps have ended, then re-raise it.
    """
    tag = f"playmart-{uuid.uuid4().hex}"

    def run_with_job_tag(step: Callable[[], T]) -> T:
        spark.sparkContext.addJobTag(tag)
        return step()

    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_job_tag),
                step,
            )
            for step in steps
        ]
        for future in as_completed(futures):
            if (error := future.exception()) is not None:
                while wait(futures, timeout=0.02).not_done:
                    spark.sparkContext.cancelJobsWithTag(tag)
                raise error
        return [future.result() for future in futures]
