"""Read and write binary files using Spark's text source, which passes bytes through unchanged.

This gives binary formats Spark's usual write guarantees: support for any file system, and output that is
committed exactly once even if task attempts fail. Reads are streamed, so files need not fit in memory.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.llm.corpus import SHUFFLE_CLEANUP_CONF
from playmart.session import session_settings
from playmart.storage import StoragePath

_SPARK_FILE_NAME = re.compile(r"part-(\d+)-.*-c(\d+)\.txt")


def write_records(
    records: DataFrame,
    directory: StoragePath,
    file_pattern: str,
    delimiter: str,
    max_records_per_file: int,
) -> list[str]:
    """Write a binary column to a new directory, with ``delimiter`` after each record.

    Files are numbered in row order and named by replacing the ``*`` in ``file_pattern`` with that number.
    """
    lines = records.toDF("value").select(col("value").cast("string"))
    with session_settings(directory.spark, SHUFFLE_CLEANUP_CONF):
        lines.write.option("maxRecordsPerFile", max_records_per_file).text(
            directory.uri, compression="none", lineSep=delimiter
        )
    part_files = filter(None, map(_SPARK_FILE_NAME.fullmatch, directory.names()))
    file_names = []
    for part_file in sorted(
        part_files, key=lambda match: (int(match[1]), int(match[2]))
    ):
        file_names.append(file_pattern.replace("*", f"{len(file_names):08d}"))
        (directory / part_file[0]).move_to(directory / file_names[-1])
    return file_names


def read_records(
    directory: StoragePath, file_pattern: str, delimiter: str | None
) -> DataFrame:
    """Read files matching ``file_pattern``, returning each delimited binary ``record`` and its source ``file``.

    If ``delimiter`` is None, each file is read as a single record.
    """
    lines = directory.spark.read.text(
        directory.uri,
        wholetext=delimiter is None,
        lineSep=delimiter,
        pathGlobFilter=file_pattern,
        recursiveFileLookup=True,
    )
    return lines.select(
        col("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("record"),
    )
