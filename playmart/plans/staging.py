"""Load raw JSON deliveries into the two staging tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date

from playmart.operators.joins import splittable_join
from playmart.operators.ranking import count_by
from playmart.operators.sizes import repartition_if_small
from playmart.sources.inputs import Staged, table_path
from playmart.sources.json_records import (
    select_bad_records,
    parse_log_lines,
    parse_song_files,
    flag_over_length_records,
)
from playmart.sources.raw_files import read_log_lines, read_log_mapping, read_song_files
from playmart.storage import materialize
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
    nullable_fields,
)

LOAD_ERRORS = Table(
    "load_errors",
    nullable_fields(
        source="string",
        file_name="string",
        raw_text="string",
        reason="string",
        column_name="string",
    ),
)


@dataclass(frozen=True)
class Delivery:
    """Paths to a delivery's daily logs, song files and log mapping, plus its arrival date.

    With ``enforce_widths``, records exceeding a column's length limit are invalid. Strings are never truncated.
    """

    logs: str
    songs: str
    mapping: str
    load_day: date | None = None
    enforce_widths: bool = False

    @classmethod
    def archived_in(cls, data_dir: str, enforce_widths: bool = False) -> Delivery:
        """Create a delivery from the Parquet archives in ``data_dir``."""
        paths = (
            table_path(data_dir, name)
            for name in ("log_lines", "song_files", "log_paths")
        )
        return cls(*paths, enforce_widths=enforce_widths)

    def log_lines(self, spark: SparkSession) -> DataFrame:
        return repartition_if_small(read_log_lines(spark, self.logs))

    def log_mapping(self, spark: SparkSession) -> dict[str, str]:
        return read_log_mapping(spark, self.mapping)

    def parsed_logs(self, spark: SparkSession) -> DataFrame:
        return self._checked(
            parse_log_lines(self.log_lines(spark), self.log_mapping(spark)),
            STAGING_EVENTS,
        )

    def parsed_songs(self, spark: SparkSession) -> DataFrame:
        song_files = repartition_if_small(read_song_files(spark, self.songs))
        return self._checked(parse_song_files(song_files, self.load_day), STAGING_SONGS)

    def parsed(self, spark: SparkSession) -> Staged:
        return Staged(self.parsed_logs(spark), self.parsed_songs(spark))

    def file_names(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return the ``file_name`` of every raw line or file for a staging table, including blank ones."""
        if table is STAGING_EVENTS:
            return read_log_lines(spark, self.logs).selectExpr(
                "string(log_day) AS file_name"
            )
        return read_song_files(spark, self.songs).selectExpr("file_path AS file_name")

    def _checked(self, parsed: DataFrame, table: Table) -> DataFrame:
        return (
            flag_over_length_records(parsed, table) if self.enforce_widths else parsed
        )


def report_load_errors(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Dry-run the load: write bad records from both sources to ``load_errors`` without staging anything."""
    log_errors = select_bad_records(delivery.parsed_logs(warehouse.spark), "log")
    song_errors = select_bad_records(delivery.parsed_songs(warehouse.spark), "song")
    return warehouse.replace(LOAD_ERRORS, log_errors.unionByName(song_errors))


def stage_valid_log_files(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Run :func:`stage_valid_files` on the daily logs and return each day's status and total staged row count."""
    file_statuses = stage_valid_files(warehouse, delivery, STAGING_EVENTS).withColumn(
        "log_day", to_date("file_name")
    )
    staged_counts = count_by(warehouse.read(STAGING_EVENTS), ["log_day"], "rows_held")
    return file_statuses.join(staged_counts, "log_day", "left").selectExpr(
        "log_day",
        "records",
        "bad_records",
        "status",
        "coalesce(rows_held, 0) AS rows_staged",
    )


def stage_valid_files(
    warehouse: Warehouse, delivery: Delivery, table: Table
) -> DataFrame:
    """Append only files with no bad records to a staging table, and return each file's load status.

    All files are parsed in a single pass. The parsed rows are materialized to scratch storage
    while the files are validated.
    """
    spark = warehouse.spark
    parsed = (
        delivery.parsed_logs(spark)
        if table is STAGING_EVENTS
        else delivery.parsed_songs(spark)
    )
    records = materialize(parsed.drop("raw_text"), "parsed")
    long_columns_expr = (
        "long_columns"
        if delivery.enforce_widths
        else "CAST(array() AS array<string>) AS long_columns"
    )
    record_flags = records.selectExpr(
        "file_name", "1 AS record", "reason", long_columns_expr
    )
    grouped_by_file = record_flags.unionByName(
        delivery.file_names(spark, table), allowMissingColumns=True
    ).groupBy("file_name")
    file_statuses = materialize(
        grouped_by_file.agg(
            expr("count(record) AS records"),
            expr("count_if(reason <> 'too_long') AS bad_records"),
            expr("count_if(reason = 'too_long') AS long_records"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(long_columns)))) AS long_columns"
            ),
            expr("IF(count(reason) = 0, 'loaded', 'failed') AS status"),
            expr("IF(count(reason) = 0, count(record), 0) AS rows_staged"),
        ),
        "file-verdicts",
    )
    warehouse.append(
        table,
        splittable_join(
            records,
            file_statuses.filter("status = 'failed'"),
            ["file_name"],
            "left_anti",
        ),
    )
    return file_statuses
