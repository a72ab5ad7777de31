"""Derive row validation, physical file layout and catalog metadata from a table definition."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from playmart.operators.codebook import EMPTY_CODEBOOK, Codebook
from playmart.operators.numbering import with_dense_ids_by_bucket
from playmart.operators.sizes import fits_broadcast
from playmart.storage import StoragePath
from playmart.warehouse.tables import Table

# A single write routes each row to the outcome=stored or outcome=refused partition.
OUTCOME_COLUMN = "outcome"
STORED = "stored"
REJECTED = "refused"
OUTCOMES = (STORED, REJECTED)

_BUCKET_FILE_NAME = re.compile(r"part-.*_(\d+)\..*")


def get_rejection_columns(table: Table) -> list[str]:
    """Return the string columns that explain a rejection. Staging tables also keep the raw record."""
    return [
        "reason",
        "column_name",
        *(["file_name", "raw_text"] if table.delivery_day else []),
    ]


def get_rejected_schema(table: Table) -> str:
    return ", ".join(
        [table.schema, *(f"{name} string" for name in get_rejection_columns(table))]
    )


def get_partition_columns(table: Table) -> list[str]:
    return [OUTCOME_COLUMN, *([table.partition_key] if table.partition_key else [])]


def filter_valid_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows that pass the table's validation."""
    return df.filter(f"NOT ({_build_rejection_predicate(table, df)})")


def prepare_for_write(
    table: Table,
    df: DataFrame,
    buckets: int,
    first_id: int = 1,
    codebook: Codebook = EMPTY_CODEBOOK,
) -> DataFrame:
    """Add the outcome column, apply the table's layout, and generate the surrogate key if it is missing."""
    if not table.identity or table.primary_key in df.columns:
        return _repartition_and_sort(
            table, _cast_and_validate(table, df), buckets, codebook
        )
    values_df = df.select(
        *(name for name in table.columns if name != table.primary_key)
    )
    is_valid = expr(f"NOT ({_build_rejection_predicate(table, df)})")
    with_ids_df = with_dense_ids_by_bucket(
        values_df,
        table.primary_key,
        table.dist_key,
        buckets,
        first_id,
        is_valid,
        codebook,
    )
    return _cast_and_validate(table, with_ids_df)


def _cast_and_validate(table: Table, df: DataFrame) -> DataFrame:
    """Cast columns to the table's schema, and tag each row with its outcome and any rejection details."""
    is_rejected = _build_rejection_predicate(table, df)
    rejection_exprs = []
    if table.required_columns:
        null_cases = " ".join(
            f"WHEN `{name}` IS NULL THEN '{name}'" for name in table.required_columns
        )
        rejection_exprs = [
            f"IF({is_rejected}, 'null_value', NULL) AS reason",
            f"CASE {null_cases} END AS column_name",
        ]
    elif table.delivery_day:
        rejection_exprs = [
            f"IF({is_rejected}, {name}, NULL) AS {name}"
            for name in get_rejection_columns(table)
            if name in df.columns
        ]
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.sql_type}) AS `{field.name}`"
            for field in table.stored_fields
        ),
        *rejection_exprs,
        f"IF({is_rejected}, '{REJECTED}', '{STORED}') AS {OUTCOME_COLUMN}",
    )


def _repartition_and_sort(
    table: Table, df: DataFrame, buckets: int, codebook: Codebook
) -> DataFrame:
    """Repartition and sort rows for writing. Every layout spreads a skewed key across multiple tasks."""
    if table.bucketed and fits_broadcast(df):
        return df.repartition(buckets, table.dist_key)
    if table.bucketed:
        return codebook.around(
            df, lambda encoded_df: encoded_df.hint("rebalance", buckets, table.dist_key)
        )
    if table.partition_key:
        df = codebook.around(
            df, lambda encoded_df: encoded_df.hint("rebalance", table.partition_key)
        )
    elif table.sort_key and fits_broadcast(df):
        # Write broadcast-sized data as a single file to avoid the sampling pass of range partitioning.
        df = df.coalesce(1)
    elif table.sort_key:
        # The second range key lets rows with the same sort key be split across partitions.
        range_partitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(table.sort_key, "_origin")
        df = range_partitioned_df.drop("_origin")
    return (
        df.sortWithinPartitions(*get_partition_columns(table), table.sort_key)
        if table.sort_key
        else df
    )


def build_layout_clause(table: Table, buckets: int) -> str:
    """Build the bucketing or partitioning clause for ``CREATE TABLE``."""
    if table.bucketed:
        return f"CLUSTERED BY ({table.dist_key}) SORTED BY ({table.sort_key}) INTO {buckets} BUCKETS"
    return f"PARTITIONED BY ({table.partition_key})" if table.partition_key else ""


def has_oversized_bucket(folder: StoragePath, buckets: int) -> bool:
    """Check whether any bucket exceeds both twice the mean bucket size and ``maxPartitionBytes``."""
    bucket_sizes = Counter()
    for name, size in folder.file_sizes().items():
        if match := _BUCKET_FILE_NAME.fullmatch(name):
            bucket_sizes[match[1]] += size
    max_partition_bytes = (
        folder.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(bucket_sizes.values(), default=0) > max(
        2 * bucket_sizes.total() / buckets, max_partition_bytes
    )


def build_table_properties(table: Table) -> dict[str, str]:
    """Build table properties for the constraints and layout metadata that Parquet cannot store."""
    foreign_keys = [
        f"{name}:{parent.name}.{parent.primary_key}"
        for name, parent in table.foreign_keys.items()
    ]
    properties = {
        "not_null": ",".join(table.required_columns),
        "primary_key": table.primary_key,
        "foreign_keys": ",".join(foreign_keys),
        "distribution": "key" if table.dist_key else "replicated",
        "dist_key": table.dist_key,
        "sort_key": table.sort_key,
        "partition_key": table.partition_key,
        "delivery_day": table.delivery_day,
    }
    return {key: value for key, value in properties.items() if value}


def _build_rejection_predicate(table: Table, df: DataFrame) -> str:
    """Build the SQL predicate that matches rejected rows.

    Staging tables have no NOT NULL constraints; they reject rows that the parser flagged with a ``reason``.
    """
    if table.delivery_day and "reason" in df.columns:
        return "reason IS NOT NULL"
    return (
        " OR ".join(f"`{name}` IS NULL" for name in table.required_columns) or "false"
    )
