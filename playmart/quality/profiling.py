"""Profiling of staged data: nulls, distinct values, skew and missing records."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod

from playmart.operators.ranking import count_by
from playmart.operators.sequences import SequenceSpec
from playmart.warehouse.tables import Field, Table

ITEMS_PER_SLICE = 65_536


def profile_columns(table: Table, df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and share of its most frequent value (including null).

    All columns are profiled in one scan and one shuffle of partially aggregated value counts.
    """
    fields = table.stored_fields
    stack_args = ", ".join(map(_typed_value_sql, fields))
    unpivoted = df.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (column_name, text, whole, fraction)"
    )
    value_counts = count_by(unpivoted, unpivoted.columns, "value_rows").withColumn(
        "is_null", expr("text IS NULL AND whole IS NULL AND fraction IS NULL")
    )
    # Add a zero count per column so that an empty table's columns still appear in the profile.
    column_names = ", ".join(f"'{field.name}'" for field in fields)
    zero_counts = df.sparkSession.sql(
        f"SELECT explode(array({column_names})) AS column_name, 0L AS value_rows, true AS is_null"
    )
    profile = (
        value_counts.select(*zero_counts.columns)
        .unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            expr("sum(value_rows) AS row_count"),
            expr("sum(IF(is_null, value_rows, 0)) AS null_rows"),
            expr("count_if(NOT is_null) AS distinct_values"),
            expr("max(IF(is_null, 0, value_rows)) AS top_value_rows"),
        )
    )
    return profile.selectExpr(
        f"'{table.name}' AS table_name",
        "*",
        "try_divide(greatest(top_value_rows, null_rows), row_count) AS heaviest_share",
    )


def compute_bucket_skew(
    table: Table, df: DataFrame, bucket_counts: Sequence[int] = (8, 64, 512, 4096)
) -> DataFrame:
    """Compute the skew of the table's distribution key for each candidate bucket count.

    ``skew`` is the ratio of the largest bucket size to the mean. Once it grows in proportion to the
    bucket count, adding buckets no longer shortens the slowest task.
    """
    finest_bucket = pmod(F.hash(table.dist_key), lit(math.lcm(*bucket_counts))).alias(
        "bucket"
    )
    bucket_sizes = (
        count_by(df, [finest_bucket], "size")
        .withColumn("buckets", explode(lit(list(bucket_counts))))
        .groupBy("buckets", expr("bucket % buckets AS bucket"))
        .agg(expr("sum(size) AS size"))
    )
    skew_stats = bucket_sizes.groupBy("buckets").agg(
        expr("sum(size) AS row_count"),
        expr("max(size) AS fullest_bucket_rows"),
        expr("int(buckets - count(*)) AS empty_buckets"),
        expr("max(size) * buckets / sum(size) AS skew"),
    )
    return skew_stats.selectExpr(f"'{table.name}' AS table_name", "*")


def find_session_item_gaps(events: DataFrame) -> DataFrame:
    """Return the gaps in each session's zero-based item sequence."""

    def find_gaps(items: DataFrame, sequence_spec: SequenceSpec) -> DataFrame:
        lagged = sequence_spec.with_previous(items.distinct(), "previous", "item")
        return lagged.selectExpr(
            "session_id",
            "coalesce(previous + 1, 0) AS first_missing",
            "item - 1 AS last_missing",
            "item - coalesce(previous + 1, 0) AS missing_items",
        ).filter("missing_items > 0")

    items = events.filter("sessionid IS NOT NULL AND iteminsession >= 0").selectExpr(
        "sessionid AS session_id", "iteminsession AS item"
    )
    return SequenceSpec(
        ["session_id"], ["item"], expr(f"item div {ITEMS_PER_SLICE}")
    ).apply(items, find_gaps)


def _typed_value_sql(field: Field) -> str:
    """Return a column's ``stack`` arguments: its name and three typed slots, one of which holds its value losslessly."""
    value = f"`{field.name}`"
    slots_by_type = {
        "string": f"{value}, bigint(NULL), double(NULL)",
        "double": f"string(NULL), bigint(NULL), {value}",
        "date": f"string(NULL), bigint(unix_date({value})), double(NULL)",
    }
    return f"'{field.name}', " + slots_by_type.get(
        field.sql_type, f"string(NULL), bigint({value}), double(NULL)"
    )
