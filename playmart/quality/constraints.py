"""Table constraint checks: NOT NULL, primary and foreign keys, and string length limits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnull, lit, when

from playmart.operators.joins import salted_join
from playmart.operators.ranking import count_by
from playmart.operators.sizes import fits_broadcast
from playmart.operators.skew import find_heavy_keys
from playmart.warehouse.tables import Table


def count_nulls(table: Table, candidates: DataFrame) -> DataFrame:
    """Count NOT NULL violations per column in a single pass over the candidate rows."""
    agg_exprs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS rows_checked, count(*) - count(`{name}`) AS null_rows)"
        for name in table.required_columns
    )
    return _aggregate_per_column(table, candidates, agg_exprs)


def count_over_length_values(table: Table, df: DataFrame) -> DataFrame:
    """Return each string column's count of values over the length limit and its maximum length in bytes."""
    agg_exprs = ", ".join(
        f"struct('{field.name}' AS column_name, {field.max_bytes} AS limit_bytes,"
        f" count_if(octet_length(`{field.name}`) > {field.max_bytes}) AS rows_over,"
        f" max(octet_length(`{field.name}`)) AS max_bytes)"
        for field in table.fields
        if field.max_bytes
    )
    return _aggregate_per_column(table, df, agg_exprs)


def find_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return duplicate primary key values with their total and distinct row counts."""
    row_counts = count_by(df, table.columns, "copies")
    key_counts = row_counts.groupBy(table.primary_key).agg(
        expr("sum(copies) AS row_count"), expr("count(*) AS distinct_rows")
    )
    return key_counts.filter("row_count > 1").selectExpr(
        f"'{table.name}' AS table_name",
        f"string({table.primary_key}) AS key_value",
        "row_count",
        "distinct_rows",
    )


def count_orphans(
    table: Table, get_table_df: Callable[[Table], DataFrame]
) -> DataFrame:
    """For each foreign key, count the rows and distinct values with no match in the parent table.

    All foreign key and parent key values are unioned, one column per key, and aggregated together.
    This scans the child table once, and partial aggregation reduces a hot key to one row per task.
    """
    child_df = get_table_df(table)
    fk_columns = list(table.foreign_keys)
    key_values = child_df.withColumn("key", explode(lit(fk_columns))).select(
        *(when(col("key") == key, col(key)).alias(key) for key in fk_columns),
        lit(1).alias("uses"),
    )
    for key, parent in table.foreign_keys.items():
        parent_keys = get_table_df(parent).selectExpr(
            f"{parent.primary_key} AS {key}", "0 AS uses"
        )
        key_values = key_values.unionByName(parent_keys, allowMissingColumns=True)
    reference_counts = key_values.groupBy(*fk_columns).agg(
        expr("sum(uses) AS uses"), expr("min(uses) > 0 AS orphaned")
    )

    agg_exprs = ", ".join(
        f"struct('{key}' AS column_name, '{parent.name}' AS parent_table,"
        f" coalesce(sum(uses) FILTER (WHERE {key} IS NOT NULL), 0) AS rows_checked,"
        f" coalesce(sum(uses) FILTER (WHERE {key} IS NOT NULL AND orphaned), 0) AS orphan_rows,"
        f" count({key}) FILTER (WHERE orphaned) AS orphan_keys)"
        for key, parent in table.foreign_keys.items()
    )
    return reference_counts.selectExpr(f"inline(array({agg_exprs}))")


def find_orphan_plays(
    songplays: DataFrame, users: DataFrame, song_rows: DataFrame
) -> DataFrame:
    """Return stored plays that reference a missing user, song or artist, with a flag for each."""
    parents_by_key = {"user_id": users, "song_id": song_rows, "artist_id": song_rows}
    flagged = songplays.select("songplay_id", *parents_by_key)
    for key, parent_df in parents_by_key.items():
        parent_keys = parent_df.selectExpr(key, "true AS known").distinct()
        heavy_keys = (
            None if fits_broadcast(parent_keys) else find_heavy_keys(songplays, [key])
        )
        joined = salted_join(flagged, parent_keys, [key], "left", heavy_keys)
        flagged = joined.withColumn(
            f"missing_{key.removesuffix('_id')}", isnull("known")
        ).drop(key, "known")
    return flagged.filter("missing_user OR missing_song OR missing_artist")


def _aggregate_per_column(table: Table, df: DataFrame, agg_exprs: str) -> DataFrame:
    aggregated = df.selectExpr(f"array({agg_exprs}) AS per_column")
    return aggregated.selectExpr(f"'{table.name}' AS table_name", "inline(per_column)")
