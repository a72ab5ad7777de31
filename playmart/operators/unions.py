"""Union, deduplication and set difference for DataFrames with the same columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def merge_copies(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate mostly unique rows. Columns named in ``aggregates`` are aggregated instead of compared."""
    group_keys = [name for name in rows.columns if name not in aggregates]
    # Spark first probes a small hash map for string keys, which mostly unique rows miss. One binary key bypasses it.
    binary_keys = [
        name
        for name, sql_type in rows.dtypes
        if sql_type == "string" and name in group_keys
    ][-1:]
    encoded_df = rows.withColumns(
        {name: col(name).cast("binary") for name in binary_keys}
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduplicated_df = (
        encoded_df.groupBy(*group_keys).agg(*agg_exprs)
        if agg_exprs
        else encoded_df.distinct()
    )
    return deduplicated_df.withColumns(
        {name: col(name).cast("string") for name in binary_keys}
    )


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``existing_df``, using null-safe equality.

    A single aggregation replaces a distinct and an anti join, and combines duplicates before the shuffle.
    """
    combined_df = incoming_df.withColumn("_known", lit(False)).unionByName(
        existing_df.select(*incoming_df.columns, lit(True).alias("_known"))
    )
    return (
        merge_copies(combined_df, _known=bool_or("_known"))
        .filter("NOT _known")
        .drop("_known")
    )
