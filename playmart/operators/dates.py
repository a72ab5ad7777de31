"""Helpers for listing a table's dates and filtering by date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    """Return a column's sorted distinct dates as strings. Dates have low cardinality, so collecting is safe.

    Strings can also represent bad timestamps outside Python's supported years, 1 to 9999.
    """
    return df.selectExpr(
        f"CAST(sort_array(collect_set({column})) AS array<string>)"
    ).first()[0]


def build_date_filter(column: str, dates: Sequence[str | date]) -> Column:
    """Build a predicate matching any of ``dates`` that supports partition and Parquet row group pruning."""
    date_literals = ", ".join(f"date'{day}'" for day in dates)
    return expr(f"{column} IN ({date_literals})" if dates else "false")
