"""Helpers for inspecting query plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_query_plan(df).split("== Initial Plan ==")[0]
