"""Top-N rankings and per-key counts, maximum rows and medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, struct

from playmart.operators.joins import splittable_join
from playmart.operators.sequences import SequenceSpec


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Count the rows per key, including null keys."""
    return df.groupBy(*keys).agg(expr(f"count(*) AS {output_col}"))


def top_n(
    df: DataFrame, metric_col: str, tiebreakers: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` rows with the highest metric, breaking ties by ``tiebreakers`` ascending, nulls first."""
    return df.orderBy(desc(metric_col), *tiebreakers).limit(n)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    metric_col: str,
    tiebreakers: Sequence[str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ordered as in :func:`top_n`, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc(metric_col), *tiebreakers)
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_cols``, with nulls sorting lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("_best"))
        .select(*keys, "_best.*")
    )


def median_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slice_width: int,
    output_col: str,
) -> DataFrame:
    """Compute the exact median of a non-null integer column without moving all of a key's values to one task."""
    counts = count_by(df, [*keys, value_col], "_rows")
    spec = SequenceSpec(keys, [value_col], expr(f"{value_col} div {slice_width}"))
    cumulative_counts = spec.with_running_sums(counts, _upto=col("_rows"))
    totals = counts.groupBy(*keys).agg(expr("sum(_rows) AS _total"))
    median_rows = splittable_join(cumulative_counts, totals, keys).filter(
        "2 * _upto >= _total AND 2 * (_upto - _rows) <= _total"
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))
