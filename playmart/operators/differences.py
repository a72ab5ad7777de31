"""Count row changes between two versions of a table without shuffling the full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64

from playmart.operators.joins import splittable_join
from playmart.storage import materialize

_DIGEST_COLUMNS = ["low", "high"]


def count_row_changes(
    before: DataFrame, after: DataFrame, day_expr: str | None = None
) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_removed``, ``rows_added`` and ``rows_after``, counting duplicates.

    Rows are compared by null-safe 128-bit digests of all columns. If the SQL expression ``day_expr`` is given,
    the row-level comparison is skipped for days that exist on only one side or whose digest sums match.
    """
    digests = _compute_row_digests(before, day_expr).selectExpr(
        "*", "1L AS was", "0L AS now"
    )
    digests = digests.union(
        _compute_row_digests(after.select(*before.columns), day_expr).selectExpr(
            "*", "0L", "1L"
        )
    )
    count_aggs = [F.expr("sum(was) AS was"), F.expr("sum(now) AS now")]

    def count_by_digest(df: DataFrame) -> DataFrame:
        return df.groupBy(*_DIGEST_COLUMNS).agg(*count_aggs).select("was", "now")

    if day_expr:
        checksums_match = " AND ".join(
            f"sum(CAST({term} AS decimal(19, 0)) * int(was - now)) = 0"
            for term in [*_DIGEST_COLUMNS, 1]
        )
        skip_row_diff = F.expr(
            f"sum(was) = 0 OR sum(now) = 0 OR ({checksums_match}) AS is_settled"
        )
        daily_stats = materialize(
            digests.groupBy("day").agg(*count_aggs, skip_row_diff), "day-digests"
        )
        counts = count_by_digest(
            splittable_join(
                digests, daily_stats.filter("NOT is_settled"), ["day"], "left_semi"
            )
        )
        counts = counts.union(daily_stats.filter("is_settled").select("was", "now"))
    else:
        counts = count_by_digest(digests)
    metrics = {
        "before": "was",
        "removed": "greatest(was - now, 0)",
        "added": "greatest(now - was, 0)",
        "after": "now",
    }
    return counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS rows_{name}" for name, expr in metrics.items())
    )


def _compute_row_digests(df: DataFrame, day_expr: str | None) -> DataFrame:
    """Hash each row, including per-column null flags because Spark's hash skips nulls."""
    hash_inputs = [*map(isnull, df.columns), *df.columns]
    digest_cols = (
        xxhash64(lit(name), *hash_inputs).alias(name) for name in _DIGEST_COLUMNS
    )
    return df.select(
        *digest_cols,
        *([F.expr(f"nvl(string({day_expr}), '') AS day")] if day_expr else []),
    )
