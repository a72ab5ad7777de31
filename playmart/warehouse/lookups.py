"""Look up existing rows that a batch may duplicate, at a cost proportional to the batch size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from playmart.operators.dates import build_date_filter
from playmart.operators.joins import prefilter_by_keys
from playmart.operators.unions import union_all
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import Table


def read_candidate_matches(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read a superset of the rows in a date-partitioned table that match ``batch_df`` on date and ``keys``.

    Dates with only a few late-arriving rows get a separate filter. It stays selective regardless
    of the size of the rest of the batch, so an old partition is never passed downstream in full.
    """
    date_column = table.partition_key
    counts_by_date = dict(
        batch_df.filter(isnotnull(date_column))
        .groupBy(col(date_column).cast("string"))
        .count()
        .collect()
    )
    total_rows = sum(counts_by_date.values())
    late_dates = {
        date
        for date, count in counts_by_date.items()
        if count * len(counts_by_date) < total_rows
    }
    return union_all(
        prefilter_by_keys(
            warehouse.read_dates(table, dates),
            batch_df.filter(build_date_filter(date_column, dates)).select(*keys),
        )
        for dates in (sorted(late_dates), sorted(counts_by_date.keys() - late_dates))
    )
