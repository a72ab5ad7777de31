"""Skew-resistant joins between a large DataFrame and a lookup table.

Both ``salted_join`` and ``splittable_join`` broadcast the lookup if it is small enough. Otherwise
they spread each heavy key across many tasks. ``how`` is ``inner``, ``left``, ``left_semi`` or
``left_anti``. The join keys must have the same types on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, desc, expr, xxhash64

from playmart.operators.sizes import get_broadcast_threshold, fits_broadcast
from playmart.operators.skew import SALT_COLUMN, HeavyKeys, find_heavy_keys
from playmart.storage import materialize

# A Bloom filter has at most 2**20 64-bit words, giving a false positive rate of about 5% at ten million keys.
BLOOM_WORD_BITS = 20
# Estimated size of the lookup rows for one hot key, used to budget against the broadcast threshold.
BYTES_PER_LOOKUP_ROW = 128


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join materialized rows to a lookup, salting heavy keys and replicating only their lookup rows.

    Unless ``heavy`` is provided, detecting the heavy keys costs an extra scan of the key columns.
    """
    keys = _validate_join_keys(rows, lookup, keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    if heavy is None:
        heavy = find_heavy_keys(rows, keys)
    if not heavy:
        return rows.join(lookup, keys, how)
    return (
        heavy.scatter(rows)
        .join(heavy.repeat(lookup), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def splittable_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that Spark can split skewed partitions, for rows too expensive to scan for heavy keys first.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A lookup that was just grouped
    by ``keys`` violates this condition. Adding the key hash as an extra join key restores it.
    """
    keys = _validate_join_keys(rows, lookup, keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    key_hash = xxhash64(*keys)
    hashed_rows = rows.withColumn("_key_hash", key_hash)
    hashed_lookup = lookup.withColumn("_key_hash", key_hash)
    return hashed_rows.join(hashed_lookup, [*keys, "_key_hash"], how).drop("_key_hash")


def get_hot_key_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the lookup rows for the most frequent keys in materialized ``rows``, up to the broadcast threshold.

    Return None if the whole lookup can be broadcast, or if even this subset cannot.
    """
    max_keys = get_broadcast_threshold(rows.sparkSession) // BYTES_PER_LOOKUP_ROW
    if max_keys < 1 or fits_broadcast(lookup):
        return None
    key_hash = xxhash64(*_validate_join_keys(rows, lookup, keys))
    counts = rows.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
    hot_keys = materialize(
        counts.orderBy(desc("count"), "_hash").limit(max_keys), "frequent-keys"
    )
    hot_lookup = materialize(
        lookup.join(broadcast(hot_keys), key_hash == col("_hash"), "left_semi"), "hits"
    )
    return hot_lookup if fits_broadcast(hot_lookup) else None


def tiered_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_lookup: DataFrame | None,
) -> DataFrame:
    """Inner join, broadcasting ``hot_lookup`` from :func:`get_hot_key_lookup` to avoid shuffling hot keys.

    The remaining rows are prefiltered so that only possible matches are shuffled.
    """
    keys = _validate_join_keys(rows, lookup, keys)
    if hot_lookup is None:
        return salted_join(rows, lookup, keys)
    remaining_rows = prefilter_by_keys(
        rows.join(broadcast(hot_lookup), keys, "left_anti"), lookup.select(*keys)
    )
    return rows.join(broadcast(hot_lookup), keys).unionByName(
        remaining_rows.join(lookup, keys)
    )


def find_unmatched_rows(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the materialized rows whose key has no nulls and is missing from the distinct ``lookup_keys``.

    The distinct keys are looked up first, so very few matching rows are shuffled.
    """
    keys = _validate_join_keys(rows, lookup_keys, lookup_keys.columns)
    rows = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    if fits_broadcast(lookup_keys):
        return salted_join(rows, lookup_keys, keys, "left_anti")
    missing_keys = materialize(
        rows.select(*keys).distinct().join(lookup_keys, keys, "left_anti"),
        "missing-keys",
    )
    candidates = (
        rows if fits_broadcast(missing_keys) else prefilter_by_keys(rows, missing_keys)
    )
    return salted_join(candidates, missing_keys, keys, "left_semi")


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows that match ``filter_keys`` on its columns, to reduce a later shuffle."""
    _validate_join_keys(rows, filter_keys, filter_keys.columns)
    return (
        rows if fits_broadcast(rows) else split_by_candidate_keys(rows, filter_keys)[0]
    )


def split_by_candidate_keys(
    rows: DataFrame, filter_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``filter_keys`` and definite non-matches, without shuffling them.

    If ``filter_keys`` is too large to broadcast, a Bloom filter of bounded size is used instead.
    """
    keys = _validate_join_keys(rows, filter_keys, filter_keys.columns)
    filter_df, join_on = (
        (filter_keys.distinct(), keys)
        if fits_broadcast(filter_keys)
        else _build_bloom_filter(filter_keys)
    )
    return rows.join(broadcast(filter_df), join_on, "left_semi"), rows.join(
        broadcast(filter_df), join_on, "left_anti"
    )


def deduplicate_wide_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate wide materialized rows with few duplicates, shuffling only hashes and candidate duplicates."""
    hashed = rows.withColumn("_row_hash", xxhash64(*rows.columns))
    duplicate_hashes = materialize(
        hashed.groupBy("_row_hash").count().filter("count > 1").drop("count"),
        "repeated-rows",
    )
    candidates, unique_rows = split_by_candidate_keys(hashed, duplicate_hashes)
    return unique_rows.unionByName(candidates.distinct()).select(*rows.columns)


def _build_bloom_filter(filter_keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a DataFrame of words, and the join condition that tests for membership."""
    key_hash = f"xxhash64({', '.join(filter_keys.columns)})"
    word_index = expr(f"shiftrightunsigned({key_hash}, {64 - BLOOM_WORD_BITS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return bloom, (word_index == bloom["_word"]) & (
        bitmask.bitwiseAND(bloom["_bits"]) == bitmask
    )


def _validate_join_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Check that key types match. Equal values of different types hash differently and would silently fail to join."""
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    for key in keys:
        if row_types[key] != lookup_types[key]:
            raise TypeError(
                f"The join key {key} is {row_types[key]} on one side and {lookup_types[key]} on the other"
            )
    return list(keys)
