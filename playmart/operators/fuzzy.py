"""Blocking keys for edit-distance joins that avoid comparing all pairs of strings.

If a string is split into ``max_edits + 1`` segments, the edits cannot affect them all, so any string
within ``max_edits`` of it contains one segment unchanged and near its original position. See Li,
Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2011).

For two strings within that distance, :func:`build_segment_keys` and :func:`build_probe_keys` always share a key.
Candidate pairs must still be verified with :func:`bounded_edit_distance`.
"""

from __future__ import annotations

from itertools import accumulate, product

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    char_length,
    expr,
    get,
    least,
    levenshtein,
    lit,
    nullif,
    split,
    transform,
    when,
)

# Spark's built-in levenshtein takes quadratic time in the string length, even with a threshold.
_LONG_TEXT_THRESHOLD = 1000


def build_segment_keys(text_col: str, max_edits: int) -> Column:
    """Build the array of keys that index a string, one per segment."""
    num_segments = max_edits + 1
    return array(
        *(
            _build_segment_key(text_col, segment, num_segments)
            for segment in range(num_segments)
        )
    )


def build_probe_keys(text_col: str, max_edits: int) -> Column:
    """Build the array of keys used to look up a string's candidate matches.

    At least one unchanged segment has no more edits than segments on each side of it, which
    bounds how far it can have shifted.
    """
    num_segments = max_edits + 1
    offsets = range(-max_edits, max_edits + 1)
    keys = [
        _build_segment_key(text_col, segment, num_segments, length_diff, shift)
        for segment, length_diff, shift in product(
            range(num_segments), offsets, offsets
        )
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    return array_distinct(array(*keys))


def bounded_edit_distance(
    left_col: str,
    right_col: str,
    max_edits: int,
    long_text_threshold: int = _LONG_TEXT_THRESHOLD,
) -> Column:
    """Return the Levenshtein distance between two strings in code points, capped at ``max_edits + 1``."""
    is_long = char_length(left_col) > long_text_threshold
    builtin_distance = nullif(levenshtein(left_col, right_col, max_edits), lit(-1))
    distance = when(
        is_long, _banded_edit_distance(left_col, right_col, max_edits)
    ).otherwise(builtin_distance)
    return least(distance, lit(max_edits + 1))


def _banded_edit_distance(left_col: str, right_col: str, max_edits: int) -> Column:
    """Compute edit distance, filling the dynamic programming table only within ``max_edits`` of its diagonal."""
    shifts = range(-max_edits, max_edits + 1)

    def find_mismatches(right_chars: Column) -> Column:
        """Flag whether each character of ``left_col`` differs from each character of ``right_col`` in the band."""
        return transform(
            _split_chars(left_col),
            lambda char, index: array(
                *(~char.eqNullSafe(get(right_chars, index + shift)) for shift in shifts)
            ),
        )

    def compute_next_row(prev_row: Column, mismatches: Column) -> Column:
        costs = [
            least(prev_row[i] + mismatches[i].cast("int"), get(prev_row, i + 1) + 1)
            for i in range(len(shifts))
        ]
        return array(
            *accumulate(costs, lambda prev_cost, cost: least(prev_cost + 1, cost))
        )

    first_row = lit([shift if shift >= 0 else max_edits + 1 for shift in shifts])
    # Pass the right string as a lambda argument so that it is split once instead of once per character.
    last_row = aggregate(
        transform(array(_split_chars(right_col)), find_mismatches)[0],
        first_row,
        compute_next_row,
    )
    return get(last_row, char_length(right_col) - char_length(left_col) + max_edits)


def _split_chars(text_col: str) -> Column:
    return array_remove(split(text_col, ""), "")


def _build_segment_key(
    text_col: str, segment: int, num_segments: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Hash one segment, using the boundaries of a string ``length_diff`` characters shorter, offset by ``shift``."""
    length = f"(char_length({text_col}) - ({length_diff}))"
    start, end = (
        f"int({length} * {boundary} div {num_segments})"
        for boundary in (segment, segment + 1)
    )
    return expr(
        f"xxhash64({length}, {segment}, substring({text_col}, {start} + ({shift + 1}), {end} - {start}))"
    )
