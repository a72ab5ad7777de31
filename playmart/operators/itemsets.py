"""Exact frequent itemset mining up to a maximum size, extending itemsets one item at a time.

An itemset is extended only by items that are frequent together with all but its last item, and items
are processed in ascending order of frequency. The cost of a large basket therefore depends on the
frequent itemsets it contains, not on all its subsets. MLlib's FP-growth has no size limit and would
enumerate every subset of a long, frequently played playlist.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from playmart.operators.joins import salted_join, splittable_join
from playmart.operators.numbering import with_temporary_ids
from playmart.operators.ranking import count_by
from playmart.operators.unions import merge_copies, union_all
from playmart.storage import materialize


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    max_size: int,
    min_baskets: int,
    min_support: Fraction,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that meet both the ``min_baskets`` and ``min_support`` thresholds.

    Returns the sorted ``items``, the number of ``baskets`` containing them, and their share of baskets as ``support``.
    """
    basket_items = materialize(
        merge_copies(df.select(*basket_cols, item_col)), "basket-contents"
    )
    basket_count = basket_items.select(*basket_cols).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    # At most (mean basket size / min_support) items are frequent, which bounds every array below.
    codes = with_temporary_ids(
        count_by(basket_items, [item_col], "baskets")
        .filter(f"baskets >= {min_count}")
        .orderBy("baskets"),
        "code",
    )
    codes = codes.select(item_col, "code")
    encoded = salted_join(basket_items, codes, [item_col])
    baskets = encoded.groupBy(*basket_cols).agg(
        expr("sort_array(collect_list(code)) AS rest")
    )
    distinct_baskets = materialize(
        count_by(baskets.filter("size(rest) > 1"), ["rest"], "baskets"), "baskets"
    )

    # Each row represents baskets containing the frequent itemset ``prefix``, with its candidate extensions.
    projected = distinct_baskets.selectExpr(
        "CAST(array() AS array<bigint>) AS prefix", "rest", "baskets"
    )
    itemset_dfs = []
    for _ in range(2, max_size + 1):
        projected = _extend_prefixes(projected)
        candidates = projected.selectExpr(
            "prefix", "explode(rest) AS code", "baskets"
        ).groupBy("prefix", "code")
        frequent = materialize(
            candidates.agg(expr("sum(baskets) AS baskets")).filter(
                f"baskets >= {min_count}"
            ),
            "sets",
        )
        itemset_dfs.append(frequent)
        extensions = frequent.groupBy("prefix").agg(
            expr("collect_list(code) AS extensions")
        )
        projected = splittable_join(
            projected.filter("size(rest) > 1"), extensions, ["prefix"]
        ).selectExpr("prefix", "array_intersect(rest, extensions) AS rest", "baskets")

    itemsets = union_all(itemset_dfs).selectExpr(
        "array_append(prefix, code) AS codes", "baskets"
    )
    decoded = splittable_join(
        itemsets.withColumn("code", explode("codes")), codes, ["code"]
    )
    decoded_itemsets = decoded.groupBy("codes", "baskets").agg(
        expr(f"sort_array(collect_list({item_col})) AS items")
    )
    return decoded_itemsets.selectExpr(
        "items", "baskets", f"try_divide(baskets, {basket_count}) AS support"
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend the prefix with each item of ``rest`` except the last, keeping only the later items in ``rest``."""
    exploded = projected.selectExpr(
        "prefix", "rest", "baskets", "posexplode(rest) AS (place, code)"
    )
    return exploded.filter("place + 1 < size(rest)").selectExpr(
        "array_append(prefix, code) AS prefix",
        "slice(rest, place + 2, size(rest)) AS rest",
        "baskets",
    )
