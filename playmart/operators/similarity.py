"""Top-N similar items, ranked by the exact Jaccard similarity of the baskets that contain them.

Co-occurrences are counted differently depending on basket size, so that only small baskets are
expanded into all item pairs:

* Small baskets are counted pair by pair. Their size is bounded, so this is linear in the input.
* The few largest of the large baskets are encoded as bits in a per-item ``mask`` and need no pair expansion.
* For the remaining large baskets, items with identical basket membership form a ``class``, and overlap
  is counted between classes.

Within a mask or class, only the few rarest items can reach a top-N list through that overlap
alone, so only they become candidates. Small baskets also give most items a full list already,
which bounds how frequent a candidate from large baskets alone can be, or rules out such candidates
entirely. Only classes that can still gain a match are paired. The result remains exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playmart.operators.joins import salted_join, splittable_join
from playmart.operators.numbering import with_temporary_ids
from playmart.operators.ranking import count_by, top_n_per_group
from playmart.operators.unions import merge_copies
from playmart.session import run_concurrently
from playmart.storage import materialize

MAX_SMALL_BASKET_SIZE = 200
MASK_BITS = 4


def find_similar_items(
    rows: DataFrame,
    basket: Sequence[str],
    item_col: str,
    size: int,
    min_shared: int,
    small_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """For each ``item``, return the ``size`` most similar ``other`` items sharing at least ``min_shared`` baskets.

    The result includes ``rank``, the number of ``shared`` baskets and the ``similarity``. Ties go to the smaller item.
    """
    basket_items = materialize(
        merge_copies(rows.select(*basket, col(item_col).alias("item"))),
        "basket-contents",
    )
    items, large_baskets = run_concurrently(
        rows.sparkSession,
        lambda: with_temporary_ids(
            count_by(basket_items, ["item"], "reach").filter(f"reach >= {min_shared}"),
            "code",
        ),
        lambda: materialize(
            count_by(basket_items, basket, "items").filter(f"items > {small_basket}"),
            "large-baskets",
        ),
    )
    members = salted_join(basket_items, items, ["item"])

    if large_baskets.isEmpty():
        pair_counts = _count_small_basket_pairs(members, basket, min_shared)
    else:
        small_members = splittable_join(members, large_baskets, basket, "left_anti")
        small_pair_counts = materialize(
            _count_small_basket_pairs(small_members, basket, 1), "small-pairs"
        )
        large_members = materialize(
            splittable_join(members, _with_basket_bits(large_baskets, basket), basket),
            "large-members",
        )
        thresholds = _rank_by_similarity(
            small_pair_counts.filter(f"shared >= {min_shared}"), items, size
        ).filter(f"rank = {size}")
        item_classes = materialize(
            _classify_items(large_members, thresholds, basket, min_shared), "item-kinds"
        )
        pair_counts = _add_large_basket_pairs(
            small_pair_counts,
            large_members,
            item_classes,
            basket,
            size,
            min_shared,
            small_basket,
        )
    return _rank_by_similarity(pair_counts, items, size)


def _rank_by_similarity(
    pair_counts: DataFrame, items: DataFrame, size: int
) -> DataFrame:
    enriched = splittable_join(pair_counts, items, ["code"])
    enriched = splittable_join(
        enriched, items.toDF("other", "other_reach", "other_code"), ["other_code"]
    )
    scored = enriched.selectExpr(
        "item",
        "other",
        "shared",
        "shared / (reach + other_reach - shared) AS similarity",
    )
    return top_n_per_group(scored, ["item"], "similarity", ["other"], size, "rank")


def _count_small_basket_pairs(
    members: DataFrame, basket: Sequence[str], min_shared: int
) -> DataFrame:
    """Count each unordered pair once and return ``(code, other_code, shared)`` in both directions."""
    baskets = members.groupBy(*basket).agg(
        expr("sort_array(collect_list(code)) AS codes")
    )
    pairs = baskets.selectExpr("codes", "posexplode(codes) AS (place, low)").selectExpr(
        "low", "explode(slice(codes, place + 2, size(codes))) AS high"
    )
    counts = count_by(pairs, ["low", "high"], "shared").filter(
        f"shared >= {min_shared}"
    )
    return counts.selectExpr(
        "stack(2, low, high, high, low) AS (code, other_code)", "shared"
    )


def _with_basket_bits(large_baskets: DataFrame, basket: Sequence[str]) -> DataFrame:
    """Assign a unique ``bit`` to each of the ``MASK_BITS`` largest baskets, and 0 to the rest."""
    largest = top_n_per_group(
        large_baskets, [], "items", basket, MASK_BITS, "place"
    ).select(*basket, "place")
    return large_baskets.join(largest, list(basket), "left").selectExpr(
        *basket, "coalesce(shiftleft(1, place - 1), 0) AS bit"
    )


def _classify_items(
    members: DataFrame, thresholds: DataFrame, basket: Sequence[str], min_shared: int
) -> DataFrame:
    """Return each large-basket item with its ``mask``, its ``class`` and its number of large ``baskets``.

    A candidate from large baskets alone shares at most that many. ``max_reach`` is the highest reach (basket
    count) at which it can match the item's cutoff ``similarity`` in ``thresholds``, or null if none can qualify.
    """
    keys = ", ".join(basket)
    fingerprint = expr(
        f"struct(count(*), bit_xor(xxhash64(1, {keys})), bit_xor(xxhash64(2, {keys}))) AS class"
    )
    item_classes = members.groupBy("code", "item", "reach").agg(
        expr("bit_or(bit) AS mask"), expr("count(*) AS baskets"), fingerprint
    )
    reach_limit = (
        "coalesce(baskets / similarity + baskets - reach + 0.5, double('inf'))"
    )
    return item_classes.join(
        thresholds.select("item", "similarity"), "item", "left"
    ).selectExpr(
        *item_classes.columns,
        f"IF(baskets >= {min_shared} AND {reach_limit} >= baskets, {reach_limit}, NULL) AS max_reach",
    )


def _add_large_basket_pairs(
    small_pair_counts: DataFrame,
    members: DataFrame,
    item_classes: DataFrame,
    basket: Sequence[str],
    size: int,
    min_shared: int,
    tile: int,
) -> DataFrame:
    """Complete the counts from small baskets, and add the pairs that matter and meet in large ones alone."""
    class_lookup = item_classes.select("code", "mask", "class")

    def with_classes(pairs: DataFrame) -> DataFrame:
        enriched = splittable_join(pairs, class_lookup, ["code"], "left")
        return splittable_join(
            enriched,
            class_lookup.toDF("other_code", "other_mask", "other_class"),
            ["other_code"],
            "left",
        )

    classified_members = splittable_join(
        members.filter("bit = 0").select(*basket, "code"), item_classes, ["code"]
    )
    reach_aggs = [
        expr("min(reach) AS least_reach"),
        expr("max(max_reach) AS max_reach"),
    ]
    basket_classes = materialize(
        classified_members.groupBy(*basket, "class", "baskets").agg(*reach_aggs),
        "present-classes",
    )
    candidate_overlaps = materialize(
        _sought_overlaps(
            basket_classes.filter(f"baskets >= {min_shared}"), basket, tile
        ),
        "class-overlaps",
    )
    overlaps = candidate_overlaps.union(
        _count_shared_baskets(with_classes(small_pair_counts), basket_classes, basket)
    ).distinct()

    mask_pairs = members.sparkSession.range(2**MASK_BITS).selectExpr(
        "int(id) AS mask", f"explode(sequence(0, {2**MASK_BITS - 1})) AS other_mask"
    )
    mask_candidates = _pair_with_rarest_items(
        item_classes,
        "mask",
        mask_pairs.filter(f"bit_count(mask & other_mask) >= {min_shared}"),
        size,
    )
    pairs = (
        small_pair_counts.unionByName(mask_candidates)
        .unionByName(
            _pair_with_rarest_items(item_classes, "class", candidate_overlaps, size)
        )
        .groupBy("code", "other_code")
        .agg(expr("sum(shared) AS shared"))
    )
    totals = splittable_join(
        with_classes(pairs), overlaps, ["class", "other_class"], "left"
    ).selectExpr(
        "code",
        "other_code",
        "shared + coalesce(overlap, 0) + coalesce(bit_count(mask & other_mask), 0) AS shared",
    )
    return totals.filter(f"shared >= {min_shared}")


def _pair_with_rarest_items(
    item_classes: DataFrame, kind: str, group_pairs: DataFrame, size: int
) -> DataFrame:
    """Group items by ``kind`` and pair each with the rarest items of every group linked to its own in ``group_pairs``."""
    # For equal overlap, the lowest reach gives the highest similarity. Keep one extra, as it may be the item itself.
    rarest = top_n_per_group(
        item_classes.withColumn("rarity", -col("reach")),
        [kind],
        "rarity",
        ["item"],
        size + 1,
        "rank",
    )
    candidates = rarest.selectExpr(f"{kind} AS other_{kind}", "code AS other_code")
    pairs = splittable_join(
        item_classes,
        splittable_join(group_pairs, candidates, [f"other_{kind}"]),
        [kind],
    )
    return pairs.filter("code <> other_code").selectExpr(
        "code", "other_code", "0L AS shared"
    )


def _sought_overlaps(present: DataFrame, basket: Sequence[str], tile: int) -> DataFrame:
    """Count the baskets each class shares with classes within its ``max_reach``, in tiles of about ``tile`` query classes."""
    query_classes = present.filter("max_reach IS NOT NULL")
    basket_stats = query_classes.groupBy(*basket).agg(
        expr(f"ceil(count(*) / {tile}) AS tiles"), expr("max(max_reach) AS most")
    )
    tiled = splittable_join(query_classes, basket_stats, basket).selectExpr(
        *basket, "class", "max_reach", "pmod(xxhash64(class), tiles) AS tile"
    )
    candidates = splittable_join(present, basket_stats, basket).filter(
        "least_reach <= most"
    )
    replicated = candidates.selectExpr(
        *basket,
        "class AS other_class",
        "least_reach",
        "explode(sequence(0L, tiles - 1)) AS tile",
    )
    matched = tiled.join(replicated, [*basket, "tile"]).filter(
        "least_reach <= max_reach"
    )
    return count_by(matched, ["class", "other_class"], "overlap")


def _count_shared_baskets(
    pairs: DataFrame, present: DataFrame, basket: Sequence[str]
) -> DataFrame:
    """Count the baskets shared by each pair's classes, probing from the class with fewer baskets."""
    basket_classes = present.select(*basket, "class")
    class_pairs = (
        pairs.filter("class <= other_class").select("class", "other_class").distinct()
    )
    candidate_baskets = splittable_join(class_pairs, basket_classes, ["class"])
    shared_baskets = splittable_join(
        candidate_baskets,
        basket_classes.toDF(*basket, "other_class"),
        [*basket, "other_class"],
        "left_semi",
    )
    counts = count_by(shared_baskets, ["class", "other_class"], "overlap")
    return counts.selectExpr(
        "stack(2, class, other_class, other_class, class) AS (class, other_class)",
        "overlap",
    )
