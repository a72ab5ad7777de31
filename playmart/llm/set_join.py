"""Exact Jaccard similarity self-join over shards, each indexed by a count-vector R-tree.

Each set is assigned to one shard and queries that shard's tree. It probes other shards only where
the prefix filter allows a match: with elements ordered by ascending frequency, similar sets must
share a prefix element (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", WWW 2008). Boilerplate common to many sets sorts last, so it triggers no cross-shard probes.

Sets are co-located with their likely matches, and a cluster too large for one shard is salted across several.
When only connected components are needed, sets already known to be connected are never compared,
so a large cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from playmart.llm.corpus import stored
from playmart.llm.count_tree import GROUP_BITS, CountTree
from playmart.llm.ragged import Ragged
from playmart.llm.tasks import Batches, map_batches
from playmart.operators.components import find_component_roots
from playmart.operators.joins import splittable_join
from playmart.session import get_shuffle_partitions

# Shard load is measured in hashes. Each entry of a set's count vector costs as much as half a hash.
MIN_SHARD_LOAD, MAX_SHARD_LOAD = 2**16, 2**19
_LOAD_PER_SET = 2**GROUP_BITS // 2


class SetJoin:
    """Similarity self-join of materialized ``sets`` with a unique ``node``, a ``size`` and sorted distinct ``hashes``."""

    def __init__(
        self, sets: DataFrame, threshold_pct: int, max_shard_load: int = MAX_SHARD_LOAD
    ) -> None:
        self._sets, self._percent = sets, threshold_pct
        self._prefixes = stored(_prefixes(sets, threshold_pct), "prefixes")
        self._homes = stored(_homes(self._prefixes, max_shard_load), "homes")

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as the nodes ``one`` and ``other`` with their ``overlap``."""
        indexed = self._homes.select("node", "shard", col("node").alias("label"))
        return self._search(indexed, self._visits(indexed), every_pair=True)

    def components(self) -> DataFrame:
        """Map each connected ``node`` to ``root``, the smallest node in its component. Roots themselves are omitted."""
        indexed = self._homes.select("node", "shard", col("node").alias("label"))
        leaders = (
            self._homes.filter("is_split")
            .selectExpr("leader AS node", "shard", "leader AS label")
            .distinct()
        )
        local_roots = find_component_roots(
            self._search(indexed, leaders).select("one", "other")
        )

        labeled = self._homes.join(local_roots, "node", "left").selectExpr(
            "node", "shard", "coalesce(root, node) AS label"
        )
        probes = self._visits(labeled)
        targets = splittable_join(
            labeled, probes.select("shard").distinct(), ["shard"], "left_semi"
        )
        return find_component_roots(
            self._search(targets, probes).select("one", "other").union(local_roots)
        )

    def _visits(self, indexed: DataFrame) -> DataFrame:
        """Find the other shards that each set must probe for matches with a different label.

        For each pair, the set with the less common label probes, so most of a cluster stays in its own shard.
        """
        with_counts = splittable_join(
            indexed, indexed.groupBy("label").count(), ["label"]
        )
        ranked = with_counts.select(
            "node", "shard", struct("count", "label").alias("rank")
        )
        entries = stored(
            self._prefixes.drop("centrality").join(ranked, "node"), "entries"
        )
        bounds = [
            F.max("rank").alias("max_rank"),
            F.min("size").alias("min_size"),
            F.max("reach").alias("max_reach"),
        ]
        can_match = expr("rank < max_rank AND min_size <= reach AND size <= max_reach")

        candidates = splittable_join(
            entries, entries.groupBy("hash").agg(*bounds), ["hash"]
        ).filter(can_match)
        targets = entries.groupBy("hash", col("shard").alias("host")).agg(*bounds)
        probes = (
            splittable_join(candidates.select(entries.columns), targets, ["hash"])
            .filter(can_match)
            .filter("host <> shard")
        )
        return stored(
            probes.selectExpr("node", "host AS shard", "rank.label").distinct(),
            "visits",
        )

    def _search(
        self, indexed: DataFrame, probes: DataFrame, every_pair: bool = False
    ) -> DataFrame:
        """Return edges between labels. Each task indexes one shard at a time in memory and streams its probes."""
        threshold_pct = self._percent

        def search_partition(batches: Batches) -> Batches:
            for (_, is_probe), group in groupby(
                _iter_set_records(batches), attrgetter("shard", "visiting")
            ):
                if not is_probe:
                    group = list(group)
                    shard = _Shard(group, threshold_pct)
                for query in group:
                    matched_labels, overlaps = (
                        shard.partners(query) if every_pair else shard.connect(query)
                    )
                    if len(matched_labels):
                        query_labels = np.full(len(matched_labels), query.label)
                        yield pa.record_batch(
                            {
                                "one": query_labels,
                                "other": matched_labels,
                                "overlap": overlaps,
                            }
                        )

        flagged_probes = probes.withColumn("visiting", lit(True))
        records = (
            indexed.withColumn("visiting", lit(False))
            .unionByName(flagged_probes)
            .join(self._sets, "node")
        )
        ordered = (
            records.repartition("shard")
            .sortWithinPartitions("shard", "visiting", "node")
            .select(*_SetRecord._fields)
        )
        return map_batches(
            ordered, search_partition, "one bigint, other bigint, overlap bigint"
        )


def _prefixes(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: the elements that could be the rarest one it shares with a similar set.

    ``reach`` is the maximum size of such a match. ``centrality`` is high for sets of frequent elements.
    """
    postings = sets.select("node", "size", explode("hashes").alias("hash"))
    shared = splittable_join(
        postings, postings.groupBy("hash").count().filter("count > 1"), ["hash"]
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "hash")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared.withColumns(
        {
            "room": row_number().over(frequency_window).cast("bigint"),
            "holders": F.sum("count").over(full_window),
        }
    )
    return ranked.filter(f"100 * room >= {threshold_pct} * size").selectExpr(
        "node",
        "size",
        "hash",
        f"room * {100 + threshold_pct} div {threshold_pct} - size AS reach",
        "holders / size AS centrality",
    )


def _homes(prefixes: DataFrame, max_shard_load: int) -> DataFrame:
    """Assign a ``shard`` to each set sharing a prefix element, keyed by ``leader``, the most central set it overlaps."""
    hash_stats = prefixes.groupBy("hash").agg(
        expr("max(struct(centrality, node)) AS best"), expr("count(*) AS n")
    )
    by_node = splittable_join(prefixes, hash_stats.filter("n > 1"), ["hash"]).groupBy(
        "node", "size"
    )
    node_leaders = stored(
        by_node.agg(F.max("best")["node"].alias("leader")), "followers"
    )

    load = F.sum(col("size") + _LOAD_PER_SET)
    total_load = node_leaders.agg(load).first()[0] or 0
    shard_load = min(
        max(
            total_load // get_shuffle_partitions(prefixes.sparkSession), MIN_SHARD_LOAD
        ),
        max_shard_load,
    )
    salt_counts = node_leaders.groupBy("leader").agg(
        ceil(load / shard_load).alias("lots")
    )
    shard = pmod(
        F.hash("leader") + pmod(xxhash64("node"), "lots"), total_load // shard_load + 1
    )
    assignments = splittable_join(node_leaders, salt_counts, ["leader"])
    return assignments.select(
        "node", "leader", shard.alias("shard"), expr("lots > 1 AS is_split")
    )


class _SetRecord(NamedTuple):
    shard: int
    visiting: bool
    label: int
    hashes: np.ndarray


def _iter_set_records(batches: Batches) -> Iterator[_SetRecord]:
    for batch in batches:
        hashes = Ragged.from_lists(batch["hashes"])
        for i, fields in enumerate(
            zip(*[column.to_pylist() for column in batch.columns[:-1]])
        ):
            yield _SetRecord(*fields, hashes[i])


class _Shard:
    """A tree index over one shard's sets that tracks which labels have been merged so far."""

    def __init__(self, records: list[_SetRecord], threshold_pct: int) -> None:
        sets = [record.hashes for record in records]
        self._tree = CountTree(
            Ragged.with_lengths(np.concatenate(sets), list(map(len, sets))),
            threshold_pct,
        )
        self._labels = np.array([record.label for record in records])
        # Map each label to a representative row, which always holds the current label of its component.
        self._bearers = {record.label: i for i, record in enumerate(records)}

    def partners(self, query: _SetRecord) -> tuple[np.ndarray, np.ndarray]:
        """Return the labels and overlaps of similar indexed sets whose label is greater than the query's."""
        candidates = self._tree.candidates(query.hashes)
        matches, overlaps = self._tree.verify(
            query.hashes, candidates[self._labels[candidates] > query.label]
        )
        return self._labels[matches], overlaps

    def connect(self, query: _SetRecord) -> tuple[np.ndarray, np.ndarray]:
        """Merge matching components into the query's, returning one label and overlap per newly merged component."""
        label = (
            self._labels[self._bearers[query.label]]
            if query.label in self._bearers
            else query.label
        )
        is_unconnected = self._labels != label
        candidates = (
            self._tree.candidates(query.hashes)
            if is_unconnected.any()
            else np.zeros(0, np.int64)
        )
        matches, overlaps = self._tree.verify(
            query.hashes, candidates[is_unconnected[candidates]]
        )
        matched_labels, first_indices = np.unique(
            self._labels[matches], return_index=True
        )
        if len(matched_labels):
            self._labels[np.isin(self._labels, matched_labels)] = label
            self._bearers[query.label] = matches[0]
        return matched_labels, overlaps[first_indices]
