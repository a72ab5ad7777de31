"""Test graph, set and string operators against brute-force reference implementations."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import arrays_overlap, least, levenshtein, lit

from playmart.analytics import jobs
from playmart.analytics.networks_sql import PLAYED_TRACKS_SQL, TRACK_TRANSITIONS_SQL
from playmart.operators import similarity
from playmart.operators.clustering import with_clusters
from playmart.operators.components import find_component_roots
from playmart.operators.fuzzy import (
    bounded_edit_distance,
    build_probe_keys,
    build_segment_keys,
)
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.pagerank import (
    MIN_ROWS_PER_TASK,
    _build_step_settings,
    pagerank,
)
from playmart.operators.similarity import find_similar_items
from playmart.session import session_settings
from playmart.storage import IterationStore
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.rows import make_df


@pytest.fixture(scope="module")
def word_pairs(spark):
    """Return all pairs of strings up to length seven, over an alphabet of one single-byte and one four-byte character."""
    words = [
        "".join(chars)
        for length in range(8)
        for chars in product("a\U0001f3b5", repeat=length)
    ]
    return make_df(
        spark, "one string, other string", product(words, words)
    ).repartition(4)


def solve_exact_pagerank(nodes, edges):
    """Compute exact PageRank scores by solving the dense linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T,
                [0.15 / len(nodes)] * len(nodes),
            ),
        )
    )


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket int, name string", rows + rows[:5])


def generate_random_baskets(seed, num_items, sizes):
    rng = Random(seed)
    items = [f"item {i}" for i in range(num_items)]
    return [
        set(rng.sample(items[: rng.choice([max(size, 12), num_items])], size))
        for size in sizes
    ]


@pytest.mark.usefixtures("large_cluster")
def test_pagerank_handles_hub_closed_cycles_and_dangling_nodes(spark):
    rng = Random(3)
    weights = {
        (rng.randrange(60), rng.randrange(70)): rng.randrange(1, 9) for _ in range(150)
    }
    weights |= {(0, node): 1 for node in range(1, 80)} | {
        (node, 0): 20 for node in range(1, 50)
    }
    weights |= {(70, 71): 1, (71, 70): 1, (72, 73): 1, (73, 74): 1, (74, 72): 1}
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]

    scores_df = pagerank(
        spark.range(85).toDF("node"),
        make_df(spark, "source bigint, target bigint, weight bigint", edges),
    )

    assert dict(scores_df.collect()) == pytest.approx(
        solve_exact_pagerank(range(85), edges), rel=1e-7
    )


def test_track_pagerank_matches_exact_solution(spark, small_dir):
    tracks = collect_sorted_rows(run_sql(small_dir, PLAYED_TRACKS_SQL))
    transitions = collect_sorted_rows(run_sql(small_dir, TRACK_TRANSITIONS_SQL))

    scores = {
        (row.artist, row.song): row.score
        for row in jobs.track_pagerank(spark, small_dir).collect()
    }

    assert scores == pytest.approx(
        solve_exact_pagerank(tracks, [(row[:2], row[2:], 1) for row in transitions]),
        rel=1e-7,
    )


def test_pagerank_does_not_modify_caller_session_config(spark, monkeypatch):
    observed_values = []
    original_save = IterationStore.save
    config_key = "spark.sql.adaptive.enabled"

    def spy_on_save(store, state_df):
        observed_values.append(
            (spark.conf.get(config_key), state_df.sparkSession.conf.get(config_key))
        )
        return original_save(store, state_df)

    monkeypatch.setattr(IterationStore, "save", spy_on_save)
    edges_df = make_df(
        spark, "source bigint, target bigint, weight bigint", [(0, 1, 1)]
    )
    assert pagerank(spark.range(2).toDF("node"), edges_df).sparkSession is spark
    assert set(observed_values) == {("true", "false")}


def test_pagerank_prefers_one_shuffle_partition_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        settings = _build_step_settings(
            spark.range(10), spark.range(20 * num_cores * MIN_ROWS_PER_TASK)
        )
    assert settings["spark.sql.shuffle.partitions"] == str(num_cores)


def test_pagerank_without_edges_is_uniform(spark):
    scores_df = pagerank(
        spark.range(4).toDF("node"),
        make_df(spark, "source bigint, target bigint, weight bigint", []),
    )
    assert_same_rows(scores_df, [(node, 0.25) for node in range(4)])


@pytest.mark.usefixtures("any_cluster")
def test_finds_connected_components_in_long_chains_and_stars(spark):
    chain = Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (400, 400),
        (501, 500),
        (500, 501),
    ]

    roots_df = find_component_roots(make_df(spark, "one int, other int", edges))

    expected_star_roots = [(node, 200) for node in (*range(201, 260), 300)]
    assert_same_rows(
        roots_df,
        [*((node, 0) for node in range(1, 100)), *expected_star_roots, (501, 500)],
    )


@pytest.mark.usefixtures("large_cluster")
@pytest.mark.parametrize(
    "sizes",
    [
        pytest.param([1, 2, 3, 4, 6] * 20, id="small baskets"),
        pytest.param([60, 55, 40] + [2, 3, 5] * 15, id="a few huge baskets"),
        pytest.param([60] + [7, 9, 14] * 30 + [2, 4] * 10, id="many large baskets"),
    ],
)
def test_similar_items_match_all_pairs_comparison(spark, sizes):
    assert_most_similar_items(spark, generate_random_baskets(11, 60, sizes))


def test_small_basket_neighbors_prune_most_large_basket_pairs(spark, monkeypatch):
    overlap_dfs = []
    original_fn = similarity._sought_overlaps
    monkeypatch.setattr(
        similarity,
        "_sought_overlaps",
        lambda *args: overlap_dfs.append(original_fn(*args)) or overlap_dfs[0],
    )
    rng = Random(3)
    items = [f"item{i:03}" for i in range(300)]
    item_groups = [items[start : start + 5] for start in range(0, 290, 5)]
    large_baskets = [set(rng.sample(items, 120)) for _ in range(20)]

    assert_most_similar_items(
        spark,
        large_baskets
        + [set(rng.sample(group, 4)) for group in item_groups for _ in range(30)],
    )

    total_pairs = len(
        {pair for basket in large_baskets for pair in product(basket, basket)}
    )
    assert 0 < overlap_dfs[0].count() < total_pairs / 10


def assert_most_similar_items(spark, baskets):
    basket_ids_by_item = {
        item: {n for n, basket in enumerate(baskets) if item in basket}
        for item in set().union(*baskets)
    }
    expected = []
    for item, ids in basket_ids_by_item.items():
        jaccard_scores = [
            (other, len(ids & other_ids), len(ids & other_ids) / len(ids | other_ids))
            for other, other_ids in basket_ids_by_item.items()
        ]
        ranked = sorted(
            (row for row in jaccard_scores if row[0] != item and row[1] >= 2),
            key=lambda row: (-row[2], row[0]),
        )
        expected += [(item, rank, *row) for rank, row in enumerate(ranked[:3], start=1)]

    actual_df = find_similar_items(
        make_baskets_df(spark, baskets),
        ["basket"],
        "name",
        3,
        min_shared=2,
        small_basket=6,
    )

    assert_same_rows(
        actual_df.select("item", "rank", "other", "shared", "similarity"), expected
    )


@pytest.mark.usefixtures("large_cluster")
@pytest.mark.parametrize(
    ("min_baskets", "min_share", "needed"),
    [(5, Fraction(1, 100), 5), (2, Fraction(1, 20), 7)],
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, min_baskets, min_share, needed
):
    baskets = generate_random_baskets(13, 30, [30] + [1, 3, 6, 8] * 30)
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (list(itemset), count, count / len(baskets))
        for itemset, count in support_counts.items()
        if count >= needed
    ]

    actual_df = find_frequent_itemsets(
        make_baskets_df(spark, baskets), ["basket"], "name", 4, min_baskets, min_share
    )

    assert any(len(itemset) == 4 for itemset, _, _ in expected)
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize("long_text", [-1, 100], ids=["long", "short"])
def test_bounded_edit_distance_matches_capped_levenshtein(
    word_pairs, max_edits, long_text
):
    full_distance = levenshtein("one", "other")
    bounded_distance = bounded_edit_distance("one", "other", max_edits, long_text)
    assert word_pairs.filter(
        ~bounded_distance.eqNullSafe(least(full_distance, lit(max_edits + 1)))
    ).isEmpty()


@pytest.mark.parametrize("max_edits", [1, 2])
def test_strings_within_max_edits_share_blocking_key(word_pairs, max_edits):
    similar_pairs_df = word_pairs.filter(levenshtein("one", "other") <= max_edits)

    missed_pairs_df = similar_pairs_df.filter(
        ~arrays_overlap(
            build_segment_keys("one", max_edits), build_probe_keys("other", max_edits)
        )
    )

    assert missed_pairs_df.isEmpty()


def test_clustering_leaves_no_empty_clusters_on_skewed_data(spark):
    points = [([0.0, 0.0],)] * 200 + [([0.001 * i, 0.0],) for i in range(1, 4)]
    assignments = (
        with_clusters(
            make_df(spark, "point array<double>", points), "point", 4, "cluster"
        )
        .distinct()
        .collect()
    )
    assert sorted(row.cluster for row in assignments) == [0, 1, 2, 3]
