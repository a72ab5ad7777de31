"""Tests for the Jaccard similarity join and its count tree index against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from playmart.llm import jobs, near_duplicates
from playmart.llm.count_tree import CountTree
from playmart.llm.jobs_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from playmart.llm.near_duplicates import NearDuplicates
from playmart.llm.ragged import Ragged
from playmart.llm.set_join import SetJoin
from tests.llm.support import (
    ascii_lower,
    documents,
    make_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def compute_shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_links(texts, threshold_percent=80):
    shingles = {text: compute_shingles(text) for text in texts if split_words(text)}
    for left, right in combinations(shingles, 2):
        intersection_size = len(shingles[left] & shingles[right])
        if 100 * intersection_size >= threshold_percent * (
            union_size := len(shingles[left]) + len(shingles[right]) - intersection_size
        ):
            yield left, right, intersection_size, union_size


def brute_force_components(rows):
    component_by_text = {text: {text} for _, text in rows}
    for left, right, _, _ in brute_force_links(component_by_text):
        component_by_text.update(
            dict.fromkeys(
                merged := component_by_text[left] | component_by_text[right], merged
            )
        )
    for doc_id, text in rows:
        member_ids = [
            id_
            for id_, other_text in rows
            if other_text in component_by_text[text] and id_ is not None
        ]
        yield doc_id, len(compute_shingles(text)), (
            min(member_ids, default=None) if split_words(text) else doc_id
        )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Return texts covering near-threshold pairs, transitive matches, a common passage and exact boundary cases."""
    chain_words = generate_prose(2, 300).split()
    boundary_words = generate_prose(3, 15).split()
    texts = [
        apply_random_edits(generate_prose(1, 120), seed, 1 + seed % 4)
        for seed in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 150, 5)]
    texts += [
        f"{generate_prose(4, 70)} {generate_prose(100 + seed, 4 + seed % 20)}"
        for seed in range(60)
    ]
    texts += [" ".join(boundary_words[:length]) for length in (8, 9, 12, 14)]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words more",
        "Éa b",
        "éa b",
        "a " * 50,
        "A a a a a",
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return texts + texts[:10]


@pytest.fixture(scope="module")
def hard_rows():
    return make_edge_case_documents(*make_near_duplicate_texts())


@pytest.fixture(scope="module")
def hard_join(spark, hard_rows):
    return NearDuplicates(documents(spark, hard_rows), max_shard_load=1500)


def test_job_matches_sql(spark, small_dir, large_cluster):
    result_df = jobs.near_duplicate_components(spark, small_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert_matches_sql(result_df, small_dir, NEAR_DUPLICATE_COMPONENTS_SQL)


def test_components_match_brute_force_across_shards(hard_join, hard_rows):
    assert_same_rows(hard_join.components(), brute_force_components(hard_rows))


def test_links_and_exact_duplicates_match_brute_force(hard_join, hard_rows):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(hard_rows)}
    expected_links = [
        (*sorted([first_id_by_text[a], first_id_by_text[b]]), *sizes)
        for a, b, *sizes in brute_force_links(first_id_by_text)
    ]
    assert_same_rows(hard_join.links(), expected_links)
    expected_copies = [
        (doc_id, first_id_by_text[text] if split_words(text) else doc_id)
        for doc_id, text in hard_rows
    ]
    assert_same_rows(hard_join.copies().drop("n_shingles"), expected_copies)


def test_deduplication_keeps_one_row_per_component(spark, hard_join, hard_rows):
    deduplicated_df = hard_join.survivors()
    assert deduplicated_df.columns == documents(spark, []).columns
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            hard_rows, brute_force_components(hard_rows)
        )
        if doc_id == component_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.usefixtures("any_cluster")
def test_unique_texts_skip_shuffle_and_are_kept_despite_id_collisions(
    spark, monkeypatch
):
    grouped_row_counts = []
    original_first_rows = near_duplicates._first_rows
    monkeypatch.setattr(
        near_duplicates,
        "_first_rows",
        lambda docs: grouped_row_counts.append(docs.count())
        or original_first_rows(docs),
    )
    unique_rows = [
        *[(seed, generate_prose(seed, 600)) for seed in range(200)],
        (None, generate_prose(300, 600)),
        (7, None),
        (500, ""),
    ]
    duplicate_rows = [
        (7, generate_prose(3, 600)),
        (None, generate_prose(4, 600)),
        (5, generate_prose(5, 600)),
        (9, apply_random_edits(generate_prose(6, 600), 0, 1)),
    ]
    assert_same_rows(
        NearDuplicates(documents(spark, duplicate_rows + unique_rows))
        .survivors()
        .select("doc_id", "text"),
        unique_rows,
    )
    assert max(grouped_row_counts) < 20


@pytest.mark.parametrize("percent", [30, 100])
def test_custom_similarity_thresholds(spark, percent):
    texts = sorted(set(make_near_duplicate_texts()))[::3] + [
        "Same words",
        "same  words",
    ]
    links_df = NearDuplicates(
        documents(spark, enumerate(texts)), percent, max_shard_load=1500
    ).links()
    assert_same_rows(
        links_df,
        [
            (texts.index(a), texts.index(b), *sizes)
            for a, b, *sizes in brute_force_links(texts, percent)
        ],
    )


def test_large_component_needs_few_cross_shard_comparisons(spark, monkeypatch):
    visit_dfs, original_visits = [], SetJoin._visits
    monkeypatch.setattr(
        SetJoin,
        "_visits",
        lambda *args: visit_dfs.append(original_visits(*args)) or visit_dfs[-1],
    )
    rows = [
        (seed, apply_random_edits(generate_prose(1, 200), seed, 1))
        for seed in range(1500)
    ]
    components_df = NearDuplicates(
        documents(spark, rows), max_shard_load=20_000
    ).components()
    assert {row.component_id for row in components_df.collect()} == {0}
    assert sum(df.count() for df in visit_dfs) < len(rows) / 10


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicates(documents(spark, [])).components().collect() == []


def test_count_tree_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(0)
    base_sets = [
        rng.integers(-(2**63), 2**63, size) for size in rng.integers(5, 400, 60)
    ]
    sets = [
        np.unique([base_set[0], *base_set[rng.random(len(base_set)) < 0.9]])
        for base_set in base_sets
        for _ in range(10)
    ]
    tree = CountTree(
        Ragged.with_lengths(np.concatenate(sets), list(map(len, sets))), 80
    )
    for query in sets[::17]:
        expected = [
            n
            for n, s in enumerate(sets)
            if 5 * len(set(s) & set(query)) >= 4 * len(set(s) | set(query))
        ]
        candidates = tree.candidates(query)
        assert (
            len(candidates) <= 10
            and sorted(tree.verify(query, candidates)[0]) == expected
        )
