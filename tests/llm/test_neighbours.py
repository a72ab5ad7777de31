"""Tests for the top-k inner product join against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import jobs, neighbours
from playmart.llm.jobs_sql import TOP_INNER_PRODUCTS_SQL
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        products = [
            (sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        ranked = sorted(
            (-max(min(product, 2**63 - 1), -(2**63)), id_) for product, id_ in products
        )
        yield from [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(ranked[:k], start=1)
        ]


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 4))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(12, size=count)] + rng.normal(0, 3, (count, 4))
    return list(enumerate(vectors.astype(int).tolist()))


def test_job_matches_sql(spark, small_dir):
    result_df = jobs.nearest_vectors(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_sql(result_df, small_dir, TOP_INNER_PRODUCTS_SQL)


def test_bounds_prune_blocks_without_changing_results(spark, monkeypatch):
    plans = []
    make_plan = neighbours._BlockJoinPlan.of
    monkeypatch.setattr(
        neighbours._BlockJoinPlan,
        "of",
        lambda *args: plans.append(make_plan(*args)) or plans[0],
    )
    rows = generate_clustered_vectors(1500)
    result_df = neighbours.find_top_inner_products(
        make_vectors_df(spark, rows[::3]),
        make_vectors_df(spark, rows),
        3,
        block_rows=50,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::3], rows, 3))

    batch = pa.record_batch(
        {"vector": [vector for _, vector in rows], "draw": range(len(rows))}
    )
    routed_count = sum(
        len(selected) for selected, _ in plans[0].route_candidates(batch)
    )
    assert len(plans[0].slices) == 10 and routed_count < 5 * len(rows)


def test_handles_ties_zeros_unequal_lengths_nulls_and_duplicates(spark):
    rng = np.random.default_rng(2)
    rows = [
        (id_, [4, 4, 4] if id_ % 3 == 0 else rng.integers(-5, 6, 3).tolist())
        for id_ in range(300)
    ]
    rows += [
        (300, [0, 0, 0]),
        (301, []),
        (302, [9]),
        (303, [1, 1, 1, 50, 2]),
        (-7, [4, 4, 4]),
    ]
    ignored_rows = [(400, None), (401, [1, None, 3]), (None, [99, 99, 99]), *rows[:20]]
    queries = rows[-60:]
    result_df = neighbours.find_top_inner_products(
        make_vectors_df(spark, queries * 2),
        make_vectors_df(spark, rows + ignored_rows),
        5,
        block_rows=16,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


def test_fewer_than_k_candidates_and_scores_exceeding_double_precision_and_long_range(
    spark,
):
    rows = [
        (1, [2**31 + 1, 3]),
        (2, [2**31 - 1, 1]),
        (3, [2**62, 0]),
        (4, [-(2**62), 1]),
    ]
    result_df = neighbours.find_top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows, 5))


@pytest.mark.parametrize(
    "queries, candidates", [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_no_eligible_candidates_returns_no_rows(spark, queries, candidates):
    result_df = neighbours.find_top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, candidates), 5
    )
    assert (
        result_df.columns == ["query_id", "rank", "id", "score"] and result_df.isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 1e300], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<double>"
    )
    actual = [
        row[0] for row in vectors_df.select(neighbours.quantize("v", 256)).collect()
    ]
    assert actual == [[128, -1, 2**63 - 1], [], None, None, None, None]
