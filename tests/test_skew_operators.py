"""Skew-aware operators match their plain Spark equivalents and distribute hot keys across tasks."""

import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from playmart.operators.joins import (
    prefilter_by_keys,
    salted_join,
    split_by_candidate_keys,
    splittable_join,
)
from playmart.operators.latest import get_latest_rows
from playmart.operators.numbering import with_dense_ids
from playmart.operators.ranking import median_per_key, top_n, top_n_per_group
from playmart.operators.sequences import SequenceSpec, with_ranged_running_sums
from playmart.operators.skew import SALT_COLUMN, find_heavy_keys
from playmart.operators.unions import merge_copies, find_new_rows
from playmart.session import session_settings
from tests.support.compare import assert_same_rows
from tests.support.plans import get_executed_plan, get_query_plan
from tests.support.rows import make_df

ORDERED_WINDOW_SQL = "OVER (PARTITION BY key ORDER BY position)"


@pytest.fixture(scope="module")
def readings(spark):
    """Skewed data with about half of the rows on key 0. Positions are unique and span dense and sparse ranges."""
    rng = Random(1)
    positions = rng.sample(range(300), 200) + rng.sample(range(300, 10_000), 100)
    rows = [
        (rng.choice([0, rng.randrange(60)]), position, rng.choice([None, 1, 2, 3]))
        for position in positions
    ]
    return make_df(spark, "key int, position int, value int", rows)


@pytest.mark.usefixtures("any_cluster")
@pytest.mark.parametrize("join", [salted_join, splittable_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, join, how):
    df = make_df(
        spark,
        "key int, value int",
        [(key, n % 7) for n, key in enumerate([0, 1, None] * 40 + [2, 3])],
    )
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(0, "a"), (0, "b"), (2, "c"), (9, "d"), (None, "e")],
    )
    assert_same_rows(join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how))


@pytest.mark.parametrize("join", [salted_join, splittable_join])
def test_mismatched_join_key_types_are_rejected(spark, join):
    with pytest.raises(
        TypeError, match="id is bigint on one side and int on the other"
    ):
        join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("join", [salted_join, splittable_join])
def test_lookup_is_broadcast_only_within_threshold(spark, join):
    df = spark.range(10_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" in get_query_plan(join(df, spark.range(10), ["id"]))
        assert "Broadcast" not in get_query_plan(join(df, spark.range(1000), ["id"]))


def test_prefilter_is_exact_below_broadcast_threshold_and_uses_bloom_filter_above(
    spark,
):
    df = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert prefilter_by_keys(df, spark.range(10)).count() == 10
        candidate_ids = {
            row.id for row in prefilter_by_keys(df, spark.range(1000)).collect()
        }
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) < 1010


@pytest.mark.usefixtures("any_cluster")
def test_split_by_candidate_keys_assigns_each_row_to_exactly_one_output(spark):
    df = make_df(spark, "key bigint", [(1,), (1,), (2,), (3,), (None,)])
    candidates_df, unmatched_df = split_by_candidate_keys(
        df, spark.sql("VALUES 1L, 1L, 3L, 4L AS wanted(key)")
    )
    assert_same_rows(candidates_df, [(1,), (1,), (3,)])
    assert_same_rows(unmatched_df, [(2,), (None,)])


@pytest.mark.usefixtures("large_cluster")
def test_salting_splits_hot_key_below_average_partition_size(spark):
    df = spark.range(24_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")

    hot_keys = find_heavy_keys(df, ["key"])

    assert df.filter(hot_keys.holds_row()).count() == 8_000
    assert (
        hot_keys.scatter(df)
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 24_000 / 8
    )


@pytest.mark.usefixtures("large_cluster")
def test_aqe_splits_skewed_partition_when_lookup_is_aggregated(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, aqe_settings):
        joined_df = splittable_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.selectExpr("max(value)", "max(count)")
        )


@pytest.mark.usefixtures("any_cluster")
def test_latest_rows_keep_ties_and_ignore_nulls(readings):
    with_max_df = readings.withColumn(
        "latest", expr("max(value) OVER (PARTITION BY key)")
    )
    expected_df = with_max_df.filter("value = latest").drop("latest")
    assert_same_rows(
        get_latest_rows(readings, "key", "value").select(*readings.columns), expected_df
    )


@pytest.mark.usefixtures("large_cluster")
@pytest.mark.parametrize("width", [1, 7, 100_000])
def test_sliced_sequences_match_plain_windows(readings, width):
    def add_window_columns(df, sequence):
        lag_lead_df = sequence.with_next(
            sequence.with_previous(df, "before", "value"), "after", "value"
        )
        return sequence.with_running_sums(lag_lead_df, total=col("position"))

    sliced_df = SequenceSpec(
        ["key"], ["position"], expr(f"position div {width}")
    ).apply(readings, add_window_columns)

    window_exprs = (
        f"{function} {ORDERED_WINDOW_SQL}"
        for function in ("lag(value)", "lead(value)", "sum(position)")
    )
    assert_same_rows(sliced_df, readings.selectExpr("*", *window_exprs))


@pytest.mark.parametrize(
    ("keys", "window"),
    [(["key"], ORDERED_WINDOW_SQL), ([], "OVER (ORDER BY position)")],
)
def test_range_partitioned_running_sums_match_plain_window(
    spark, readings, keys, window
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        running_sums_df = with_ranged_running_sums(
            readings, keys, ["position"], total=col("position")
        )
    assert_same_rows(
        running_sums_df, readings.selectExpr("*", f"sum(position) {window}")
    )


def test_group_with_identical_timestamps_is_range_partitioned(spark):
    df = spark.range(800).selectExpr("0 AS key", "0 AS minute", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitioned_df, sequence = SequenceSpec(
            ["key"], ["minute", "id"], col("minute")
        ).in_ranges(df)

    assert (
        partitioned_df.groupBy(sequence.slice_by).count().agg(F.max("count")).first()[0]
        < 200
    )
    assert (
        sequence.with_next(partitioned_df, "next", "id").filter("next = id + 1").count()
        == 799
    )


def test_dense_ids_have_no_gaps_and_skip_excluded_rows(readings):
    numbered_rows = with_dense_ids(
        readings, "id", first=10, where=isnotnull("value")
    ).collect()

    ids = sorted(row.id for row in numbered_rows if row.value is not None)
    assert ids == list(range(10, 10 + len(ids)))
    assert {row.id for row in numbered_rows if row.value is None} == {None}


def test_medians_are_exact_for_odd_and_even_counts_with_duplicates(readings):
    values_df = readings.selectExpr("key", "position div 3 AS value")
    rows = values_df.collect()
    keys = {row.key for row in rows}
    expected = [
        (key, float(statistics.median(row.value for row in rows if row.key == key)))
        for key in keys
    ]
    assert_same_rows(median_per_key(values_df, ["key"], "value", 5, "median"), expected)


def test_top_n_breaks_ties_by_name_ascending_nulls_first(spark):
    df = make_df(
        spark,
        "key int, name string, n int",
        [(1, "b", 5), (1, "a", 5), (1, None, 5), (2, "z", 9)],
    )

    assert [row.name for row in top_n(df, "n", ["name"], 3).collect()] == [
        "z",
        None,
        "a",
    ]
    top_df = top_n_per_group(df, ["key"], "n", ["name"], 2, "rank")
    assert_same_rows(
        top_df.select("key", "rank", "name"), [(1, 1, None), (1, 2, "a"), (2, 1, "z")]
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(readings):
    plan = get_query_plan(top_n_per_group(readings, ["key"], "position", [], 3, "rank"))
    assert Counter(word for word in plan.split() if word in ("Partial", "Final")) == {
        "Partial": 1,
        "Final": 1,
    }


def test_merging_duplicates_preserves_strings_exactly(spark):
    df = make_df(
        spark,
        "name string, n int",
        [("é", 2), ("é", 1), ("e\u0301", 1), ("", 1), (None, 1), (None, 1)],
    )

    assert_same_rows(merge_copies(df), df.distinct())
    assert_same_rows(merge_copies(df, n=F.sum("n")), df.groupBy("name").sum("n"))


def test_find_new_rows_uses_null_safe_equality(spark):
    incoming_df = make_df(
        spark, "a int, b int", [(1, None), (2, None), (2, None), (3, 3)]
    )
    assert_same_rows(
        find_new_rows(incoming_df, make_df(spark, "b int, a int", [(None, 1), (4, 4)])),
        [(2, None), (3, 3)],
    )
