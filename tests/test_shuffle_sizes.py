"""Loads and reports keep shuffle bytes per play low and results unchanged when the catalog is too large to broadcast."""

from hashlib import sha256, sha512
from random import Random

import pytest

from playmart.analytics import attributes_sql
from playmart.maintenance import facts, facts_sql
from playmart.operators import sizes
from playmart.operators.codebook import shuffle_with_row_encoding, build_codebook
from playmart.operators.differences import count_row_changes
from playmart.operators.joins import (
    get_hot_key_lookup,
    deduplicate_wide_rows,
    tiered_join,
    find_unmatched_rows,
)
from playmart.operators.unions import merge_copies
from playmart.plans import increments, loads, loads_sql
from playmart.quality import matching_sql
from playmart.registry import JOBS
from playmart.session import session_settings
from playmart.sources.inputs import read_staged
from playmart.storage import materialize
from playmart.streaming import loading_sql
from playmart.warehouse.tables import SONGPLAYS, TARGET_TABLES
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.costs import measure_shuffle_bytes
from tests.support.rows import (
    day,
    make_event,
    make_df,
    make_epoch_millis,
    song,
    make_staged_data,
    write_data_folder,
)

NUM_PLAYS = 20_000
NUM_SONGS = 600


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        yield


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Synthetic plays with long user agents, skewed toward a few songs. Some songs are late, duplicated or missing."""
    rng = Random(1)
    titles = [sha256(bytes(index)).hexdigest()[:30] for index in range(NUM_SONGS + 30)]
    user_agents = [
        sha512(title.encode()).hexdigest() + sha512(title.upper().encode()).hexdigest()
        for title in titles[:400]
    ]
    catalog = [
        song(song_id=f"SO{n}", title=titles[n], load_day=day(-20 if n % 25 else n % 70))
        for n in range(NUM_SONGS)
    ]
    catalog += [
        catalog[1],
        song(song_id="SO2", title=titles[-1]),
        song(song_id=None, title=titles[3]),
    ]

    def make_play(index):
        day_offset = rng.randrange(-20, 65)
        user_id = rng.randrange(len(user_agents))
        title = rng.choice(titles[:40] if index % 10 else titles)
        user_fields = {
            "userid": user_id,
            "useragent": user_agents[user_id],
            "location": rng.choice([None, "Town, XX"]),
        }
        return make_event(
            song=title,
            ts=make_epoch_millis(day_offset, seconds=index),
            log_day=day(day_offset),
            **user_fields,
        )

    log_events = [
        *map(make_play, range(NUM_PLAYS)),
        make_event(song=titles[2]),
        make_event(song=titles[-1]),
        make_event(song=titles[1], ts=None),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("busy"),
        staging_events=log_events + log_events[:99],
        staging_songs=catalog,
    )


def measure_shuffle_bytes_per_play(spark, data_dir, job_name, expected_sql):
    """Check a job's output against the reference SQL and return its shuffle bytes per play."""
    return (
        measure_shuffle_bytes(
            spark,
            lambda: assert_matches_sql(
                JOBS[job_name](spark, data_dir), data_dir, expected_sql
            ),
        )
        / NUM_PLAYS
    )


def test_dictionary_encoding_round_trips_encoded_and_unencoded_strings(spark):
    texts = ["é", "é", "", "", "é", None, "long " * 60, "long " * 60]
    df = make_df(
        spark,
        "text string, n int",
        [(text, n % 3) for n, text in enumerate(texts * 100)],
    )
    codebook = build_codebook(df, ["text"], most=2)

    assert codebook.texts == ("", "é")
    assert_same_rows(codebook.around(df, merge_copies), df.distinct())
    assert_same_rows(
        shuffle_with_row_encoding(df, df.filter("n = 1"), merge_copies), df.distinct()
    )


def test_hot_key_joins_match_plain_joins(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 2 = 0, id % 10, nullif(id, 7)) AS key", "id"
    )
    lookup_df = materialize(
        spark.range(5000).selectExpr(
            "nullif(id % 4000, 5) AS key", "xxhash64(id) AS label"
        ),
        "test",
    )
    hot_lookup_df = get_hot_key_lookup(df, lookup_df, ["key"])

    assert hot_lookup_df.filter("key = 2").count() == 2
    assert_same_rows(
        tiered_join(df, lookup_df, ["key"], hot_lookup_df), df.join(lookup_df, "key")
    )
    unmatched_df = find_unmatched_rows(df, lookup_df.select("key").distinct())
    assert_same_rows(unmatched_df, df.dropna().join(lookup_df, "key", "left_anti"))


def test_songplay_ids_match_with_and_without_encoding(spark, busy_dir):
    rows_with_encoding = JOBS["build_songplays"](spark, busy_dir).collect()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert_same_rows(rows_with_encoding, JOBS["build_songplays"](spark, busy_dir))


def test_load_merge_stream_and_refresh_do_not_shuffle_user_agents(spark, busy_dir):
    assert (
        measure_shuffle_bytes_per_play(
            spark,
            busy_dir,
            "etl_batch_and_stream",
            loading_sql.REPORTS_AFTER_EACH_LOAD_SQL,
        )
        < 470
    )


@pytest.mark.parametrize("by", [None, "day"])
def test_row_changes_count_duplicates_and_distinguish_null_positions(spark, by):
    unchanged = [(day(0), 1, 1), (day(0), 1, 1), (day(1), 2, 2), (None, 3, 3)]
    before = [
        *unchanged,
        (day(1), 2, 2),
        (day(2), 4, None),
        (day(3), 5, 5),
        (None, 6, 6),
    ]
    after = [*unchanged, (day(2), None, 4), (day(4), 5, 5)]
    snapshots = (
        make_df(spark, "day date, one int, other int", rows) for rows in (before, after)
    )
    assert_same_rows(count_row_changes(*snapshots, by), [(8, 4, 2, 6)])


def test_withdrawal_counts_do_not_shuffle_event_log(spark, busy_dir):
    assert (
        measure_shuffle_bytes_per_play(
            spark, busy_dir, "etl_withdraw_delivery", loads_sql.WITHDRAWN_COUNTS_SQL
        )
        < 300
    )


def test_fuzzy_matching_segments_titles_only_in_large_blocks(spark, tmp_path):
    # Synthetic titles: one artist has 40 of equal length, and every other artist has one.
    tracks = [
        (f"Artist {max(n, 39)}", sha256(bytes(n)).hexdigest()) for n in range(2000)
    ]
    catalog = [
        song(song_id=f"SO{n}", artist_name=artist, title=title)
        for n, (artist, title) in enumerate(tracks)
    ]
    log_events = [
        make_event(artist=artist, song=f"X{title[:-1].upper()}")
        for artist, title in tracks
    ] * (NUM_PLAYS // len(tracks))
    data_dir = write_data_folder(
        tmp_path, staging_events=log_events, staging_songs=catalog
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            measure_shuffle_bytes_per_play(
                spark,
                data_dir,
                "tolerant_track_matches",
                matching_sql.FUZZY_MATCHES_SQL,
            )
            < 150
        )


def test_backfill_shuffles_only_plays_of_late_or_missing_songs(spark, busy_dir):
    assert (
        measure_shuffle_bytes_per_play(
            spark, busy_dir, "backfill_late_songs", facts_sql.BACKFILLED_PLAYS_SQL
        )
        < 80
    )


def test_merge_stays_within_shuffle_budget(spark, busy_dir):
    assert (
        measure_shuffle_bytes_per_play(
            spark, busy_dir, "etl_merge_delivery", loads_sql.MERGE_COUNTS_SQL
        )
        < 320
    )


def test_small_delivery_prunes_catalog_to_candidate_songs(spark, busy_dir):
    assert (
        increments.build_combined_catalog(
            read_staged(spark, busy_dir), make_staged_data(spark, [make_event()])
        ).count()
        == 1
    )


def test_repeated_full_loads_stay_within_shuffle_budget(spark, busy_dir):
    assert (
        measure_shuffle_bytes_per_play(
            spark, busy_dir, "reclaim_storage", loads_sql.RETAINED_COUNTS_SQL
        )
        < 240
    )


def test_load_parallelism_scales_with_log_size_without_changing_results(
    spark, warehouse, busy_dir, monkeypatch
):
    def load_and_collect():
        loads.load_staged(warehouse, read_staged(spark, busy_dir))
        file_row_counts = (
            warehouse.read(SONGPLAYS).groupBy("_metadata.file_path").count().collect()
        )
        return [warehouse.read(table).collect() for table in TARGET_TABLES], max(
            row["count"] for row in file_row_counts
        )

    baseline_tables, baseline_max_file_rows = load_and_collect()
    log_bytes = sizes.estimate_size_bytes(loads.stored_staging(warehouse).events)
    num_buckets = warehouse.bucket_count(SONGPLAYS)
    monkeypatch.setattr(
        sizes, "MAX_SORTED_BYTES", log_bytes // (3 * num_buckets), raising=False
    )
    split_tables, split_max_file_rows = load_and_collect()

    assert split_max_file_rows < baseline_max_file_rows / 1.9
    assert warehouse.bucket_count(SONGPLAYS) == num_buckets
    for split_rows, baseline_rows in zip(split_tables, baseline_tables):
        assert_same_rows(split_rows, baseline_rows)


def test_wide_row_deduplication_does_not_shuffle_unique_rows(spark):
    wide_df = spark.range(9000).selectExpr(
        "sha2(string(id % 8900), 512) AS one", "string(NULL) AS other"
    )
    hash_collisions_df = make_df(
        spark,
        "one string, other string",
        [("a", None), (None, "a"), (None, None), (None, None)],
    )
    df = materialize(wide_df.union(hash_collisions_df), "test")

    assert_same_rows(deduplicate_wide_rows(df), df.distinct())
    baseline_bytes = measure_shuffle_bytes(spark, df.distinct().collect)
    assert (
        measure_shuffle_bytes(spark, lambda: deduplicate_wide_rows(df).collect())
        < baseline_bytes / 4
    )


def test_refresh_stays_within_shuffle_budget(spark, busy_dir):
    assert (
        measure_shuffle_bytes_per_play(
            spark, busy_dir, "refresh_star", loads_sql.REFRESH_COUNTS_SQL
        )
        < 230
    )


def test_wide_songplays_are_not_shuffled_for_small_user_dimension(spark, busy_dir):
    assert (
        measure_shuffle_bytes_per_play(
            spark, busy_dir, "wide_songplays", attributes_sql.DENORMALIZED_SONGPLAYS_SQL
        )
        < 80
    )


def test_deduplication_scales_partition_count_with_log_size(
    spark, busy_dir, monkeypatch
):
    captured_dfs = []
    original_distinct = facts.distinct_events
    monkeypatch.setattr(sizes, "MAX_HELD_BYTES", 2**15)
    monkeypatch.setattr(
        facts,
        "distinct_events",
        lambda events: captured_dfs.append(events) or original_distinct(events),
    )

    assert_matches_sql(
        JOBS["dedupe_events"](spark, busy_dir), busy_dir, facts_sql.DISTINCT_EVENTS_SQL
    )

    [events_df], config_key = captured_dfs, "spark.sql.shuffle.partitions"
    num_tasks = min(
        events_df.rdd.getNumPartitions(),
        int(events_df.sparkSession.conf.get(config_key)),
    )
    assert (
        num_tasks
        >= sizes.estimate_size_bytes(events_df) / 2**15
        > int(spark.conf.get(config_key))
    )


def test_append_stays_within_shuffle_budget(spark, busy_dir):
    assert (
        measure_shuffle_bytes_per_play(
            spark, busy_dir, "etl_append_delivery", loads_sql.APPEND_COUNTS_SQL
        )
        < 220
    )
