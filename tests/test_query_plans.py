"""Tests for query plan properties that determine performance at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from playmart.analytics import jobs as report_jobs
from playmart.analytics import stored
from playmart.plans import loads, star
from playmart.quality import jobs as quality_jobs
from playmart.session import session_settings
from playmart.sources.inputs import read_staged, table_path
from playmart.sources.json_records import parse_log_lines
from playmart.sources.raw_files import read_log_lines
from playmart.storage import materialize
from playmart.warehouse.layout import prepare_for_write
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, SONGS, TARGET_TABLES, TIME
from tests.support.compare import assert_same_rows
from tests.support.plans import get_executed_plan, get_query_plan
from tests.support.rows import LOG_MAPPING

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    warehouse = Warehouse.scratch(spark)
    loads.refresh(warehouse, read_staged(spark, small_dir))
    return warehouse


@pytest.mark.parametrize("table", TARGET_TABLES, ids=lambda table: table.name)
def test_star_schema_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_dir, table
):
    plan = get_query_plan(star.candidates(table, read_staged(spark, small_dir)))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_songplay_join_pushes_down_page_filter_and_prunes_columns(spark, small_dir):
    plan = get_query_plan(
        star.build_songplay_rows(read_staged(spark, small_dir)), "formatted"
    )
    assert "EqualTo(page,NextSong)" in plan
    assert not re.search("firstname|registration|artist_latitude", plan)


def test_report_level_filter_is_pushed_down_to_events_scan(spark, small_dir):
    assert "EqualTo(level,paid)" in get_query_plan(
        report_jobs.artist_listening_share(spark, small_dir), "formatted"
    )


def test_fact_id_assignment_and_bucketing_use_one_scan_and_two_full_shuffles(
    spark, small_dir
):
    plan = get_executed_plan(
        prepare_for_write(
            SONGPLAYS,
            star.build_songplay_candidates(read_staged(spark, small_dir)),
            buckets=8,
        )
    )
    assert len(re.findall(r"FileScan parquet \[artist#", plan)) == 1
    count_or_song_exchange_pattern = (
        r"hashpartitioning\(_bucket|SinglePartition|.* song#"
    )
    assert (
        len(re.findall(f"- Exchange (?!{count_or_song_exchange_pattern})", plan)) == 2
    )


def test_json_is_parsed_once_despite_downstream_filters(spark, small_dir):
    parsed_df = parse_log_lines(
        read_log_lines(spark, table_path(small_dir, "log_lines")), LOG_MAPPING
    )
    assert (
        get_query_plan(
            parsed_df.filter("reason IS NULL AND page = 'NextSong'"), "formatted"
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize("job", [report_jobs.top_songs, report_jobs.top_locations])
def test_top_n_reports_avoid_global_sort(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        report_jobs.top_songs,
        report_jobs.users_by_level,
        report_jobs.wide_songplays,
        report_jobs.artist_listening_share,
        quality_jobs.orphan_songplays,
        quality_jobs.tolerant_track_matches,
    ],
)
def test_joins_on_unbounded_tables_respect_broadcast_threshold(spark, small_dir, job):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian", get_query_plan(job(spark, small_dir))
        )


def test_bucketed_join_of_plays_and_songs_avoids_shuffle(spark, loaded):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(stored.count_plays_per_song(loaded))
    assert "Join" in plan and "Exchange" not in plan


@pytest.mark.usefixtures("large_cluster")
def test_filters_isolating_skewed_song_ids_are_pushed_down(loaded):
    pushed_filters = re.findall(
        r"PushedFilters: .*",
        get_query_plan(stored.count_plays_per_song(loaded), "formatted"),
    )
    assert len(pushed_filters) == 4 and all(
        re.search(r"(In|EqualTo)\(song_id, ?\[?SO", line) for line in pushed_filters
    )


def test_sql_uses_bucketed_join_unless_song_id_is_skewed(spark, loaded, warehouse):
    query = "SELECT p.*, s.song_id, s.title FROM songplays p JOIN songs s ON p.song_id = s.song_id"
    plays_df = loaded.read(SONGPLAYS)
    songs_df = loaded.read(SONGS)
    hot_key_df = (
        plays_df.orderBy("songplay_id")
        .limit(1)
        .withColumn("songplay_id", expr("explode(sequence(-50000L, -1))"))
    )
    plays_df = materialize(plays_df.unionByName(hot_key_df).repartition(8), "plays")
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    expected_df = plays_df.join(songs_df.select("song_id", "title"), "song_id").select(
        *plays_df.columns, "song_id", "title"
    )
    with session_settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        warehouse.replace(SONGPLAYS, plays_df)
        warehouse.replace(SONGS, songs_df)
        assert "Exchange" not in get_query_plan(loaded.sql(query))
        assert "skew=true" in get_executed_plan(warehouse.sql(query))
        assert_same_rows(warehouse.sql(query).collect(), expected_df.collect())


def test_track_sketches_are_merged_in_two_stages(spark, small_dir):
    plan = get_query_plan(report_jobs.approx_heavy_tracks(spark, small_dir))
    assert plan.count("Exchange") == 2 and "hashpartitioning(part#" in plan


def test_date_range_filter_is_pushed_down_to_time_table_scan(loaded):
    date_range = datetime(2024, 12, 28), datetime(2025, 1, 4)
    plan = get_query_plan(
        stored.compute_hourly_activity(
            loaded.read(TIME), loaded.read(SONGPLAYS), *date_range
        ),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(day,28\)", plan)


def test_warehouse_reports_read_stored_fact_table(spark, loaded):
    files = report_jobs.top_locations(spark, loaded.root.uri).inputFiles()
    assert sorted(files) == sorted(loaded.read(SONGPLAYS).inputFiles())
