"""Tests for streaming queries with late data, restarts and replayed micro-batches."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from playmart.plans import loads
from playmart.plans.dated_fact import SONGPLAYS_BY_DATE
from playmart.session import session_settings
from playmart.sources.inputs import Staged
from playmart.sources.raw_files import LOG_LINES_SCHEMA, stream_log_lines
from playmart.streaming import loading, monitoring
from playmart.streaming.replay import Feed, replay_sources
from playmart.streaming.runner import StreamRunner
from playmart.streaming.waiting import (
    FIRST_ARRIVALS,
    WAITING_PLAYS,
    BufferedPlayMatcher,
)
from playmart.warehouse.lookups import read_candidate_matches
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, USERS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    LOG_MAPPING,
    day,
    make_event,
    events,
    make_log_line,
    make_epoch_millis,
    make_timestamp,
    song,
    songs,
    write_delivery,
    write_parquet,
)


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, source_dir, schema):
        source_dir.mkdir()
        self._folder, self._schema = source_dir, schema
        self.stream = spark.readStream.schema(schema).parquet(str(source_dir))

    def receive(self, *rows):
        write_parquet(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
            self._schema,
            rows,
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "events", STAGING_EVENTS.schema)


@pytest.fixture
def catch_up(spark, warehouse):
    """Simulate a process restart: start queries from persisted state only and run them to completion."""

    def run(start_queries, *args):
        runner = StreamRunner(Warehouse(spark, warehouse.root.uri))
        start_queries(runner, *args)
        runner.wait()
        return runner

    return run


def delete_last_checkpoint_commit(warehouse):
    """Delete each query's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(urlparse(warehouse.root.uri).path).glob(
        "_streams/*/commits"
    ):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_ingest_stages_or_rejects_each_line_exactly_once(
    spark, warehouse, tmp_path, catch_up
):
    log_source = FileStreamSource(spark, tmp_path / "lines", LOG_LINES_SCHEMA)
    # The malformed line is synthetic test data.
    log_source.receive((day(0), make_log_line()), (day(0), "{cut"), (day(0), " "))
    catch_up(loading.start_log_ingest, log_source.stream, LOG_MAPPING)
    delete_last_checkpoint_commit(warehouse)
    log_source.receive((day(0), make_log_line()))
    catch_up(loading.start_log_ingest, log_source.stream, LOG_MAPPING)

    assert_same_rows(
        loading.read_ingested_events(warehouse),
        events(spark, make_event(), make_event()),
    )
    assert_same_rows(
        loading.read_rejected_lines(warehouse), [(day(0), "{cut", "malformed", None)]
    )


def test_uncommitted_files_from_failed_tasks_are_ignored(
    spark, warehouse, tmp_path, catch_up
):
    log_source = FileStreamSource(spark, tmp_path / "lines", LOG_LINES_SCHEMA)
    log_source.receive((day(0), make_log_line()))
    catch_up(loading.start_log_ingest, log_source.stream, LOG_MAPPING)

    sink_dir = Path(urlparse(warehouse.sink_folder(loading.STREAMED_LOG)).path)
    write_parquet(
        sink_dir / "verdict=loaded" / "uncommitted.parquet",
        STAGING_EVENTS.schema,
        [make_event()],
    )

    assert (
        loading.read_ingested_events(warehouse).count()
        == warehouse.sql("FROM streamed_log SELECT *").count()
        == 1
    )


def test_empty_stream_produces_empty_table(spark, warehouse, tmp_path, catch_up):
    catch_up(
        loading.start_log_ingest,
        FileStreamSource(spark, tmp_path / "lines", LOG_LINES_SCHEMA).stream,
        LOG_MAPPING,
    )

    assert loading.read_ingested_events(warehouse).isEmpty()
    assert warehouse.sql(
        "SELECT ts FROM streamed_log WHERE verdict = 'loaded'"
    ).isEmpty()


def test_fact_table_accepts_very_late_plays_and_drops_duplicates(
    spark, warehouse, inbox, catch_up
):
    catalog_df = songs(spark, song())
    inbox.receive(make_event(location=None))
    catch_up(loading.start_songplays, inbox.stream, catalog_df)
    delete_last_checkpoint_commit(warehouse)
    inbox.receive(
        make_event(location=None, log_day=day(60)),
        make_event(ts=make_epoch_millis(-900)),
    )
    catch_up(loading.start_songplays, inbox.stream, catalog_df)

    assert_same_rows(
        warehouse.read(SONGPLAYS_BY_DATE).select("start_time"),
        [(make_timestamp(),), (make_timestamp(-900),)],
    )


def test_out_of_order_event_does_not_overwrite_newer_user_record(
    warehouse, inbox, catch_up
):
    inbox.receive(make_event(ts=5, gender=None), make_event(userid=2, ts=1))
    catch_up(loading.start_current_users, inbox.stream)
    initial_files = set(warehouse.read(loading.CURRENT_USERS).inputFiles())
    inbox.receive(
        make_event(ts=4, level="paid"), make_event(userid=2, ts=1, level="paid")
    )
    catch_up(loading.start_current_users, inbox.stream)

    assert initial_files < set(warehouse.read(loading.CURRENT_USERS).inputFiles())
    users_df = warehouse.read(loading.CURRENT_USERS).select(
        "user_id", "gender", "level", "last_ts"
    )
    assert_same_rows(users_df, [(1, None, "free", 5), (2, "F", "paid", 1)])
    warehouse.append(loading.CURRENT_USERS, warehouse.read(loading.CURRENT_USERS))
    warehouse.compact_if_doubled(loading.CURRENT_USERS, min_bytes=0)
    assert_same_rows(
        warehouse.sql(
            "SELECT user_id, gender, level, last_ts FROM current_users_changes"
        ),
        users_df,
    )


def test_star_schema_load_is_idempotent_on_batch_replay(
    spark, warehouse, inbox, catch_up
):
    loads.load_staged(
        warehouse, Staged(events(spark, make_event()), songs(spark, song()))
    )
    inbox.receive(make_event(userid=2))
    catch_up(loading.start_star, inbox.stream)
    delete_last_checkpoint_commit(warehouse)
    catch_up(loading.start_star, inbox.stream)

    assert warehouse.read(STAGING_EVENTS).count() == warehouse.read(USERS).count() == 2
    assert_same_rows(
        warehouse.read(SONGPLAYS).select("songplay_id", "user_id"), [(1, 1), (2, 2)]
    )


@pytest.mark.usefixtures("large_cluster")
def test_existing_partitions_are_prefiltered_for_batch_above_broadcast_threshold(
    spark, warehouse
):
    def make_plays(num_rows, day_offset):
        column_exprs = [
            "id AS userid",
            "id AS sessionid",
            "id AS ts",
            "'A' AS artist",
            "'B' AS song",
        ]
        return spark.range(num_rows).selectExpr(
            *column_exprs, f"date'{day(day_offset)}' AS play_date"
        )

    warehouse.append(
        monitoring.TRACK_PLAYS, make_plays(5000, 0).union(make_plays(5000, 1))
    )
    batch_df = make_plays(5000, 9).union(make_plays(3, 0))
    assert (
        read_candidate_matches(
            warehouse, monitoring.TRACK_PLAYS, batch_df, ["userid", "sessionid"]
        ).count()
        == 3
    )


def test_hourly_plays_allow_three_days_of_lateness_and_quarantine_other_events(
    spark, warehouse, inbox, catch_up
):
    future_event = make_event(ts=make_epoch_millis(9000))
    too_late_event = make_event(log_day=day(4))
    null_ts_event = make_event(ts=None)
    inbox.receive(
        make_event(),
        future_event,
        make_event(
            ts=make_epoch_millis(4) - 1, log_day=day(3), level=None, userid=None
        ),
    )
    catch_up(monitoring.start_hourly_plays, inbox.stream)
    delete_last_checkpoint_commit(warehouse)
    inbox.receive(make_event(log_day=day(3)), too_late_event, null_ts_event)
    catch_up(monitoring.start_hourly_plays, inbox.stream)
    inbox.receive(
        make_event(log_day=day(3), song="Other"), make_event(log_day=day(3), userid=2)
    )
    catch_up(monitoring.start_hourly_plays, inbox.stream)

    hourly_plays_df = warehouse.read(monitoring.HOURLY_PLAYS)
    assert_same_rows(
        hourly_plays_df,
        [(make_timestamp(), "free", 3, 2), (make_timestamp(3, hours=23), None, 1, 0)],
    )
    assert_same_rows(
        warehouse.read(monitoring.UNTIMELY_EVENTS),
        events(spark, future_event, too_late_event, null_ts_event),
    )


def test_late_successful_requests_retract_error_alerts(warehouse, inbox, catch_up):
    inbox.receive(*[make_event(status=500)] * 3, *[make_event(status=None)] * 27)
    catch_up(monitoring.start_error_alerts, inbox.stream)
    expected_alerts = [
        (make_timestamp(minutes=minutes), 30, 3) for minutes in (-45, -30, -15, 0)
    ]
    assert_same_rows(warehouse.read(monitoring.ERROR_ALERTS), expected_alerts)

    delete_last_checkpoint_commit(warehouse)
    inbox.receive(make_event(ts=make_epoch_millis(minutes=30), log_day=day(2)))
    catch_up(monitoring.start_error_alerts, inbox.stream)
    assert_same_rows(warehouse.read(monitoring.ERROR_ALERTS), expected_alerts[:2])


def test_late_event_merges_two_visits_and_closed_visits_are_retained(
    warehouse, inbox, catch_up
):
    inbox.receive(
        make_event(),
        make_event(ts=make_epoch_millis(hours=1)),
        make_event(ts=make_epoch_millis(minutes=90) + 1),
    )
    catch_up(monitoring.start_visits, inbox.stream)
    delete_last_checkpoint_commit(warehouse)
    inbox.receive(
        make_event(ts=make_epoch_millis(minutes=30), log_day=day(3), page=None),
        make_event(ts=make_epoch_millis(20), log_day=day(20)),
    )
    catch_up(monitoring.start_visits, inbox.stream)
    inbox.receive(make_event(ts=make_epoch_millis(20), log_day=day(21)))
    runner = catch_up(monitoring.start_visits, inbox.stream)

    isolated_ts = make_epoch_millis(minutes=90) + 1
    open_visit = (1, make_epoch_millis(20), make_epoch_millis(20), 2, 2)
    assert_same_rows(
        monitoring.publish_visits(runner),
        [
            (1, make_epoch_millis(), make_epoch_millis(hours=1), 3, 2),
            (1, isolated_ts, isolated_ts, 1, 1),
            open_visit,
        ],
    )
    assert_same_rows(warehouse.read(monitoring.OPEN_VISITS), [open_visit])


def test_late_plays_update_chart_for_their_event_date(warehouse, inbox, catch_up):
    inbox.receive(
        make_event(song="A"),
        make_event(song="B"),
        make_event(song="C", ts=make_epoch_millis(1)),
    )
    catch_up(monitoring.start_daily_chart, inbox.stream, 1)
    delete_last_checkpoint_commit(warehouse)
    inbox.receive(
        make_event(song="A", log_day=day(50)),
        make_event(song="B", userid=2, log_day=day(50)),
    )
    catch_up(monitoring.start_daily_chart, inbox.stream, 1)

    assert_same_rows(
        warehouse.read(monitoring.DAILY_CHART).drop("artist"),
        [(day(0), 1, "B", 2), (day(1), 1, "C", 1)],
    )


def test_small_batch_merges_correctly_into_large_tables(
    spark, warehouse, inbox, catch_up
):
    def start_queries(runner):
        loading.start_songplays(
            runner,
            inbox.stream,
            songs(spark, song(title="A"), song(title="B"), song(title="C")),
        )
        monitoring.start_daily_chart(runner, inbox.stream, 2)

    history = [
        make_event(song="ABC"[user_id % 3], userid=user_id) for user_id in range(6000)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        inbox.receive(*history)
        catch_up(start_queries)
        inbox.receive(history[2], make_event(song="C", userid=-1))
        catch_up(start_queries)

    assert warehouse.read(SONGPLAYS_BY_DATE).count() == 6001
    chart_df = warehouse.read(monitoring.DAILY_CHART).select(
        "chart_rank", "song", "play_count"
    )
    assert_same_rows(chart_df, [(1, "C", 2001), (2, "A", 2000)])


def test_play_is_buffered_seven_days_and_matched_by_earliest_arrival_then_lowest_song_id(
    spark, warehouse, tmp_path, inbox, catch_up
):
    catalog_source = FileStreamSource(spark, tmp_path / "songs", STAGING_SONGS.schema)

    def start_matcher(runner):
        BufferedPlayMatcher(runner).start(inbox.stream, catalog_source.stream)

    inbox.receive(make_event(), make_event(), make_event(song="Late", userid=2))
    catalog_source.receive(song(song_id="SO9", load_day=day(7)))
    assert BufferedPlayMatcher(catch_up(start_matcher)).settled_plays().isEmpty()

    catalog_source.receive(
        song(song_id="SO5", load_day=day(7)),
        song(load_day=day(8)),
        song(title="Late", load_day=day(8)),
    )
    catch_up(start_matcher)
    delete_last_checkpoint_commit(warehouse)
    inbox.receive(
        make_event(userid=3, log_day=day(90)),
        make_event(song="Never", userid=4, log_day=day(90)),
    )
    matcher = BufferedPlayMatcher(catch_up(start_matcher))
    matcher.close()

    assert_same_rows(
        matcher.settled_plays().select("userid", "song_id", "wait_days"),
        [(1, "SO5", 7), (1, "SO5", 7), (2, None, None), (3, "SO5", 0), (4, None, None)],
    )


def test_plays_are_finalized_with_idle_catalog_without_rewriting_files(
    spark, warehouse, tmp_path, inbox, catch_up
):
    catalog_source = FileStreamSource(spark, tmp_path / "songs", STAGING_SONGS.schema)

    def list_state_files():
        return {
            file
            for table in (FIRST_ARRIVALS, WAITING_PLAYS)
            for file in warehouse.read(table).inputFiles()
        }

    def run_matcher():
        runner = catch_up(
            lambda runner: BufferedPlayMatcher(runner).start(
                inbox.stream, catalog_source.stream
            )
        )
        return BufferedPlayMatcher(runner).settled_plays().select("log_day", "song_id")

    catalog_source.receive(song())
    inbox.receive(
        make_event(log_day=day(1)),
        make_event(song="Never", log_day=day(2)),
        make_event(song="Tardy", log_day=day(3)),
    )
    assert_same_rows(run_matcher(), [(day(1), "SO1")])
    initial_files = list_state_files()
    catalog_source.receive(song(title="Tardy", song_id="SO2"))
    inbox.receive(make_event(log_day=day(10)), make_event(log_day=day(30)))
    assert_same_rows(
        run_matcher(),
        [
            (day(1), "SO1"),
            (day(2), None),
            (day(3), "SO2"),
            (day(10), "SO1"),
            (day(30), "SO1"),
        ],
    )
    assert initial_files < list_state_files()


def test_replay_emits_complete_days_in_order(spark, warehouse):
    runner, batches = StreamRunner(warehouse), []
    source = Feed(
        events(
            spark,
            *(make_event(log_day=day(day_offset)) for day_offset in (9, 0, 5, 0, 5, 7)),
        ),
        "log_day",
    )

    def record_batch_days(batch_df, _):
        batches.append(sorted(row.log_day for row in batch_df.collect()))

    replay_sources(
        runner,
        [source],
        lambda: runner.for_each_batch("days", source.stream, record_batch_days),
        min_deliveries=3,
    )

    assert batches == [[day(0), day(0)], [day(5), day(5)], [day(7), day(9)]]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, catch_up):
    delivery = write_delivery(
        tmp_path / "backlog",
        {day(day_offset): [make_log_line()] for day_offset in range(3)},
        [],
    )
    batch_sizes = []
    lines_df = stream_log_lines(
        spark, delivery.logs, batch_bytes=2 * len(make_log_line())
    )
    catch_up(
        lambda runner: runner.for_each_batch(
            "sizes", lines_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert batch_sizes == [2, 1]


def test_query_failure_stops_other_queries(spark, warehouse, inbox):
    runner = StreamRunner(warehouse, interval="1 second")
    inbox.receive(make_event())
    runner.for_each_batch("sound", inbox.stream, lambda batch_df, _: None)
    runner.for_each_batch("failing", inbox.stream, lambda batch_df, _: 1 / 0)

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        runner.wait()
    assert spark.streams.active == []
