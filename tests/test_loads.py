"""End-to-end load tests against a warehouse. All corrupt records are synthetic."""

from dataclasses import replace

import pytest

from playmart.plans import jobs, loads, staging
from playmart.plans.journal import LoadJournal
from playmart.sources.inputs import read_staged
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TARGET_TABLES,
    TIME,
    USERS,
    USERS_MAX_TS,
    Table,
    nullable_fields,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    day,
    make_event,
    events,
    make_df,
    make_log_line,
    song,
    make_song_file,
    make_staged_data,
    write_data_folder,
    write_delivery,
)


def test_reset_truncates_only_pipeline_tables_and_records_foreign_keys(
    spark, warehouse
):
    notes = Table("notes", nullable_fields(note="string"))
    warehouse.replace(notes, make_df(spark, notes.schema, [("keep",)]))
    warehouse.replace(STAGING_EVENTS, events(spark, make_event()))

    loads.reset(warehouse)
    loads.reset(warehouse)

    assert_same_rows(
        loads.summarize_load(warehouse), [(table.name, 0, 0) for table in ALL_TABLES]
    )
    assert_same_rows(warehouse.read(notes), [("keep",)])
    properties = dict(warehouse.sql("SHOW TBLPROPERTIES songplays").collect())
    assert properties["foreign_keys"].split(",") == [
        "start_time:time.start_time",
        "user_id:users.user_id",
        "song_id:songs.song_id",
        "artist_id:artists.artist_id",
    ]


def test_json_delivery_populates_all_tables(warehouse, tmp_path):
    logs = {
        day(0): [make_log_line(), make_log_line(userid=""), "{cut"],
        day(1): [make_log_line(userid="2", ts=None)],
    }
    loads.load_delivery(
        warehouse,
        write_delivery(
            tmp_path, logs, [make_song_file(), make_song_file(year="recent")]
        ),
    )

    assert_same_rows(
        loads.summarize_load(warehouse),
        [
            ("staging_events", 3, 1),
            ("staging_songs", 1, 1),
            ("users_max_ts", 1, 1),
            ("users", 1, 0),
            ("songs", 1, 0),
            ("artists", 1, 0),
            ("time", 1, 1),
            ("songplays", 1, 2),
        ],
    )
    rejected_df = warehouse.refused(STAGING_EVENTS).select(
        "file_name", "raw_text", "reason"
    )
    assert_same_rows(rejected_df, [("2024-11-04", "{cut", "malformed")])


def test_strict_load_with_invalid_line_writes_no_target_tables(warehouse, tmp_path):
    delivery = write_delivery(
        tmp_path,
        {day(0): [make_log_line(), make_log_line(status="fine")]},
        [make_song_file()],
    )

    with pytest.raises(
        loads.LoadStepError, match="staging_events refuses rows because of status"
    ):
        loads.load_delivery(warehouse, delivery, strict=True)

    assert not any(warehouse.holds(table) for table in (STAGING_EVENTS, *TARGET_TABLES))


def test_strict_refresh_keeps_steps_committed_before_failure(spark, warehouse):
    with pytest.raises(loads.LoadStepError, match="because of name") as exc_info:
        loads.refresh_strictly(
            warehouse, make_staged_data(spark, [make_event()], [song(artist_name=None)])
        )

    assert exc_info.value.table is ARTISTS
    assert [table for table in TARGET_TABLES if warehouse.holds(table)] == [
        USERS_MAX_TS,
        USERS,
        SONGS,
    ]


def test_strict_refresh_of_valid_rows_commits_every_step(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, staging_events=[make_event()], staging_songs=[song()]
    )
    assert_same_rows(
        jobs.etl_stop_on_null(spark, data_dir).select("status", "row_count"),
        [("committed", 1)] * 6,
    )


@pytest.mark.parametrize("moment", ["before", "during"])
@pytest.mark.parametrize("failing", TARGET_TABLES, ids=lambda table: table.name)
def test_failed_write_aborts_refresh_without_committing(
    spark, warehouse, monkeypatch, failing, moment
):
    started_tables = []
    original_prepare = warehouse.prepare_replace

    def prepare_or_fail(table, candidates):
        started_tables.append(table)
        if table is failing and moment == "before":
            raise OSError("storage is away")
        return original_prepare(
            table,
            (
                candidates.filter("raise_error('lost') IS NULL")
                if table is failing
                else candidates
            ),
        )

    monkeypatch.setattr(warehouse, "prepare_replace", prepare_or_fail)
    with pytest.raises(loads.LoadStepError) as exc_info:
        loads.refresh(warehouse, make_staged_data(spark, [make_event()]))

    assert exc_info.value.table is failing and warehouse.table_names() == []
    assert failing is not USERS_MAX_TS or USERS not in started_tables


def test_fact_table_is_committed_after_all_dimensions(spark, warehouse, monkeypatch):
    commit_order = []
    monkeypatch.setattr(
        warehouse, "commit", lambda change: commit_order.append(change.table_name)
    )
    loads.refresh(warehouse, make_staged_data(spark, [make_event()]))
    assert commit_order == [table.name for table in TARGET_TABLES]


def test_resumed_load_reruns_steps_invalidated_by_reset_or_new_staged_rows(
    spark, warehouse, tmp_path
):
    def resume_and_count_users(data_dir):
        loads.refresh_resumably(
            warehouse, read_staged(spark, data_dir), LoadJournal(warehouse, "nightly")
        )
        return warehouse.read(USERS).count()

    initial_dir = write_data_folder(tmp_path / "one", staging_events=[make_event()])
    assert resume_and_count_users(initial_dir) == 1
    loads.reset(warehouse)
    assert resume_and_count_users(initial_dir) == 1
    assert (
        resume_and_count_users(
            write_data_folder(
                tmp_path / "next", staging_events=[make_event(), make_event(userid=2)]
            )
        )
        == 2
    )


def test_resumed_load_skips_completed_tables(spark, warehouse, monkeypatch):
    staged = make_staged_data(spark, [make_event()])
    original_replace = warehouse.replace

    def fail_on_time_table(table, *args, **kwargs):
        if table is TIME:
            raise OSError("storage is away")
        return original_replace(table, *args, **kwargs)

    monkeypatch.setattr(warehouse, "replace", fail_on_time_table)
    with pytest.raises(loads.LoadStepError, match="Loading time failed"):
        loads.refresh_resumably(warehouse, staged, LoadJournal(warehouse, "nightly"))

    reopened = Warehouse(spark, warehouse.root.uri)
    journal = LoadJournal(reopened, "nightly")
    loads.refresh_resumably(reopened, staged, journal)

    assert list(journal.finished().values()) == [1, 1, 1, 1, 2, 2]
    assert reopened.superseded_folders() == []
    assert reopened.read(SONGPLAYS).count() == 1


def test_staging_rejects_entire_file_with_one_malformed_line(
    spark, warehouse, tmp_path
):
    delivery = write_delivery(
        tmp_path,
        {
            day(0): [make_log_line(), "oops"],
            day(1): [make_log_line(), "", make_log_line()],
        },
        [],
    )

    report_df = staging.stage_valid_log_files(warehouse, delivery)

    assert_same_rows(
        report_df, [(day(0), 2, 1, "failed", 0), (day(1), 2, 0, "loaded", 2)]
    )
    assert_same_rows(
        warehouse.read(STAGING_EVENTS), events(spark, *[make_event(log_day=day(1))] * 2)
    )


def test_over_length_values_reject_file_only_when_widths_are_enforced(
    spark, warehouse, tmp_path
):
    logs = {
        day(0): [make_log_line(song="é" * 128)],
        day(1): [make_log_line(), make_log_line(song="é" * 129, gender="n/a"), "oops"],
    }
    lenient_delivery = write_delivery(
        tmp_path,
        logs,
        [make_song_file(song_id="S" * 19 + " "), make_song_file(song_id="S" * 20)],
    )
    strict_delivery = replace(lenient_delivery, enforce_widths=True)

    reports = [
        staging.stage_valid_files(warehouse, strict_delivery, table)
        for table in (STAGING_EVENTS, STAGING_SONGS)
    ]

    valid_file_row = (1, 0, 0, [], "loaded", 1)
    assert_same_rows(
        reports[0].drop("file_name"),
        [valid_file_row, (3, 1, 1, ["gender", "song"], "failed", 0)],
    )
    assert_same_rows(
        reports[1].drop("file_name"),
        [valid_file_row, (1, 0, 1, ["song_id"], "failed", 0)],
    )
    assert_same_rows(warehouse.read(STAGING_EVENTS).select("song"), [("é" * 128,)])
    assert_same_rows(warehouse.read(STAGING_SONGS).select("song_id"), [("S" * 19,)])
    assert lenient_delivery.parsed_songs(spark).filter("reason IS NOT NULL").isEmpty()


def test_refused_row_report_identifies_table_and_column(spark, tmp_path):
    event_rows = [make_event(), make_event(userid=2, lastname=None, useragent=None)]
    data_dir = write_data_folder(
        tmp_path, staging_events=event_rows, staging_songs=[song(), song(title=None)]
    )

    report = {
        row.table_name: row
        for row in jobs.refused_row_report(spark, data_dir).collect()
    }

    columns = {name: row.column_name for name, row in report.items()}
    assert columns == {
        "users": "last_name",
        "songs": "title",
        "songplays": "user_agent",
    }
    assert (
        report["users"].content
        == '{"user_id":2,"first_name":"Ada","gender":"F","level":"free"}'
    )
