"""End-to-end CLI tests, from raw files to reports."""

from pathlib import Path

import pytest

from playmart.cli import main
from playmart.registry import JOBS
from playmart.warehouse.tables import SONGPLAYS, USERS
from tests.support.compare import assert_same_rows
from tests.support.rows import day, make_log_line, make_song_file, write_delivery


@pytest.fixture
def delivery(tmp_path):
    logs = {
        day(0): [
            make_log_line(),
            make_log_line(userid=2, level="paid"),
            make_log_line(userid=3, song="Unlisted"),
        ]
    }
    return write_delivery(tmp_path / "delivery", logs, [make_song_file()])


@pytest.fixture
def sources(delivery):
    return [
        "--logs",
        delivery.logs,
        "--songs",
        delivery.songs,
        "--mapping",
        delivery.mapping,
    ]


@pytest.fixture
def place(warehouse):
    return ["--warehouse", warehouse.root.uri]


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_cli


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
    assert descriptions["top_songs"] == "The ten most played song titles."


def test_jobs_sql_and_checks_run_on_loaded_warehouse(
    warehouse, place, sources, result_of
):
    assert result_of("reset", *place).count() == 8
    assert main(["load", *place, *sources]) == 0

    star_join_sql = """
        SELECT name, title, weekday, count_if(users.level = 'paid'), count(*)
        FROM songplays JOIN time USING (start_time) JOIN users USING (user_id)
        JOIN artists USING (artist_id) JOIN songs USING (song_id) GROUP BY ALL"""
    assert_same_rows(
        result_of("sql", star_join_sql, *place),
        [("The Examples", "First Song", 1, 1, 2)],
    )
    assert_same_rows(
        result_of("run", "users_by_level", "--data", warehouse.root.uri),
        [("free", 2), ("paid", 1)],
    )
    assert_same_rows(
        result_of("check", "foreign-keys", *place).select(
            "rows_checked", "orphan_rows"
        ),
        [(2, 0)] * 4,
    )


def test_maintenance_removes_duplicates_from_repeated_append(
    warehouse, place, sources, result_of
):
    for _ in range(2):
        assert main(["load", "--append", *place, *sources]) == 0
    assert (
        result_of("check", "primary-keys", *place)
        .filter("table_name = 'users'")
        .count()
        == 3
    )

    for task in ("repair", "merge-users", "compact"):
        assert main(["maintain", task, *place]) == 0

    assert_same_rows(warehouse.read(SONGPLAYS).select("songplay_id"), [(1,), (2,)])
    assert warehouse.read(USERS).count() == 3


def test_staging_and_refresh_run_separately_with_args_file(
    warehouse, place, sources, tmp_path
):
    (tmp_path / "arguments").write_text("\n".join([*place, *sources]))

    assert main(["load", "--stage-only", f"@{tmp_path / 'arguments'}"]) == 0
    assert not warehouse.holds(SONGPLAYS)
    assert main(["refresh", "--resume", "nightly", *place]) == 0
    assert warehouse.read(SONGPLAYS).count() == 2


def test_refresh_uses_events_streamed_from_log_directory(
    warehouse, place, sources, delivery, result_of
):
    assert main(["load", "--stage-only", *place, *sources]) == 0
    Path(delivery.logs, f"{day(1)}-events.json").write_text(make_log_line(userid=4))

    assert (
        main(
            [
                "stream",
                "ingest",
                "users",
                *place,
                "--logs",
                delivery.logs,
                "--mapping",
                delivery.mapping,
            ]
        )
        == 0
    )
    assert main(["refresh", "--streamed", *place]) == 0

    counts_sql = "SELECT (SELECT count(*) FROM streamed_log), count_if(level = 'paid') FROM current_users"
    assert_same_rows(result_of("sql", counts_sql, *place), [(4, 1)])
    assert warehouse.read(SONGPLAYS).count() == 3


def test_match_leaves_plays_unmatched_when_songs_arrive_too_late(
    place, sources, result_of
):
    # The songs arrive today, long after the plays' matching window has expired.
    plays_df = result_of("match", *place, *sources)
    assert_same_rows(
        plays_df.select("userid", "song_id"), [(1, None), (2, None), (3, None)]
    )


def test_merge_is_idempotent_and_delivery_can_be_withdrawn(
    warehouse, place, sources, result_of
):
    assert_same_rows(
        result_of("load", *place, *sources),
        result_of("load", "--merge", *place, *sources),
    )
    assert_same_rows(warehouse.read(SONGPLAYS).select("songplay_id"), [(1,), (2,)])

    nonempty_tables_df = result_of("withdraw", str(day(0)), str(day(0)), *place).filter(
        "rows_written > 0"
    )
    assert_same_rows(
        nonempty_tables_df.select("table_name"),
        [("staging_songs",), ("songs",), ("artists",)],
    )


def test_reports_include_batch_and_streaming_data(
    warehouse, place, sources, tmp_path, result_of
):
    stream_delivery = write_delivery(
        tmp_path / "live",
        {day(1): [make_log_line(userid=4, level="paid", location="Bay, ZZ")]},
        [],
    )
    expected_reports = {
        "top_songs": [("First Song", 3)],
        "top_locations": [("Town, XX", 2), ("Bay, ZZ", 1)],
        "users_by_level": [("free", 2), ("paid", 2)],
    }
    assert main(["load", *place, *sources]) == 0

    stream_command = [
        "stream",
        "star",
        "ingest",
        "--logs",
        stream_delivery.logs,
        "--mapping",
        stream_delivery.mapping,
    ]
    for command in (stream_command, ["refresh", "--streamed"]):
        assert main([*command, *place]) == 0
        for job_name, expected_rows in expected_reports.items():
            assert_same_rows(
                result_of("run", job_name, "--data", warehouse.root.uri), expected_rows
            )


def test_set_option_overrides_job_parameters(small_dir, result_of):
    command = ["run", "time_range_plays", "--data", small_dir]
    hourly_df = result_of(
        *command, "--set", "start=2024-11-04", "--set", "end=2024-11-06T00:00"
    )

    assert_same_rows(hourly_df.select("month", "day").distinct(), [(11, 4), (11, 5)])
    assert main([*command, "--set", "unknown=1"]) == 1


def test_failure_returns_nonzero_exit_code(place, caplog):
    assert main(["refresh", *place]) == 1
    assert "holds no table staging_events" in caplog.text
