"""Tests for reading and parsing raw deliveries. All corrupt records are synthetic."""

import json
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, struct, to_json

from playmart.sources.inputs import read_events, read_songs
from playmart.sources.json_records import (
    parse_log_lines,
    parse_song_files,
    split_json_path,
)
from playmart.sources.raw_files import (
    LOG_LINES_SCHEMA,
    SONG_FILES_SCHEMA,
    read_log_lines,
    read_log_mapping,
)
from playmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    LOG_KEYS,
    LOG_MAPPING,
    day,
    make_event,
    events,
    make_df,
    make_log_line,
    song,
    make_song_file,
    songs,
    write_delivery,
)


def parse_lines(spark, *lines, **path_overrides):
    raw_df = make_df(spark, LOG_LINES_SCHEMA, [(day(0), line) for line in lines])
    return parse_log_lines(raw_df, {**LOG_MAPPING, **path_overrides}).collect()


def test_events_round_trip_through_json(spark, awkward_dir):
    original_df = read_events(spark, awkward_dir)
    json_col = to_json(
        struct(*(col(column).alias(key) for column, key in LOG_KEYS.items()))
    )

    parsed_df = parse_log_lines(
        original_df.select("log_day", json_col.alias("line")), LOG_MAPPING
    )

    assert_same_rows(
        parsed_df.filter("reason IS NULL").select(*original_df.columns), original_df
    )


def test_songs_round_trip_through_json(spark, awkward_dir):
    original_df = read_songs(spark, awkward_dir).drop("load_day")
    files_df = original_df.select(
        lit("song.json").alias("file_path"), to_json(struct("*")).alias("body")
    )

    assert_same_rows(
        parse_song_files(files_df)
        .filter("reason IS NULL")
        .select(*original_df.columns),
        original_df,
    )


def test_blank_lines_are_skipped(spark):
    assert parse_lines(spark, "", " \t\r") == []


def test_keys_are_case_sensitive_and_unknown_keys_are_ignored(spark):
    [record] = parse_lines(
        spark,
        '{"userid": "x", "Page": "Home", "extra": {"ts": 1}, "corrupt": 1, "sessionId": 4}',
    )
    assert (record.reason, record.userid, record.page, record.ts, record.sessionid) == (
        None,
        None,
        None,
        None,
        4,
    )


def test_numeric_fields_accept_quoted_padded_blank_and_decimal_forms(spark):
    expected = {
        '"7"': 7,
        '" 7 "': 7,
        "7.0": 7,
        "7e0": 7,
        '""': None,
        '"  "': None,
        "null": None,
    }
    expected["9007199254740993.0"] = 9007199254740993

    records = parse_lines(spark, *(f'{{"userId": {value}}}' for value in expected))

    assert [(record.reason, record.userid) for record in records] == [
        (None, value) for value in expected.values()
    ]


def test_string_fields_preserve_text_and_store_other_types_as_json(spark):
    title = ' é\U0001f3b5"\\\n' * 50_000
    [record] = parse_lines(
        spark,
        make_log_line(song=title, artist=1975, auth=True, level=["paid"], page=""),
    )
    assert (record.song, record.page) == (title, "")
    assert (record.artist, record.auth, record.level) == ("1975", "true", '["paid"]')


def test_lines_that_are_not_a_single_json_object_are_malformed(spark):
    lines = [
        '{"ts": 1',
        "text",
        "[]",
        '[{"ts": 1}]',
        "7",
        '"x"',
        "null",
        "{}{}",
        "{},{}",
        "{} x",
        "{},",
        "{}]}",
    ]
    lines += ["{'ts': 1}", "{ts: 1}", '{"ts": 01}', '{"length": NaN}', '{"ts": 1,}']
    lines += [
        f'{{"ts": 1}},{{"playmart_end_of_record":{value}}}]}} junk'
        for value in ("true", 0)
    ]

    records = parse_lines(spark, *lines)

    assert [(r.raw_text, r.reason, r.column_name) for r in records] == [
        (line, "malformed", None) for line in lines
    ]


def test_malformed_detection_matches_python_json_on_fuzzed_records(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = Random(9)
    valid_json = r'{"song": "a\u00e9\"", "ts": 12, "x": [{"y": "\n"}, -1.5e3, null], "userId": "7"}'
    insertions = ["", *'{}[],:"\\ \t\r\f0.e-/x']
    lines = []
    for _ in range(20_000):
        text = valid_json
        for offset in rng.sample(range(len(valid_json) + 1), rng.choice([1, 2])):
            text = (
                text[:offset]
                + rng.choice(insertions)
                + text[offset + rng.choice([0, 1, 3]) :]
            )
        lines.append(text)

    parse_results = zip(lines, parse_lines(spark, *lines), strict=True)

    assert [
        line
        for line, record in parse_results
        if (record.reason == "malformed") == is_json_object(line)
    ] == []


def test_bad_value_error_reports_first_invalid_column_alphabetically(spark):
    expected = {
        '{"userId": "guest", "status": 2.5}': "status",
        '{"itemInSession": 2147483648}': "iteminsession",
        '{"ts": 9223372036854775808}': "ts",
        '{"length": "NaN"}': "length",
        '{"sessionId": true}': "sessionid",
        '{"userId": [1]}': "userid",
        '{"userId": 1e-30}': "userid",
        '{"registration": {"ms": 1}}': "registration",
    }
    actual = [
        (record.reason, record.column_name) for record in parse_lines(spark, *expected)
    ]
    assert actual == [("bad_value", column) for column in expected.values()]


def test_columns_are_extracted_from_mapped_json_paths(spark):
    line = '{"user": {"id": "5", "names": ["Ada", "Test"]}, "PAGE": "Home", "page": "GET", "odd key": 3}'
    path_overrides = {
        "userid": "$.user.id",
        "lastname": "$['user']['names'][1]",
        "page": "$.PAGE",
        "method": "$.page",
    }

    [record] = parse_lines(spark, line, status='$["odd key"]', **path_overrides)

    assert (
        record.userid,
        record.lastname,
        record.page,
        record.method,
        record.status,
    ) == (5, "Test", "Home", "GET", 3)


def test_invalid_json_path_is_rejected():
    with pytest.raises(ValueError, match="Not a JSON path"):
        split_json_path("userId")


def test_trailing_spaces_are_trimmed_only_from_catalog_ids(spark):
    files_df = make_df(
        spark,
        SONG_FILES_SCHEMA,
        [("a.json", make_song_file(song_id=" SO1 ", artist_id="AR1  ", title="A "))],
    )
    assert_same_rows(
        parse_song_files(files_df).select("song_id", "artist_id", "title"),
        [(" SO1", "AR1", "A ")],
    )


def test_json_directories_are_read_recursively(spark, tmp_path):
    logs = {
        day(0): [make_log_line(), "", make_log_line()],
        day(40): [make_log_line(userid="2")],
    }
    delivery = write_delivery(
        tmp_path, logs, [make_song_file(), "", make_song_file(song_id="SO2")]
    )

    assert_same_rows(
        delivery.parsed_logs(spark).select(*STAGING_EVENTS.columns, "log_day"),
        events(
            spark, make_event(), make_event(), make_event(userid=2, log_day=day(40))
        ),
    )
    assert_same_rows(
        delivery.parsed_songs(spark).select(*STAGING_SONGS.columns, "load_day"),
        songs(spark, song(), song(song_id="SO2")),
    )


def test_log_file_path_must_contain_date(spark, tmp_path):
    (tmp_path / "events.json").write_text(make_log_line())
    with pytest.raises(PySparkException, match="No yyyy-MM-dd date"):
        read_log_lines(spark, str(tmp_path)).collect()


def test_mapping_file_accepts_column_names_and_requires_all_columns(spark, tmp_path):
    (tmp_path / "whole.json").write_text(json.dumps(LOG_MAPPING))
    (tmp_path / "partial.json").write_text(json.dumps({"ts": "$.ts"}))

    assert read_log_mapping(spark, str(tmp_path / "whole.json")) == LOG_MAPPING
    with pytest.raises(ValueError, match="no path for artist"):
        read_log_mapping(spark, str(tmp_path / "partial.json"))
