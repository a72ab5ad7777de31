"""Tests for column expression helpers."""

from datetime import date, datetime

import pytest

from playmart.functions import calendar, geography, text, vectors
from playmart.functions.numbers import parse_number
from tests.support.rows import make_df


def evaluate_expressions(spark, sql_type, values, *expressions):
    rows = (
        make_df(spark, f"x {sql_type}", [(value,) for value in values])
        .select(*expressions)
        .collect()
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


@pytest.mark.usefixtures("any_cluster")
def test_from_epoch_millis_truncates_to_seconds_in_any_time_zone(spark):
    expected = {
        1_541_106_106_999: datetime(2018, 11, 1, 21, 1, 46),
        4_102_444_800_123: datetime(2100, 1, 1),
        0: datetime(1970, 1, 1),
        2**63 - 1: None,
        None: None,
    }
    assert evaluate_expressions(
        spark, "bigint", expected, calendar.from_epoch_millis("x")
    ) == list(expected.values())


def test_fits_timestamp_matches_convertible_range(spark):
    max_millis = 2**63 // 10**6 * 1000 + 999
    boundary_values = [max_millis, -max_millis, max_millis + 1, -max_millis - 1]
    actual = evaluate_expressions(
        spark,
        "bigint",
        boundary_values,
        calendar.fits_timestamp("x"),
        calendar.from_epoch_millis("x").isNotNull(),
    )
    assert actual == [(True, True), (True, True), (False, False), (False, False)]


@pytest.mark.usefixtures("any_cluster")
def test_utc_date_changes_at_midnight_including_before_epoch(spark):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999: date(1970, 1, 1),
        86_400_000: date(1970, 1, 2),
    }
    assert evaluate_expressions(
        spark, "bigint", expected, calendar.utc_date("x")
    ) == list(expected.values())


@pytest.mark.usefixtures("any_cluster")
def test_calendar_parts_uses_iso_week_calendar_year_and_sunday_as_zero(spark):
    expected = {
        datetime(2018, 12, 30, 23): (23, 30, 52, 12, 2018, 0),
        datetime(2018, 12, 31): (0, 31, 1, 12, 2018, 1),
        datetime(2021, 1, 1, 12): (12, 1, 53, 1, 2021, 5),
    }
    assert evaluate_expressions(
        spark, "timestamp_ntz", expected, *calendar.calendar_parts("x")
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("sql_type", "accepted", "rejected"),
    [
        (
            "int",
            {" 7 ": 7, "7.0": 7, "-7": -7, "1e2": 100},
            ["7.5", "2147483648", "seven", "0x7", "7d", ""],
        ),
        (
            "int",
            {"0.0e-30": 0, "700E-2": 7, ".05e+2": 5, "-0.": 0},
            ["1e-30", "70e-2", "7." + "0" * 30 + "1"],
        ),
        (
            "bigint",
            {"9007199254740993.0": 9007199254740993},
            ["9223372036854775808", "1e400", "1e-999999999"],
        ),
        (
            "double",
            {" 2.5": 2.5, "7": 7.0, "1e-3": 0.001},
            ["NaN", "Infinity", "1e400", "2.5f", "2,5"],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, sql_type, accepted, rejected):
    parsed = evaluate_expressions(
        spark, "string", [*accepted, *rejected], parse_number("x", sql_type)
    )
    assert parsed == [*accepted.values(), *[None] * len(rejected)]


def test_normalize_text_changes_only_case_and_ascii_whitespace(spark):
    expected = {
        " A\t\n B ": "a b",
        "CAFÉ": "café",
        "Cafe\u0301": "cafe\u0301",
        "a\u00a0b": "a\u00a0b",
    }
    assert evaluate_expressions(
        spark, "string", expected, text.normalize_text("x")
    ) == list(expected.values())


def test_extracts_client_and_device_from_user_agent(spark):
    expected = {
        '"Player/1.0 (Phone; System 1) Engine/2"': ("Player", "Phone"),
        " Player /1 ( TV ) x": ("Player", "TV"),
        "Player/1.0 (Pho": ("Player", "unknown"),
        "Play": ("unknown", "unknown"),
        "/ ()": ("unknown", "unknown"),
    }
    actual = evaluate_expressions(
        spark, "string", expected, text.extract_client("x"), text.extract_device("x")
    )
    assert actual == list(expected.values())


def test_floor_to_grid_rounds_down(spark):
    assert evaluate_expressions(
        spark, "double", [-3.5, -10.0, 0.0, 19.9], geography.floor_to_grid("x", 10)
    ) == [-10, -10, 0, 10]


def test_out_of_range_coordinates_return_null(spark):
    positions = evaluate_expressions(
        spark, "double", [90.0, 90.5, None], geography.valid_position("x", "2 * x")
    )
    assert positions == [(90.0, 180.0), None, None]


def test_l2_normalize_scales_nonzero_vectors_to_unit_length(spark):
    normalized = evaluate_expressions(
        spark, "array<double>", [[3.0, -4.0], [0.0, 0.0]], vectors.l2_normalize("x")
    )
    assert normalized == [[0.6, -0.8], [0.0, 0.0]]
