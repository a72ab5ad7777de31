"""A small edge-case dataset with many nulls, duplicates, ties, invalid timestamps and skewed keys.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

from datetime import date
from random import Random

from playmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS
from tests.support.rows import (
    day,
    make_event,
    make_log_line,
    make_epoch_millis,
    make_timestamp,
    song,
    make_song_file,
)

# Covers case, whitespace, NFC and NFD forms, and two characters that UTF-16 would sort in reverse.
NAMES = [
    "Alpha",
    "alpha",
    " Alpha\t Beta ",
    "Alpha Beta",
    "Café",
    "Cafe\u0301",
    "\uff21",
    "\U0001f3b5",
    "a:1",
    "",
]
USER_AGENTS = [
    "A/1 (Phone; S) E/1",
    '"A/2 (Phone) E/1"',
    " B /1 ( TV ; S)",
    "B/1 (cut",
    "no slash (x)",
    "/()",
    "",
]
OTHER_PAGES = [
    "Home",
    "Upgrade",
    "Upgrade",
    "Confirm Upgrade",
    "Confirm Upgrade",
    "Error",
    "nextsong",
]
# Days around a DST transition, a month boundary, the models' cutoff date and a year boundary.
DAY_OFFSETS = [
    -21,
    -2,
    -1,
    0,
    1,
    2,
    7,
    14,
    26,
    27,
    41,
    42,
    54,
    55,
    56,
    57,
    58,
    60,
    61,
    63,
    69,
]
# Replays, and gaps on both sides of the skip threshold and the visit timeout.
EVENT_GAPS_MS = [0, 1, 300, 999, 29_999, 30_000, 200_000, 200_000, 1_800_000, 1_800_001]
OUT_OF_RANGE_TIMESTAMPS = [0, 999, 2**31 * 1000 + 1]

MALFORMED_RECORDS = [
    "",
    " \t",
    "plain text",
    "[1, 2]",
    "[{}]",
    "7",
    '"text"',
    "null",
    "{}",
    "{} {}",
    "{},{}",
    "{}x",
]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    " 7 ",
    "7.0",
    7.0,
    "+7",
    "1e2",
    7.5,
    "seven",
    "NaN",
    2**31,
    2**63,
    True,
    [7],
    {"n": 7},
]


def generate_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    catalog = _generate_song_catalog(rng)
    return {
        "staging_songs": _add_duplicates_and_nulls(rng, catalog, STAGING_SONGS.columns),
        "staging_events": _add_duplicates_and_nulls(
            rng, _generate_events(rng, catalog), STAGING_EVENTS.columns
        ),
        "log_lines": _generate_log_lines(),
        "song_files": _generate_song_files(),
        "prior_users": _generate_prior_users(rng),
        "prior_songplays": _generate_prior_songplays(rng),
    }


def _generate_song_catalog(rng: Random) -> list[dict]:
    rows = [
        song(
            song_id=f"SO{rng.randrange(40)}",
            artist_id=f"AR{rng.randrange(25)}",
            artist_name=rng.choice([*NAMES, f"Band {i}", f"Band {i // 2}"]),
            title=rng.choice([*NAMES, f"Song number {i}", "é" * 150]),
            duration=rng.choice([0.0, 59.5, 60.0, 60.5, 61.0, 4000.25]),
            year=rng.choice([0, 1989, 1990, 2024]),
            artist_location=rng.choice(["", "Port, YY", "port, YY"]),
            artist_latitude=rng.choice([-90.0, -3.5, 0.0, 90.0, 91.0]),
            artist_longitude=rng.choice([-180.0, 9.99, 180.0, 400.0]),
            load_day=rng.choice(
                [date(2024, 10, 14)] * 3 + [day(7), day(8), day(9), day(30), day(62)]
            ),
        )
        for i in range(60)
    ]
    duplicate_recordings = [
        {**row, "song_id": row["song_id"] + "X" * 18, "load_day": day(8)}
        for row in rows[:6]
    ]
    return rows + duplicate_recordings


def _generate_events(rng: Random, catalog: list[dict]) -> list[dict]:
    rows = []
    for _ in range(130):
        user_id, session_id = (
            (1, 1)
            if rng.random() < 0.3
            else (rng.randrange(1, 25), rng.randrange(1, 40))
        )
        day_offset = rng.choice(DAY_OFFSETS)
        event_ts = make_epoch_millis(
            day_offset, hours=rng.choice([0, 5, 12, 23]), minutes=rng.choice([0, 59])
        )
        for item_in_session in sorted(rng.sample(range(14), rng.randrange(1, 12))):
            event_ts += rng.choice(EVENT_GAPS_MS)
            rows.append(
                make_event(
                    **_generate_activity(rng, catalog),
                    userid=user_id,
                    sessionid=session_id,
                    iteminsession=rng.choice(
                        [item_in_session] * 20 + [-1, 70_000, 2**31 - 1]
                    ),
                    ts=(
                        rng.choice(OUT_OF_RANGE_TIMESTAMPS)
                        if rng.random() < 0.01
                        else event_ts
                    ),
                    log_day=day(day_offset + rng.choice([0] * 12 + [-1, 1, 3, 4, 40])),
                    registration=make_epoch_millis(
                        DAY_OFFSETS[user_id % 9] - rng.randrange(2)
                    ),
                    level=rng.choice(
                        ["free"] * 6 + ["paid"] * (user_id % 3 * 3) + ["Paid"]
                    ),
                    gender=rng.choice(["F", "X", "n/a"]),
                    status=rng.choice([200, 200, 307, 400, 500]),
                    location=rng.choice(["Town, XX", "town, XX", "Town, XX ", None]),
                    useragent=USER_AGENTS[session_id % len(USER_AGENTS)],
                )
            )
    redelivered_rows = [{**row, "log_day": day(69)} for row in rng.sample(rows, 30)]
    return [*rows, *redelivered_rows, *[rows[0]] * 200, make_event(userid=99, ts=None)]


def _generate_activity(rng: Random, catalog: list[dict]) -> dict:
    if rng.random() < 0.25:
        return {
            "page": rng.choice(OTHER_PAGES),
            "artist": None,
            "song": None,
            "length": None,
        }
    track = rng.choice(catalog[: rng.choice([1, 6, 6, len(catalog)])])
    return {
        "artist": rng.choice(
            [track["artist_name"]] * 20 + [track["artist_name"].upper()]
        ),
        "song": rng.choice(
            [track["title"]] * 20
            + [track["title"] + "\U0001f3b5", track["title"][2:], "New"]
        ),
        "length": track["duration"] + rng.choice([0] * 20 + [-1, 0.25, 1, 1.5]),
    }


def _add_duplicates_and_nulls(
    rng: Random, rows: list[dict], columns: list[str]
) -> list[dict]:
    """Return the rows shuffled together with exact duplicates and copies with one column set to null."""
    rows_with_nulls = [
        {**rng.choice(rows), column: None}
        for column in columns
        for _ in range(1 + len(rows) // 200)
    ]
    all_rows = [*rows, *rows_with_nulls, *rng.sample(rows, len(rows) // 10)]
    rng.shuffle(all_rows)
    return all_rows


def _generate_log_lines() -> list[tuple]:
    valid_lines = [
        make_log_line(ts=make_epoch_millis(seconds=i), userid=str(i % 3))
        for i in range(6)
    ]
    lines_by_day = {
        day(0): [
            *valid_lines,
            valid_lines[0],
            "",
            make_log_line(userid=""),
            make_log_line(ts=None),
            make_log_line(song="Café", auth=7),
        ],
        day(1): [
            *valid_lines,
            *MALFORMED_RECORDS,
            valid_lines[0][:-9],
            valid_lines[0].replace("userId", "userid"),
        ],
        day(2): [
            make_log_line(**{column: value})
            for column in ("status", "userid", "length")
            for value in EDGE_CASE_NUMBERS
        ],
        day(3): [" "],
        day(4): [
            make_log_line(ts="late", length="long"),
            valid_lines[1].replace("{", '{"extra": {"page": 1}, '),
        ],
    }
    rows = [
        (log_day, line) for log_day, lines in lines_by_day.items() for line in lines
    ]
    return [(3 * i, *row) for i, row in enumerate(rows)]


def _generate_song_files() -> list[tuple]:
    bodies = [
        make_song_file(),
        make_song_file(),
        make_song_file(song_id="SO2 ", artist_id=" AR2  "),
        make_song_file(title=None),
    ]
    bodies += [
        make_song_file(song_id=None),
        make_song_file(title="Padded "),
        make_song_file()[:40],
        *MALFORMED_RECORDS,
    ]
    bodies += [make_song_file(title="Other", year=value) for value in EDGE_CASE_NUMBERS]
    return [(f"songs/{i % 3}/{i}.json", body) for i, body in enumerate(bodies)]


def _generate_prior_users(rng: Random) -> list[tuple]:
    return [
        (
            rng.randrange(10, 35),
            "Ada",
            rng.choice(["Test", "Former"]),
            rng.choice(["F", "X", None]),
            level,
        )
        for level in ["free", "free", "paid"] * 12
    ]


def _generate_prior_songplays(rng: Random) -> list[tuple]:
    plays = [
        (
            make_timestamp(-30, seconds=i),
            rng.choice([12, 12, 13, 500]),
            "free",
            f"SO{rng.randrange(50)}",
        )
        + (f"AR{rng.randrange(30)}", 5, rng.choice(["Town, XX", None]), "A/1")
        for i in range(30)
    ]
    return [(2 * i + 5, *rng.choice(plays)) for i in range(60)]
