"""Test data generators. All names, titles and malformed records are synthetic."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tunehouse.functions.epoch import (
    DAY_MS,
    MIN_EPOCH_MS,
    HOUR_MS,
    MAX_EPOCH_MS,
    MINUTE_MS,
    midnight_ms,
)
from tunehouse.sources.extract import EVENTS, SONGS
from tunehouse.sources.records import EVENT_KEYS

FIRST_DAY = date(2024, 11, 25)
DAYS = 60

COMBINING_ACCENT = "\N{COMBINING ACUTE ACCENT}"

# The letter sorts before the emoji by code point, but after it by UTF-16 code unit.
WIDE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
EMOJI = "\N{MUSICAL NOTE}"

TITLES = [
    "Rain",
    "rain",
    "Rain ",
    "Rains",
    "Ruin",
    "Café",
    f"Cafe{COMBINING_ACCENT}",
    "",
    "a",
    EMOJI,
    WIDE_LETTER,
    "Night Bus",
]
NAMES = ["Ana", "ana", " Ana", "Bo", "Émile", f"E{COMBINING_ACCENT}mile", "Zed", ""]
PAGES = [
    "Play",
    "Play",
    "Play",
    "Home",
    "Advert",
    "Advert",
    "Upgrade",
    "ConfirmUpgrade",
    "play",
]
USER_AGENTS = [
    '"App/1 (Phone; OS 1)"',
    "App/2 ( Car )",
    "App/3 (; OS)",
    "App/4 (open",
    "plain",
    "x) (TV;(Desk;",
]
BAD_TIMESTAMPS = [0, -1, -999, -1500, 1_733_000_000, 2**63 - 1, -(2**63)]
BAD_TIMESTAMPS += [MIN_EPOCH_MS, MIN_EPOCH_MS - 1, MAX_EPOCH_MS, MAX_EPOCH_MS + 1]

# Times of day at and just past the session timeout and ad attribution window boundaries.
TIMES_OF_DAY = [
    0,
    90_000,
    30 * MINUTE_MS,
    HOUR_MS,
    HOUR_MS + 1,
    90 * MINUTE_MS + 2,
    DAY_MS - 1,
]

_LEGACY_NESTED_PATHS = {
    "location": ("relay", "place"),
    "ts": ("relay", "seen", 0),
    "page": ("relay", "seen", 1, "via"),
}
JSON_PATHS = {
    "log_lines": [(key,) for key in EVENT_KEYS.values()],
    "legacy_log_lines": [
        _LEGACY_NESTED_PATHS.get(column, (key,)) for column, key in EVENT_KEYS.items()
    ],
}
FIELD_MAP = {key: column for column, key in EVENT_KEYS.items() if key != "auth"} | {
    "uid": "user_id",
    "track": "song",
    "it's": "page",
    "appBuild": "app_build",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,0)": pa.decimal128(18, 0),
}


def make_event(**overrides) -> dict:
    """Build a staging event row. `log_date` defaults to FIRST_DAY and all other columns to null."""
    return _make_row(EVENTS, {"log_date": FIRST_DAY, **overrides})


def song(**overrides) -> dict:
    return _make_row(SONGS, {"load_date": FIRST_DAY, **overrides})


def make_events_df(spark, rows):
    return spark.createDataFrame(_to_arrow_table(EVENTS, rows))


def make_edge_case_songs(seed: int = 1) -> list[dict]:
    sample = _make_sampler(seed)
    return [
        song(
            num_songs=sample([1]),
            artist_id=sample([f"A{i}" for i in range(30)] + ["a1", "A" * 21]),
            artist_latitude=sample([-3, 0, 10, 59, -(10**18 - 1)], null_rate=0.3),
            artist_longitude=sample([-10, -11, 179], null_rate=0.3),
            artist_location=sample(["", "Oslo", "oslo"], null_rate=0.3),
            artist_name=sample(NAMES),
            song_id=sample([f"S{i}" for i in range(70)] + ["s1", ""]),
            title=sample(TITLES),
            duration=sample([179, 180, 300, 0]),
            year=sample([0, -5, 1999, 2000, 32767]),
            load_date=FIRST_DAY + timedelta(sample(range(DAYS), null_rate=0)),
        )
        for _ in range(120)
    ]


def make_edge_case_events(seed: int = 2) -> list[dict]:
    sample = _make_sampler(seed)
    rows = []
    for _ in range(1800):
        day = FIRST_DAY + timedelta(
            sample([0, 1, 7, 8, 14, 28, 35, 36, 41, 42, DAYS - 1], null_rate=0)
        )
        ts = midnight_ms(day) + sample(TIMES_OF_DAY, null_rate=0)
        user_id, session_id = sample(
            [
                (1, 1),
                (sample(range(1, 25)), sample(range(1, 4))),
                (sample(range(20, 60)), sample([2**40])),
            ],
            0,
        )
        rows.append(
            make_event(
                artist=sample(
                    NAMES + ["Ana", "Bo", "Ivy", "Jo", "Kit", "Lu", EMOJI, WIDE_LETTER]
                ),
                auth=sample(["member", "guest"]),
                first_name=sample(
                    ["Al", "al", "", "Åsa", EMOJI, WIDE_LETTER], null_rate=0.3
                ),
                gender=sample(["F", "M", "é"]),
                item_in_session=sample(range(3), null_rate=0.2),
                last_name=sample(["Oh", "Ng"]),
                length=sample([179, 180, 180, 182, 183, 300, 0, -1, 10**18 - 1]),
                level=sample(["free", "paid", "Paid"]),
                location=sample(["Oslo, N", "Oslo, N ", "Rome, S"]),
                method=sample(["GET", "PUT"]),
                page=sample(PAGES),
                registration=sample(
                    [midnight_ms(FIRST_DAY) + (user_id or 0) * DAY_MS, 10**17],
                    null_rate=0.5,
                ),
                session_id=session_id,
                song=sample(
                    TITLES + ["Rian", "Night Bux", "ight Bus", "x" * 257],
                    null_rate=0.15,
                ),
                status=sample([200, 399, 400]),
                ts=sample([ts] * 12 + [sample(BAD_TIMESTAMPS)]),
                user_agent=sample(USER_AGENTS),
                user_id=user_id,
                log_date=day
                + timedelta(sample([0, 0, 0, 0, 1, 2, 3, -1], null_rate=0)),
            )
        )
    return (
        rows
        + rows[:20]
        + [row | {"log_date": FIRST_DAY + timedelta(DAYS)} for row in rows[10:60]]
    )


def make_log_line(**overrides) -> str:
    """Build a log line in the standard layout. `overrides` are raw JSON text, so numbers can use any notation."""
    defaults = dict.fromkeys(EVENT_KEYS.values(), "null") | {
        "artist": '"Ana"',
        "length": "180.75",
        "level": '"free"',
        "song": '"Rain"',
        "ts": "1738586061989",
        "userId": '"7"',
    }
    return (
        "{"
        + ", ".join(
            f'"{key}": {value}' for key, value in (defaults | overrides).items()
        )
        + "}"
    )


def make_song_file(**overrides) -> str:
    defaults = {
        "num_songs": 1,
        "artist_id": "A1",
        "artist_latitude": -118.9,
        "artist_longitude": None,
    }
    defaults |= {
        "artist_location": "",
        "artist_name": "Ana",
        "song_id": "S1",
        "title": "Rain",
    }
    defaults |= {"duration": 180.75, "year": 0}
    return json.dumps(defaults | overrides)


NUMBERS = """0 -0 7 7.0 7.50 -7.9 -0.5 1e2 1E+2 1.5e1 1.55e1 15e-1 0e999 1e-400 1e400 32767 32768 -32768 -32769
    1540919166796.0 1.540919166796E12 999999999999999999.9 1000000000000000000 9223372036854775807 9223372036854775808
    -9223372036854775808 218.99999999999999999999999999999999999999999
    123456789012345678901234567890123456789012 9.99E17 1.0E18""".split()
OTHER_VALUES = [
    *(f'"{number}"' for number in NUMBERS),
    *[
        '" 39 "',
        '""',
        '"  "',
        '"abc"',
        '"1 2"',
        '"NaN"',
        '"0x10"',
        '"1d"',
        '"-"',
        '"007"',
        "null",
        "true",
        "false",
    ],
    *[
        "{}",
        "[]",
        '{"a": 1, "b": ["x", {"c": null}]}',
        "[1, 2]",
        '"{}"',
        '"[1]"',
        '":x"',
        '"null"',
        '"true"',
    ],
    *[
        r'"a\"b"',
        r'"a\\"',
        json.dumps("é"),
        r'"tab\t"',
        r'"\", \"ts\": 1"',
        '"é"',
        '"$1"',
    ],
    *['"' + "x" * 256 + '"', '"' + "é" * 129 + '"', r'"\u001f"'],
]
INVALID_JSON_VALUES = [
    "01",
    "+1",
    "1.",
    ".5",
    "NaN",
    "Infinity",
    "tru",
    "truex",
    "1 2",
    "",
    '7"',
]
INVALID_JSON_VALUES += ["'a'", r'"\x"', '"a\tb"', '"open']
NON_OBJECT_TEXTS = ["{bad", "plain text", "[]", "[{}]", "null", "7", '"x"']
NON_OBJECT_TEXTS += ["{}{}", "{} {}", "{},{}", "{} x", "{}]", "{},"]
NON_OBJECT_TEXTS += [
    '{"a":1,}',
    "{a:1}",
    '{"a" 1}',
    '{"a":1}}',
    '{"a":{"b":1}',
    '{}, {"edge":"-"}]}',
    '{"a":1} // note',
]


def make_edge_case_lines() -> list[str]:
    lines = [
        "",
        "   ",
        "\t",
        "{}",
        " {} ",
        *NON_OBJECT_TEXTS,
        make_log_line()[:-1],
        make_log_line() + make_log_line(),
    ]
    for value in NUMBERS + OTHER_VALUES + INVALID_JSON_VALUES:
        lines += [
            make_log_line(**{key: value})
            for key in ("status", "length", "userId", "song", "gender", "extra")
        ]
        lines += [
            f'{{"{key}":{value}}}'
            for key in ("STATUS", "Registration", "sessionid", "SONG", "uid")
        ]
    return lines + [
        '{"userId": 1, "userid": 2}',
        '{"userid": 2, "userId": 1, "uid": 3}',
        '{"userId": 1, "USERID": 2, "userId": "3"}',
        '{"userId": [], "userid": null}',
        '{"user_id": 5, "track": "t", "song": "s", "it\'s": "Home"}',
        r'{"\u0073ong": "escaped key", "": 1}',
        r'{"song": "\u007b}", "ts": "\u0031"}',
        make_log_line().replace(", ", " ", 1),
        make_log_line().replace("}", ",}"),
        '{"nested": {"song": "inner", "ts": 1}}',
    ]


def make_edge_case_song_files() -> list[str]:
    indented = json.dumps(
        json.loads(make_song_file(song_id="S2", title='br}ace "{', duration=180.2)),
        indent=2,
    )
    return [
        *["", " \n", *NON_OBJECT_TEXTS, "{}"],
        *[
            indented,
            indented + "\n" + indented,
            indented + indented[:30],
            indented[:-1],
        ],
        *[make_song_file(), make_song_file()],
        *[
            make_song_file(song_id="S3", duration=180.750001),
            make_song_file(song_id="S4", duration="180.1"),
        ],
        *[
            make_song_file(song_id=song_id, title=title)
            for song_id, title in [("N1", "New"), ("S5", ""), ("S6", "zzz")]
        ],
        *[
            make_song_file(year=year)
            for year in (None, "", "1999", 1999.0, 1999.5, 40000, "soon", [1999], True)
        ],
        *[
            make_song_file(song_id="S" * 21),
            make_song_file(song_id="S" * 21, title=None),
            make_song_file(song_id="S" * 21, year=1.5),
        ],
        *[
            make_song_file(song_id="S7", title=1.50),
            make_song_file(TITLE="Later", song_id="S8"),
            make_song_file(extra={"a": "}"}),
        ],
        make_song_file(song_id="S9", artist_id="A2", artist_name="A feat. B").replace(
            "title", "TITLE"
        ),
    ]


def make_json_paths_file(paths) -> str:
    """Build the contents of a JSONPaths file from paths given as sequences of keys and array indices."""
    return json.dumps(
        {
            "jsonpaths": [
                "$" + "".join(f"[{segment!r}]" for segment in path) for path in paths
            ]
        }
    )


def write_extract(output_dir, events, songs, lines=None, song_files=None) -> str:
    """Write a Parquet extract. Raw log lines and song files default to the edge-case data."""
    lines = make_edge_case_lines() if lines is None else lines
    song_files = make_edge_case_song_files() if song_files is None else song_files
    string_type = pa.string()
    tables = {
        "staging_events": _to_arrow_table(EVENTS, events),
        "staging_songs": _to_arrow_table(SONGS, songs),
        "log_lines": pa.table(
            {
                "path": pa.array(
                    [f"logs/{i // 3 % 5}/{i // 3}.json" for i in range(len(lines))],
                    string_type,
                ),
                "line_no": pa.array([i % 3 + 1 for i in range(len(lines))], pa.int64()),
                "line": pa.array(lines, string_type),
            }
        ),
        "song_files": pa.table(
            {
                "path": pa.array(
                    [f"songs/{i}.json" for i in range(len(song_files))], string_type
                ),
                "content": pa.array(song_files, string_type),
            }
        ),
        "log_field_map": pa.table(
            {"json_key": list(FIELD_MAP), "column_name": list(FIELD_MAP.values())}
        ),
    }
    tables["legacy_log_lines"] = tables["log_lines"].slice(len(lines) // 2)
    tables["log_json_paths"] = pa.table(
        {
            "source": list(JSON_PATHS),
            "content": [make_json_paths_file(paths) for paths in JSON_PATHS.values()],
        }
    )
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def _make_sampler(seed):
    rng = random.Random(seed)
    return lambda values, null_rate=0.05: (
        None if rng.random() < null_rate else rng.choice(values)
    )


def _make_row(table, values) -> dict:
    row = dict.fromkeys(table.columns) | values
    return row | {
        f.name: Decimal(row[f.name])
        for f in table.fields
        if f.decimals == 0 and row[f.name] is not None
    }


def _to_arrow_table(table, rows) -> pa.Table:
    rows_with_ids = [row | {table.identity: 3 * i} for i, row in enumerate(rows)]
    return pa.Table.from_pylist(
        rows_with_ids, pa.schema([(f.name, _ARROW_TYPES[f.type]) for f in table.fields])
    )
