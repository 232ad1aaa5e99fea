"""Tests for raw JSON loads and audits against a pure Python reference implementation. All records are synthetic."""

import gzip
import json
import random
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import made_up, plain_json
from tests.compare import assert_rows_equal, read_input_rows, get_query_plan
from tunehouse.audits import queries as audits
from tunehouse.schema import EVENT_REJECTS, SONG_REJECTS, STAGING_EVENTS, STAGING_SONGS
from tunehouse.session import configured
from tunehouse.sources import files, loads, queries, records
from tunehouse.sources.json_paths import InvalidPaths, read_json_paths
from tunehouse.warehouse import Warehouse


@pytest.fixture(scope="module")
def raw(tmp_path_factory, sample_extract):
    """Build an extract of raw sample records, edge cases, and randomly corrupted copies of the edge cases."""
    rng = random.Random(5)

    def corrupt(text):
        pos = rng.randrange(len(text) + 1)
        noise = rng.choice(['"', "\\", "{", "}", "[", "]", ",", ":", " ", "1", "e", ""])
        return text[:pos] + noise + text[pos + rng.randrange(2) :]

    lines = made_up.make_edge_case_lines() + [
        corrupt(line) for line in made_up.make_edge_case_lines() * 3
    ]
    contents = made_up.make_edge_case_song_files() + [
        corrupt(content) for content in made_up.make_edge_case_song_files() * 20
    ]
    lines += [made_up.make_log_line(song=json.dumps(made_up.EMOJI))]
    lines += [row["line"] for row in read_input_rows(sample_extract, "log_lines")]
    relays = [
        '{"place": ":x", "seen": [1.50e1, {"via": 1.50}], "Place": "other"}',
        '{"place": "a", "place": true, "seen": [" 7 ", {"via": "[b]", "via": "{c\\": 1"}]}',
        '{"place": {}, "seen": []}',
        '{"seen": [[1]]}',
        '{"seen": {"0": 1}, "place": null}',
        '"{\\"place\\": \\"text\\"}"',
        '{"seen": [01]}',
        '{"seen": [null, ["via"]], 5: 1}',
        '["place"]',
    ]
    relay_lines = [
        made_up.make_log_line(relay=relay)
        for relay in relays + [corrupt(relay) for relay in relays * 20]
    ]
    lines += (
        relay_lines
        + [row["line"] for row in read_input_rows(sample_extract, "legacy_log_lines")][
            ::10
        ]
    )
    contents += [
        row["content"] for row in read_input_rows(sample_extract, "song_files")
    ]
    return made_up.write_extract(
        tmp_path_factory.mktemp("raw"), [], [], lines, contents
    )


def read_log_lines(data_dir):
    return [row["line"] for row in read_input_rows(data_dir, "log_lines")]


def read_song_file_contents(data_dir):
    return [row["content"] for row in read_input_rows(data_dir, "song_files")]


def get_rejected_lines(data_dir):
    return [
        (row["path"], row["line_no"], reason, row["line"])
        for row in read_input_rows(data_dir, "log_lines")
        if row["line"].strip()
        and isinstance(reason := plain_json.load(row["line"], STAGING_EVENTS), str)
    ]


def write_files(folder, file_contents):
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def test_events_are_staged_with_unique_ids(spark, raw):
    staged_df = queries.load_staging_events(spark, raw)
    assert_rows_equal(
        staged_df.drop("staging_event_id"),
        plain_json.load_valid_rows(read_log_lines(raw), STAGING_EVENTS),
    )
    assert (
        staged_df.filter("staging_event_id >= 0")
        .select("staging_event_id")
        .distinct()
        .count()
        == staged_df.count()
    )


def test_songs_are_staged(spark, raw):
    staged_df = queries.load_staging_songs(spark, raw).drop("staging_song_id")
    assert_rows_equal(
        staged_df,
        plain_json.load_valid_rows(read_song_file_contents(raw), STAGING_SONGS),
    )


def test_field_map_selects_keys_to_load(spark, raw):
    expected = plain_json.load_valid_rows(
        read_log_lines(raw), STAGING_EVENTS, made_up.FIELD_MAP
    )
    assert_rows_equal(queries.load_events_mapped(spark, raw), expected)


@pytest.mark.parametrize(
    "field_map",
    [{}, {"song": "song", "SONG": "page", "a`b.c": "ts"}],
    ids=["empty", "odd-keys"],
)
def test_parse_events_handles_edge_case_field_maps(spark, field_map):
    lines = [
        *made_up.make_edge_case_lines(),
        '{"song": "low", "SONG": "up", "a`b.c": 5}',
        '{"song": "low", "a`b.c": 5}',
    ]
    parsed_df = records.parse_events(
        spark.createDataFrame(pa.table({"line": lines})), field_map
    )
    expected = plain_json.load_valid_rows(lines, STAGING_EVENTS, field_map)
    assert_rows_equal(
        records.filter_accepted(parsed_df).select(STAGING_EVENTS.data_columns), expected
    )


def test_bad_lines_are_quarantined_with_reason(spark, raw):
    assert_rows_equal(queries.load_events_rejects(spark, raw), get_rejected_lines(raw))


def test_bad_song_files_are_quarantined_with_reason(spark, raw):
    expected = [
        (row["path"], reason, row["content"])
        for row in read_input_rows(raw, "song_files")
        if isinstance(reason := plain_json.load(row["content"], STAGING_SONGS), str)
    ]
    assert {reason for _, reason, _ in expected} == {
        "malformed",
        "bad_value",
        "too_long",
        "missing_required",
    }
    assert_rows_equal(queries.load_songs_rejects(spark, raw), expected)


def test_strict_load_aborts_only_files_with_bad_lines(spark, raw, any_plans):
    line_counts, rejects = Counter(), {}
    for row in read_input_rows(raw, "log_lines"):
        line_counts[row["path"]] += bool(row["line"].strip())
    for path, line_no, *_ in get_rejected_lines(raw):
        rejects.setdefault(path, []).append(line_no)
    expected = [
        (
            path,
            count,
            *(
                (len(rejects[path]), min(rejects[path]), "aborted", 0)
                if path in rejects
                else (0, None, "loaded", count)
            ),
        )
        for path, count in line_counts.items()
    ]
    assert_rows_equal(queries.load_events_strict(spark, raw), expected)


def test_load_audit_accounts_for_every_record(spark, raw):
    sources = {
        "events": (
            [line for line in read_log_lines(raw) if line.strip()],
            STAGING_EVENTS,
        ),
        "songs": (read_song_file_contents(raw), STAGING_SONGS),
    }
    counts = Counter(
        (
            source,
            (
                outcome
                if isinstance(outcome := plain_json.load(text, table), str)
                else "staged"
            ),
        )
        for source, (texts, table) in sources.items()
        for text in texts
    )
    expected = [
        (*group, count, count / len(sources[group[0]][0]))
        for group, count in counts.items()
    ]
    assert_rows_equal(audits.load_audit(spark, raw), expected)


def test_smallint_range(spark, raw):
    def classify_value(value):
        try:
            number = plain_json.number(value)
        except ValueError:
            return "not_whole"
        if number is None:
            return "missing"
        return (
            "not_whole"
            if number.denominator > 1
            else "in_range" if -32768 <= number <= 32767 else "out_of_range"
        )

    def profile_field(field, texts):
        objects = [
            pairs for pairs in map(plain_json.members, texts) if pairs is not None
        ]
        counts = Counter(
            classify_value(
                {key.lower(): value for key, value in pairs}.get(field.lower())
            )
            for pairs in objects
        )
        return (
            field,
            counts["missing"],
            counts["in_range"],
            counts["out_of_range"],
            counts["not_whole"],
        )

    expected = [
        profile_field(field, read_log_lines(raw))
        for field in ("itemInSession", "sessionId", "status", "userId")
    ]
    assert_rows_equal(
        audits.smallint_range(spark, raw),
        [*expected, profile_field("year", read_song_file_contents(raw))],
    )


def test_json_key_drift_counts_keys_by_type(spark, raw):
    sources = {
        "events": (
            read_log_lines(raw),
            {name.replace("_", ""): name for name in STAGING_EVENTS.data_columns},
        ),
        "songs": (
            read_song_file_contents(raw),
            {name: name for name in STAGING_SONGS.data_columns},
        ),
    }
    counts = Counter(
        (source, key, plain_json.type_name(value), columns.get(key.lower()))
        for source, (texts, columns) in sources.items()
        for text in texts
        for key, value in dict(plain_json.members(text) or ()).items()
    )
    assert_rows_equal(
        audits.json_key_drift(spark, raw),
        [(*group[:3], count, group[3]) for group, count in counts.items()],
    )


def test_audit_flags_song_files_that_are_not_a_single_json_object(spark, raw):
    scans = [
        (row["path"], *plain_json.count_leading_objects(row["content"]))
        for row in read_input_rows(raw, "song_files")
    ]
    assert_rows_equal(
        audits.song_file_object_audit(spark, raw),
        [scan for scan in scans if scan[1:] != (1, False)],
    )


def test_large_song_file_is_scanned_in_linear_time(spark, tmp_path):
    content = json.dumps({"parts": [{"k": "v"}] * 400_000})
    data_dir = made_up.write_extract(tmp_path, [], [], [], [content * 2 + "{"])
    assert_rows_equal(
        audits.song_file_object_audit(spark, data_dir), [("songs/0.json", 2, True)]
    )


def test_duration_precision_effect(spark, raw):
    def count_plays(scale):
        events = plain_json.load_valid_rows(
            read_log_lines(raw), STAGING_EVENTS.with_decimals(scale)
        )
        event_counts = Counter(
            (event["song"], event["artist"], event["length"]) for event in events
        )
        staged_songs = plain_json.load_valid_rows(
            read_song_file_contents(raw), STAGING_SONGS.with_decimals(scale)
        )
        artist_names = dict(
            sorted(
                ((row["artist_id"], row["artist_name"]) for row in staged_songs),
                reverse=True,
            )
        )
        song_records = [
            (r["song_id"], (r["title"], r["artist_id"], r["year"], r["duration"]))
            for r in staged_songs
        ]
        songs = dict(sorted(song_records, reverse=True))
        return {
            song: event_counts[title, artist_names[artist], length]
            for song, (title, artist, _, length) in songs.items()
        }

    truncated = count_plays(0)
    precise = count_plays(5)
    assert truncated != precise
    expected = [
        (song, truncated[song], precise[song])
        for song in truncated
        if truncated[song] or precise[song]
    ]
    assert_rows_equal(audits.duration_precision_effect(spark, raw), expected)


def test_numbers_are_truncated_toward_zero_and_text_is_preserved(spark):
    line = made_up.make_log_line(
        length="218.93179",
        registration="1.540919166796E12",
        userId='" 39 "',
        song="1.50",
        status='""',
    )
    row = records.parse_events(spark.createDataFrame([(line,)], "line string")).first()
    assert (row.length, row.registration, row.user_id, row.song, row.status) == (
        218,
        1540919166796,
        39,
        "1.50",
        None,
    )
    songs_df = spark.createDataFrame([(made_up.make_song_file(),)], "content string")
    assert records.parse_songs(songs_df).first().artist_latitude == -118
    assert records.parse_songs(songs_df, decimals=1).first().duration == Decimal(
        "180.7"
    )


def test_narrow_ids_reject_smallint_overflow(spark):
    lines_df = spark.createDataFrame(
        [
            (made_up.make_log_line(sessionId=session_id),)
            for session_id in (32767, 32768)
        ],
        "line string",
    )
    assert_rows_equal(
        records.parse_events(lines_df, wide_ids=False).select("reason"),
        [(None,), ("bad_value",)],
    )


def test_long_records_are_parsed_without_truncation(spark):
    long_title = json.dumps('ab"' * 200_000)
    long_extra = json.dumps([{"k": "v"}] * 50_000)
    lines = [
        made_up.make_log_line(song=long_title),
        made_up.make_log_line(extra=long_extra),
    ]
    parsed_df = records.parse_events(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    assert_rows_equal(parsed_df.select("reason"), [("too_long",), (None,)])


def test_logs_are_read_recursively_with_correct_line_numbers(
    spark, tmp_path, any_plans
):
    valid_line = made_up.make_log_line()
    long_file = "\n".join(
        "{bad" if line_no in (1, 150, 300) else valid_line for line_no in range(1, 301)
    )
    file_contents = {
        "a.json": f"{valid_line}\r\n\r\n[]\r\n",
        "x/y z/b.json": long_file,
        "day=3/c.json.gz": f"{valid_line}\nnope\n",
    }
    warehouse = Warehouse.scratch(spark)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 9000}):
        write_result = loads.load_events(
            warehouse, files.read_logs(spark, write_files(tmp_path, file_contents))
        )
    assert write_result.rows == 299
    rejects_df = warehouse.read(EVENT_REJECTS).selectExpr(
        "substring_index(path, '/', -1)", "line_no"
    )
    assert_rows_equal(
        rejects_df,
        [
            ("a.json", 3),
            ("b.json", 1),
            ("b.json", 150),
            ("b.json", 300),
            ("c.json.gz", 2),
        ],
    )


def test_loads_one_event_per_file_and_one_song_per_line(spark, tmp_path):
    multiline_event = json.dumps(json.loads(made_up.make_log_line()), indent=2)
    song = made_up.make_song_file()
    folder = write_files(
        tmp_path,
        {
            "logs/one.json": multiline_event,
            "songs/all.json": f"{song}\n\n{{bad\n{song}\n",
        },
    )
    warehouse = Warehouse.scratch(spark)
    assert (
        loads.load_events(
            warehouse, files.read_logs(spark, f"{folder}/logs", per_file=True)
        ).rows
        == 1
    )
    assert (
        loads.load_songs(
            warehouse, files.read_song_files(spark, f"{folder}/songs", per_line=True)
        ).rows
        == 2
    )
    assert_rows_equal(warehouse.read(SONG_REJECTS).select("content"), [("{bad",)])


def test_every_song_file_is_loaded_or_rejected(spark, tmp_path):
    song = made_up.make_song_file()
    file_contents = {
        "A/B/one.json": song,
        "A b/two.json": song + "\n" + song,
        "A b/empty.json": "",
        "zipped.json.gz": song,
    }
    warehouse = Warehouse.scratch(spark)
    assert (
        loads.load_songs(
            warehouse,
            files.read_song_files(spark, write_files(tmp_path, file_contents)),
        ).rows
        == 2
    )
    rejects_df = warehouse.read(SONG_REJECTS).selectExpr(
        "substring_index(path, '/', -1)", "reason"
    )
    assert_rows_equal(
        rejects_df, [("two.json", "malformed"), ("empty.json", "malformed")]
    )


@pytest.mark.parametrize(
    ("load", "read", "good", "table"),
    [
        (loads.load_events, files.read_logs, made_up.make_log_line(), STAGING_EVENTS),
        (
            loads.load_songs,
            files.read_song_files,
            made_up.make_song_file(),
            STAGING_SONGS,
        ),
    ],
    ids=["events", "songs"],
)
def test_strict_load_writes_nothing_if_a_record_is_bad(
    spark, tmp_path, load, read, good, table
):
    warehouse = Warehouse.scratch(spark)
    strict_options = loads.LoadOptions(strict=True)
    load(
        warehouse,
        read(spark, write_files(tmp_path, {"good.json": good})),
        strict_options,
    )
    with pytest.raises(loads.LoadAborted, match="bad.json"):
        load(
            warehouse,
            read(spark, write_files(tmp_path, {"bad.json": "{bad"})),
            strict_options,
        )
    assert warehouse.read(table).count() == 1


def test_json_paths_map_to_columns_by_position(spark, raw):
    expected = [
        row
        for source, paths in made_up.JSON_PATHS.items()
        for row in plain_json.load_valid_rows(
            [row["line"] for row in read_input_rows(raw, source)],
            STAGING_EVENTS,
            paths=paths,
        )
    ]
    staged_df = queries.load_events_json_paths(spark, raw)
    assert_rows_equal(staged_df.drop("staging_event_id"), expected)
    assert staged_df.select("staging_event_id").distinct().count() == len(expected)


def test_json_paths_file_is_validated(spark, tmp_path):
    paths = ["$.performer", '$["auth"]', "$['a.b'].c[10]", *["$.same"] * 15]
    invalid_cases = {
        "short": paths[1:],
        "wildcard": ["$.a[*]", *paths[1:]],
        "number": [5, *paths[1:]],
        "null": None,
    }
    file_contents = {
        name: json.dumps({"jsonpaths": path_list}, indent=1)
        for name, path_list in {"good": paths, **invalid_cases}.items()
    }
    folder = write_files(tmp_path, file_contents | {"empty": ""})
    assert read_json_paths(spark, f"{folder}/good")[:4] == [
        ("performer",),
        ("auth",),
        ("a.b", "c", 10),
        ("same",),
    ]
    for name in [*invalid_cases, "empty"]:
        with pytest.raises(InvalidPaths, match="path"):
            read_json_paths(spark, f"{folder}/{name}")


def test_missing_or_invalid_json_paths_file_loads_nothing(spark, tmp_path, caplog):
    data_dir = made_up.write_extract(tmp_path, [], [])
    pq.write_table(
        pa.table({"source": ["log_lines"], "content": ["[]"]}),
        tmp_path / "log_json_paths.parquet",
    )
    assert queries.load_events_json_paths(spark, data_dir).isEmpty()
    assert caplog.text.count("is not loaded") == 2


def test_narrow_ids_are_stored_as_smallint(spark, raw):
    lines = read_log_lines(raw) + [
        row["line"] for row in read_input_rows(raw, "legacy_log_lines")
    ]
    staged_df = queries.load_events_narrow_ids(spark, raw).drop("staging_event_id")
    assert {("user_id", "smallint"), ("session_id", "smallint")} <= set(
        staged_df.dtypes
    )
    assert_rows_equal(
        staged_df,
        plain_json.load_valid_rows(lines, records.with_narrow_ids(STAGING_EVENTS)),
    )


def test_song_file_plan_has_no_local_scan_join_or_shuffle(spark, tmp_path):
    plan = get_query_plan(
        files.read_song_files(
            spark, write_files(tmp_path, {"one.json": made_up.make_song_file()})
        )
    )
    assert not any(node in plan for node in ("LocalTableScan", "Join", "Exchange"))
