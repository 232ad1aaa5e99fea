"""Tests for the warehouse entry points and incremental jobs, from raw files to stored tables."""

from collections import Counter
from datetime import date

import pytest

from tests import made_up, plain_json
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    count_scanned_files,
    get_query_plan,
    query_duckdb_rows,
)
from tunehouse.analytics import charts, plays
from tunehouse.audits import inventory
from tunehouse.catalog import NameTaken
from tunehouse.functions.epoch import DAY_MS
from tunehouse.plans import (
    definitions,
    dimensions,
    incremental,
    layout,
    queries,
    refresh,
)
from tunehouse.plans.star import (
    CATALOG_COLUMNS,
    StoredStarSchema,
    build_catalog_lookup,
    match_plays,
    build_staged_star,
)
from tunehouse.schema import (
    ARTISTS,
    CREATE_ORDER,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from tunehouse.sources import extract
from tunehouse.warehouse import Warehouse

NEW_EVENTS = [
    made_up.make_event(**row)
    for row in plain_json.load_valid_rows(
        made_up.make_edge_case_lines(), STAGING_EVENTS
    )
]
NEW_SONGS = [
    made_up.song(**row)
    for row in plain_json.load_valid_rows(
        made_up.make_edge_case_song_files(), STAGING_SONGS
    )
]

CONTENT_SQL = {
    STAGING_EVENTS: "select * exclude (staging_event_id, log_date) from staging_events",
    STAGING_SONGS: "select * exclude (staging_song_id, load_date) from staging_songs",
    USERS: definitions.USER_DIMENSION,
    SONGS: definitions.SONG_DIMENSION,
    ARTISTS: definitions.ARTIST_DIMENSION,
    TIME: definitions.TIME_DIMENSION,
    SONGPLAYS: definitions.SONGPLAYS_WITHOUT_IDS,
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    """An extract containing the staged rows expected from the edge-case raw files."""
    return made_up.write_extract(
        tmp_path_factory.mktemp("delivery"), NEW_EVENTS, NEW_SONGS
    )


@pytest.fixture(scope="module")
def everything(tmp_path_factory):
    """An extract containing the edge-case extract's staged rows, followed by those of `delivery`."""
    data_dir = tmp_path_factory.mktemp("everything")
    return made_up.write_extract(
        data_dir,
        made_up.make_edge_case_events() + NEW_EVENTS,
        made_up.make_edge_case_songs() + NEW_SONGS,
    )


def sources(data_dir):
    return extract.log_location(data_dir), extract.song_location(data_dir)


def test_reset_creates_empty_tables_with_declared_schemas(spark, odd_extract):
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(extract.EVENTS, extract.read_staged_events(spark, odd_extract))
    expected = [
        (t.name, f.name, position, f.type, 0)
        for t in CREATE_ORDER
        for position, f in enumerate(t.fields, 1)
    ]
    assert len(expected) == 61
    for _ in range(2):
        refresh.reset(warehouse)
        assert_rows_equal(inventory.describe_tables(warehouse, CREATE_ORDER), expected)


def test_full_refresh_profiles_tables_loaded_from_raw_files(
    spark, odd_extract, delivery
):
    tables = {
        table.name: query_duckdb_rows(delivery, sql)
        for table, sql in CONTENT_SQL.items()
    }
    expected = [
        (name, len(rows), len(set(rows)), sum(r.count(None) for r in rows))
        for name, rows in tables.items()
    ]
    assert_rows_equal(queries.warehouse_full_refresh(spark, odd_extract), expected)


def test_missing_source_leaves_warehouse_unchanged(spark, odd_extract):
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(STAGING_SONGS, extract.read_staged_songs(spark, odd_extract))
    with pytest.raises(FileNotFoundError):
        refresh.rebuild(
            warehouse, extract.log_location(odd_extract), f"{odd_extract}/mistyped"
        )
    assert not warehouse.read(STAGING_SONGS).isEmpty()


def test_load_appends_to_staging_and_populates_star_schema_from_all_staged_rows(
    spark, odd_extract, everything
):
    initial_counts = {
        STAGING_EVENTS: len(made_up.make_edge_case_events()),
        STAGING_SONGS: len(made_up.make_edge_case_songs()),
    }
    tables = {
        table: query_duckdb_rows(everything, sql) for table, sql in CONTENT_SQL.items()
    }
    expected = [
        (
            table.name,
            initial_counts.get(table, 0),
            len(rows),
            len(set(rows) if table == TIME else rows),
        )
        for table, rows in tables.items()
    ]
    assert_rows_equal(queries.warehouse_load_and_insert(spark, odd_extract), expected)


@pytest.mark.parametrize(
    "failing", [STAGING_SONGS, SONGPLAYS], ids=lambda table: table.name
)
def test_failed_refresh_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, odd_extract, delivery, failing
):
    class FailingWarehouse(Warehouse):
        def _write(self, table, *args):
            if table == failing and self.exists(table):
                raise OSError("storage went away")
            return super()._write(table, *args)

    warehouse = FailingWarehouse(spark, str(tmp_path))
    with pytest.raises(OSError, match="went away"):
        refresh.rebuild(warehouse, *sources(odd_extract), run_id="night")
    pending_tables = CREATE_ORDER[CREATE_ORDER.index(failing) :]
    assert (
        tuple(table for table in CREATE_ORDER if warehouse.read(table).isEmpty())
        == pending_tables
    )

    write_results = refresh.full_refresh(
        spark, *sources(odd_extract), str(tmp_path), run_id="night"
    )
    assert [result.table for result in write_results] == [
        table.name for table in pending_tables
    ]
    for table, sql in CONTENT_SQL.items():
        assert_matches_sql(
            warehouse.read(table).select(table.data_columns), delivery, sql
        )


def test_reports_match_between_staged_and_stored_star_schemas(spark, odd_extract):
    staged_star = build_staged_star(spark, odd_extract)
    warehouse = Warehouse.scratch(spark)
    refresh.load_star_schema(
        warehouse, staged_star.table(STAGING_EVENTS), staged_star.table(STAGING_SONGS)
    )
    for report in (
        charts.top_songs,
        charts.artists_by_location,
        plays.by_song_type,
        plays.user_summary,
    ):
        assert_rows_equal(
            report(StoredStarSchema(warehouse)), report(staged_star).collect()
        )


def test_upsert_users_is_idempotent(spark, odd_extract):
    warehouse = Warehouse.scratch(spark)
    batches = list(
        incremental.batch_by_period(
            "month", extract.read_staged_events(spark, odd_extract)
        )
    )
    for month, events in batches + batches[1:]:
        incremental.upsert_users(warehouse, events, month)
    assert_matches_sql(
        warehouse.read(incremental.USERS_WITH_AUDIT_COLUMNS),
        odd_extract,
        definitions.USERS_UPSERTED_MONTHLY,
    )


def test_catalog_merge_matches_rebuild_and_reports_merge_actions(
    spark, odd_extract, everything
):
    existing_songs = {
        row[0]: row
        for row in query_duckdb_rows(odd_extract, definitions.SONG_DIMENSION)
    }
    expected = [
        (
            *row,
            (
                "inserted"
                if row[0] not in existing_songs
                else "unchanged" if existing_songs[row[0]] == row else "updated"
            ),
        )
        for row in query_duckdb_rows(everything, definitions.SONG_DIMENSION)
    ]
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_rows_equal(queries.catalog_merge(spark, odd_extract), expected)


def test_merge_song_files_is_idempotent(spark, odd_extract, everything):
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        ARTISTS, dimensions.artists(extract.read_staged_songs(spark, odd_extract))
    )
    for action in ("inserted", "unchanged"):
        merged = incremental.merge_song_files(
            warehouse, extract.song_files(spark, odd_extract)
        )
        assert {row.action for row in merged.collect()} == {action}
        assert_matches_sql(
            warehouse.read(ARTISTS), everything, definitions.ARTIST_DIMENSION
        )


def test_appended_plays_match_rebuild_and_have_unique_ids(spark, odd_extract):
    warehouse = Warehouse.scratch(spark)
    star = build_staged_star(spark, odd_extract)
    for month, events in (
        list(incremental.batch_by_period("month", star.table(STAGING_EVENTS))) * 2
    ):
        incremental.append_plays(
            warehouse, events, build_catalog_lookup(star.catalog), str(month)
        )
    fact_df = warehouse.read(incremental.PLAYS_BY_DATE)
    assert_matches_sql(
        fact_df.select(SONGPLAYS.data_columns),
        odd_extract,
        definitions.SONGPLAYS_WITHOUT_IDS,
    )
    assert fact_df.select("songplay_id").distinct().count() == fact_df.count()


def test_backfill_matches_rebuild_and_preserves_ids_of_unchanged_plays(
    spark, odd_extract
):
    def read_play_ids():
        return {
            (p.staging_event_id, p.song_id, p.artist_id): p.songplay_id
            for p in warehouse.read(fact_table).collect()
        }

    warehouse = Warehouse.scratch(spark)
    fact_table = incremental.PLAYS_WITH_LINEAGE
    events = extract.read_staged_events(spark, odd_extract)
    old_catalog = build_staged_star(spark, odd_extract, date(2024, 12, 20)).catalog
    new_catalog = build_staged_star(spark, odd_extract).catalog
    warehouse.overwrite(
        fact_table, match_plays(events, build_catalog_lookup(old_catalog))
    )
    ids_before = read_play_ids()
    incremental.backfill_plays(warehouse, events, old_catalog, new_catalog)
    ids_after = read_play_ids()

    assert_matches_sql(
        warehouse.read(SONGPLAYS).drop("songplay_id"),
        odd_extract,
        definitions.SONGPLAYS_WITHOUT_IDS,
    )
    assert ids_before.keys() - ids_after.keys() and ids_after.keys() - ids_before.keys()
    assert all(
        ids_after[key] == ids_before[key]
        for key in ids_before.keys() & ids_after.keys()
    )
    assert max(to_multiset((play_id,) for play_id in ids_after.values()).values()) == 1
    assert (
        incremental.backfill_plays(
            warehouse, events, old_catalog, new_catalog
        ).isEmpty()
        and read_play_ids() == ids_after
    )


def test_backfill_rewrites_only_partitions_with_deleted_plays(spark):
    def make_catalog(*titles):
        entries = [(title, "A", title, "Ana", 9) for title in titles]
        return spark.sql(f"select * from values {', '.join(map(str, entries))}").toDF(
            *CATALOG_COLUMNS
        )

    daily_titles = enumerate(["stays", "goes", "comes"])
    rows = [
        made_up.make_event(song=title, artist="Ana", length=9, ts=day * DAY_MS)
        for day, title in daily_titles
    ]
    events = made_up.make_events_df(spark, rows)
    warehouse = Warehouse.scratch(spark)
    fact_table = incremental.PLAYS_WITH_LINEAGE_BY_DATE
    warehouse.overwrite(
        fact_table,
        match_plays(events, build_catalog_lookup(make_catalog("stays", "goes"))),
    )
    files_before = set(warehouse.files(fact_table).collect())
    incremental.backfill_plays(
        warehouse, events, make_catalog("stays", "goes"), make_catalog("stays", "comes")
    )
    assert [
        file.part[-10:]
        for file in files_before & set(warehouse.files(fact_table).collect())
    ] == ["1970-01-01"]
    assert_rows_equal(
        warehouse.read(fact_table).select("song_id"), [("stays",), ("comes",)]
    )


def test_apply_delivery_change_counts_match_rebuild_diff(
    spark, odd_extract, everything
):
    def count_changes(table, sql):
        old = Counter(query_duckdb_rows(odd_extract, sql))
        new = Counter(query_duckdb_rows(everything, sql))
        added, removed = new - old, old - new
        updated = (
            len({row[0] for row in added} & {row[0] for row in removed})
            if table in (USERS, SONGS, ARTISTS)
            else 0
        )
        return (
            table.name,
            old.total(),
            added.total() - updated,
            updated,
            removed.total() - updated,
            new.total(),
        )

    assert_rows_equal(
        queries.warehouse_apply_delivery(spark, odd_extract),
        [count_changes(*item) for item in CONTENT_SQL.items()],
    )


def test_delivery_retry_backfills_existing_plays_after_fact_write_failure(
    spark, tmp_path
):
    class FailingWarehouse(Warehouse):
        def _write(self, table, *args, **kwargs):
            if table.name == SONGPLAYS.name:
                raise OSError("storage went away")
            return super()._write(table, *args, **kwargs)

    (incoming_song,) = plain_json.load_valid_rows(
        [made_up.make_song_file()], STAGING_SONGS
    )
    songs = [
        made_up.song(**incoming_song | overrides)
        for overrides in ({"title": "Wrong"}, {"song_id": "T", "title": "Sun"})
    ]
    events = [
        made_up.make_event(song=title, artist="Ana", length=180, ts=7)
        for title in ["Wrong", "Wrong", "Rain", "Sun"]
    ]
    data_dir = made_up.write_extract(
        tmp_path,
        events,
        songs,
        [made_up.make_log_line(ts=8)],
        [made_up.make_song_file()],
    )
    warehouse = Warehouse.scratch(spark)
    refresh.load_from_staged(
        warehouse,
        extract.read_staged_events(spark, data_dir),
        extract.read_staged_songs(spark, data_dir),
    )
    plays_before = set(warehouse.read(SONGPLAYS).collect())

    with pytest.raises(OSError, match="went away"):
        incremental.apply_delivery(
            FailingWarehouse(spark, warehouse.root.uri),
            *sources(data_dir),
            run_id="night",
        )
    write_results = incremental.apply_delivery(
        warehouse, *sources(data_dir), run_id="night"
    )
    assert {result.table for result in write_results if result.rows} == {"songplays"}
    assert_rows_equal(
        warehouse.read(SONGPLAYS).select("song_id", "start_time"),
        [("S1", 7), ("T", 7), ("S1", 8)],
    )
    assert len(plays_before & set(warehouse.read(SONGPLAYS).collect())) == 2
    assert warehouse.read(TIME).count() == warehouse.read(STAGING_EVENTS).count() == 5


def test_both_published_versions_are_queryable_by_name(spark, odd_extract, delivery):
    versions = enumerate([odd_extract, delivery], 1)
    expected = [
        (version, *row)
        for version, data_dir in versions
        for row in query_duckdb_rows(data_dir, definitions.PLAYS_BY_MONTH)
    ]
    assert_rows_equal(
        queries.warehouse_publish(spark, odd_extract, "editions"), expected
    )


def test_appends_preserve_distributed_layout_and_are_visible_in_catalog_tables(
    spark, odd_extract
):
    star = build_staged_star(spark, odd_extract)
    warehouse = Warehouse.scratch(spark, layout="distributed", database="shared")
    for table in (TIME, SONGPLAYS):
        warehouse.overwrite(table, star.table(table))
    reader_session = spark.newSession()
    play_count = star.table(SONGPLAYS).count()
    assert reader_session.table("shared.songplays").count() == play_count
    Warehouse(spark, warehouse.root.uri).append(SONGPLAYS, star.table(SONGPLAYS))
    assert reader_session.table("shared.songplays").count() == 2 * play_count

    joined = reader_session.sql(
        "select /*+ merge(t) */ * from shared.songplays join shared.time as t on t.start_time = start_second"
    )
    assert "SortMergeJoin" in get_query_plan(
        joined
    ) and "Exchange" not in get_query_plan(joined)
    week_plays = layout.read_plays(
        warehouse, "paid", date(2024, 12, 30), date(2025, 1, 6)
    )
    assert_rows_equal(
        week_plays.drop("songplay_id"),
        2 * query_duckdb_rows(odd_extract, definitions.PAID_PLAYS_OF_NEW_YEAR_WEEK),
    )
    assert 0 < count_scanned_files(week_plays) < warehouse.files(SONGPLAYS).count()


def test_name_conflict_does_not_drop_managed_table(spark):
    spark.sql("create database occupied")
    spark.range(3).write.saveAsTable("occupied.users")
    with pytest.raises(NameTaken):
        Warehouse.scratch(spark, database="occupied").create(USERS)
    assert spark.table("occupied.users").count() == 3
