"""Tests that compaction and user erasure change only the intended data, even when interrupted or rerun."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_shuffle_metrics,
    query_duckdb_rows,
)
from tests.test_refresh import CONTENT_SQL
from tunehouse.audits import inventory
from tunehouse.folders import Folder
from tunehouse.plans import definitions, queries, refresh
from tunehouse.plans.incremental import PLAYS_BY_DATE
from tunehouse.plans.maintenance import compact, erase_users
from tunehouse.schema import (
    EVENT_REJECTS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIME,
    Table,
    fields,
)
from tunehouse.session import configured
from tunehouse.sources import extract
from tunehouse.warehouse import Warehouse

NOTES_TABLE = Table(
    "notes",
    fields(id="bigint", value="bigint", day="int"),
    identity="id",
    sorted_by=("value",),
)
NOTES_WITH_PATH_TABLE = NOTES_TABLE.variant(NOTES_TABLE.name, *fields(path="string"))
LAYOUTS = [
    {},
    {"partitioned_by": ("day",)},
    {"ranged": True},
    {"bucketed_by": "value", "partitioned_by": ("day",)},
]


def notes(spark, num_rows, day="nullif(id % 3, 0)"):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "xxhash64(id) as value", f"{day} as day", "'a.json' as path"
    )


@pytest.mark.parametrize(
    "layout", LAYOUTS, ids=["plain", "partitioned", "ranged", "bucketed"]
)
def test_compaction_preserves_rows_batch_labels_extra_columns_and_snapshots(
    spark, layout
):
    warehouse = Warehouse.scratch(spark, buckets=2)
    warehouse.create(NOTES_TABLE.variant(NOTES_TABLE.name, **layout))
    warehouse.append(NOTES_TABLE, notes(spark, 30), "001")
    warehouse.append(NOTES_WITH_PATH_TABLE, notes(spark, 20), "002")
    snapshot_df = warehouse.read(NOTES_WITH_PATH_TABLE, with_batch=True)
    file_count = warehouse.files(NOTES_TABLE).count()

    assert compact(warehouse, NOTES_TABLE).rows == 50
    rows = snapshot_df.collect()
    warehouse.vacuum(NOTES_TABLE)
    assert warehouse.append(NOTES_TABLE, notes(spark, 30), "001") is None
    assert_rows_equal(warehouse.read(NOTES_WITH_PATH_TABLE, with_batch=True), rows)
    assert warehouse.read_batch(NOTES_TABLE, "002").count() == 20
    assert (
        warehouse.files(NOTES_TABLE).count() < file_count
        and warehouse.superseded() == []
    )
    assert compact(warehouse, NOTES_TABLE) is None


def test_compaction_uses_target_file_size_and_skips_compacted_partitions(
    spark, new_run
):
    warehouse = Warehouse.scratch(spark)
    table = NOTES_TABLE.variant(NOTES_TABLE.name, partitioned_by=("day",))
    warehouse.append(table, notes(spark, 5, day=1))
    for _ in range(6):
        warehouse.append(table, notes(spark, 1000, day=2))
    files_before = warehouse.files(table).collect()
    new_run()
    compact(warehouse, table, file_bytes=sum(file.bytes for file in files_before) // 2)
    files_after = warehouse.files(table).collect()
    assert Counter(file.part[-1] for file in files_after) == {"1": 1, "2": 2}
    assert [file.part[-1] for file in set(files_before) & set(files_after)] == ["1"]

    warehouse.append(table, notes(spark, 5, day=1))
    compact(warehouse, table)
    warehouse.vacuum(table)
    assert len(warehouse.superseded()) == 7
    assert (
        warehouse.read(table).count()
        == warehouse.read(table).select("id").distinct().count()
        == 6010
    )


def test_failed_compaction_commit_leaves_table_intact(spark, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    warehouse = Warehouse.scratch(spark)
    warehouse.append(NOTES_TABLE, notes(spark, 10))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Folder, "rename_to", raise_storage_error)
        compact(warehouse, NOTES_TABLE)
    assert (
        warehouse.read(NOTES_TABLE).count()
        == compact(warehouse, NOTES_TABLE).rows
        == 10
    )


def test_weekly_appends_compact_to_one_file_per_date(spark, odd_extract):
    rows = queries.warehouse_compact(spark, odd_extract).collect()
    play_counts = {
        row[0]: row[1]
        for row in query_duckdb_rows(odd_extract, definitions.DELIVERIES_BY_PLAY_DATE)
    }
    assert {row.play_date: row[1:4] for row in rows} == {
        day: (count,) * 3 for day, count in play_counts.items()
    }
    assert {row.files_after for row in rows} == {1} and max(
        row.files_before for row in rows
    ) > 1


def test_compaction_audit_bounds_task_size_and_shuffles_plays_without_file_names(spark):
    column_exprs = {
        "songplay_id": "id",
        "start_time": "nullif(id, 0)",
        "user_id": "id % 7",
        "session_id": "id",
    }
    plays_df = spark.range(100).selectExpr(
        *(
            f"{column_exprs.get(name, 'null')} as {name}"
            for name in PLAYS_BY_DATE.columns
        )
    )
    warehouse = Warehouse.scratch(spark)
    before_df = warehouse.store(PLAYS_BY_DATE, plays_df)
    after_df = warehouse.store(
        PLAYS_BY_DATE, plays_df.filter("songplay_id != 9").replace(5, 500, "session_id")
    )
    with configured(spark, {"spark.tunehouse.taskRows": 20}):
        audit_df = inventory.compaction_effect(before_df, after_df)
    assert_rows_equal(
        audit_df, [(None, 1, 1, 1, 1, 1, 1), (date(1970, 1, 1), 99, 98, 97, 7, 1, 1)]
    )
    (full_row_shuffle,) = [
        shuffle
        for shuffle in get_shuffle_metrics(audit_df)
        if "user_agent" in shuffle.columns
    ]
    assert full_row_shuffle.tasks == 10 and set(full_row_shuffle.columns) == {
        *before_df.columns,
        "old",
    }


def test_interrupted_erasure_completes_on_retry_and_purges_storage(
    spark, odd_extract, tmp_path
):
    class FailingWarehouse(Warehouse):
        def _write(self, table, *args, **kwargs):
            if table.name == STAGING_EVENTS.name:
                raise OSError("storage went away")
            return super()._write(table, *args, **kwargs)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    refresh.load_from_staged(
        warehouse,
        extract.read_staged_events(spark, odd_extract),
        extract.read_staged_songs(spark, odd_extract),
    )
    warehouse.overwrite(SONGPLAYS, warehouse.read(SONGPLAYS))
    plays = warehouse.read(SONGPLAYS).collect()
    erased_ids = sorted({play.user_id for play in plays} - {None})[:3]
    rejects = [
        ("a", 1, "malformed", f'{{"userId": "{user}", "firstName')
        for user in (erased_ids[0], 987654)
    ]
    warehouse.append(EVENT_REJECTS, spark.createDataFrame(rejects, EVENT_REJECTS.ddl))

    erasure_requests_df = spark.createDataFrame(
        [(user,) for user in [*erased_ids, erased_ids[0], None]], "user_id bigint"
    )
    with pytest.raises(OSError, match="went away"):
        erase_users(FailingWarehouse(spark, warehouse.root.uri), erasure_requests_df)
    assert erase_users(warehouse, erasure_requests_df) == []

    retained_events = [
        event
        for event in made_up.make_edge_case_events()
        if event["user_id"] not in erased_ids
    ]
    expected_extract = made_up.write_extract(
        tmp_path, retained_events, made_up.make_edge_case_songs()
    )
    for table, sql in CONTENT_SQL.items():
        assert_matches_sql(
            warehouse.read(table).select(table.data_columns), expected_extract, sql
        )
    assert_rows_equal(
        warehouse.read(SONGPLAYS),
        [play for play in plays if play.user_id not in erased_ids],
    )
    assert_rows_equal(warehouse.read(EVENT_REJECTS), rejects[1:])
    stored_files = [
        pq.ParquetFile(file).read()
        for file in (tmp_path / "warehouse").rglob("*.parquet")
    ]
    assert not any(
        set(erased_ids) & set(file["user_id"].to_pylist())
        for file in stored_files
        if "user_id" in file.column_names
    )
    assert (
        sum(len(file) for file in stored_files if "weekday" in file.column_names)
        == warehouse.read(TIME).count()
    )


def test_erasing_inactive_users_reports_remaining_rows(spark, tmp_path):
    activity = [(1, 0, 5), (2, 0, 5), (2, 9000, 6), (None, 1, 1)]
    events = [
        made_up.make_event(user_id=user, ts=ts, log_date=date(2025, 1, day))
        for user, ts, day in activity
    ]
    report_df = queries.warehouse_erase_users(
        spark, made_up.write_extract(tmp_path, events, [])
    )
    expected = [
        ("staging_events", 4, 3, 3, 1),
        ("users", 2, 1, 1, 1),
        ("time", 4, 3, 2, None),
    ]
    assert_rows_equal(report_df.filter("rows_before > 0"), expected)
