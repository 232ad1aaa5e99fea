"""Tests for warehouse storage: atomic commits, idempotent batches, unique ids and table layouts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests import made_up
from tests.compare import assert_rows_equal, get_query_plan
from tunehouse.audits import constraints
from tunehouse.folders import Folder
from tunehouse.plans import dimensions, layout, queries, refresh
from tunehouse.plans.star import StoredStarSchema, build_staged_star
from tunehouse.schema import (
    CREATE_ORDER,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    Field,
    Table,
    fields,
)
from tunehouse.session import (
    configured,
    materialize,
    scratch_folder,
    short_lived_scratch,
)
from tunehouse.warehouse import (
    RETAINED_VERSIONS,
    RequiredValueMissing,
    SettingsConflict,
    Warehouse,
)

NOTES_TABLE = Table(
    "notes", (*fields(id="bigint"), Field("value", "int", required=True)), identity="id"
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


def notes(spark, start, end):
    return spark.range(start, end, numPartitions=3).toDF("value")


def sort_keys_by_file(warehouse, table):
    table_dir = Path(warehouse.path(table).removeprefix("file:"))
    rows_by_file = [
        pq.ParquetFile(file).read().to_pylist()
        for file in sorted(table_dir.rglob("*.parquet"))
    ]
    return [
        [[(row[name] is None, row[name]) for name in table.sorted_by] for row in rows]
        for rows in rows_by_file
    ]


def test_append_assigns_new_ids_and_preserves_existing_ids(spark, warehouse):
    warehouse.append(NOTES_TABLE, notes(spark, 0, 10))
    rows_before = warehouse.read(NOTES_TABLE).collect()
    reopened = Warehouse(spark, warehouse.root.uri)
    reopened.append(NOTES_TABLE, notes(spark, 0, 0))
    reopened.append(NOTES_TABLE, notes(spark, 10, 20))
    assert_rows_equal(reopened.read(NOTES_TABLE).filter("value < 10"), rows_before)
    assert len({row.id for row in reopened.read(NOTES_TABLE).collect()}) == 20


def test_append_is_idempotent_per_batch(spark, warehouse):
    assert warehouse.append(NOTES_TABLE, notes(spark, 0, 2), "007").rows == 2
    assert warehouse.append(NOTES_TABLE, notes(spark, 0, 2), "007") is None
    assert_rows_equal(
        warehouse.read(NOTES_TABLE, with_batch=True).drop("id"),
        [(0, "007"), (1, "007")],
    )
    with pytest.raises(ValueError, match="label"):
        warehouse.append(NOTES_TABLE, notes(spark, 0, 2), "../elsewhere")


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.overwrite])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.overwrite(NOTES_TABLE, notes(spark, 0, 2))
    with pytest.raises(PySparkException):
        write(
            warehouse,
            NOTES_TABLE,
            notes(spark, 0, 9).selectExpr(
                "if(value = 8, raise_error('stop'), value) as value"
            ),
        )
    assert_rows_equal(warehouse.read(NOTES_TABLE).select("value"), [(0,), (1,)])


def test_overwrite_can_read_from_target_table(spark, warehouse):
    warehouse.overwrite(NOTES_TABLE, notes(spark, 0, 3))
    warehouse.overwrite(
        NOTES_TABLE, warehouse.read(NOTES_TABLE).selectExpr("id", "value * 10 as value")
    )
    assert_rows_equal(warehouse.read(NOTES_TABLE).select("value"), [(0,), (10,), (20,)])
    warehouse.vacuum(NOTES_TABLE)
    assert warehouse.superseded() == []


def test_retained_versions_stay_readable_and_older_versions_expire(spark, warehouse):
    snapshot_df = warehouse.store(NOTES_TABLE, notes(spark, 0, 3))
    for _ in range(RETAINED_VERSIONS):
        warehouse.overwrite(NOTES_TABLE, notes(spark, 0, 1))
    assert len(snapshot_df.collect()) == 3
    warehouse.overwrite(NOTES_TABLE, notes(spark, 0, 1))
    assert len(warehouse.superseded()) == RETAINED_VERSIONS


def test_append_does_not_list_previous_writes(spark, warehouse, monkeypatch):
    def make_spy(list_method):
        return (
            lambda *args: listed_entries.extend(entries := list_method(*args))
            or entries
        )

    for _ in range(4):
        warehouse.append(NOTES_TABLE, notes(spark, 0, 1))
    listed_entries = []
    for name in ("names", "matches"):
        monkeypatch.setattr(Folder, name, make_spy(getattr(Folder, name)))
    warehouse.append(NOTES_TABLE, notes(spark, 0, 1))
    assert len(set(listed_entries)) == 2


def test_decimal_scale_is_persisted_and_conflicting_scale_is_rejected(
    spark, warehouse, tmp_path
):
    warehouse.create(STAGING_SONGS)
    with pytest.raises(SettingsConflict):
        Warehouse(spark, warehouse.root.uri, decimals=5)
    Warehouse(spark, str(tmp_path / "precise"), decimals=5).create(STAGING_SONGS)
    assert ("duration", "decimal(23,5)") in Warehouse(
        spark, str(tmp_path / "precise")
    ).read(STAGING_SONGS).dtypes


def test_drop_from_another_instance_deletes_current_run_files(
    spark, warehouse, tmp_path
):
    warehouse.overwrite(NOTES_TABLE, notes(spark, 0, 3))
    warehouse.append(NOTES_TABLE, notes(spark, 3, 6))
    Warehouse(spark, warehouse.root.uri).drop(NOTES_TABLE)
    assert not list(tmp_path.rglob("*.parquet"))


def test_drop_soft_deletes_data_from_previous_runs(spark, warehouse, new_run):
    warehouse.overwrite(NOTES_TABLE, notes(spark, 0, 3))
    previous_path = warehouse.path(NOTES_TABLE)
    new_run()
    reopened = Warehouse(spark, warehouse.root.uri)
    reopened.drop(NOTES_TABLE)
    reopened.drop(NOTES_TABLE)
    with pytest.raises(FileNotFoundError):
        reopened.read(NOTES_TABLE)
    reopened.create(NOTES_TABLE)
    assert reopened.read(NOTES_TABLE).isEmpty()
    assert reopened.superseded() == [previous_path]


def test_nulls_in_required_columns_are_reported_or_rejected(spark, warehouse):
    df_with_nulls = notes(spark, 0, 5).selectExpr("nullif(value % 2, 0) as value")
    with pytest.raises(RequiredValueMissing):
        warehouse.overwrite(NOTES_TABLE, df_with_nulls, strict=True)
    assert not warehouse.exists(NOTES_TABLE)
    write_result = warehouse.overwrite(NOTES_TABLE, df_with_nulls)
    assert (write_result.rows, write_result.nulls) == (5, {"value": 3})


def test_star_tables_are_stored_in_their_sort_order(spark, warehouse, odd_extract):
    star = build_staged_star(spark, odd_extract)
    refresh.load_star_schema(
        warehouse, star.table(STAGING_EVENTS), star.table(STAGING_SONGS)
    )
    for table in STAR_TABLES:
        assert all(keys == sorted(keys) for keys in sort_keys_by_file(warehouse, table))


def test_range_partitioned_files_do_not_overlap(spark, warehouse, odd_extract):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.overwrite(
            layout.RANGE_PARTITIONED_PLAYS,
            build_staged_star(spark, odd_extract).table(SONGPLAYS),
        )
    keys_by_file = sort_keys_by_file(warehouse, layout.RANGE_PARTITIONED_PLAYS)
    all_keys = [key for keys in keys_by_file for key in keys]
    assert len(keys_by_file) > 1 and all_keys == sorted(all_keys)


def test_range_read_pushes_down_predicates(spark, warehouse):
    warehouse.create(SONGPLAYS)
    plan = get_query_plan(
        layout.read_plays(warehouse, "paid", date(1970, 1, 2), date(1970, 1, 3)),
        "formatted",
    )
    for predicate in (
        "EqualTo(level,paid)",
        "GreaterThanOrEqual(start_time,86400000)",
        "LessThan(start_time,172800000)",
    ):
        assert predicate in plan


def test_colocated_tables_join_without_a_shuffle_in_any_session(
    spark, warehouse, odd_extract
):
    star = build_staged_star(spark, odd_extract)
    layout.write_colocated_tables(
        warehouse,
        star.table(SONGPLAYS),
        dimensions.time(star.table(STAGING_EVENTS), distinct=True),
    )
    plan = get_query_plan(
        layout.plays_by_weekday_and_hour(
            Warehouse(spark, warehouse.root.uri, buckets=3)
        )
    )
    assert "Exchange" not in plan[plan.index("SortMergeJoin") :]
    assert plan.count("SelectedBucketsCount: 8 out of 8") == 2


def test_hot_key_is_written_by_multiple_tasks(spark, warehouse, cluster_plans):
    skewed_df = notes(spark, 0, 900).selectExpr(
        "if(value % 3 = 0, 0, value % 20) as value"
    )
    for layout_options in ({"bucketed_by": "value"}, {"partitioned_by": ("value",)}):
        table = NOTES_TABLE.variant(next(iter(layout_options)), **layout_options)
        with configured(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b"}
        ):
            stored_df = warehouse.store(table, skewed_df)
        assert_rows_equal(stored_df.select("value"), skewed_df.collect())
        assert (
            stored_df.filter("value = 0")
            .selectExpr("input_file_name()")
            .distinct()
            .count()
            > 1
        )


def test_bucket_balance_predicts_bucket_file_row_counts(spark, warehouse, odd_extract):
    plays_by_user = SONGPLAYS.variant("plays_by_user", bucketed_by="user_id")
    warehouse.overwrite(
        plays_by_user, build_staged_star(spark, odd_extract).table(SONGPLAYS)
    )
    row_counts = [len(keys) for keys in sort_keys_by_file(warehouse, plays_by_user)]
    predicted = queries.distribution_key_balance(
        spark, odd_extract, warehouse.buckets
    ).filter("column_name = 'user_id'")
    assert_rows_equal(
        predicted,
        [
            (
                "user_id",
                len(row_counts),
                max(row_counts),
                max(row_counts) * warehouse.buckets / sum(row_counts),
            )
        ],
    )


def test_bucket_balance_detects_skew_from_single_second_burst(spark, tmp_path):
    events = [
        made_up.make_event(song="Rain", artist="Ana", length=9, ts=5000 + n % 1000)
        for n in range(4000)
    ]
    songs = [
        made_up.song(
            song_id="S", artist_id="A", artist_name="Ana", title="Rain", duration=9
        )
    ]
    balance = queries.distribution_key_balance(
        spark, made_up.write_extract(tmp_path, events, songs)
    )
    assert_rows_equal(
        balance.filter("column_name = 'start_second'"),
        [("start_second", 1, 4000, 64.0)],
    )


def test_duplicate_primary_key_is_detected_in_each_stored_table(spark, warehouse):
    for table in CREATE_ORDER:
        key_expr = (
            "'2025-01-01 00:00:0' || id div 2" if table.name == "time" else "id div 2"
        )
        select_exprs = [
            f"{key_expr if name in table.key else 'null'} as {name}"
            for name in table.columns
        ]
        warehouse.overwrite(
            table, spark.range(3, numPartitions=1).selectExpr(*select_exprs)
        )
    expected = [
        (table.name, "2025-01-01 00:00:00" if table.name == "time" else "0", 2)
        for table in CREATE_ORDER
    ]
    assert_rows_equal(constraints.pk_duplicates(StoredStarSchema(warehouse)), expected)


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "anything")


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    retained_df = materialize(spark.range(3), "lasting")
    with short_lived_scratch(spark):
        temp_file = Path(
            materialize(spark.range(3), "passing")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert temp_file.exists()
    assert not temp_file.exists() and retained_df.count() == 3
