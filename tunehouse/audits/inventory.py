"""Table statistics computed from the stored files rather than from the metrics of the jobs that wrote them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tunehouse.analytics.sessions import SESSION_KEY
from tunehouse.operators.frames import summarize, union_all
from tunehouse.operators.ranking import with_share
from tunehouse.operators.skew import apply_per_key, estimate_task_count
from tunehouse.schema import (
    ARTISTS,
    EVENT_REJECTS,
    SONG_REJECTS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    Table,
)
from tunehouse.session import materialize_with_metrics
from tunehouse.warehouse import Warehouse
from tunehouse.writer import BATCH_COLUMN, WRITE_COLUMN


def row_counts(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the `row_count` of each table."""
    return union_all(
        warehouse.read(t).selectExpr(
            f"'{t.name}' as table_name", "count(*) as row_count"
        )
        for t in tables
    )


def key_counts(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the `row_count` and the number of `distinct_keys` of each table."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' as table_name",
            "count(*) as row_count",
            f"count(distinct {', '.join(table.key)}) as distinct_keys",
        )
        for table in tables
    )


def growth(
    warehouse: Warehouse, tables: Iterable[Table], rows_before: Mapping[str, int]
) -> DataFrame:
    """Return `key_counts` with each table's previous row count, or 0 if it is missing from `rows_before`."""
    map_entries_sql = ", ".join(
        f"'{name}', {row_count}L" for name, row_count in rows_before.items()
    )
    return key_counts(warehouse, tables).selectExpr(
        "table_name",
        f"coalesce(try_element_at(cast(map({map_entries_sql}) as map<string, bigint>), table_name), 0) as rows_before",
        "row_count as rows_after",
        "distinct_keys",
    )


def user_counts(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count the distinct `users` in each table that has a `user_id` column."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' as table_name", "count(distinct user_id) as users"
        )
        for table in tables
        if "user_id" in table.columns
    )


def count_changes(
    warehouse: Warehouse, snapshots: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the rows `inserted`, `updated` and `deleted` in each table since its snapshot from `Warehouse.read`.

    Users, songs and artists are compared by id. Other tables are compared as multisets, excluding the identity column,
    so their rows never count as updated.
    """

    def diff_table(table: Table) -> DataFrame:
        snapshots_df = _union_snapshots(snapshots[table], warehouse.read(table))
        counts = (
            _count_by_id(snapshots_df, table)
            if table in (USERS, SONGS, ARTISTS)
            else _count_by_value(snapshots_df, table)
        )
        return counts.selectExpr(
            f"'{table.name}' as table_name",
            "coalesce(sum(had), 0) as rows_before",
            "coalesce(sum(greatest(has - had, 0)), 0) as inserted",
            "count_if(variants > 1) as updated",
            "coalesce(sum(greatest(had - has, 0)), 0) as deleted",
            "coalesce(sum(has), 0) as rows_after",
        )

    return union_all(map(diff_table, snapshots))


def compaction_effect(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of the fact table per `play_date`: plays and files in each, and plays present in both."""
    snapshots_df = _union_snapshots(before_df, after_df)
    files, metrics = materialize_with_metrics(
        _count_before_after(snapshots_df, ["play_date", "file"]),
        "files",
        total="coalesce(sum(had + has), 0)",
    )
    files = files.selectExpr("play_date", "had > 0 as old_file", "has > 0 as new_file")
    plays = _count_by_all_columns(
        snapshots_df, before_df.columns, metrics["total"]
    ).select("play_date", "user_id", "had", "has")
    return summarize(
        plays.unionByName(files, allowMissingColumns=True),
        ["play_date"],
        plays_before="sum(had)",
        plays_after="sum(has)",
        plays_kept="sum(least(had, has))",
        listeners="count(distinct if(has > 0, user_id, null))",
        files_before="count_if(old_file)",
        files_after="count_if(new_file)",
    )


def profile_tables(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return each table's `row_count`, `distinct_rows` (excluding the identity column) and `null_values`."""

    def profile_table(table: Table) -> DataFrame:
        null_count_sql = " + ".join(
            f"cast({name} is null as int)" for name in table.columns
        )
        counts = summarize(
            warehouse.read(table),
            table.data_columns,
            _rows="count(*)",
            _nulls=f"sum({null_count_sql})",
        )
        return counts.selectExpr(
            f"'{table.name}' as table_name",
            "coalesce(sum(_rows), 0) as row_count",
            "count(*) as distinct_rows",
            "coalesce(sum(_nulls), 0) as null_values",
        )

    return union_all(map(profile_table, tables))


def load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count each source's `records` by outcome (staged, or the quarantine reason), with each outcome's `share`."""
    sources = {
        "events": (STAGING_EVENTS, EVENT_REJECTS),
        "songs": (STAGING_SONGS, SONG_REJECTS),
    }
    outcomes = union_all(
        warehouse.read_or_empty(table).selectExpr(
            f"'{source}' as source", f"{outcome} as outcome"
        )
        for source, (staging, quarantine) in sources.items()
        for table, outcome in [(staging, "'staged'"), (quarantine, "reason")]
    )
    return with_share(
        summarize(outcomes, ["source", "outcome"], records="count(*)"),
        "records",
        ["source"],
    )


def describe_tables(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return one row per column of each table's Parquet schema, with its position, type and the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        stored_df = warehouse.spark.read.parquet(warehouse.path(table)).drop(
            BATCH_COLUMN, WRITE_COLUMN
        )
        columns_sql = ", ".join(
            f"('{name}', {position}, '{dtype}')"
            for position, (name, dtype) in enumerate(stored_df.dtypes, 1)
        )
        return stored_df.selectExpr("count(*) as row_count").selectExpr(
            f"'{table.name}' as table_name",
            f"inline(array({columns_sql})) as (column_name, position, data_type)",
            "row_count",
        )

    return union_all(map(describe_table, tables))


def _union_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Union two snapshots of a table, tagging each row with its source `file` and an `old` flag."""
    return union_all(
        df.selectExpr("*", f"{is_old} as old", "input_file_name() as file")
        for df, is_old in [(before_df, True), (after_df, False)]
    )


def _count_before_after(snapshots_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count each group's rows in the old snapshot (`had`) and the new snapshot (`has`)."""
    return summarize(
        snapshots_df, group_by, had="count_if(old)", has="count_if(not old)"
    )


def _count_by_all_columns(
    snapshots_df: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Apply `_count_before_after`, grouping by all `columns`.

    Rows are partitioned by session key when it is available, because rows in a session share most of their text.
    """
    partition_key = SESSION_KEY if set(SESSION_KEY) <= set(columns) else columns
    return apply_per_key(
        snapshots_df,
        partition_key,
        estimate_task_count(snapshots_df.sparkSession, row_count),
        lambda df: _count_before_after(df, columns),
    )


def _count_by_id(snapshots_df: DataFrame, table: Table) -> DataFrame:
    def count_per_key(df: DataFrame) -> DataFrame:
        counts = _count_before_after(df, table.data_columns)
        return summarize(
            counts, table.key, had="sum(had)", has="sum(has)", variants="count(*)"
        )

    return apply_per_key(
        snapshots_df,
        table.key,
        estimate_task_count(snapshots_df.sparkSession, snapshots_df.count()),
        count_per_key,
    )


def _count_by_value(snapshots_df: DataFrame, table: Table) -> DataFrame:
    """Return `had` and `has` counts whose differences sum to the snapshots' multiset difference in each direction.

    Files are immutable, so the rows of a file present in both snapshots cancel out. The remaining rows are compared on
    all data columns, unless they all belong to one snapshot.
    """
    files, metrics = materialize_with_metrics(
        _count_before_after(snapshots_df, ["file"]),
        "files",
        old="sum(if(had = has, 0, had))",
        new="sum(if(had = has, 0, has))",
    )
    counts = files.select("had", "has")
    if metrics["old"] and metrics["new"]:
        # Safe to broadcast: one row per file, like the file listing Spark already holds for the scan.
        changed_file_rows = snapshots_df.join(
            broadcast(files.filter("had != has")), "file", "left_semi"
        )
        value_counts = _count_by_all_columns(
            changed_file_rows, table.data_columns, metrics["old"] + metrics["new"]
        )
        counts = counts.filter("had = has").unionByName(
            value_counts.select("had", "has")
        )
    return counts.selectExpr("*", "1 as variants")
