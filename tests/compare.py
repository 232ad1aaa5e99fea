"""Helpers for order-independent row comparison and query plan inspection."""

import io
from collections import Counter
from contextlib import redirect_stdout
from typing import NamedTuple

import duckdb
import pyarrow.parquet as pq

INPUT_TABLES = (
    "staging_events",
    "staging_songs",
    "log_lines",
    "song_files",
    "log_field_map",
)


def to_multiset(rows) -> Counter:
    """Convert Rows, tuples or dicts to a multiset of tuples, rounding floats."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def assert_rows_equal(df, expected):
    actual = to_multiset(df.collect())
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"surplus: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def get_query_plan(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_files(df) -> int:
    """Execute a simple scan and return the number of files it reads."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int
    tasks: int


def get_shuffle_metrics(df) -> list[ShuffleMetrics]:
    """Execute the DataFrame and return metrics for each shuffle in its plan."""

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            yield ShuffleMetrics(
                list(node.schema().fieldNames()), row_count, node.numPartitions()
            )
        elif node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df, column) -> int:
    """Return the total number of rows written by shuffles whose schema includes `column`."""
    return sum(
        shuffle.rows for shuffle in get_shuffle_metrics(df) if column in shuffle.columns
    )


def read_input_rows(data_dir, table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_duckdb_table(data_dir, sql):
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.sql(f"create view {table} as from '{data_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()


def query_duckdb_rows(data_dir, sql) -> list[tuple]:
    return list(
        zip(
            *(
                column.to_pylist()
                for column in query_duckdb_table(data_dir, sql).columns
            ),
            strict=True,
        )
    )


def assert_matches_sql(df, data_dir, sql):
    expected = query_duckdb_table(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())
