"""Register stored tables in the Spark catalog, making them available to every session that shares it.

Each is registered as an external table with one partition per part. Sessions fetch the partitions from the catalog on
every query, so they see new writes without a refresh. Altering or dropping a catalog entry never touches data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tunehouse.folders import Folder
from tunehouse.functions.sql_text import literal
from tunehouse.schema import Table
from tunehouse.writer import WRITE_COLUMN

# Spark's placeholder for null in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NameTaken(Exception):
    """The name is already used by a view, or by a managed table whose files Spark would delete on drop."""


def create_database(spark: SparkSession, database: str, folder: Folder) -> None:
    spark.sql(
        f"create database if not exists {database} location {literal(folder.uri)}"
    )


def unique_table_name(table: Table, version_dir: Folder) -> str:
    """Return a deterministic catalog name that is unique to this version of the table."""
    return f"tunehouse_{table.name}_{uuid.uuid5(uuid.NAMESPACE_URL, version_dir.uri).hex[:12]}"


def register(
    spark: SparkSession,
    name: str,
    table: Table,
    version_dir: Folder,
    parts: Sequence[str],
) -> None:
    """Register `parts` as the external table `name`.

    The table is built under a temporary name, so readers never see a partial set of partitions.
    """
    temp_name = f"{name}_{uuid.uuid4().hex[:12]}"
    layout = f"partitioned by ({', '.join([WRITE_COLUMN, *table.partitioned_by])})"
    if table.bucketed_by:
        sort_columns = ", ".join(table.bucket_order)
        layout += f" clustered by ({table.bucketed_by}) sorted by ({sort_columns}) into {table.buckets} buckets"
    columns = f"{table.ddl}, {WRITE_COLUMN} string"
    spark.sql(
        f"create table {temp_name} ({columns}) using parquet {layout} location {literal(version_dir.uri)}"
    )
    try:
        add_partitions(spark, temp_name, parts)
        unregister(spark, name)
        spark.sql(f"alter table {temp_name} rename to {name}")
    finally:
        unregister(spark, temp_name)


def add_partitions(spark: SparkSession, name: str, parts: Sequence[str]) -> None:
    if parts:
        spark.sql(
            f"alter table {name} add if not exists {' '.join(map(_partition_clause, parts))}"
        )


def unregister(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise NameTaken(f"{name} is not an external table, so it is left alone")
        spark.sql(f"drop table {name}")


def _partition_clause(part: str) -> str:
    pairs = (segment.split("=", 1) for segment in part.split("/"))
    assignments = (
        f"{column} = {'null' if value == NULL_PARTITION else literal(value)}"
        for column, value in pairs
    )
    return f"partition ({', '.join(assignments)})"
