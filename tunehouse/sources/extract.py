"""Readers for an extract: a directory with one Parquet file or directory per input table, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunehouse.functions.json_text import JsonPath
from tunehouse.schema import STAGING_EVENTS, STAGING_SONGS, Field
from tunehouse.sources import files
from tunehouse.sources.field_map import read_field_map
from tunehouse.sources.json_paths import parse_json_paths

# In an extract, the staging tables also include each row's delivery date.
EVENTS = STAGING_EVENTS.variant("staging_events", Field("log_date", "date"))
SONGS = STAGING_SONGS.variant("staging_songs", Field("load_date", "date"))

# Raw log archives from the main installation and from a legacy one with 16-bit IDs.
LOG_SOURCES = ("log_lines", "legacy_log_lines")


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read page views from previous deliveries, typed but not validated."""
    return spark.read.schema(EVENTS.ddl).parquet(table_path(data_dir, "staging_events"))


def read_staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read song records from previous deliveries, typed but not validated."""
    return spark.read.schema(SONGS.ddl).parquet(table_path(data_dir, "staging_songs"))


def log_location(data_dir: str) -> str:
    """Return the path to the next delivery's raw log archive."""
    return table_path(data_dir, "log_lines")


def song_location(data_dir: str) -> str:
    """Return the path to the next delivery's raw song archive."""
    return table_path(data_dir, "song_files")


def log_lines(
    spark: SparkSession, data_dir: str, source: str = "log_lines"
) -> DataFrame:
    return files.read_logs(spark, table_path(data_dir, source))


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_song_files(spark, song_location(data_dir))


def field_map(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Read the mapping from log keys to staging columns."""
    return read_field_map(spark, table_path(data_dir, "log_field_map"))


def json_paths(spark: SparkSession, data_dir: str, source: str) -> list[JsonPath]:
    """Read the JSON paths for one of the `LOG_SOURCES`. Raises `InvalidPaths` if missing or invalid."""
    paths_df = spark.read.schema("source string, content string").parquet(
        table_path(data_dir, "log_json_paths")
    )
    row = paths_df.filter(paths_df.source == source).first()
    return parse_json_paths(row.content if row else "")
