"""Queries that load an extract's raw delivery into a scratch warehouse and return the result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tunehouse.operators.frames import union_all
from tunehouse.schema import EVENT_REJECTS, SONG_REJECTS, STAGING_EVENTS, STAGING_SONGS
from tunehouse.sources import extract, loads, records
from tunehouse.sources.json_paths import InvalidPaths
from tunehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs, quarantining bad lines, and return the typed event staging table."""
    warehouse = Warehouse.scratch(spark)
    loads.load_events(warehouse, extract.log_lines(spark, data_dir))
    return warehouse.read(STAGING_EVENTS)


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song files, quarantining bad files, and return the typed song staging table."""
    warehouse = Warehouse.scratch(spark)
    loads.load_songs(warehouse, extract.song_files(spark, data_dir))
    return warehouse.read(STAGING_SONGS)


def load_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the log files with no bad lines, and return the outcome for each file."""
    return loads.load_files_atomically(
        Warehouse.scratch(spark), extract.log_lines(spark, data_dir)
    )


def load_events_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events using the extract's field map, which also covers the key names of older clients."""
    warehouse = Warehouse.scratch(spark)
    options = loads.LoadOptions(field_map=extract.field_map(spark, data_dir))
    loads.load_events(warehouse, extract.log_lines(spark, data_dir), options)
    return warehouse.read(STAGING_EVENTS).drop(STAGING_EVENTS.identity)


def load_events_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage events from each log source using its own JSON paths file. Skip sources whose paths file is invalid."""
    warehouse = Warehouse.scratch(spark)
    for source in extract.LOG_SOURCES:
        try:
            options = loads.LoadOptions(
                json_paths=extract.json_paths(spark, data_dir, source)
            )
        except InvalidPaths as error:
            log.error("%s is not loaded: %s", source, error)
        else:
            loads.load_events(
                warehouse, extract.log_lines(spark, data_dir, source), options
            )
    return warehouse.read_or_empty(STAGING_EVENTS)


def load_events_narrow_ids(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage events from both log sources with smallint user and session IDs, rejecting events whose IDs overflow."""
    warehouse = Warehouse.scratch(spark)
    lines = union_all(
        extract.log_lines(spark, data_dir, source) for source in extract.LOG_SOURCES
    )
    loads.load_events(warehouse, lines, loads.LoadOptions(strict, wide_ids=False))
    return warehouse.read(warehouse.declaration(STAGING_EVENTS))


def load_events_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event quarantine table: each rejected log line, unmodified, with its reject reason."""
    parsed_df = records.parse_events(extract.log_lines(spark, data_dir))
    return Warehouse.scratch(spark).store(
        EVENT_REJECTS, records.filter_rejected(parsed_df)
    )


def load_songs_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song quarantine table: each rejected song file, unmodified, with its reject reason."""
    parsed_df = records.parse_songs(extract.song_files(spark, data_dir))
    return Warehouse.scratch(spark).store(
        SONG_REJECTS, records.filter_rejected(parsed_df)
    )
