"""Warehouse entry points: reset the schema, load a delivery, or do both as a full refresh.

Each table commits independently and the job fails fast, so committed tables stay readable and the rest are unchanged.
Every write is labelled with the job's `run_id`. Rerunning with the same id skips tables that are already committed,
which makes retries idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunehouse.folders import Folder
from tunehouse.plans import dimensions
from tunehouse.plans.layout import find_hot_seconds
from tunehouse.plans.star import StoredStarSchema, build_catalog_lookup, match_plays
from tunehouse.schema import (
    ARTISTS,
    CHANGED_SONGS,
    CREATE_ORDER,
    DROP_ORDER,
    QUARANTINE_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from tunehouse.sources import files, loads
from tunehouse.sources.loads import PERMISSIVE_OPTIONS, LoadOptions
from tunehouse.warehouse import Warehouse, generate_batch_label
from tunehouse.writer import WriteResult


def reset(warehouse: Warehouse) -> None:
    """Drop any existing tables, including quarantine tables, and recreate the seven main tables empty."""
    for table in (*DROP_ORDER, *QUARANTINE_TABLES, CHANGED_SONGS):
        warehouse.drop(table)
    for table in CREATE_ORDER:
        warehouse.create(table)


def load_star_schema(
    warehouse: Warehouse,
    events: DataFrame,
    song_records: DataFrame,
    run_id: str | None = None,
    strict: bool = False,
) -> list[WriteResult]:
    """Overwrite the four dimensions, then the fact table, which is matched against the new songs and artists."""
    run_id = run_id or generate_batch_label()
    builders = {
        USERS: lambda: dimensions.users(events),
        SONGS: lambda: dimensions.songs(song_records),
        ARTISTS: lambda: dimensions.artists(song_records),
        TIME: lambda: dimensions.time(events),
        SONGPLAYS: lambda: match_plays(
            events, build_catalog_lookup(StoredStarSchema(warehouse).catalog)
        ),
    }
    pending_tables = [table for table in builders if not warehouse.holds(table, run_id)]
    hot_keys = find_hot_seconds(events) if warehouse.layout == "distributed" else None
    return [
        warehouse.overwrite(table, builders[table](), run_id, strict, hot_keys)
        for table in pending_tables
    ]


def load_from_staged(
    warehouse: Warehouse, events: DataFrame, song_records: DataFrame
) -> list[WriteResult]:
    """Load all seven tables from externally staged rows, preserving their ids."""
    staging_results = [
        warehouse.overwrite(STAGING_EVENTS, events),
        warehouse.overwrite(STAGING_SONGS, song_records),
    ]
    return staging_results + load_star_schema(warehouse, events, song_records)


def stage_delivery(
    warehouse: Warehouse,
    log_location: str,
    song_location: str,
    options: LoadOptions,
    run_id: str,
) -> list[WriteResult]:
    """Append the logs and song files to staging, skipping any source already committed under `run_id`."""
    spark, results = warehouse.spark, []
    _check_sources_exist(spark, log_location, song_location)
    if not warehouse.holds(STAGING_EVENTS, run_id):
        lines = files.read_logs(spark, log_location, options.event_per_file)
        results.append(loads.load_events(warehouse, lines, options, run_id))
    if not warehouse.holds(STAGING_SONGS, run_id):
        song_files = files.read_song_files(spark, song_location, options.song_per_line)
        results.append(loads.load_songs(warehouse, song_files, options, run_id))
    return results


def load_delivery(
    warehouse: Warehouse,
    log_location: str,
    song_location: str,
    options: LoadOptions = PERMISSIVE_OPTIONS,
    run_id: str | None = None,
) -> list[WriteResult]:
    """Stage a delivery, then reload the star schema from all staged rows so historical events can match new songs."""
    run_id = run_id or generate_batch_label()
    staging_results = stage_delivery(
        warehouse, log_location, song_location, options, run_id
    )
    staging_dfs = warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    return staging_results + load_star_schema(
        warehouse, *staging_dfs, run_id, options.strict
    )


def rebuild(
    warehouse: Warehouse,
    log_location: str,
    song_location: str,
    options: LoadOptions = PERMISSIVE_OPTIONS,
    run_id: str | None = None,
) -> list[WriteResult]:
    """Reset the warehouse and reload it from the raw files only. Pass an interrupted run's `run_id` to resume it."""
    _check_sources_exist(warehouse.spark, log_location, song_location)
    if not (run_id and warehouse.holds(STAGING_EVENTS, run_id)):
        reset(warehouse)
    return load_delivery(warehouse, log_location, song_location, options, run_id)


def full_refresh(
    spark: SparkSession,
    log_location: str,
    song_location: str,
    warehouse_location: str,
    options: LoadOptions = PERMISSIVE_OPTIONS,
    run_id: str | None = None,
    **settings: int | str,
) -> list[WriteResult]:
    """Run `rebuild` at `warehouse_location`, passing `settings` to `Warehouse`. Return this call's write results."""
    return rebuild(
        Warehouse(spark, warehouse_location, **settings),
        log_location,
        song_location,
        options,
        run_id,
    )


def _check_sources_exist(spark: SparkSession, *locations: str) -> None:
    """Fail before any table is modified if a source is missing, for example because of a mistyped path."""
    for location in locations:
        if not Folder.at(spark, location).matches_anything():
            raise FileNotFoundError(
                f"nothing to load at {location}, so the warehouse is left as it is"
            )
