"""Entry points that run the audits on an extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunehouse.audits import constraints, deliveries, inventory, matching, raw
from tunehouse.plans.refresh import load_star_schema
from tunehouse.plans.star import StoredStarSchema, build_staged_star
from tunehouse.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from tunehouse.sources import loads, records
from tunehouse.sources.extract import (
    log_lines,
    song_files,
    read_staged_events,
    read_staged_songs,
)
from tunehouse.warehouse import Warehouse


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery, then count the staged records and the quarantined records by reason."""
    warehouse = Warehouse.scratch(spark)
    loads.load_events(warehouse, log_lines(spark, data_dir))
    loads.load_songs(warehouse, song_files(spark, data_dir))
    return inventory.load_outcomes(warehouse)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every column declared NOT NULL for nulls."""
    return constraints.not_null_violations(build_staged_star(spark, data_dir))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every staged text column against its maximum length in bytes."""
    return constraints.length_violations(build_staged_star(spark, data_dir))


def pk_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the staging tables and in the star schema loaded from them."""
    warehouse = Warehouse.scratch(spark)
    staging = {
        STAGING_EVENTS: read_staged_events(spark, data_dir),
        STAGING_SONGS: read_staged_songs(spark, data_dir),
    }
    load_star_schema(warehouse, *staging.values())
    return constraints.pk_duplicates(StoredStarSchema(warehouse, staging))


def fk_orphans(
    spark: SparkSession, data_dir: str, refreshed_on: date = date(2025, 1, 6)
) -> DataFrame:
    """Check the fact table's foreign keys against dimensions built only from data delivered before `refreshed_on`."""
    songplays = build_staged_star(spark, data_dir).table(SONGPLAYS)
    return constraints.fk_orphans(
        songplays, build_staged_star(spark, data_dir, refreshed_on)
    )


def smallint_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the raw values fit the columns that the source declares as 16-bit integers."""
    return raw.smallint_range(log_lines(spark, data_dir), song_files(spark, data_dir))


def song_file_object_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song files that do not contain exactly one JSON object."""
    return raw.find_malformed_song_files(song_files(spark, data_dir))


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of the raw JSON, showing which keys a load would read."""
    return raw.profile_json_keys(
        log_lines(spark, data_dir), song_files(spark, data_dir)
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, songs and artists with conflicting staged rows."""
    return deliveries.dimension_conflicts(
        read_staged_events(spark, data_dir), read_staged_songs(spark, data_dir)
    )


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were delivered more than once."""
    return deliveries.duplicate_events(read_staged_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays for each log date."""
    return deliveries.late_arrivals(read_staged_events(spark, data_dir))


def daily_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged events with plays for each log date."""
    return matching.daily_reconciliation(
        read_staged_events(spark, data_dir), build_staged_star(spark, data_dir).catalog
    )


def unmatched_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listens that never reach the fact table, with the reason they fail to match the catalog."""
    return matching.unmatched_listens(
        read_staged_events(spark, data_dir), build_staged_star(spark, data_dir).catalog
    )


def ambiguous_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys shared by multiple songs."""
    return matching.ambiguous_keys(
        read_staged_events(spark, data_dir), build_staged_star(spark, data_dir).catalog
    )


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched listens to catalog songs, tolerating small differences in spelling and length."""
    return matching.near_matches(
        read_staged_events(spark, data_dir), build_staged_star(spark, data_dir).catalog
    )


def duration_precision_effect(
    spark: SparkSession, data_dir: str, decimals: int = 5
) -> DataFrame:
    """Compare the raw delivery's plays per song with lengths in whole seconds and with `decimals` decimal places."""
    events = records.filter_accepted(
        records.parse_events(log_lines(spark, data_dir), decimals=decimals)
    )
    song_records = records.filter_accepted(
        records.parse_songs(song_files(spark, data_dir), decimals)
    )
    return matching.precision_effect(events, song_records)
