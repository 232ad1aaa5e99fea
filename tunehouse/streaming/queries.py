"""Queries that replay a full extract through a streaming job in `num_chunks` chunks, restarting it between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunehouse.operators.skew import estimate_partition_count
from tunehouse.plans.queries import song_catalog
from tunehouse.session import configured, materialize
from tunehouse.sources import extract, files
from tunehouse.streaming import ingest, traffic, users
from tunehouse.streaming.job import StreamJob
from tunehouse.streaming.replay import split_by_file, split_by_log_date, replay
from tunehouse.warehouse import Warehouse


def stream_load_events(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Load the log files incrementally and return the staged events with their source file paths."""
    lines = files.read_log_archive(spark, extract.log_location(data_dir))
    return replay(
        ingest.LogLoader(Warehouse.scratch(spark)), split_by_file(lines, num_chunks)
    )


def stream_songplays(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Join streamed events to the materialized catalog and return the songplays fact table."""
    catalog = materialize(song_catalog(spark, data_dir), "catalog")
    return _replay_events(
        ingest.PlayMatcher(Warehouse.scratch(spark), catalog), data_dir, num_chunks
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Return the deduplicated events."""
    return _replay_events(
        ingest.EventDeduplicator(Warehouse.scratch(spark)), data_dir, num_chunks
    )


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Return on-time traffic counts per hour and subscription level."""
    return _replay_events(
        traffic.HourlyTraffic(Warehouse.scratch(spark)), data_dir, num_chunks
    )


def stream_trending_songs(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Return the top five songs by listen count per 24-hour window, sliding every six hours."""
    return _replay_events(
        traffic.TrendingSongs(Warehouse.scratch(spark)), data_dir, num_chunks
    )


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Return each user's visits, sessionized with a 30-minute inactivity gap."""
    return _replay_events(users.Visits(Warehouse.scratch(spark)), data_dir, num_chunks)


def stream_user_current_level(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Return each user's latest subscription level."""
    return _replay_events(
        users.CurrentLevels(Warehouse.scratch(spark)), data_dir, num_chunks
    )


def stream_upgrade_after_advert(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Return each confirmed upgrade with the user's advert count for the preceding hour."""
    return _replay_events(
        users.UpgradeAdverts(Warehouse.scratch(spark)), data_dir, num_chunks
    )


def _replay_events(job: StreamJob, data_dir: str, num_chunks: int) -> DataFrame:
    events = extract.read_staged_events(job.warehouse.spark, data_dir)
    # A stream's partition count is fixed on its first run, and each partition writes its state in every micro-batch.
    with configured(
        events.sparkSession,
        {"spark.sql.shuffle.partitions": estimate_partition_count(events)},
    ):
        return replay(job, split_by_log_date(events, num_chunks))
