"""Entry points that run each report on an extract's staging data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunehouse.analytics import audience, charts, plays, sessions, sketches, traffic
from tunehouse.plans.star import build_staged_star
from tunehouse.sources.extract import read_staged_events
from tunehouse.warehouse import Warehouse


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs."""
    return charts.top_songs(build_staged_star(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists."""
    return charts.top_artists(build_staged_star(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty songs with their previous week's rank."""
    return charts.weekly_songs(build_staged_star(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists per listener location."""
    return charts.artists_by_location(build_staged_star(spark, data_dir))


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per hour of day."""
    return plays.by_hour(build_staged_star(spark, data_dir))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by subscription level and gender."""
    return plays.by_level(build_staged_star(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listeners and listening time by day, month and year, with a grand total."""
    return plays.calendar_rollup(build_staged_star(spark, data_dir))


def plays_by_song_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by subscription level, release decade and song length band."""
    return plays.by_song_type(build_staged_star(spark, data_dir))


def artist_catalog_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog coverage, plays and listeners per artist."""
    return plays.artist_reach(build_staged_star(spark, data_dir))


def plays_by_artist_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists and plays per ten-degree latitude/longitude grid cell."""
    return plays.by_artist_region(build_staged_star(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one listening profile per user."""
    return plays.user_summary(build_staged_star(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, start and end times, and entry and exit pages per session."""
    return sessions.summarize_sessions(read_staged_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page transition counts and probabilities, including session exits."""
    return sessions.page_transitions(read_staged_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which each song is skipped before its halfway point."""
    return sessions.skip_rates(read_staged_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, trailing 7-day and trailing 28-day active users."""
    return audience.rolling_active_users(read_staged_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention by registration week."""
    return audience.cohort_retention(read_staged_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the free listeners who go on to view the upgrade page and confirm an upgrade."""
    return audience.upgrade_funnel(read_staged_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level history as validity periods (SCD Type 2)."""
    return audience.level_history(read_staged_events(spark, data_dir))


def listens_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens by device platform and subscription level."""
    return audience.listens_by_platform(read_staged_events(spark, data_dir))


def peak_concurrent_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent listens per day."""
    return traffic.peak_concurrent_listens(read_staged_events(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly traffic spikes and drops relative to the same hour in previous weeks."""
    return traffic.hourly_anomalies(read_staged_events(spark, data_dir))


def approx_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time distinct listeners from stored daily sketches."""
    daily_sketches = sketches.daily_listener_sketches(
        read_staged_events(spark, data_dir)
    )
    return sketches.unique_listeners(
        Warehouse.scratch(spark).store(sketches.DAILY_LISTENERS, daily_sketches)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of paid and non-paid sessions."""
    return sketches.session_quantiles(read_staged_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate heavy hitters: songs with a large share of all listens."""
    return sketches.heavy_hitter_songs(read_staged_events(spark, data_dir))
