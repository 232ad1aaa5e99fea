"""Queries that run the models on an extract's staged data. Predictive models train only on data before a cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunehouse.analytics.sessions import listen_transitions
from tunehouse.models import (
    affinity,
    artist_graph,
    churn,
    forecast,
    recommend,
    segments,
)
from tunehouse.sources.extract import read_staged_events, read_staged_songs


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that likely refer to the same artist."""
    return artist_graph.cluster_artist_ids(read_staged_songs(spark, data_dir))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank over listen transitions."""
    return artist_graph.pagerank(read_staged_events(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like communities of artists."""
    return artist_graph.detect_communities(read_staged_events(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top five related artists by session Jaccard similarity."""
    return affinity.related_artists(read_staged_events(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of up to four artists that frequently co-occur in a session."""
    return affinity.frequent_artist_sets(read_staged_events(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users who listen to similar sets of artists."""
    return affinity.similar_listeners(read_staged_events(spark, data_dir))


def artist_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 20)
) -> DataFrame:
    """Recommend ten new artists per user, based on the listens logged before `as_of`."""
    return recommend.recommend_new_artists(
        read_staged_events(spark, data_dir).filter(f"log_date < date'{as_of}'")
    )


def next_song_prediction(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 20)
) -> DataFrame:
    """Predict the most likely next song for each song, using transitions with both listens logged before `as_of`."""
    transitions = listen_transitions(
        read_staged_events(spark, data_dir), ["artist", "song", "log_date"]
    )
    return recommend.predict_next_songs(
        transitions.filter(f"greatest(log_date, next_log_date) < date'{as_of}'")
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 6)
) -> DataFrame:
    """Predict each recently active user's churn risk for the four weeks beginning at `as_of`."""
    return churn.predict_churn_risk(read_staged_events(spark, data_dir), as_of)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the time of day they listen."""
    return segments.segment_by_daypart(read_staged_events(spark, data_dir))


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 1, 27)
) -> DataFrame:
    """Forecast hourly traffic for the week beginning at `start` from the previous twelve weeks."""
    return forecast.forecast_next_week(read_staged_events(spark, data_dir), start)
