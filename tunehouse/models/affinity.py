"""Affinity models: artists that co-occur in sessions, and users who listen to the same artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunehouse.analytics.sessions import SESSION_KEY
from tunehouse.operators.baskets import top_similar_items, frequent_itemsets
from tunehouse.operators.frames import filter_not_null
from tunehouse.operators.identity import with_ordinal
from tunehouse.operators.similarity import similar_sets
from tunehouse.operators.skew import LookupTable, materialize_if_large
from tunehouse.session import materialize


def related_artists(
    events: DataFrame, k: int = 5, min_shared_sessions: int = 3
) -> DataFrame:
    """Return each artist's top `k` related artists by session Jaccard similarity, which discounts popularity."""
    session_artists = _session_artists(events)
    # Integer ids assigned in name order keep the pair rows small and preserve tie-breaking by name.
    artist_lookup = LookupTable.of(
        with_ordinal(
            session_artists.selectExpr("item as name").distinct(), ["name"], "item"
        )
    )
    encoded = artist_lookup.join(
        session_artists.withColumnRenamed("item", "name"), ["name"]
    ).drop("name")
    top_similar = materialize_if_large(
        top_similar_items(
            materialize_if_large(encoded, "numbered"),
            SESSION_KEY,
            min_shared_sessions,
            k,
        ),
        "closest",
    )
    with_names = artist_lookup.join(top_similar, ["item"]).selectExpr(
        "name as artist", "rank", "other as item", "shared", "jaccard"
    )
    return artist_lookup.join(with_names, ["item"]).selectExpr(
        "artist",
        "rank",
        "name as related_artist",
        "shared as shared_sessions",
        "jaccard",
    )


def frequent_artist_sets(
    events: DataFrame, min_sessions: int = 25, max_size: int = 4
) -> DataFrame:
    """Return the sets of 2 to `max_size` artists that share at least `min_sessions` sessions, with their support."""
    session_artists = _session_artists(events)
    total_sessions = (
        session_artists.select(*SESSION_KEY).distinct().selectExpr("count(*)").scalar()
    )
    itemsets = frequent_itemsets(
        session_artists, SESSION_KEY, min_sessions, max_size
    ).toDF("artists", "sessions")
    return itemsets.withColumn("support", col("sessions") / total_sessions)


def similar_listeners(
    events: DataFrame, threshold: float = 0.4, min_artists: int = 10
) -> DataFrame:
    """Return user pairs whose artist sets have size >= `min_artists` and Jaccard similarity >= `threshold`."""
    user_artists = (
        filter_not_null(events, "user_id", "song", "artist")
        .selectExpr("user_id as owner", "artist as item")
        .distinct()
    )
    pairs = similar_sets(
        materialize(user_artists, "user-artists"), threshold, min_artists
    )
    return pairs.toDF("user_a", "user_b", "shared_artists", "jaccard")


def _session_artists(events: DataFrame) -> DataFrame:
    listens = filter_not_null(events, *SESSION_KEY, "song", "artist").selectExpr(
        *SESSION_KEY, "artist as item"
    )
    return materialize(listens.distinct(), "session-artists")
