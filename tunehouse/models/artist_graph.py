"""Artist graph models, with edges from shared catalog names or from consecutive listens."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunehouse.analytics.sessions import listen_transitions
from tunehouse.functions import text
from tunehouse.operators import graph
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.skew import lookup


def cluster_artist_ids(song_records: DataFrame) -> DataFrame:
    """Cluster ids that likely refer to the same artist, using connected components over shared names.

    Name matching ignores case and surrounding spaces. Each cluster is identified by its minimum artist id.
    """
    valid_records = filter_not_null(song_records, "artist_id")
    names = (
        valid_records.select(
            "artist_id", text.trim_and_lower("artist_name").alias("name")
        )
        .filter("name != ''")
        .distinct()
    )
    # Linking each id to the minimum id with the same name yields the same components as linking all pairs.
    edges = lookup(names, summarize(names, ["name"], dst="min(artist_id)"), ["name"])
    edges = edges.selectExpr("artist_id as src", "dst")
    components = graph.connected_components(edges).withColumnRenamed(
        "node", "artist_id"
    )
    artists = (
        valid_records.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
    )
    clusters = artists.selectExpr(
        "artist_id", "coalesce(component, artist_id) as cluster_id"
    )
    cluster_sizes = summarize(components, ["component as cluster_id"], size="count(*)")
    with_sizes = lookup(clusters, cluster_sizes, ["cluster_id"], "left")
    return with_sizes.selectExpr(
        "artist_id", "cluster_id", "coalesce(size, 1) as cluster_size"
    )


def pagerank(events: DataFrame) -> DataFrame:
    """Compute each artist's PageRank over the artist-to-artist transitions within sessions."""
    return graph.pagerank(_artist_transitions(events)).withColumnRenamed(
        "node", "artist"
    )


def detect_communities(events: DataFrame) -> DataFrame:
    """Detect genre-like communities in the artist transition graph, each labeled with its minimum artist name."""
    members = graph.communities(
        filter_not_null(_artist_transitions(events), "dst")
    ).selectExpr("node as artist", "community as label")
    communities = summarize(
        members, ["label"], community="min(artist)", community_size="count(*)"
    )
    return lookup(members, communities, ["label"]).drop("label")


def _artist_transitions(events: DataFrame) -> DataFrame:
    """Build an edge from each listen's artist to the next listen's; `dst` is null unless a different artist follows."""
    transitions = listen_transitions(events, ["artist"])
    return transitions.selectExpr(
        "artist as src", "nullif(next_artist, artist) as dst", "1 as weight"
    )
