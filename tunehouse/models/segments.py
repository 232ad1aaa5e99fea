"""Listener segmentation by time of day, using k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.session import materialize

DAYPARTS = ("night", "morning", "afternoon", "evening")

# K-means has converged once at most this fraction of users changes segment in an iteration.
_CONVERGENCE_THRESHOLD = 0.002

Centroids = Sequence[Sequence[float]]


def segment_by_daypart(events: DataFrame) -> DataFrame:
    """Return each user's share of listens in the four six-hour UTC dayparts, and their `segment` from 0 to 3.

    Centroids are initialized to one-hot vectors for night, morning, afternoon and evening. Unlike the random
    initialization in MLlib's k-means, this produces the same segments and segment ids on every run.
    """
    listens = filter_not_null(events, "user_id", "song").filter(
        epoch.is_valid_epoch_ms("ts")
    )
    listens = listens.selectExpr("user_id", f"{epoch.utc_hour('ts')} div 6 as part")
    share_exprs = {
        name: f"count_if(part = {index}) / count(*)"
        for index, name in enumerate(DAYPARTS)
    }
    users = materialize(summarize(listens, ["user_id"], **share_exprs), "dayparts")
    return users.selectExpr(
        "*", f"{_nearest_centroid_sql(_fit_centroids(users))}.segment as segment"
    )


def _fit_centroids(users: DataFrame) -> Centroids:
    """Fit centroids with Lloyd's algorithm. Each iteration is one aggregation that returns a row per segment."""
    centroids, previous_centroids = [
        [float(daypart == name) for daypart in DAYPARTS] for name in DAYPARTS
    ], None
    while True:
        previous_segment = (
            f"{_nearest_centroid_sql(previous_centroids)}.segment"
            if previous_centroids
            else "-1"
        )
        segment_stats = summarize(
            users.selectExpr(
                "*",
                f"inline(array({_nearest_centroid_sql(centroids)}))",
                f"{previous_segment} as was",
            ),
            ["segment"],
            mean=f"array({', '.join(f'round(avg({name}), 9)' for name in DAYPARTS)})",
            outlier=f"max(struct(distance, array({', '.join(DAYPARTS)}) as shares))",
            users="count(*)",
            moved="count_if(segment != was)",
        ).collect()
        means = {row.segment: row.mean for row in segment_stats}
        max_distance, farthest_point = max(
            (row.outlier for row in segment_stats), default=(0, None)
        )
        empty_segments = [
            segment for segment in range(len(centroids)) if segment not in means
        ]
        if empty_segments and max_distance > 1e-12:
            means[empty_segments[0]] = farthest_point
        elif sum(row.moved for row in segment_stats) <= _CONVERGENCE_THRESHOLD * sum(
            row.users for row in segment_stats
        ):
            return centroids
        centroids, previous_centroids = [
            means.get(segment, centroid) for segment, centroid in enumerate(centroids)
        ], centroids


def _nearest_centroid_sql(centroids: Centroids) -> str:
    """Build a SQL struct of the squared `distance` to the nearest centroid and that centroid's `segment`."""
    distance_exprs = [
        " + ".join(
            f"pow({name} - {coordinate}D, 2)"
            for name, coordinate in zip(DAYPARTS, centroid)
        )
        for centroid in centroids
    ]
    return f"least({', '.join(f'struct({sql} as distance, {i} as segment)' for i, sql in enumerate(distance_exprs))})"
