"""Approximate aggregations using mergeable sketches, for metrics that need a large shuffle to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from tunehouse.analytics.sessions import SESSION_KEY
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.schema import Table, fields

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches use only a few bytes per listener.
_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error within 0.05% and returns an input value without interpolating.
_QUANTILE_SKETCH_SIZE = 8192

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_PARTITIONS = 512

_MAX_BIGINT = 2**63 - 1

DAILY_LISTENERS = Table(
    "artist_daily_listeners",
    fields(artist="string", log_date="date", listens="bigint", listeners="binary"),
    key=("artist", "log_date"),
)


def daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Return the listen count and a HyperLogLog sketch of listeners per artist and log date."""
    return summarize(
        filter_not_null(events, "song", "artist", "user_id"),
        DAILY_LISTENERS.key,
        listens="count(*)",
        listeners=f"hll_sketch_agg(user_id, {_REGISTER_BITS})",
    )


def unique_listeners(daily_sketches: DataFrame) -> DataFrame:
    """Return listens and estimated distinct listeners per artist and `month`. A null month is the all-time total."""
    with_month = daily_sketches.withColumn("month", trunc("log_date", "month"))
    return with_month.groupingSets(
        [["artist", "month"], ["artist"]], "artist", "month"
    ).agg(
        expr("sum(listens) as listens"),
        expr("hll_sketch_estimate(hll_union_agg(listeners)) as listeners"),
    )


def session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles, for sessions with and without a paid event."""
    sessions = summarize(
        filter_not_null(events, *SESSION_KEY, "ts"),
        SESSION_KEY,
        duration_ms=f"coalesce(try_subtract(max(ts), min(ts)), {_MAX_BIGINT})",
        paid="any(level <=> 'paid')",
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches = summarize(
        sessions,
        ["paid"],
        sessions="count(*)",
        sketch=f"kll_sketch_agg_bigint(duration_ms, {_QUANTILE_SKETCH_SIZE})",
    )
    quantiles_expr = f"kll_sketch_get_quantile_bigint(sketch, array({fractions}))"
    percentile_map_expr = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), {quantiles_expr})"
    )
    exploded = sketches.selectExpr(
        "paid",
        "sessions",
        f"explode({percentile_map_expr}) as (percentile, duration_ms)",
    )
    return exploded.select("paid", "percentile", "sessions", "duration_ms")


def heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all songs with at least `min_share` of listens, and none below half that, using a frequent-items sketch.

    Each task shuffles only a fixed number of counters, regardless of song cardinality. The sketch's error is below
    `3.5 / num_counters` of all listens, which is less than a quarter of `min_share`.
    """
    num_counters = math.ceil(16 / min_share)
    # The sketch takes a single string, so length-prefix the artist to split it from the title later.
    listens = filter_not_null(events, "song", "artist").selectExpr(
        "concat(char_length(artist), ':', artist, song) as pair",
        f"spark_partition_id() % {_MERGE_PARTITIONS} as merger",
    )
    partial_sketches = summarize(
        listens,
        ["merger"],
        sketch=f"approx_top_k_accumulate(pair, {num_counters})",
        listens="count(*)",
    )
    # Group by a constant so that empty input produces no rows instead of an unusable sketch.
    merged = summarize(
        partial_sketches,
        ["true"],
        sketch=f"approx_top_k_combine(sketch, {num_counters})",
        total="sum(listens)",
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    candidates = merged.selectExpr("total", f"inline({top_k_expr}) as (pair, listens)")
    heavy_hitters = candidates.filter(
        f"listens >= {0.75 * min_share} * total"
    ).selectExpr(
        "*",
        "int(substring_index(pair, ':', 1)) as cut",
        "substring(pair, instr(pair, ':') + 1) as names",
    )
    return heavy_hitters.selectExpr(
        "left(names, cut) as artist",
        "substring(names, cut + 1) as song",
        "listens",
        "total as total_listens",
    )
