"""Staging data audits: conflicting records, duplicate events and late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize, union_all
from tunehouse.operators.ranking import with_share
from tunehouse.operators.skew import (
    LookupTable,
    find_hot_keys,
    apply_per_key,
    estimate_task_count,
)
from tunehouse.schema import ARTISTS, SONGS, STAGING_EVENTS, USERS
from tunehouse.session import materialize_with_metrics


def dimension_conflicts(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Find users, songs and artists with conflicting staging rows, where deduplication discards information."""
    return union_all(
        [
            _find_conflicting_keys(events, USERS.name, "user_id", USERS.attributes),
            _find_conflicting_keys(
                song_records, SONGS.name, "song_id", SONGS.attributes
            ),
            _find_conflicting_keys(
                song_records,
                ARTISTS.name,
                "artist_id",
                [f"artist_{name}" for name in ARTISTS.attributes],
            ),
        ]
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per duplicated event, comparing all columns except `staging_event_id` and `log_date`.

    Row hashes are counted first, and only events with a duplicate hash are compared in full. If there are too many such
    hashes to broadcast, all events are compared. Either way, the task count scales with the input to bound task size.
    """
    spark, key = events.sparkSession, ["row_hash"]
    hashed = events.selectExpr(
        "*", f"xxhash64({', '.join(STAGING_EVENTS.data_columns)}) as row_hash"
    )
    num_tasks = estimate_task_count(spark, events.count())
    hot_keys = find_hot_keys(hashed, key, num_tasks)
    duplicate_hashes = apply_per_key(
        hashed,
        key,
        num_tasks,
        lambda df: summarize(df, key, copies="count(*)").filter("copies > 1"),
        hot_keys,
    )
    duplicate_hashes, metrics = materialize_with_metrics(
        duplicate_hashes, "repeats", total="coalesce(sum(copies), 0)"
    )
    hash_lookup = LookupTable.of(duplicate_hashes.select(*key))
    if hash_lookup.fits:
        hashed = hash_lookup.join(hashed, key, "left_semi")
        num_tasks = estimate_task_count(spark, metrics["total"])
    return apply_per_key(hashed, key, num_tasks, _summarize_duplicates, hot_keys)


def late_arrivals(events: DataFrame) -> DataFrame:
    """Count events by log date and arrival lag in days, to size the lookback window for incremental loads."""
    lag_expr = f"unix_date(log_date) - {epoch.epoch_day('ts')} as lag_days"
    return with_share(
        summarize(events, ["log_date", lag_expr], events="count(*)"),
        "events",
        ["log_date"],
    )


def _summarize_duplicates(hashed: DataFrame) -> DataFrame:
    groups = summarize(
        hashed,
        ["row_hash", *STAGING_EVENTS.data_columns],
        first_event_id="min(staging_event_id)",
        copies="count(*)",
        first_log_date="min(log_date)",
        last_log_date="max(log_date)",
    )
    duplicates = groups.filter("copies > 1")
    return duplicates.select(
        "first_event_id", "copies", "first_log_date", "last_log_date", "user_id", "ts"
    )


def _find_conflicting_keys(
    df: DataFrame, dimension: str, key: str, attributes: Sequence[str]
) -> DataFrame:
    variants = summarize(
        filter_not_null(df, key), [key, *attributes], copies="count(*)"
    )
    # Treat null as a distinct value: a mix of null and non-null values in a column is also a conflict.
    conflict_exprs = ", ".join(
        f"if(min({name}) != max({name}) or count({name}) not in (0, count(*)), '{name}', null)"
        for name in attributes
    )
    key_stats = summarize(
        variants,
        [key],
        staged_rows="sum(copies)",
        variants="count(*)",
        differing_columns=f"concat_ws(',', {conflict_exprs})",
    )
    return key_stats.filter("variants > 1").selectExpr(
        f"'{dimension}' as dimension",
        f"cast({key} as string) as key_value",
        *key_stats.columns[1:],
    )
