"""The four dimension tables, built from staging data.

Staged records for the same user, song or artist often conflict. Deduplication keeps the record that sorts first, nulls
last, so all of a row's attributes come from the same record and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunehouse.functions import epoch
from tunehouse.operators.ranking import deduplicate_by_key
from tunehouse.schema import ARTISTS, SONGS, USERS


def users(events: DataFrame) -> DataFrame:
    """Return one row per user. If names and gender match, 'free' is kept over 'paid' regardless of event time."""
    # User attributes rarely vary between events, so a hash-based distinct first is much cheaper than sorting them all.
    return deduplicate_by_key(
        events.selectExpr(*USERS.columns).distinct(), "user_id", USERS.attributes
    )


def songs(song_records: DataFrame) -> DataFrame:
    """Return one row per song id."""
    return deduplicate_by_key(song_records, "song_id", SONGS.attributes)


def artists(song_records: DataFrame) -> DataFrame:
    """Return one row per artist id, deduplicated across all song records that reference it."""
    artist_records = song_records.selectExpr(
        "artist_id", *(f"artist_{name} as {name}" for name in ARTISTS.attributes)
    )
    return deduplicate_by_key(artist_records, "artist_id", ARTISTS.attributes)


def time(events: DataFrame, distinct: bool = False) -> DataFrame:
    """Return the calendar fields of each valid event timestamp, truncated to the second.

    By default there is one row per event, so timestamps can repeat. The result is only safe to join with `distinct=True`.
    """
    seconds = events.filter(epoch.is_valid_epoch_ms("ts")).selectExpr(
        f"ts div {epoch.SECOND_MS} as second"
    )
    if distinct:
        seconds = seconds.distinct()
    return seconds.selectExpr(
        *(f"{sql} as {name}" for name, sql in epoch.calendar_fields("second").items())
    )
