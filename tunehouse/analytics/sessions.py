"""Session analytics. Sessions are keyed by user id and session id, because session ids are not unique across users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.ranking import with_share
from tunehouse.operators.sequence import with_sequence, with_next_value

SESSION_KEY = ("user_id", "session_id")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's event counts, time range, and the pages of its first and last timestamped events."""
    sort_key = "if(ts is null, null, struct(ts, staging_event_id))"
    return summarize(
        filter_not_null(events, *SESSION_KEY),
        SESSION_KEY,
        events="count(*)",
        listens="count(song)",
        start_ts="min(ts)",
        end_ts="max(ts)",
        entry_page=f"min_by(page, {sort_key})",
        exit_page=f"max_by(page, {sort_key})",
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Return page transition counts and probabilities within sessions. A null `to_page` marks a session exit."""
    page_views = filter_not_null(events, *SESSION_KEY, "ts", "page").select(
        *SESSION_KEY, "ts", "item_in_session", "staging_event_id", "page"
    )
    transitions = with_sequence(
        page_views,
        SESSION_KEY,
        ["ts", asc_nulls_last("item_in_session"), "staging_event_id"],
        ["page"],
    )
    counts = summarize(
        transitions,
        ["page as from_page", "next_page as to_page"],
        transitions="count(*)",
    )
    return with_share(counts, "transitions", ["from_page"], name="probability")


def skip_rates(events: DataFrame) -> DataFrame:
    """Return the rate at which each song is skipped before its halfway point.

    Skips are inferred from the session's next listen with a later timestamp, so each session's last listen is excluded.
    """
    listens = filter_not_null(events, *SESSION_KEY, "ts", "song", "artist").filter(
        "length > 0"
    )
    listens = with_next_value(
        listens.select(*SESSION_KEY, "ts", "artist", "song", "length"),
        SESSION_KEY,
        "ts",
    )
    # Cast to decimal, because the difference between two invalid timestamps can overflow a bigint.
    is_skipped = (
        f"cast(next_ts as decimal(20,0)) - ts < length * {epoch.SECOND_MS // 2}"
    )
    skip_counts = summarize(
        filter_not_null(listens, "next_ts"),
        ["artist", "song"],
        judged="count(*)",
        skipped=f"count_if({is_skipped})",
    )
    return skip_counts.selectExpr("*", "skipped / judged as skip_rate")


def listen_transitions(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` for each listen, plus `next_<column>` values from the session's next listen, if any."""
    listens = filter_not_null(events, *SESSION_KEY, "ts", "song", "artist").select(
        *SESSION_KEY, "ts", "staging_event_id", *columns
    )
    transitions = with_sequence(
        listens, SESSION_KEY, ["ts", "staging_event_id"], columns
    )
    return transitions.select(*columns, *(f"next_{name}" for name in columns))
