"""Audience analytics: active users, retention, subscription changes and devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tunehouse.functions import epoch, text
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.ranking import with_share
from tunehouse.operators.sequence import with_sequence
from tunehouse.operators.skew import skew_aware_join, find_hot_keys


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return the exact active user count in each trailing window, for every UTC date with activity.

    Each active day covers its user only until their next active day. This avoids double counting, so sums can replace
    distinct counts.
    """
    user_days = events.selectExpr("user_id", f"{epoch.epoch_day('ts')} as day")
    gap_expr = "lead(day) over (partition by user_id order by day) - day"
    active_days = filter_not_null(user_days, "user_id", "day").distinct()
    intervals = active_days.selectExpr(
        "day", f"least({gap_expr}, {max(window_days)}) as days"
    )
    interval_counts = summarize(intervals, ["day", "days"], users="count(*)")
    totals = summarize(
        interval_counts.selectExpr("*", "explode(sequence(0, days - 1)) as age"),
        ["date_from_unix_date(day + age) as activity_date"],
        **{
            f"users_{days}d": f"sum(if(age < {days}, users, 0))" for days in window_days
        },
        has_activity="any(age = 0)",
    )
    return totals.filter("has_activity").drop("has_activity")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Return the share of each weekly registration cohort that is active, by weeks since registration."""
    user_weeks = summarize(
        filter_not_null(events, "user_id"),
        ["user_id", f"{epoch.week_start('ts')} as week"],
        registered=f"min({epoch.week_start('bigint(registration)')})",
    )
    # Window partitions stay small: each user, and later each cohort, has at most one row per calendar week.
    cohort_members = user_weeks.selectExpr(
        "week",
        "min(registered) over (partition by user_id) as cohort_week",
        "row_number() over (partition by user_id order by week) = 1 as is_first",
    )
    cohorts = summarize(
        filter_not_null(cohort_members, "cohort_week"),
        ["cohort_week", "int(datediff(week, cohort_week) div 7) as week_number"],
        active_users="count(*)",
        first_seen="count_if(is_first)",
    )
    cohorts_with_size = cohorts.selectExpr(
        "cohort_week",
        "week_number",
        "active_users",
        "sum(first_seen) over (partition by cohort_week) as cohort_users",
    )
    return cohorts_with_size.filter("week_number >= 0").selectExpr(
        "*", "active_users / cohort_users as retention"
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users at each funnel step by entry week: first free listen, then upgrade page view, then confirmation.

    All three steps compare raw `ts` values. An entry timestamp outside the years 1 to 9999 has no date, so its week is
    null.
    """
    valid_events = filter_not_null(events, "user_id", "ts")
    users = summarize(
        valid_events,
        ["user_id"],
        entered_at="min(ts) filter (where level = 'free' and song is not null)",
        last_confirmed_at="max(ts) filter (where page = 'ConfirmUpgrade')",
    )
    users = filter_not_null(users, "entered_at")
    # Other pages yield a null `viewed_at` row, so the join retains users who never viewed the upgrade page.
    views = valid_events.selectExpr(
        "user_id", "if(page = 'Upgrade', ts, null) as viewed_at"
    )
    user_funnels = summarize(
        skew_aware_join(views.distinct(), users, ["user_id"]),
        users.columns,
        viewed_at="min(viewed_at) filter (where viewed_at > entered_at)",
    )
    weekly_counts = summarize(
        user_funnels,
        [f"{epoch.week_start('entered_at')} as entry_week"],
        entered="count(*)",
        viewed="count(viewed_at)",
        upgraded="count_if(last_confirmed_at > viewed_at)",
    )
    return weekly_counts.selectExpr("*", "upgraded / entered as conversion")


def level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, with versioned validity periods.

    The user dimension has one row per user, so it does not retain this history.
    """
    level_events = filter_not_null(events, "user_id", "ts", "level").select(
        "user_id", "ts", "staging_event_id", "level"
    )
    hot_keys = find_hot_keys(level_events, ["user_id"])
    sequenced_events = with_sequence(
        level_events, ["user_id"], ["ts", "staging_event_id"], ["level", "ts"], hot_keys
    )
    # A period starts at the first row and after each level change. A null-level sentinel closes the last period.
    first_period_expr = "if(step = 1, struct(level, ts, step as start), null)"
    next_period_expr = "if(level <=> next_level, null, struct(next_level as level, next_ts as ts, step + 1 as start))"
    boundaries = sequenced_events.filter("step = 1 or not level <=> next_level")
    period_starts = filter_not_null(
        boundaries.selectExpr(
            "user_id", f"inline(array({first_period_expr}, {next_period_expr}))"
        ),
        "start",
    )
    return filter_not_null(
        with_sequence(period_starts, ["user_id"], ["start"], ["ts", "start"], hot_keys),
        "level",
    ).selectExpr(
        "user_id",
        "int(step) as version",
        "level",
        "ts as valid_from",
        "next_ts as valid_to",
        "next_start - start as events",
    )


def listens_by_platform(events: DataFrame) -> DataFrame:
    """Return listens, distinct listeners and share of total listens by device platform and subscription level."""
    listens = filter_not_null(events, "song").withColumn(
        "platform", text.platform("user_agent")
    )
    user_counts = summarize(
        listens, ["platform", "level", "user_id"], listens="count(*)"
    )
    platform_counts = summarize(
        user_counts,
        ["platform", "level"],
        listens="sum(listens)",
        listeners="count(user_id)",
    )
    return with_share(platform_counts, "listens")
