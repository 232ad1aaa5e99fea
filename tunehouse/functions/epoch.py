"""SQL expressions that convert epoch milliseconds to UTC calendar values, regardless of the session time zone.

Milliseconds are truncated toward zero to whole seconds. Values outside the years 1 to 9999 are invalid and yield null.
Each function takes the name of a bigint column, or a SQL expression of that type.
"""

from __future__ import annotations

from datetime import date

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOURS_PER_WEEK = 7 * 24

# Inclusive bounds of the values that fall in the years 1 to 9999 after truncation to whole seconds.
MIN_EPOCH_MS = -62_135_596_800_999
MAX_EPOCH_MS = 253_402_300_799_999

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def is_valid_epoch_ms(millis: str) -> str:
    return f"(({millis}) >= {MIN_EPOCH_MS} and ({millis}) <= {MAX_EPOCH_MS})"


def epoch_second(millis: str) -> str:
    return f"if({is_valid_epoch_ms(millis)}, ({millis}) div {SECOND_MS}, null)"


def epoch_hour(millis: str) -> str:
    """Return the number of hours since the epoch, rounded down."""
    return f"floor({epoch_second(millis)} / 3600)"


def epoch_day(millis: str) -> str:
    return f"cast(floor({epoch_second(millis)} / 86400) as int)"


def second_to_timestamp(seconds: str) -> str:
    return f"({_EPOCH} + ({seconds}) * interval 1 second)"


def hour_to_timestamp(hours: str) -> str:
    return f"({_EPOCH} + ({hours}) * interval 1 hour)"


def utc_timestamp(millis: str) -> str:
    """Return the UTC time as a timestamp without time zone."""
    return second_to_timestamp(epoch_second(millis))


def utc_date(millis: str) -> str:
    return f"date_from_unix_date({epoch_day(millis)})"


def utc_hour(millis: str) -> str:
    """Return the hour of the day, from 0 to 23."""
    return f"cast(pmod({epoch_hour(millis)}, 24) as smallint)"


def week_start(millis: str) -> str:
    """Return the Monday on or before the UTC date."""
    return f"trunc({utc_date(millis)}, 'week')"


def calendar_fields(seconds: str) -> dict[str, str]:
    """Return the time dimension's SQL expressions for whole epoch seconds, keyed by column name.

    The week is the ISO week but the year is the calendar year, so 2024-12-30 is in week 1 of 2024. The weekday runs
    from 0 (Sunday) to 6 (Saturday).
    """
    date_sql = f"date_from_unix_date(cast(floor(({seconds}) / 86400) as int))"
    date_parts = {
        "hour": f"pmod({seconds}, 86400) div 3600",
        "day": f"day({date_sql})",
        "week": f"weekofyear({date_sql})",
        "month": f"month({date_sql})",
        "year": f"year({date_sql})",
        "weekday": f"dayofweek({date_sql}) - 1",
    }
    return {"start_time": second_to_timestamp(seconds)} | {
        name: f"smallint({sql})" for name, sql in date_parts.items()
    }
