"""Hourly traffic forecasting based on weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tunehouse.analytics.traffic import hourly_events
from tunehouse.functions import epoch
from tunehouse.operators.frames import summarize
from tunehouse.session import materialize

_LEVEL_WEEKS = 3


def forecast_next_week(
    events: DataFrame, start: date, history_weeks: int = 12
) -> DataFrame:
    """Return hourly `forecast` and `actual` traffic for the week beginning at `start`, fitted on earlier weeks.

    Each hour of the week uses its median share of weekly traffic, which is robust to past outages and spikes. The
    shares are smoothed over adjacent hours and scaled to the traffic level of the most recent weeks.
    """
    first_day = start - timedelta(weeks=history_weeks)
    last_day = start + timedelta(days=6)
    date_range = events.sparkSession.sql(
        f"select date'{first_day}' as first_day, date'{last_day}' as last_day"
    )
    hour_offset = f"(hour - {epoch.midnight_ms(start) // epoch.HOUR_MS})"
    hourly_traffic = materialize(hourly_events(events, date_range), "hours").selectExpr(
        "*",
        f"floor({hour_offset} / {epoch.HOURS_PER_WEEK}) as week",
        f"pmod({hour_offset}, {epoch.HOURS_PER_WEEK}) as slot",
    )
    history = hourly_traffic.filter("week < 0").selectExpr(
        "*", "try_divide(events, sum(events) over (partition by week)) as share"
    )
    shares = summarize(history, ["slot"], share="median(share)").selectExpr(
        "*", "explode(array(-1, 0, 0, 1)) as shift"
    )
    shifted_slot = f"pmod(slot + shift, {epoch.HOURS_PER_WEEK}) as slot"
    smoothed = summarize(shares, [shifted_slot], share="coalesce(avg(share), 0)")
    level = (
        history.filter(f"week >= -{_LEVEL_WEEKS}")
        .selectExpr(f"avg(events) * {epoch.HOURS_PER_WEEK}")
        .scalar()
    )
    forecast_week = hourly_traffic.filter("week = 0").join(
        smoothed.withColumn("level", level), "slot"
    )
    return forecast_week.selectExpr(
        f"{epoch.hour_to_timestamp('hour')} as hour_start",
        "share * level as forecast",
        "events as actual",
    )
