"""Service load over time, for capacity planning and outage detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.sequence import running_totals


def peak_concurrent_listens(events: DataFrame) -> DataFrame:
    """Return, per UTC date, the listens started, the peak concurrency at those starts, and when it was first reached.

    Each listen contributes +1 at its start and -1 at its end, so concurrency is the running total of these deltas.
    """
    listens = filter_not_null(events, "song").filter(
        f"length > 0 and {epoch.is_valid_epoch_ms('ts')}"
    )
    # Cap the length to avoid bigint overflow. This is safe because no listen starts after the last valid timestamp.
    max_length_seconds = (
        epoch.MAX_EPOCH_MS - epoch.MIN_EPOCH_MS
    ) // epoch.SECOND_MS + 1
    end_ts_expr = (
        f"ts + least(bigint(length), {max_length_seconds}) * {epoch.SECOND_MS}"
    )
    deltas = listens.selectExpr(
        f"stack(2, ts, 1, {end_ts_expr}, -1) as (instant, change)"
    )
    concurrency = running_totals(
        deltas, "instant", "change", starts="count_if(change > 0)"
    ).filter("starts > 0")
    daily_peaks = summarize(
        concurrency,
        [f"{epoch.utc_date('instant')} as listen_date"],
        listens="sum(starts)",
        best="max(struct(total, -instant as earliness))",
    )
    return daily_peaks.selectExpr(
        "listen_date", "listens", "best.total as peak", "-best.earliness as peak_ts"
    )


def hourly_events(events: DataFrame, date_range: DataFrame) -> DataFrame:
    """Count events per epoch hour from `first_day` to `last_day` of `date_range`, filling empty hours with zero."""
    days = date_range.selectExpr(
        "explode(sequence(unix_date(first_day), unix_date(last_day))) as day"
    )
    hours = days.selectExpr("explode(sequence(day * 24L, day * 24L + 23)) as hour")
    counts = summarize(events, [f"{epoch.epoch_hour('ts')} as hour"], events="count(*)")
    return hours.join(counts, "hour", "left").fillna(0)


def hourly_anomalies(
    events: DataFrame, factor: float = 3, margin: int = 10
) -> DataFrame:
    """Flag anomalies by comparing each hour's event count with the median for that hour in the previous four weeks.

    An hour is a 'spike' if it exceeds `factor` times that median plus `margin`, and a 'drop' in the reverse case. The
    date range comes from `log_date`, so that incorrect event timestamps cannot extend it.
    """
    hourly_counts = hourly_events(
        events,
        events.selectExpr("min(log_date) as first_day", "max(log_date) as last_day"),
    )
    hour_of_week_window = (
        f"over (partition by pmod(hour, {epoch.HOURS_PER_WEEK}) order by hour)"
    )
    lag_exprs = ", ".join(
        f"lag(events, {weeks}) {hour_of_week_window}" for weeks in (1, 2, 3, 4)
    )
    with_history = hourly_counts.selectExpr(
        "*", f"sort_array(array({lag_exprs})) as earlier"
    ).filter("earlier[0] is not null")
    return with_history.selectExpr(
        f"{epoch.hour_to_timestamp('hour')} as hour_start",
        "events",
        "(earlier[1] + earlier[2]) / 2 as expected",
        f"""case
            when events > {factor} * expected + {margin} then 'spike'
            when expected > {factor} * events + {margin} then 'drop'
            else 'normal'
        end as flag""",
    )
