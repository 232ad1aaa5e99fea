"""Physical layouts of the fact table, reads optimized for them, and time-ordered surrogate keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.identity import with_position
from tunehouse.operators.skew import HotKeys, find_hot_keys, source_bytes
from tunehouse.schema import PLAY_MONTH, SONGPLAYS, START_SECOND, TIME
from tunehouse.warehouse import Warehouse

# The fact table range-partitioned into files by level and time, for workloads dominated by time range queries.
RANGE_PARTITIONED_PLAYS = SONGPLAYS.variant(SONGPLAYS.name, ranged=True)

# Both tables are also sorted by their bucket key, so joining them needs no sort.
PLAYS_BY_SECOND = SONGPLAYS.variant(
    "songplays_by_second", START_SECOND, bucketed_by=START_SECOND.name, sorted_by=()
)
TIME_BY_SECOND = TIME.variant("time_by_second", bucketed_by="start_time", sorted_by=())

_BUCKET_BYTES = 1 << 30
_MAX_BUCKETS = 100_000


def bucket_count(events: DataFrame) -> int:
    """Return a bucket count that uses every core and keeps buckets near `_BUCKET_BYTES`, within Spark's limit."""
    size_based_count = min(
        math.ceil(source_bytes(events) / _BUCKET_BYTES), _MAX_BUCKETS
    )
    return max(events.sparkSession.sparkContext.defaultParallelism, size_based_count)


def measure_bucket_skew(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Measure how evenly each candidate distribution key in `keys` would spread `df` across buckets.

    `skew` is the ratio of the largest bucket to the average, which estimates how much longer the slowest task takes.
    """
    stack_args = ", ".join(f"'{key}', pmod(hash({key}), {num_buckets})" for key in keys)
    bucket_sizes = summarize(
        df.selectExpr(f"stack({len(keys)}, {stack_args}) as (column_name, bucket)"),
        ["column_name", "bucket"],
        size="count(*)",
    )
    return summarize(
        bucket_sizes,
        ["column_name"],
        used_buckets="count(*)",
        fullest_bucket_rows="max(size)",
        skew=f"max(size) * {num_buckets} / sum(size)",
    )


def find_hot_seconds(events: DataFrame) -> HotKeys:
    """Find seconds with too many events for one write task. They skew both the time dimension and the fact table."""
    return find_hot_keys(
        events.selectExpr(f"{epoch.utc_timestamp('ts')} as second"), ["second"]
    )


def write_colocated_tables(
    warehouse: Warehouse,
    plays: DataFrame,
    distinct_time: DataFrame,
    hot_keys: HotKeys | None = None,
) -> None:
    """Write the fact table and time dimension co-bucketed by second so that they join without a shuffle."""
    warehouse.overwrite(PLAYS_BY_SECOND, plays, hot=hot_keys)
    warehouse.overwrite(TIME_BY_SECOND, distinct_time, hot=HotKeys([], {}))


def plays_by_weekday_and_hour(warehouse: Warehouse) -> DataFrame:
    """Count plays and active seconds per weekday and hour, using the tables from `write_colocated_tables`."""
    bucketed = warehouse.read_bucketed(PLAYS_BY_SECOND)
    unbucketed = warehouse.read(PLAYS_BY_SECOND)
    # A bucketed scan uses one task per bucket. If a hot key skews one, use a splittable scan and shuffle the counts.
    hot_keys = find_hot_keys(
        filter_not_null(unbucketed, "start_second"), ["start_second"]
    )
    plays_per_second = summarize(
        unbucketed if hot_keys else bucketed, ["start_second"], plays="count(*)"
    )
    joined = plays_per_second.join(
        warehouse.read_bucketed(TIME_BY_SECOND).hint("merge"),
        expr("start_second = start_time"),
    )
    return summarize(
        joined, ["weekday", "hour"], plays="sum(plays)", active_seconds="count(*)"
    )


def read_plays(
    warehouse: Warehouse, level: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the plays of one level from `start_date` (inclusive) to `end_date` (exclusive), in UTC.

    The fact table is sorted by level and time, so Parquet statistics let the scan skip non-matching pages. If it was
    written as `RANGE_PARTITIONED_PLAYS` or in the distributed layout, the scan skips whole files.
    """
    in_range = expr(
        f"start_time >= {epoch.midnight_ms(start_date)} and start_time < {epoch.midnight_ms(end_date)}"
    )
    plays = warehouse.read(warehouse.declaration(SONGPLAYS))
    if PLAY_MONTH.name in plays.columns:
        plays = plays.filter(
            col(PLAY_MONTH.name).between(start_date.replace(day=1), end_date)
        )
    return plays.filter((col("level") == level) & in_range).select(SONGPLAYS.columns)


def with_dense_ids(plays: DataFrame) -> DataFrame:
    """Assign ids 0 to n-1 ordered by time, event and song. Unlike identity values, these ids are deterministic."""
    return with_position(
        plays,
        [asc_nulls_last("start_time"), "staging_event_id", "song_id"],
        SONGPLAYS.identity,
    )


def published_plays_by_month(spark: SparkSession, database: str) -> DataFrame:
    """Aggregate plays, listeners, artist names and listening time per month and level, querying tables by name."""
    return spark.sql(f"""
        select time.year, time.month, play.level, count(*) as plays, count(distinct listener.user_id) as listeners,
            count(distinct artist.name) as artist_names, sum(song.duration) as seconds
        from {database}.songplays as play
        left join (
            select start_time, min(year) as year, min(month) as month from {database}.time group by start_time
        ) as time on time.start_time = play.start_second
        join {database}.songs as song on song.song_id = play.song_id
        join {database}.artists as artist on artist.artist_id = play.artist_id
        left join {database}.users as listener on listener.user_id = play.user_id
        group by time.year, time.month, play.level""")
