"""Streaming counts over event-time windows.

Both jobs emit counts in update mode. Counts only increase, so merging by maximum is idempotent. The tables hold only a
few rows per hour, so each micro-batch publishes a new table version, and in-flight reads of recent versions can finish.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.ranking import top_per_group
from tunehouse.schema import Table, fields
from tunehouse.sources.extract import EVENTS
from tunehouse.streaming.job import ON_TIME, Flow, StreamJob, on_time
from tunehouse.warehouse import Warehouse

HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    fields(
        hour_start="timestamp_ntz",
        level="string",
        events="bigint",
        listens="bigint",
        errors="bigint",
    ),
    key=("hour_start", "level"),
)
UNTIMELY_EVENTS = EVENTS.variant("untimely_events", identity=None)
TRENDING_SONGS = Table(
    "trending_songs",
    fields(
        window_start="timestamp_ntz",
        rank="int",
        artist="string",
        song="string",
        listens="bigint",
    ),
    key=("window_start", "rank"),
)

_WINDOW_START = epoch.second_to_timestamp("unix_seconds(window.start)")


class HourlyTraffic(StreamJob):
    """Counts events, listens and errors per UTC hour and level. Events that are not on time go to a side table."""

    columns = tuple(EVENTS.columns)

    def flows(self, stream: DataFrame) -> list[Flow]:
        counts = summarize(
            on_time(stream.select("ts", "log_date", "level", "song", "status")),
            ["window(event_time, '1 hour')", "level"],
            events="count(*)",
            listens="count(song)",
            errors="count_if(status >= 400)",
        )
        hourly_counts = counts.selectExpr(
            f"{_WINDOW_START} as hour_start", *HOURLY_TRAFFIC.columns[1:]
        )
        quarantine = partial(self.warehouse.append, UNTIMELY_EVENTS)
        return [
            Flow("hourly_traffic", hourly_counts, self._merge, "update"),
            Flow(
                "untimely_events",
                stream.filter(f"not {ON_TIME}"),
                quarantine,
                appends=[UNTIMELY_EVENTS],
            ),
        ]

    def result(self) -> DataFrame:
        return self.warehouse.read_or_empty(HOURLY_TRAFFIC)

    def _merge(self, updates: DataFrame, _batch_id: str) -> None:
        max_exprs = {name: f"max({name})" for name in HOURLY_TRAFFIC.attributes}
        merged = summarize(
            self.result().unionByName(updates), HOURLY_TRAFFIC.key, **max_exprs
        )
        self.warehouse.overwrite(HOURLY_TRAFFIC, merged)


class TrendingSongs(StreamJob):
    """Maintains the top `k` songs by listen count per 24-hour window starting at 00:00, 06:00, 12:00 or 18:00 UTC.

    A song can enter the top `k` only by gaining listens, so re-ranking needs just the stored rankings and the updates.
    """

    columns = ("ts", "log_date", "artist", "song")

    def __init__(self, warehouse: Warehouse, k: int = 5):
        super().__init__(warehouse)
        self._k = k

    def flows(self, stream: DataFrame) -> list[Flow]:
        listens = on_time(
            filter_not_null(stream.select(*self.columns), "artist", "song")
        )
        counts = summarize(
            listens,
            ["window(event_time, '24 hours', '6 hours')", "artist", "song"],
            listens="count(*)",
        )
        updates = counts.selectExpr(
            f"{_WINDOW_START} as window_start", "artist", "song", "listens"
        )
        return [Flow("trending_songs", updates, self._merge, "update")]

    def result(self) -> DataFrame:
        return self.warehouse.read_or_empty(TRENDING_SONGS)

    def _merge(self, updates: DataFrame, _batch_id: str) -> None:
        candidates = self.result().unionByName(self._chart(updates))
        latest_counts = summarize(
            candidates, ["window_start", "artist", "song"], listens="max(listens)"
        )
        self.warehouse.overwrite(TRENDING_SONGS, self._chart(latest_counts))

    def _chart(self, counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, ["window_start"], [desc("listens"), "artist", "song"], self._k
        )
