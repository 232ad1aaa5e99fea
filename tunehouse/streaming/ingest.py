"""Streaming ingestion jobs: load raw logs into staging, deduplicate events, and build the songplays fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when, xxhash64

from tunehouse.analytics.sessions import SESSION_KEY
from tunehouse.functions import epoch
from tunehouse.operators.frames import summarize
from tunehouse.operators.skew import find_hot_keys, lookup, estimate_task_count
from tunehouse.plans.incremental import PLAYS_WITH_LINEAGE
from tunehouse.plans.star import SONG_JOIN_KEY, build_catalog_lookup, match_plays
from tunehouse.schema import EVENT_REJECTS, SONGPLAYS, STAGING_EVENTS, Field
from tunehouse.session import materialize_with_metrics
from tunehouse.sources import files, loads
from tunehouse.streaming.job import Flow, StreamJob
from tunehouse.warehouse import Warehouse

# Deduplicated staging events. The partition day is derived from ts alone, so duplicates land in the same partition.
UNIQUE_EVENTS = STAGING_EVENTS.variant(
    "unique_events", Field("filed_under", "int"), partitioned_by=("filed_under",)
)


class LogLoader(StreamJob):
    """Loads a stream from `files.stream_logs` into the event staging table and quarantines invalid lines."""

    columns = ("path", "line_no", "line")

    def __init__(
        self,
        warehouse: Warehouse,
        options: loads.LoadOptions = loads.PERMISSIVE_OPTIONS,
    ):
        super().__init__(warehouse)
        self._options = options

    def flows(self, stream: DataFrame) -> list[Flow]:
        return [
            Flow(
                "log_loader",
                stream,
                self._load,
                appends=[STAGING_EVENTS, EVENT_REJECTS],
            )
        ]

    def result(self) -> DataFrame:
        return self.warehouse.read_or_empty(loads.EVENTS_WITH_LINEAGE).select(
            "path", *STAGING_EVENTS.data_columns
        )

    def _load(self, lines: DataFrame, batch_id: str) -> None:
        loads.load_events(
            self.warehouse,
            files.prepare_for_parsing(lines),
            self._options,
            batch_id,
            loads.EVENTS_WITH_LINEAGE,
        )


class EventDeduplicator(StreamJob):
    """Deduplicates events, no matter how late a duplicate arrives.

    With unbounded lateness no watermark could evict state, so events are checked against the target table instead of
    the state store. Each micro-batch reads only the day partitions it touches, and compares all columns only for
    existing rows with a matching hash. Incoming events are shuffled once: the same task deduplicates and writes them.
    """

    columns = tuple(STAGING_EVENTS.data_columns)

    def flows(self, stream: DataFrame) -> list[Flow]:
        events_with_day = stream.selectExpr(
            *self.columns, f"coalesce({epoch.epoch_day('ts')}, 0) as filed_under"
        )
        return [
            Flow(
                "event_deduplicator",
                events_with_day,
                self._add_unseen,
                appends=[UNIQUE_EVENTS],
            )
        ]

    def result(self) -> DataFrame:
        return self.warehouse.read_or_empty(UNIQUE_EVENTS).select(*self.columns)

    def _add_unseen(self, events: DataFrame, batch_id: str) -> None:
        # One row per day, so the unpartitioned window and the broadcast both stay small.
        day_counts = summarize(events, ["filed_under"], _rows="count(*)")
        day_counts = day_counts.selectExpr(
            "*", "sum(_rows) over (order by filed_under) - _rows as _before"
        )
        day_counts, metrics = materialize_with_metrics(
            day_counts,
            "days",
            days="collect_set(filed_under)",
            total="greatest(sum(_rows), 1)",
        )
        combined = events.selectExpr("*", "false as seen")
        if self.warehouse.exists(UNIQUE_EVENTS):
            combined = combined.unionByName(
                self._stored_alike(events, metrics["days"]).selectExpr(
                    "*", "true as seen"
                )
            )

        # Range-partition by day into evenly sized tasks. Co-locate each session's rows for better compression.
        num_tasks = estimate_task_count(events.sparkSession, metrics["total"])
        salt = xxhash64(*SESSION_KEY)
        if hot_keys := find_hot_keys(events, ["filed_under", *SESSION_KEY], num_tasks):
            combined = combined.filter(~hot_keys.matches).unionByName(
                combined.filter(hot_keys.matches).distinct()
            )
            salt = when(hot_keys.matches, xxhash64(*self.columns)).otherwise(salt)
        task_id = expr(
            f"int((_before + pmod(_draw, _rows)) * {num_tasks} div {metrics['total']})"
        )
        assigned = (
            combined.withColumn("_draw", salt)
            .join(broadcast(day_counts), "filed_under")
            .withColumn("_task", task_id)
        )
        deduplicated = summarize(
            assigned.repartitionById(num_tasks, "_task"),
            ["_task", *events.columns],
            seen="any(seen)",
        )
        self.warehouse.append(
            UNIQUE_EVENTS, deduplicated.filter("not seen"), batch_id, redistribute=False
        )

    def _stored_alike(self, events: DataFrame, days: list[int]) -> DataFrame:
        """Return existing rows in the `days` partitions whose row hash matches a row in `events`."""
        row_hash = f"xxhash64({', '.join(self.columns)}) as row_hash"
        existing = self.warehouse.read(UNIQUE_EVENTS).filter(
            col("filed_under").isin(days)
        )
        existing_days = [
            day for (day,) in existing.select("filed_under").distinct().collect()
        ]
        hashes = (
            events.filter(col("filed_under").isin(existing_days))
            .selectExpr(row_hash)
            .distinct()
        )
        return lookup(
            existing.selectExpr("*", row_hash), hashes, ["row_hash"], "left_semi"
        ).select(*events.columns)


class PlayMatcher(StreamJob):
    """Joins events to a static `catalog` and appends the plays to the fact table. Late events are never dropped."""

    columns = (
        "staging_event_id",
        "ts",
        "user_id",
        "level",
        "session_id",
        "location",
        "user_agent",
        *SONG_JOIN_KEY,
    )

    def __init__(self, warehouse: Warehouse, catalog: DataFrame):
        super().__init__(warehouse)
        self._catalog = build_catalog_lookup(catalog)

    def flows(self, stream: DataFrame) -> list[Flow]:
        return [
            Flow(
                "play_matcher",
                stream.select(*self.columns),
                self._append,
                appends=[PLAYS_WITH_LINEAGE],
            )
        ]

    def result(self) -> DataFrame:
        plays = self.warehouse.read_or_empty(PLAYS_WITH_LINEAGE)
        return plays.select("staging_event_id", *SONGPLAYS.data_columns)

    def _append(self, events: DataFrame, batch_id: str) -> None:
        self.warehouse.append(
            PLAYS_WITH_LINEAGE, match_plays(events, self._catalog), batch_id
        )
