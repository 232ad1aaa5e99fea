"""Shared infrastructure for streaming jobs: checkpointing, exactly-once writes and late event handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunehouse.functions import epoch
from tunehouse.plans.maintenance import compact
from tunehouse.schema import Table
from tunehouse.session import configured, short_lived_scratch
from tunehouse.warehouse import Warehouse

MAX_LATENESS_DAYS = 2

# An event is on time if it occurred on its log date or up to MAX_LATENESS_DAYS earlier. Never evaluates to null.
ON_TIME = f"coalesce(unix_date(log_date) - {epoch.epoch_day('ts')} between 0 and {MAX_LATENESS_DAYS}, false)"

_SETTINGS = {
    # No result depends on state eviction, so skip micro-batches that would only advance the watermark.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Also merge sessions before the shuffle, so a high-volume user shuffles a few sessions instead of every event.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Unless the session sets a provider, keep state on executor disks with RocksDB and use changelog checkpointing.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def on_time(events: DataFrame) -> DataFrame:
    """Filter to on-time events and add an `event_time` column with a watermark that drops none of them.

    Out-of-range timestamps are filtered first, so clock skew cannot advance the watermark. If log dates arrive in
    order, the watermark is at most the end of the latest log date minus the delay, which is the earliest on-time
    timestamp for that date.
    """
    on_time_events = events.filter(ON_TIME).selectExpr(
        "*", "timestamp_millis(ts) as event_time"
    )
    return on_time_events.withWatermark("event_time", f"{MAX_LATENESS_DAYS + 1} days")


@dataclass(frozen=True)
class Flow:
    """Defines a streaming query. `save` receives each micro-batch of `rows` and a batch ID that is stable on replay.

    The tables listed in `appends` are compacted periodically so that batch directories do not accumulate.
    """

    name: str
    rows: DataFrame
    save: Callable[[DataFrame, str], object]
    output_mode: str = "append"
    appends: Sequence[Table] = ()


class StreamJob(ABC):
    """Base class for jobs that update warehouse tables from a stream. Checkpoints are also stored in the warehouse.

    On restart, Spark replays the last uncommitted micro-batch. Every `save` is either an append keyed by batch ID or an
    idempotent merge, so no rows are lost or duplicated.
    """

    # The columns that the job reads from its stream.
    columns: Sequence[str]

    # Compaction interval for each query's tables, in micro-batches.
    tidy_every = 100

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def flows(self, stream: DataFrame) -> list[Flow]:
        """Return the specs of the job's streaming queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def tidy(self, table: Table) -> None:
        """Compact the micro-batches appended to `table`."""
        compact(self.warehouse, table)

    def checkpoint(self, query_name: str) -> str:
        return f"{self.warehouse.root.uri}/checkpoints/{query_name}"

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job. `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        provider = stream.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        with configured(
            stream.sparkSession,
            _SETTINGS if provider else _SETTINGS | _DEFAULT_STATE_SETTINGS,
        ):
            return [
                self._start(spec, trigger or {"processingTime": "1 minute"})
                for spec in self.flows(stream)
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, spec: Flow, trigger: dict[str, str | bool]) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers reset with a new checkpoint. The query ID changes too, which keeps batch IDs unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with short_lived_scratch(self.warehouse.spark):
                spec.save(batch_df, f"stream-{query_id[:8]}-{batch_number}")
                if (batch_number + 1) % self.tidy_every == 0:
                    for table in filter(self.warehouse.exists, spec.appends):
                        self.tidy(table)

        writer = spec.rows.writeStream.outputMode(spec.output_mode).foreachBatch(
            process_batch
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.checkpoint(spec.name)
        )
