"""Per-user streaming jobs: sessionization, current subscription levels, and advert attribution for upgrades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunehouse.folders import Folder
from tunehouse.functions import epoch
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.skew import skew_aware_join, lookup
from tunehouse.schema import Field, Table, fields
from tunehouse.streaming.job import ON_TIME, Flow, StreamJob, on_time

VISIT_GAP_MS = 30 * epoch.MINUTE_MS
ADVERT_LOOKBACK_MS = epoch.HOUR_MS

CLOSED_VISITS = Table(
    "closed_visits",
    fields(
        user_id="bigint",
        start_ts="bigint",
        end_ts="bigint",
        events="bigint",
        listens="bigint",
    ),
    key=("user_id", "start_ts"),
)
CURRENT_LEVELS = Table(
    "current_levels",
    fields(
        user_id="bigint", level="string", as_of_ts="bigint", staging_event_id="bigint"
    ),
    key=("user_id",),
)
# Each row is either an upgrade with its event ID, or the advert count for one user and timestamp.
ADVERTS_AND_UPGRADES = Table(
    "adverts_and_upgrades",
    (
        *fields(
            staging_event_id="bigint", user_id="bigint", ts="bigint", adverts="bigint"
        ),
        Field("day", "int", generated=f"floor(ts / {epoch.DAY_MS})"),
    ),
    partitioned_by=("day",),
)
# Advert count in the lookback window per user and upgrade timestamp, appended again whenever it may have increased.
ADVERTS_IN_LOOKBACK = Table(
    "adverts_in_reach",
    fields(user_id="bigint", ts="bigint", adverts="bigint", last_advert_ts="bigint"),
)


class Visits(StreamJob):
    """Sessionizes each user's on-time events into visits, splitting on inactivity gaps longer than 30 minutes.

    A visit is written once no event can extend it. Until then it stays in the state store, where a late event can still
    merge it with another visit.
    """

    columns = ("ts", "log_date", "user_id", "song")
    _FLOW = "visits"

    # The state store names each aggregate after its function, so `flows` uses four distinct aggregate functions.
    _STATE_FIELDS = ("user_id", "min", "max", "count", "sum")

    def flows(self, stream: DataFrame) -> list[Flow]:
        # Session windows are end-exclusive. Add one microsecond so events exactly VISIT_GAP_MS apart share a visit.
        visits = summarize(
            on_time(filter_not_null(stream.select(*self.columns), "user_id")),
            [
                f"session_window(event_time, '{VISIT_GAP_MS * 1000 + 1} microseconds')",
                "user_id",
            ],
            start_ts="min(ts)",
            end_ts="max(ts)",
            events="count(*)",
            listens="sum(if(song is null, 0, 1))",
        )
        return [
            Flow(
                self._FLOW,
                visits.select(CLOSED_VISITS.columns),
                self._append,
                appends=[CLOSED_VISITS],
            )
        ]

    def result(self) -> DataFrame:
        """Return closed and open visits. Read while the job is stopped so the table and state store are consistent."""
        closed_visits = self.warehouse.read_or_empty(CLOSED_VISITS)
        checkpoint = Folder.at(self.warehouse.spark, self.checkpoint(self._FLOW))
        if not (checkpoint / "commits").names():
            return closed_visits
        state = self.warehouse.spark.read.format("statestore").load(checkpoint.uri)
        state = state.select("value.*")
        if any(
            state.dtypes.count((name, "bigint")) != 1 for name in self._STATE_FIELDS
        ):
            raise RuntimeError(
                f"cannot read open visits: this Spark version keeps its state as {state.dtypes}"
            )
        return closed_visits.unionByName(
            state.select(*self._STATE_FIELDS).toDF(*CLOSED_VISITS.columns)
        )

    def _append(self, closed_visits: DataFrame, batch_id: str) -> None:
        if self.warehouse.append(CLOSED_VISITS, closed_visits, batch_id) is None:
            # A replayed batch is already written, but Spark must still execute it to update the state store.
            closed_visits.write.format("noop").mode("append").save()


class CurrentLevels(StreamJob):
    """Maintains each user's latest subscription level by event time, so a late event never overwrites a newer one.

    Upserts are merge-on-read: each micro-batch appends the latest row for each of its users, reads select the latest
    row per user, and compaction drops superseded rows.
    """

    columns = ("staging_event_id", "ts", "log_date", "user_id", "level")

    def flows(self, stream: DataFrame) -> list[Flow]:
        # Drop future-dated events, which would take precedence over subsequent level changes.
        valid_events = filter_not_null(stream, "user_id", "level").filter(
            f"{epoch.epoch_day('ts')} <= unix_date(log_date)"
        )
        levels = valid_events.withColumnRenamed("ts", "as_of_ts").select(
            CURRENT_LEVELS.columns
        )
        return [Flow("current_levels", levels, self._upsert, appends=[CURRENT_LEVELS])]

    def result(self) -> DataFrame:
        return _get_latest_levels(self.warehouse.read_or_empty(CURRENT_LEVELS)).drop(
            "staging_event_id"
        )

    def tidy(self, table: Table) -> None:
        self.warehouse.overwrite(table, _get_latest_levels(self.warehouse.read(table)))

    def _upsert(self, levels: DataFrame, batch_id: str) -> None:
        self.warehouse.append(CURRENT_LEVELS, _get_latest_levels(levels), batch_id)


class UpgradeAdverts(StreamJob):
    """Counts the adverts served to a user in the hour up to each confirmed upgrade, regardless of arrival order.

    A stream-stream join would pair every upgrade of a high-volume user with each of their adverts. Instead, both event
    types are stored, and each micro-batch recomputes counts for the affected users and time range with a running total.
    """

    columns = ("staging_event_id", "ts", "log_date", "user_id", "page")

    def flows(self, stream: DataFrame) -> list[Flow]:
        events = filter_not_null(stream, "user_id").filter(
            f"page in ('Advert', 'ConfirmUpgrade') and {ON_TIME}"
        )
        tables = [ADVERTS_AND_UPGRADES, ADVERTS_IN_LOOKBACK]
        return [
            Flow(
                "upgrade_adverts",
                events.select(*self.columns),
                self._recount,
                appends=tables,
            )
        ]

    def result(self) -> DataFrame:
        upgrades = filter_not_null(
            self.warehouse.read_or_empty(ADVERTS_AND_UPGRADES), "staging_event_id"
        ).drop("adverts")
        counts = self.warehouse.read_or_empty(ADVERTS_IN_LOOKBACK)
        latest_counts = summarize(
            counts,
            ["user_id", "ts"],
            adverts="max(adverts)",
            last_advert_ts="max(last_advert_ts)",
        )
        return skew_aware_join(upgrades, latest_counts, ["user_id", "ts"]).select(
            "staging_event_id", *ADVERTS_IN_LOOKBACK.columns
        )

    def _recount(self, events: DataFrame, batch_id: str) -> None:
        upgrade_id_expr = (
            "if(page = 'Advert', null, staging_event_id) as staging_event_id"
        )
        incoming = summarize(
            events,
            [upgrade_id_expr, "user_id", "ts"],
            adverts="count_if(page = 'Advert')",
        )
        self.warehouse.append(ADVERTS_AND_UPGRADES, incoming, batch_id)

        history = self.warehouse.read(ADVERTS_AND_UPGRADES)
        incoming = self.warehouse.read_batch(ADVERTS_AND_UPGRADES, batch_id)
        min_ts, max_ts = incoming.selectExpr("min(ts)", "max(ts)").first()
        if min_ts is not None:
            start_ts = min_ts - ADVERT_LOOKBACK_MS
            end_ts = max_ts + ADVERT_LOOKBACK_MS
            partition_filter = (
                f"day between {start_ts // epoch.DAY_MS} and {end_ts // epoch.DAY_MS}"
            )
            in_range = history.filter(
                f"{partition_filter} and ts between {start_ts} and {end_ts}"
            )
            affected = lookup(
                in_range,
                incoming.select("user_id").distinct(),
                ["user_id"],
                "left_semi",
            )
            self.warehouse.append(
                ADVERTS_IN_LOOKBACK,
                _count_adverts_in_window(affected).filter(f"ts >= {min_ts}"),
                batch_id,
            )


def _get_latest_levels(levels: DataFrame) -> DataFrame:
    latest = summarize(
        levels, ["user_id"], latest="max(struct(as_of_ts, staging_event_id, level))"
    )
    return latest.select("user_id", "latest.*").select(CURRENT_LEVELS.columns)


def _count_adverts_in_window(events: DataFrame) -> DataFrame:
    """Return the `adverts` count and `last_advert_ts` in the lookback window for each user and upgrade timestamp.

    Time is bucketed by the lookback duration to spread a high-volume user over many window partitions. An advert counts
    in its own bucket from its timestamp onward, and in the next bucket until it leaves the lookback window.
    """
    bucket = f"floor(ts / {ADVERT_LOOKBACK_MS})"
    current_delta = f"struct({bucket} as slot, ts as instant, adverts as change)"
    carryover_delta = f"struct({bucket} + 1 as slot, ts as instant, adverts as change)"
    expiry_delta = f"struct({bucket} + 1 as slot, ts + {ADVERT_LOOKBACK_MS + 1} as instant, -adverts as change)"
    counts_by_ts = summarize(
        events,
        ["user_id", "ts"],
        adverts="sum(adverts)",
        upgrades="count(staging_event_id)",
    )
    deltas = counts_by_ts.selectExpr(
        "*", f"inline(array({current_delta}, {carryover_delta}, {expiry_delta}))"
    )
    running_window = "over (partition by user_id, slot order by instant)"
    running_totals = deltas.selectExpr(
        "*",
        f"sum(change) {running_window} as in_reach",
        f"max(if(change > 0, ts, null)) {running_window} as latest",
    )
    return running_totals.filter(f"upgrades > 0 and slot = {bucket}").selectExpr(
        "user_id",
        "ts",
        "in_reach as adverts",
        "if(in_reach > 0, latest, null) as last_advert_ts",
    )
