"""Skew-aware joins for data with hot keys, such as a hit song or an account shared by many venues.

These helpers affect only the query plan, never the result. They are tuned by session settings:

- `spark.tunehouse.largeInputBytes`: inputs up to this size on disk skip skew detection.
- `spark.tunehouse.broadcastBytes`: the maximum measured size of a broadcast lookup table.
- `spark.tunehouse.hotKeyRows`: the minimum row count for a key to be considered hot.
- `spark.tunehouse.replayRows`: rows per micro-batch when history is replayed through a streaming job.
- `spark.tunehouse.taskRows`: rows per aggregation task, where the task count scales with the input.

If `spark.sql.autoBroadcastJoinThreshold` disables broadcasts, lookup tables are not broadcast either.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tunehouse.functions.sql_text import identifier
from tunehouse.operators.frames import summarize
from tunehouse.session import materialize, materialize_with_metrics

DEFAULTS = {
    "spark.tunehouse.largeInputBytes": 16 << 20,
    "spark.tunehouse.broadcastBytes": 128 << 20,
    "spark.tunehouse.hotKeyRows": 100_000,
    "spark.tunehouse.replayRows": 200_000_000,
    "spark.tunehouse.taskRows": 500_000,
}

# The target on-disk bytes per task, and the minimum that justifies launching a task.
_TASK_BYTES = 64 << 20
_MIN_TASK_BYTES = 64 << 10

# Approximate ratio of in-memory size to Parquet size.
_EXPANSION_FACTOR = 16

# Expected sample count for the smallest hot key, enough to estimate its frequency within a few percent.
_SAMPLES_PER_HOT_KEY = 500
_BYTES_PER_CELL = 16


def get_int_setting(spark: SparkSession, name: str) -> int:
    key = f"spark.tunehouse.{name}"
    return int(spark.conf.get(key, str(DEFAULTS[key])))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def source_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the largest source of `df`, or a very large value if unknown. Runs no Spark job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def is_large(df: DataFrame) -> bool:
    return source_bytes(df) > get_int_setting(df.sparkSession, "largeInputBytes")


def ensure_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by a unique key before expensive per-row work, unless the input files already occupy all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = source_bytes(df)
    num_tasks = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks, *key_cols)
        if num_tasks > 1 and input_bytes < num_cores * _TASK_BYTES
        else df
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count for stages that AQE cannot resize: the session setting, or fewer for a small input."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        source_bytes(df) * _EXPANSION_FACTOR // _TASK_BYTES,
    )
    return min(shuffle_partitions(spark), target_partitions)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count for `row_count` rows that bounds the rows per task and keeps the cores busy."""
    min_tasks = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(min_tasks, math.ceil(row_count / get_int_setting(spark, "taskRows")))


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` for reuse if its input is large. Small inputs are cheaper to recompute."""
    return materialize(df, label) if is_large(df) else df


@dataclass(frozen=True)
class HotKeys:
    """The values of `columns` that are too frequent for a single task. Falsy if there are none.

    `hashes` maps a salt bucket count to the hashes of the keys that are split into that many buckets.
    """

    columns: Sequence[str]
    hashes: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key. Never null."""
        return self._is_among(chain.from_iterable(self.hashes.values()))

    @property
    def pieces(self) -> Column:
        """The number of salt buckets for each row's key: 1 unless the key is hot."""
        return coalesce(
            *(
                when(self._is_among(hashes), count)
                for count, hashes in self.hashes.items()
            ),
            lit(1),
        )

    @property
    def salt(self) -> Column:
        """Each row's salt. Uses the source partition id rather than a random value, so retries are deterministic."""
        return spark_partition_id() % self.pieces if self else lit(0)

    def _is_among(self, hashes: Iterable[int]) -> Column:
        return F.expr(
            f"xxhash64({', '.join(self.columns)}) in ({', '.join(map(str, hashes))})"
        )


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], num_tasks: int | None = None
) -> HotKeys:
    """Sample `df` to find keys that each account for more than half of an average task's rows.

    By definition, there are fewer than twice as many hot keys as shuffle partitions, which bounds the data collected
    to the driver. Each key gets enough salt buckets to fall below that size, rounded up to a power of 8 to limit the
    number of distinct counts. Pass `num_tasks` if it differs from the session's shuffle partition count.
    """
    if not is_large(df):
        return HotKeys(key_cols, {})
    min_rows = get_int_setting(df.sparkSession, "hotKeyRows")
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_counts = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*key_cols).alias("hash"))
        .count()
    )
    skew_threshold = key_counts.agg(
        F.sum("count") / (2 * (num_tasks or shuffle_partitions(df.sparkSession)))
    ).scalar()
    frequent_keys = key_counts.filter(col("count") >= min_rows * fraction).withColumn(
        "load", col("count") / skew_threshold
    )
    bucket_counts = frequent_keys.filter("load > 1").selectExpr(
        "int(pow(8, ceil(log(8, load)))) as pieces", "hash"
    )
    hashes: dict[int, list[int]] = {}
    for num_buckets, key_hash in sorted(bucket_counts.collect()):
        hashes.setdefault(num_buckets, []).append(key_hash)
    return HotKeys(key_cols, hashes)


def apply_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    num_tasks: int,
    transform: Callable[[DataFrame], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Repartition `df` by `key_cols` and apply `transform`, which must process each key independently.

    Intended for very small groups, where map-side aggregation would hold a whole input split in memory for no benefit.
    All aggregations that include the key share one shuffle, in which rows with the same key stay together and compress
    well. Rows with `hot_keys` skip the repartition, so Spark partially aggregates and distributes them as usual.
    """
    hot_keys = find_hot_keys(df, key_cols, num_tasks) if hot_keys is None else hot_keys
    if not hot_keys:
        return transform(df.repartition(num_tasks, *key_cols))
    return transform(
        df.filter(~hot_keys.matches).repartition(num_tasks, *key_cols)
    ).unionByName(transform(df.filter(hot_keys.matches)))


def salted_join(
    left_df: DataFrame, right_df: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on `hot_keys.columns`, salting the hot keys of `left_df` and replicating their `right_df` rows per salt."""
    if not hot_keys:
        return left_df.join(right_df, list(hot_keys.columns), how)
    replicated = right_df.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.pieces - 1))
    )
    return (
        left_df.withColumn("_salt", hot_keys.salt)
        .join(replicated, [*hot_keys.columns, "_salt"], how)
        .drop("_salt")
    )


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, detecting and salting the hot keys of `left_df`."""
    return salted_join(left_df, right_df, find_hot_keys(left_df, on), how)


@dataclass(frozen=True)
class LookupTable:
    """The lookup side of a join. `fits` is true if the table can be broadcast to every executor."""

    table: DataFrame
    fits: bool

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        """Wrap `table` and decide whether to broadcast it. It must have no more rows than its largest source.

        A source within Spark's broadcast threshold needs no measuring. Otherwise the table is materialized and measured.
        """
        spark = table.sparkSession
        spark_threshold = _broadcast_threshold(spark)
        max_bytes = get_int_setting(spark, "broadcastBytes")
        if spark_threshold < 0:
            return cls(table, fits=False)
        if source_bytes(table) <= min(spark_threshold, max_bytes):
            return cls(table, fits=True)
        table, metrics = materialize_with_metrics(
            table, "lookup", size=f"coalesce(sum({_row_bytes_sql(table)}), 0)"
        )
        return cls(table, fits=metrics["size"] <= max_bytes)

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Use a broadcast join if the table fits, to avoid shuffling `df`; otherwise use a salted join.

        Hot key detection scans `df`. If that is expensive, pass a cheaper DataFrame with similar keys as `like`.
        """
        if self.fits:
            return df.join(broadcast(self.table), list(on), how)
        return salted_join(
            df, self.table, find_hot_keys(df if like is None else like, on), how
        )

    def match(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner join the table to a wide `df` that is cheap to rescan but expensive to shuffle.

        If the table does not fit, its most frequently referenced entries are broadcast, up to the size limit. Only the
        remaining entries and their matching rows are shuffled; unreferenced entries are dropped.
        """
        spark = df.sparkSession
        # Equal values of different types have different hashes.
        if (
            self.fits
            or _broadcast_threshold(spark) < 0
            or df.select(*on).dtypes != self.table.select(*on).dtypes
        ):
            return self.join(df, on)
        hashed = df.withColumn("_hash", xxhash64(*on))
        # There are four tiers per doubling of key frequency, so at most 256 in total.
        key_tiers = LookupTable.of(
            summarize(hashed, ["_hash"], _tier="int(4 * log2(count(*)))")
        )
        entries = key_tiers.join(
            self.table.withColumn("_hash", xxhash64(*on)), ["_hash"]
        )
        entries = entries if key_tiers.fits else materialize(entries, "entries")
        tiers = summarize(
            entries,
            ["_tier as tier"],
            size=f"sum({_row_bytes_sql(self.table)})",
            entries="count(*)",
        )
        tiers, max_bytes = sorted(tiers.collect(), reverse=True), get_int_setting(
            spark, "broadcastBytes"
        )
        overflow_tiers = [
            tier
            for tier, size in zip(tiers, accumulate(t.size for t in tiers), strict=True)
            if size > max_bytes
        ]
        should_broadcast = col("_tier") > (
            overflow_tiers[0].tier if overflow_tiers else -1
        )
        broadcast_entries = entries.filter(should_broadcast)
        shuffle_entries = entries.filter(~should_broadcast)

        matched_df = df.join(
            broadcast(broadcast_entries.drop("_hash", "_tier")), list(on)
        )
        if not overflow_tiers:
            return matched_df
        if (
            2 * _BYTES_PER_CELL * sum(tier.entries for tier in overflow_tiers)
            <= max_bytes
        ):
            remaining_df = hashed.join(
                broadcast(shuffle_entries.select("_hash")), "_hash", "left_semi"
            )
        else:
            remaining_df = hashed.join(
                broadcast(broadcast_entries.select("_hash")), "_hash", "left_anti"
            )
        return matched_df.unionByName(
            skew_aware_join(
                remaining_df.drop("_hash"), shuffle_entries.drop("_hash", "_tier"), on
            )
        )


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed `df` to a smaller lookup `table` with an inner, left, semi or anti join."""
    return LookupTable.of(table).join(df, on, how)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _row_bytes_sql(table: DataFrame) -> str:
    """Build a SQL expression that estimates the broadcast size of a row of `table`, in bytes."""
    size_exprs = (
        _cell_bytes_sql(identifier(field.name), field.dataType)
        for field in table.schema
    )
    return " + ".join([f"{_BYTES_PER_CELL}L", *size_exprs])


def _cell_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the broadcast size of `expr` in bytes, including nested values."""
    match data_type:
        case StringType() | BinaryType():
            size_exprs = [f"octet_length({expr})"]
        case StructType():
            size_exprs = [
                _cell_bytes_sql(f"{expr}.{identifier(field.name)}", field.dataType)
                for field in data_type
            ]
        case ArrayType():
            size_exprs = [
                f"aggregate({expr}, 0L, (total, element) -> total + {_cell_bytes_sql('element', data_type.elementType)})"
            ]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            size_exprs = [
                _cell_bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
            ]
        case _:
            size_exprs = []
    return " + ".join(
        [
            f"{_BYTES_PER_CELL}L",
            *(f"coalesce({size_expr}, 0)" for size_expr in size_exprs),
        ]
    )
