"""Range-partition rows by key into shards of roughly equal size, using sampled splitters.

Keys are sampled with probability proportional to row size, and the sample's quantiles split the key space into ranges.
Each range is then measured exactly. A range is oversized if it is large and crosses a shard boundary, or has too many
rows for one task; oversized ranges are resampled and split again. Adjacent ranges are then merged into shards.
"""

from __future__ import annotations

import itertools
import json
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
)

from tunehouse.llm.columns import (
    pack_columns,
    text_bytes,
    deterministic_uniform,
    unpack_columns,
)
from tunehouse.operators.frames import summarize
from tunehouse.session import materialize_with_metrics, short_lived_scratch

# Ranges created per shard's worth of data in a split, and keys sampled per range. Together they bound the sample size.
_FAN_OUT = 16
_SAMPLES_PER_RANGE = 8

_MIN_ID = -(1 << 63)


class _SortKey(NamedTuple):
    """A composite sort key: the sharding key, with the document ID as a tiebreaker."""

    key: int | str | None
    id: int


class _RangeStats(NamedTuple):
    """The row count and total size of a key range."""

    rows: int
    size: int


def stored_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus one byte for a terminator."""
    return octet_length(text_bytes(text)).cast("bigint") + 1


def with_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.01,
    task_rows: int = 1_000_000,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` index within the shard, both ordered by `key` and `doc_id`.

    `key` must be an integer or string column. It defaults to a hash of `text`, which randomizes the corpus order and
    keeps identical texts adjacent. `size` defaults to `stored_size`; nulls and values below 1 count as 1. Shard sizes
    deviate from the mean by at most about `tolerance` (a fraction), or by the size of the largest row. Rows with the
    same key share a shard unless that would exceed the tolerance. `task_rows` caps the rows each task has to number.

    All rows are preserved. Null keys and IDs sort first. Rows with the same key and ID stay together but get distinct
    slots. Some shards may be empty if rows are few or very large. Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    key = xxhash64("text") if key is None else key
    sort_key = struct(key.alias("key"), coalesce("doc_id", lit(_MIN_ID)).alias("id"))
    packed = pack_columns(
        docs,
        place=sort_key,
        size=greatest(stored_size() if size is None else size, lit(1)).cast("bigint"),
    )
    if not isinstance(
        packed.schema["place"].dataType["key"].dataType, IntegralType | StringType
    ):
        raise TypeError("key must be an integer or a string")
    with short_lived_scratch(docs.sparkSession):
        splitters, range_stats = _choose_splitters(
            packed.drop("row"), num_shards, tolerance, task_rows
        )

    total_size = max(1, sum(stats.size for stats in range_stats))
    shard_ids = []
    slot_offsets = []
    rows_per_shard = Counter()
    cumulative_size = 0
    for stats in range_stats:
        shard = min(
            num_shards - 1,
            (2 * cumulative_size + stats.size) * num_shards // (2 * total_size),
        )
        shard_ids.append(shard)
        slot_offsets.append(rows_per_shard[shard])
        rows_per_shard[shard] += stats.rows
        cumulative_size += stats.size

    row_number = F.row_number().over(Window.partitionBy("range").orderBy("place"))
    shard_cols = {
        "shard": get(_array_literal(shard_ids, IntegerType()), "range"),
        "slot": get(_array_literal(slot_offsets, LongType()), "range") + row_number - 1,
    }
    return unpack_columns(
        _with_range_id(packed, splitters).withColumns(shard_cols), *shard_cols
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write `with_shards` output to a new Parquet directory, partitioned by shard, with consecutive slots per file."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)


def _choose_splitters(
    sort_keys: DataFrame, num_shards: int, tolerance: float, task_rows: int
) -> tuple[list[_SortKey], list[_RangeStats]]:
    """Return the lower bound of every range except the first, and exact statistics for all ranges."""
    sort_keys, metrics = materialize_with_metrics(
        sort_keys, "places", count="count(*)", size="coalesce(sum(size), 0)"
    )
    splitters: list[_SortKey] = []
    range_stats = [_RangeStats(metrics["count"], metrics["size"])]
    shard_size = metrics["size"] / num_shards
    size_tolerance = tolerance * shard_size
    while any(
        split_counts := list(
            _compute_split_counts(range_stats, shard_size, size_tolerance, task_rows)
        )
    ):
        refined_splitters = set(splitters)
        for range_id, sample in itertools.groupby(
            _sample_sort_keys(sort_keys, splitters, range_stats, split_counts),
            lambda row: row.range,
        ):
            refined_splitters.update(
                _weighted_quantiles(
                    list(sample),
                    split_counts[range_id],
                    size_tolerance / 2,
                    range_stats[range_id].rows > task_rows,
                )
            )
        if len(refined_splitters) == len(splitters):
            break
        splitters = sorted(refined_splitters, key=_nulls_first_key)
        totals = summarize(
            _with_range_id(sort_keys, splitters),
            ["range"],
            rows="count(*)",
            size="sum(size)",
        ).collect()
        stats_by_range = {
            range_id: _RangeStats(row_count, size)
            for range_id, row_count, size in totals
        }
        range_stats = [
            stats_by_range.get(range_id, _RangeStats(0, 0))
            for range_id in range(len(splitters) + 1)
        ]
    return splitters, range_stats


def _compute_split_counts(
    range_stats: Sequence[_RangeStats],
    shard_size: float,
    size_tolerance: float,
    task_rows: int,
) -> Iterator[int]:
    """Yield the number of subranges to split each range into, or 0 if it is not oversized."""
    offset = 0
    for stats in range_stats:
        unbalances_shards = (
            stats.size > size_tolerance
            and offset // shard_size != (offset + stats.size - 1) // shard_size
        )
        is_oversized = stats.rows > task_rows or (unbalances_shards and stats.rows > 1)
        yield (
            math.ceil(
                max(
                    _FAN_OUT,
                    _FAN_OUT * stats.size / shard_size,
                    2 * stats.rows / task_rows,
                )
            )
            if is_oversized
            else 0
        )
        offset += stats.size


def _sample_sort_keys(
    sort_keys: DataFrame,
    splitters: Sequence[_SortKey],
    range_stats: Sequence[_RangeStats],
    split_counts: Sequence[int],
) -> list[Row]:
    """Return a sorted sample of keys from the ranges to split, each with the data size it represents as `weight`."""
    rates = [
        count * _SAMPLES_PER_RANGE / max(stats.size, 1)
        for count, stats in zip(split_counts, range_stats, strict=True)
    ]
    probability = least(
        col("size") * get(_array_literal(rates, DoubleType()), "range"), lit(1.0)
    )
    candidates = _with_range_id(sort_keys, splitters).withColumn("chance", probability)
    candidates = candidates.filter(
        deterministic_uniform("place", seed=len(splitters)) < col("chance")
    )
    sample = summarize(
        candidates, ["range", "place"], weight="sum(bigint(size / chance))"
    ).collect()
    return sorted(sample, key=lambda row: _nulls_first_key(row.place))


def _weighted_quantiles(
    sample: Sequence[Row],
    num_buckets: int,
    hot_key_threshold: float,
    split_any_key: bool,
) -> Iterator[_SortKey]:
    """Yield the sort keys that divide the sample into `num_buckets` buckets of roughly equal weight.

    Rows with the same key are split only if the key's weight exceeds `hot_key_threshold` or `split_any_key` is set.
    """
    key_weights: Counter = Counter()
    for row in sample:
        key_weights[row.place.key] += row.weight
    total_weight = key_weights.total()
    cumulative_weight = 0
    prev_bucket = 0
    for (key, row_id), weight in ((row.place, row.weight) for row in sample):
        bucket = (2 * cumulative_weight + weight) * num_buckets // (2 * total_weight)
        if bucket > prev_bucket:
            yield _SortKey(
                key,
                (
                    row_id
                    if split_any_key or key_weights[key] > hot_key_threshold
                    else _MIN_ID
                ),
            )
        cumulative_weight = cumulative_weight + weight
        prev_bucket = bucket


def _with_range_id(df: DataFrame, splitters: Sequence[_SortKey]) -> DataFrame:
    """Add a `range` column: the number of splitters at or below the row's sort key (`place`), via binary search."""
    bounds = _array_literal(
        [splitter._asdict() for splitter in splitters], df.schema["place"].dataType
    )
    steps = _array_literal(
        [1 << power for power in reversed(range(len(splitters).bit_length()))],
        IntegerType(),
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds, index + step - 1) <= col("place"), index + step
        ).otherwise(index)

    return df.withColumn("range", aggregate(steps, lit(0), advance))


def _array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal from one JSON string. Spark constant-folds it, so planning stays cheap at any length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type.simpleString()}>")


def _nulls_first_key(place: _SortKey) -> tuple:
    return place.key is not None, place.key, place.id
