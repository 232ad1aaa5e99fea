"""Mix sources to target weights using systematic sampling.

Each document in a source is assigned a consecutive interval whose length is its expected number of copies. All
intervals are shifted by one random offset, and a document is emitted once per integer in its interval. Its copy count
is therefore the expected value rounded up or down. Because documents are ordered from short to long, a source deviates
from its target by at most about one document. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    when,
)

from tunehouse.llm.columns import (
    pack_columns,
    deterministic_uniform,
    unpack_columns,
    word_count,
)
from tunehouse.operators.frames import summarize
from tunehouse.operators.identity import with_position
from tunehouse.operators.skew import LookupTable, materialize_if_large
from tunehouse.session import materialize, materialize_with_metrics

# Fixed-point scale for expected copy counts, so that sums are exact regardless of summation order.
_UNITS_PER_COPY = 1 << 24

_STRATA_PER_DOUBLING = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings: output-to-input size ratio (`scale`), maximum copies per document (`most_copies`) and `seed`."""

    scale: float = 1.0
    most_copies: int = 2
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` from `weights`, round-robin in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    ranked = with_position(sources, [asc_nulls_last("source")], "place")
    return ranked.select(
        "source",
        get(lit(list(weights)), (col("place") % len(weights)).cast("int")).alias(
            "weight"
        ),
    )


def with_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `size` and number of `copies`, along with the `source_size` and `target` of its `source`.

    `size` defaults to the word count of `text`; null counts as 0. The output size is allocated to sources in proportion
    to their `weight` in `weights`. Each target is capped at `most_copies` times the source size, and any excess is
    redistributed to the other sources by weight.

    All rows are preserved, and duplicates are counted separately. A null source is treated as a regular source. Sources
    without a positive weight or size get no copies, and multiple weights for one source are summed. Documents of
    similar size are ordered by a hash of `doc_id`, so results are deterministic. Existing columns with the same names
    as the added ones are replaced.
    """
    return unpack_columns(
        _allocate_copies(docs, weights, config, size),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return each row unchanged, repeated according to its copy count from `with_copy_counts`."""
    return unpack_columns(
        _allocate_copies(docs, weights, config, size).selectExpr(
            "row", "explode(array_repeat(true, copies))"
        )
    )


def _allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig, size: Column | None
) -> DataFrame:
    """Return the packed rows with their copy counts.

    Each source's running sum is computed at three levels: across its size strata (a few hundred at most), across the
    slices of a stratum, and across the rows of a slice. A stratum of n rows has about sqrt(n) slices of sqrt(n) rows,
    so window partitions stay small even when sources or sizes are skewed.
    """
    size = greatest(word_count("text") if size is None else size, lit(0)).cast("bigint")
    rows = pack_columns(
        docs,
        source=_source_key(),
        size=size,
        draw=deterministic_uniform("doc_id", seed=config.seed),
    )
    rows = rows.withColumn(
        "stratum", ceil(log2(col("size") + 1) * _STRATA_PER_DOUBLING)
    )
    sizes = materialize_if_large(rows.drop("row"), "sizes")

    strata = materialize(
        summarize(sizes, ["source", "stratum"], documents="count(*)", size="sum(size)"),
        "strata",
    )
    strata = strata.join(
        _compute_source_targets(strata, weights, config), "source"
    ).selectExpr(
        "source",
        "stratum",
        "source_size",
        "target",
        "expected",
        "ceil(sqrt(documents)) as slices",
        f"shift + {_exclusive_running_sum('expected * documents', 'source', 'stratum')} as stratum_start",
    )
    strata_lookup = LookupTable.of(materialize(strata, "strata"))

    def assign_slices(df: DataFrame) -> DataFrame:
        return strata_lookup.join(df, ["source", "stratum"], like=sizes).withColumn(
            "slice", expr("floor(draw * slices)")
        )

    keys = ["source", "stratum", "slice"]
    slices = summarize(
        assign_slices(sizes), [*keys, "stratum_start"], stretch="sum(expected)"
    )
    slices = slices.selectExpr(
        *keys,
        f"stratum_start + {_exclusive_running_sum('stretch', 'source, stratum', 'slice')} as base",
    )
    start_expr = (
        f"base + {_exclusive_running_sum('expected', ', '.join(keys), 'draw, size')}"
    )
    intervals = (
        assign_slices(rows).join(slices, keys).withColumn("start", expr(start_expr))
    )
    return intervals.withColumn(
        "copies",
        expr(
            f"int((start + expected) div {_UNITS_PER_COPY} - start div {_UNITS_PER_COPY})"
        ),
    )


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's `target` size, `expected` copies per document and random sampling offset (`shift`)."""
    source_weights = summarize(
        weights.withColumn("source", _source_key()),
        ["source"],
        weight="double(sum(weight))",
    )
    sources = summarize(strata, ["source"], source_size="sum(size)").join(
        source_weights, "source", "left"
    )
    sources = sources.selectExpr(
        "source",
        "source_size",
        "greatest(weight, 0D) as weight",
        f"source_size * {config.most_copies} as most",
    )
    sources, metrics = materialize_with_metrics(
        sources, "sources", total="coalesce(sum(source_size), 0)"
    )
    size_per_weight = _solve_size_per_weight(
        sources.filter("weight > 0"), config.scale * metrics["total"]
    )
    target = when(
        col("weight") > 0, least(col("weight") * size_per_weight, "most")
    ).otherwise(0.0)
    return sources.withColumn("target", target).withColumns(
        {
            "expected": expr(
                f"bigint(round(target / greatest(source_size, 1) * {_UNITS_PER_COPY}))"
            ),
            "shift": floor(
                deterministic_uniform("source", seed=config.seed) * _UNITS_PER_COPY
            ),
        }
    )


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the size per unit of weight that allocates the full `budget`, with each source capped at `most`."""
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = f"weight * {size_per_weight}D >= most"
        capped_count, capped_size, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(if({is_capped}, most, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight:
            return math.inf
        if capped_count <= prev_capped_count:
            return size_per_weight
        size_per_weight = (budget - capped_size) / uncapped_weight
        prev_capped_count = capped_count


def _source_key() -> Column:
    """Encode `source` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _exclusive_running_sum(value: str, partition: str, order: str) -> str:
    return f"sum({value}) over (partition by {partition} order by {order} rows unbounded preceding) - {value}"
