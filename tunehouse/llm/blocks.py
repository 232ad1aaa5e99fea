"""Blockwise comparison of rows that share a key, without materializing the row pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunehouse.llm.workers import ship_library
from tunehouse.operators.frames import summarize
from tunehouse.operators.skew import lookup
from tunehouse.session import materialize


def compare_in_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compare: Callable[[pa.Table, pa.Table], Iterable[tuple]],
    result_schema: str,
    *,
    weight: str,
    block_weight: int,
) -> DataFrame:
    """Apply `compare` to every pair of `left` and `right` blocks with the same `key` and return the rows it yields.

    For each key, both sides are hash-partitioned by `id` into blocks whose total `weight` (a SQL expression) is roughly
    `block_weight` at most. Each left-right pair within a key is compared exactly once, and a hot key is split into many
    small tasks.
    """
    ship_library(left.sparkSession)
    combined_df = left.selectExpr("*", "true as is_left").unionByName(
        right.selectExpr("*", "false as is_left"), True
    )
    block_counts = summarize(
        combined_df,
        [key],
        left_blocks=f"ceil(sum(if(is_left, {weight}, 0)) / {block_weight})",
        right_blocks=f"ceil(sum(if(is_left, 0, {weight})) / {block_weight})",
    )
    block_counts = materialize(
        block_counts.where("left_blocks > 1 or right_blocks > 1"), "blocks"
    )
    replicated_df = lookup(combined_df, block_counts, [key], "left").selectExpr(
        *combined_df.columns,
        "pmod(xxhash64(id), greatest(if(is_left, left_blocks, right_blocks), 1)) as own",
        "explode(sequence(0L, greatest(if(is_left, right_blocks, left_blocks), 1) - 1)) as other",
    )
    block_pairs = replicated_df.selectExpr(
        *combined_df.columns,
        "if(is_left, own, other) as left_block",
        "if(is_left, other, own) as right_block",
    )
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(result_schema)))

    def compare_block_pair(table: pa.Table) -> pa.Table:
        sides = table.filter(table["is_left"]), table.filter(
            pc.invert(table["is_left"])
        )
        results = list(compare(*sides)) if all(side.num_rows for side in sides) else []
        return pa.Table.from_struct_array(pa.array(results, row_type))

    return block_pairs.groupBy(key, "left_block", "right_block").applyInArrow(
        compare_block_pair, result_schema
    )
