"""Surrogate key generation: cheap unique ids, and consecutive ids that follow a sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tunehouse.session import materialize


def with_identity(df: DataFrame, output_col: str, start: int = 0) -> DataFrame:
    """Add unique, non-consecutive ids from `start` upward without a shuffle.

    Id assignment is non-deterministic across evaluations, so materialize the result before relying on it.
    """
    return df.withColumn(output_col, expr(f"monotonically_increasing_id() + {start}"))


def with_ordinal(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add non-consecutive ids that increase with `order`. The result is materialized to keep the ids stable."""
    return materialize(
        with_identity(
            df.repartitionByRange(*order).sortWithinPartitions(*order), output_col
        ),
        "ordinals",
    )


def with_position(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows 0 to n-1 by `order`, which should have no ties, without moving them to a single partition.

    Rows are numbered within each range partition, then offset by the row count of the preceding partitions. Range
    bounds are sampled, so the partitions are materialized to ensure that counts and rows use the same bounds.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    partitioned = materialize(partitioned, "ranges")

    # One row per partition, so both the unpartitioned window and the broadcast are bounded by the number of tasks.
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets = sizes.select(
        "_range", (preceding_count - col("first_serial")).alias("_shift")
    )
    return partitioned.join(broadcast(offsets), "_range").selectExpr(
        *df.columns, f"_serial + _shift as {output_col}"
    )
