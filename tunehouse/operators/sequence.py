"""Skew-tolerant sequencing of rows within groups, such as the page views of a session.

A window function processes each group in a single task, so it is used only for groups that are not skewed. Rows with
hot keys are instead sorted across the cluster and matched to their successors by a self-join on position, which gives
the same result. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lead, row_number

from tunehouse.operators.frames import summarize
from tunehouse.operators.identity import with_position
from tunehouse.operators.skew import HotKeys, find_hot_keys, salted_join

# Running totals are computed in blocks of at most 2^22 rows, about four million.
_BLOCK_BITS = 22


def with_sequence(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    lead_cols: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `step`, the 1-based row number within each group, and a `next_<column>` for each column in `lead_cols`.

    `order` must have no ties. Lead values are null in a group's last row. Pass known `hot_keys` to skip detection.
    """
    hot_keys = find_hot_keys(df, group_cols) if hot_keys is None else hot_keys
    window = Window.partitionBy(*group_cols).orderBy(*order)
    window_exprs = {"step": row_number().over(window).cast("bigint")}
    window_exprs |= {f"next_{name}": lead(name).over(window) for name in lead_cols}
    if not hot_keys:
        return df.withColumns(window_exprs)
    skewed_df = _sequence_by_position(
        df.filter(hot_keys.matches), group_cols, order, lead_cols
    )
    return df.filter(~hot_keys.matches).withColumns(window_exprs).unionByName(skewed_df)


def with_next_value(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Add `next_<column>`: the smallest strictly greater value in the row's group, or null if there is none."""
    hot_keys = find_hot_keys(df, group_cols)
    next_col = f"next_{column}"
    # Among tied rows, only the last gets the next greater value from lead(); a range frame propagates it to the rest.
    window = Window.partitionBy(*group_cols).orderBy(column)
    unskewed_df = df.filter(~hot_keys.matches) if hot_keys else df
    unskewed_df = unskewed_df.withColumn("_lead", lead(column).over(window))
    lead_if_greater = expr(f"if(_lead > {column}, _lead, null)")
    unskewed_df = unskewed_df.withColumn(
        next_col, F.max(lead_if_greater).over(window)
    ).drop("_lead")
    unskewed_df = unskewed_df.withColumn(
        next_col, expr(f"if({next_col} > {column}, {next_col}, null)")
    )
    if not hot_keys:
        return unskewed_df
    skewed_df = df.filter(hot_keys.matches)
    next_values = _sequence_by_position(
        skewed_df.select(*group_cols, column).distinct(), group_cols, [column], [column]
    ).drop("step")
    return unskewed_df.unionByName(
        salted_join(
            skewed_df, next_values, find_hot_keys(skewed_df, [*group_cols, column])
        )
    )


def running_totals(
    df: DataFrame, position_col: str, value: str, /, **aggregates: str
) -> DataFrame:
    """Group by the bigint `position_col` and return the `aggregates` and the inclusive running `total` of `value`.

    Blocks of adjacent positions are summed in parallel, each offset by the total of the preceding blocks.
    """
    block_sql = f"shiftright({position_col}, {_BLOCK_BITS}) as _block"
    # This unpartitioned window has one row per block: about 7,500 rows per year of data for epoch milliseconds.
    block_offsets = summarize(df, [block_sql], _sum=f"sum({value})").selectExpr(
        "_block", "sum(_sum) over (order by _block) - _sum as _before"
    )
    position_sums = summarize(
        df, [position_col], _sum=f"sum({value})", **aggregates
    ).selectExpr("*", block_sql)
    total_sql = f"_before + sum(_sum) over (partition by _block order by {position_col}) as total"
    return position_sums.join(block_offsets.hint("shuffle_hash"), "_block").selectExpr(
        position_col, *aggregates, total_sql
    )


def _sequence_by_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    lead_cols: Sequence[str],
) -> DataFrame:
    indexed = with_position(df, [*group_cols, *order], "_position")
    # Safe to broadcast: there is one row per hot key, and `find_hot_keys` bounds their number.
    group_starts = indexed.groupBy(*group_cols).agg(F.min("_position").alias("_start"))
    sequenced = indexed.join(broadcast(group_starts), list(group_cols)).withColumn(
        "step", expr("_position - _start + 1")
    )
    if lead_cols:
        successors = indexed.selectExpr(
            *group_cols,
            "_position - 1 as _position",
            *(f"{c} as next_{c}" for c in lead_cols),
        )
        sequenced = sequenced.join(successors, ["_position", *group_cols], "left")
    return sequenced.drop("_position", "_start")
