"""Top-k selection and deduplication within groups. Each task keeps only its top rows per group before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, row_number, struct


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, with a 1-based `rank`."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(f"rank <= {k}")


def top(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows overall by `order`, with a 1-based `rank`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key, keeping the combination of `attributes` that sorts first, nulls last.

    Spark sorts nulls first by default, which would prefer a record with missing values to a complete one.
    """
    valid_df = df.filter(f"{key_col} is not null").select(key_col, *attributes)
    return top_per_group(
        valid_df, [key_col], [asc_nulls_last(name) for name in attributes], 1
    ).drop("rank")


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Build a sort key over `columns` that matches the nulls-last ordering of `deduplicate_by_key`."""
    fields_sql = ", ".join(
        f"{name} is null as gap_{i}, {name} as value_{i}"
        for i, name in enumerate(columns)
    )
    return expr(f"struct({fields_sql})")


def with_share(
    df: DataFrame,
    count_col: str,
    group_cols: Sequence[str] = (),
    name: str = "share",
    among: DataFrame | None = None,
) -> DataFrame:
    """Add `count_col` as a fraction of its group's total, or of the grand total if `group_cols` is empty.

    Null keys form their own group. If `df` is a subset, pass the full dataset as `among` to compute totals from it.
    Totals are aggregated and joined back because a window would put each group in a single task.
    """
    among = df if among is None else among
    if not group_cols:
        return df.withColumn(
            name, col(count_col) / among.agg(F.sum(count_col)).scalar()
        )
    totals = among.groupBy(struct(*group_cols).alias("_group")).agg(
        F.sum(count_col).alias("_total")
    )
    keyed_df = df.withColumn("_group", struct(*group_cols))
    return keyed_df.join(totals, "_group").selectExpr(
        *df.columns, f"{count_col} / _total as {name}"
    )
