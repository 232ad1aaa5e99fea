"""Common DataFrame helpers for filtering, aggregation and unions."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return rows.filter(" and ".join(f"{name} is not null" for name in columns))


def summarize(
    rows: DataFrame, group_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by the SQL expressions in `group_by` and compute each SQL aggregate, aliased to its keyword name."""
    return rows.groupBy(*map(expr, group_by)).agg(
        *(expr(f"{sql} as {name}") for name, sql in aggregates.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
