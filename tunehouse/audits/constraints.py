"""Checks for schema constraints that Parquet cannot enforce: NOT NULL, string length, primary and foreign keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tunehouse.functions import epoch
from tunehouse.operators.frames import summarize, union_all
from tunehouse.plans.star import Star
from tunehouse.schema import CREATE_ORDER, DIMENSION_TABLES, STAGING_TABLES, Table


def not_null_violations(
    star: Star, tables: Iterable[Table] = CREATE_ORDER
) -> DataFrame:
    """Return the `total_rows` and `null_rows` counts for each required column."""

    def check_table(table: Table) -> DataFrame:
        agg_exprs = [
            f"('{name}', count(*), count_if({name} is null))"
            for name in table.required_columns
        ]
        return _aggregate_per_column(
            star.table(table), table, agg_exprs, "total_rows, null_rows"
        )

    return union_all(check_table(table) for table in tables if table.required_columns)


def length_violations(
    star: Star, tables: Iterable[Table] = STAGING_TABLES
) -> DataFrame:
    """Return each string column's UTF-8 byte limit, the number of rows exceeding it and the maximum byte length."""

    def check_table(table: Table) -> DataFrame:
        agg_exprs = [
            f"('{f.name}', {f.max_bytes}, count_if(octet_length({f.name}) > {f.max_bytes}), "
            f"max(octet_length({f.name})))"
            for f in table.fields
            if f.max_bytes
        ]
        return _aggregate_per_column(
            star.table(table), table, agg_exprs, "byte_limit, over_limit, max_bytes"
        )

    return union_all(
        check_table(table)
        for table in tables
        if any(field.max_bytes for field in table.fields)
    )


def pk_duplicates(star: Star, tables: Iterable[Table] = CREATE_ORDER) -> DataFrame:
    """Return each duplicated primary key. These are expected in the time dimension, which has one row per event."""

    def check_table(table: Table) -> DataFrame:
        (key,) = table.key
        duplicates = summarize(star.table(table), [key], copies="count(*)").filter(
            "copies > 1"
        )
        return duplicates.selectExpr(
            f"'{table.name}' as table_name",
            f"cast({key} as string) as key_value",
            "copies",
        )

    return union_all(map(check_table, tables))


def fk_orphans(songplays: DataFrame, dimensions: Star) -> DataFrame:
    """Count non-null rows, orphan rows and distinct orphan values for each foreign key of the fact table.

    The fact table is scanned once. Fact and dimension keys are unioned into one aggregation instead of four joins, so
    hot keys are partially aggregated before the shuffle.
    """
    keys = [table.key[0] for table in DIMENSION_TABLES]

    def build_key_struct(key: str) -> str:
        columns = (name if name == key else f"null as {name}" for name in keys)
        return f"struct('{key}' as foreign_key, {', '.join(columns)})"

    def unpivot_keys(df: DataFrame, is_dimension: bool) -> DataFrame:
        inline_expr = f"inline(array({', '.join(map(build_key_struct, df.columns))}))"
        return df.selectExpr(
            inline_expr, f"{int(not is_dimension)} as plays", f"{is_dimension} as known"
        )

    def build_totals_expr(key: str) -> str:
        matches_key = f"foreign_key = '{key}'"
        is_orphan = f"foreign_key = '{key}' and not known"
        sum_exprs = ", ".join(
            f"coalesce(sum(plays) filter (where {condition}), 0)"
            for condition in (matches_key, is_orphan)
        )
        return f"('{key}', {sum_exprs}, count_if({is_orphan}))"

    facts = songplays.withColumn("start_time", expr(epoch.utc_timestamp("start_time")))
    dimension_values = [
        unpivot_keys(df, is_dimension=True) for df in dimensions.dimension_keys()
    ]
    key_values = union_all(
        [unpivot_keys(facts.select(keys), is_dimension=False), *dimension_values]
    )
    key_values = key_values.filter(" or ".join(f"{key} is not null" for key in keys))
    key_values = summarize(
        key_values, ["foreign_key", *keys], plays="sum(plays)", known="any(known)"
    )
    totals = key_values.selectExpr(
        f"array({', '.join(map(build_totals_expr, keys))}) as totals"
    )
    return totals.selectExpr(
        "inline(totals) as (foreign_key, checked_rows, orphan_rows, orphan_keys)"
    )


def _aggregate_per_column(
    df: DataFrame, table: Table, agg_exprs: list[str], aliases: str
) -> DataFrame:
    """Compute a struct of aggregates for each column in a single pass, then explode the structs into rows."""
    aggregated = df.selectExpr(f"array({', '.join(agg_exprs)}) as measures")
    return aggregated.selectExpr(
        f"'{table.name}' as table_name", f"inline(measures) as (column_name, {aliases})"
    )
