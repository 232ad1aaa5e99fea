"""Write a DataFrame per its table definition: cast, repartition, sort, assign IDs and collect metrics in one Spark job."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, pmod, spark_partition_id

from tunehouse.folders import Folder
from tunehouse.operators.identity import with_identity
from tunehouse.operators.skew import HotKeys, find_hot_keys, materialize_if_large
from tunehouse.schema import Field, Table
from tunehouse.session import observe_metrics

# `batch` labels the write that first inserted a row; `write` identifies the folder it was most recently written to.
BATCH_COLUMN = "batch"
WRITE_COLUMN = "write"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """Metrics for a write: the row count, nonzero null counts per required column, and the next unused ID."""

    table: str
    rows: int
    nulls: dict[str, int]
    next_id: int


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast `df` to the table's schema, keeping `batch`. Compute generated columns and fill missing ones with nulls."""
    input_columns = set(df.columns)

    def get_source_sql(field: Field) -> str:
        return field.generated or (
            field.name if field.name in input_columns else "null"
        )

    return df.selectExpr(
        *(
            f"cast({get_source_sql(field)} as {field.type}) as {field.name}"
            for field in table.fields
        ),
        BATCH_COLUMN,
    )


def distributed(
    table: Table, df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Repartition `df` for the table's layout, spreading hot keys across write tasks to avoid skew.

    Large inputs that require sampling are materialized first to avoid recomputing them.
    """
    if table.bucketed_by:
        if hot_keys is None:
            df = materialize_if_large(df, "unbucketed")
            hot_keys = find_hot_keys(df, [table.bucketed_by])
        partition_id = (
            pmod(F.hash(table.bucketed_by), table.buckets)
            + replace(hot_keys, columns=[table.bucketed_by]).salt
        )
        return (
            df.withColumn("_writer", partition_id)
            .repartitionById(table.buckets, "_writer")
            .drop("_writer")
        )
    if table.partitioned_by:
        # Adaptive query execution splits oversized partitions across multiple tasks.
        return df.hint("rebalance", *table.partitioned_by)
    return (
        repartition_by_range(table, materialize_if_large(df, "unranged"))
        if table.ranged
        else df
    )


def repartition_by_range(
    table: Table, df: DataFrame, *num_partitions: int
) -> DataFrame:
    """Range-partition `df` by the table's sort order. Spark chooses the partition count if `num_partitions` is omitted."""
    # Range partitioning never splits equal keys, so add the source partition ID as a tiebreaker.
    df = df.withColumn("_source", spark_partition_id())
    return df.repartitionByRange(
        *num_partitions, *_get_sort_order(table), "_source"
    ).drop("_source")


def write_rows(
    table: Table, df: DataFrame, folder: Folder, first_id: int
) -> WriteResult:
    """Write the output of `conform_to_schema` to a new folder, generating missing identity values from `first_id` upward."""
    if table.sorted_by and not table.bucketed_by:
        df = df.sortWithinPartitions(*table.partitioned_by, *_get_sort_order(table))
    if table.identity:
        with_ids_df = with_identity(df, "_new_id", first_id)
        df = with_ids_df.withColumn(
            table.identity, coalesce(table.identity, "_new_id")
        ).drop("_new_id")

    metric_exprs = {
        name: f"count_if({name} is null)" for name in table.required_columns
    }
    metric_exprs |= {
        "_rows": "count(*)",
        "_next_id": f"max({table.identity or -1}) + 1",
    }
    df, observation = observe_metrics(df, metric_exprs)
    writer = df.write.partitionBy(*table.partitioned_by)
    if table.bucketed_by:
        # Spark only supports bucketed writes through the catalog, so temporarily register the folder as an external table.
        name = f"tunehouse_{table.name}_{uuid.uuid4().hex[:12]}"
        writer = writer.bucketBy(table.buckets, table.bucketed_by).sortBy(
            *table.bucket_order
        )
        writer.saveAsTable(name, format="parquet", path=folder.uri)
        df.sparkSession.sql(f"drop table {name}")
    else:
        writer.parquet(folder.uri)

    metrics = observation.get
    null_counts = {
        name: metrics[name] for name in table.required_columns if metrics[name]
    }
    log.info("%s: wrote %d rows", table.name, metrics["_rows"])
    if null_counts:
        log.warning("%s: nulls in required columns: %s", table.name, null_counts)
    return WriteResult(
        table.name, metrics["_rows"], null_counts, max(metrics["_next_id"] or 0, 0)
    )


def _get_sort_order(table: Table) -> list[Column]:
    return [asc_nulls_last(name) for name in table.sorted_by]
