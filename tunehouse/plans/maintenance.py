"""Warehouse maintenance: small file compaction and user erasure. Both are safe to interrupt and rerun."""

from __future__ import annotations

import logging
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tunehouse.functions.sql_text import literal
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.skew import LookupTable, lookup
from tunehouse.plans import dimensions
from tunehouse.schema import EVENT_REJECTS, STAGING_EVENTS, TIME, Table
from tunehouse.session import materialize, short_lived_scratch
from tunehouse.warehouse import Warehouse, partition_path_sql
from tunehouse.writer import WriteResult, repartition_by_range

TARGET_FILE_BYTES = 128 << 20

# Quarantined lines may be malformed JSON, so the user id is extracted with a regex.
_USER_ID_PATTERN = r'(?i)"user_?id"\s*:\s*"?\s*(-?[0-9]+)'

log = logging.getLogger(__name__)


def compact(
    warehouse: Warehouse, table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> WriteResult | None:
    """Compact each partition's files to at most about `file_bytes` each. Return None if the file count would not drop.

    Parts whose files average at least half that size are skipped. All stored columns, row ids and the table layout are
    preserved, and retrying a previously committed batch is still a no-op.
    """
    table_def = warehouse.declaration(table)
    part_stats = summarize(
        warehouse.files(table), ["part"], files="count(*)", bytes="sum(bytes)"
    )
    partition_stats = summarize(
        part_stats.filter(f"2 * bytes < files * {file_bytes}"),
        ["regexp_replace(part, '^[^/]*', '') as partition"],
        parts="collect_list(part)",
        files="sum(files)",
        needed=f"ceil(sum(bytes) / {file_bytes})",
    )
    # Collects at most one row per table partition.
    fragmented_partitions = sorted(
        partition_stats.filter(
            f"files > greatest(needed, {table_def.buckets})"
        ).collect()
    )
    if not fragmented_partitions:
        return None
    target_file_counts = [partition.needed for partition in fragmented_partitions]

    def repartition_for_write(df: DataFrame) -> DataFrame:
        if table_def.bucketed_by:
            return df
        if table_def.ranged:
            return repartition_by_range(table_def, df, sum(target_file_counts))
        task_ranges = {
            "_partition": [p.partition for p in fragmented_partitions],
            "_count": target_file_counts,
            "_end": list(accumulate(target_file_counts)),
        }
        task_ranges = broadcast(warehouse.spark.createDataFrame(pa.table(task_ranges)))
        joined = df.withColumn("_partition", expr(partition_path_sql(table_def))).join(
            task_ranges, "_partition"
        )
        task_id_expr = (
            f"int(_end - 1 - pmod(xxhash64({', '.join(df.columns)}), _count))"
        )
        return joined.repartitionById(sum(target_file_counts), expr(task_id_expr))

    parts_to_compact = [
        part for partition in fragmented_partitions for part in partition.parts
    ]
    return warehouse.rewrite(
        table,
        parts_to_compact,
        repartition_for_write,
        redistribute=bool(table_def.bucketed_by),
    )


def erase_users(warehouse: Warehouse, user_ids: DataFrame) -> list[str]:
    """Delete all rows for the users in the `user_id` column of `user_ids`. Remaining rows keep their ids.

    This covers every table with a `user_id`, the time rows of their events, and quarantined lines that reference them.
    Obsolete files written by this run are vacuumed immediately. Those from earlier runs are returned: no table
    references them any more, but the erasure is complete only once they are deleted too.
    """
    with short_lived_scratch(warehouse.spark):
        erased_users = LookupTable.of(
            materialize(
                filter_not_null(user_ids, "user_id").select("user_id").distinct(),
                "erased",
            )
        )
        # The time dimension has no user id, so it must be updated while staging still contains these users' events.
        if warehouse.exists(TIME):
            _erase_time_rows(warehouse, erased_users)
        if warehouse.exists(EVENT_REJECTS):
            user_id_expr = f"try_cast(regexp_extract(line, {literal(_USER_ID_PATTERN)}, 1) as bigint) as user_id"
            lines = erased_users.join(
                warehouse.read(EVENT_REJECTS).selectExpr("line", user_id_expr),
                ["user_id"],
                "left_semi",
            )
            warehouse.replace_rows(EVENT_REJECTS, lines.select("line"))
        for table in warehouse.tables():
            if "user_id" in table.columns:
                warehouse.replace_rows(table, erased_users.table)
            warehouse.vacuum(table)
    orphaned_paths = warehouse.superseded() + warehouse.unfinished()
    if orphaned_paths:
        log.warning(
            "%d folders of earlier runs may still hold erased rows and must be deleted",
            len(orphaned_paths),
        )
    return orphaned_paths


def _erase_time_rows(warehouse: Warehouse, erased_users: LookupTable) -> None:
    """Rebuild the time rows for each second in which an erased user was active, using only other users' events."""
    events = warehouse.read(STAGING_EVENTS).select("user_id", "ts")
    affected_seconds = dimensions.time(
        erased_users.join(events, ["user_id"], "left_semi"), distinct=True
    ).select("start_time")
    affected_seconds = materialize(affected_seconds, "seconds")
    retained_rows = dimensions.time(erased_users.join(events, ["user_id"], "left_anti"))
    warehouse.replace_rows(
        TIME,
        affected_seconds,
        lookup(retained_rows, affected_seconds, ["start_time"], "left_semi"),
    )
