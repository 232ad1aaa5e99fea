"""Replay historical data through a streaming job, for example to backfill its tables before it goes live.

The input is a sequence of chunks, and large chunks are split into bounded micro-batches in log date order. Each
micro-batch is moved to a source directory, then the job resumes from its checkpoint, processes the new data and stops,
as a scheduled run would. The watermark therefore advances after every micro-batch, and state never covers more than one
micro-batch plus the allowed lateness.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tunehouse.folders import Folder
from tunehouse.operators.frames import summarize
from tunehouse.operators.skew import get_int_setting
from tunehouse.session import scratch_folder
from tunehouse.streaming.job import StreamJob


def replay(job: StreamJob, chunks: Iterable[DataFrame]) -> DataFrame:
    """Run `job` over all `chunks` in order and return its result.

    Each micro-batch is limited to approximately `spark.tunehouse.replayRows` rows.
    """
    spark = job.warehouse.spark
    source_dir = Folder.at(spark, scratch_folder(spark, "inbox"))
    source_dir.create()
    for chunk_index, chunk in enumerate(chunks):
        staging_dir = Folder.at(spark, scratch_folder(spark, "waiting"))
        batched = _assign_micro_batches(chunk).selectExpr(*job.columns, "step")
        batched.write.partitionBy("step").parquet(staging_dir.uri)
        for step in sorted(
            int(name.removeprefix("step=")) for name in staging_dir.matches("step=*")
        ):
            (staging_dir / f"step={step}").rename_to(
                source_dir / f"{chunk_index}-{step}"
            )
            job.catch_up(
                spark.readStream.schema(batched.schema[:-1]).parquet(
                    source_dir.uri, recursiveFileLookup=True
                )
            )
    return job.result()


def split_by_log_date(events: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split `events` into `num_chunks` chunks of consecutive log dates."""
    min_date, max_date = events.selectExpr("min(log_date)", "max(log_date)").first()
    if min_date is None:
        return []
    bounds = [
        min_date + timedelta(((max_date - min_date).days + 1) * i // num_chunks)
        for i in range(num_chunks + 1)
    ]
    return [
        events.filter(f"log_date >= date'{start}' and log_date < date'{end}'")
        for start, end in pairwise(bounds)
    ]


def split_by_file(lines: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split log `lines` into `num_chunks` chunks by path hash, keeping each file in one chunk."""
    return [
        lines.filter(f"pmod(xxhash64(path), {num_chunks}) = {i}")
        for i in range(num_chunks)
    ]


def _assign_micro_batches(chunk: DataFrame) -> DataFrame:
    """Add a micro-batch index column, `step`, in `log_date` order if present. A date can span several micro-batches."""
    rows_per_batch = get_int_setting(chunk.sparkSession, "replayRows")
    row_count = chunk.count()
    row_hash = f"xxhash64({', '.join(chunk.columns)})"
    if row_count <= rows_per_batch:
        return chunk.selectExpr("*", "0 as step")
    if "log_date" not in chunk.columns:
        return chunk.selectExpr(
            "*", f"pmod({row_hash}, {math.ceil(row_count / rows_per_batch)}) as step"
        )
    # One row per log date, so the unpartitioned window and the broadcast both stay small.
    day_counts = summarize(chunk, ["log_date"], _rows="count(*)")
    day_counts = day_counts.selectExpr(
        "*", "sum(_rows) over (order by log_date) - _rows as _before"
    )
    step_expr = f"(_before + pmod({row_hash}, _rows)) div {rows_per_batch} as step"
    return chunk.join(broadcast(day_counts), "log_date").selectExpr(
        *chunk.columns, step_expr
    )
