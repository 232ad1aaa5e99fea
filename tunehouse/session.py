"""Spark session defaults and the shared scratch directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tunehouse.folders import Folder

SCRATCH_DIR_KEY = "spark.checkpoint.dir"

# Lets identical stages, such as those of an iterative job, reuse one compiled class from the codegen cache.
CODEGEN_CACHE_SETTINGS = {"spark.sql.codegen.useIdInClassName": "false"}

# Results do not depend on these settings: every job also runs in an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Row counts are reported through this listener queue, so it must not overflow in jobs with many tasks.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    **CODEGEN_CACHE_SETTINGS,
}

# Maps each scratch root to the directory that this process created under it.
_run_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tunehouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the folder that `spark.checkpoint.dir` names. It lasts until the application ends.

    A cluster must name a folder that all executors share. Only in local mode does a temporary folder stand in.
    """
    root = (
        spark.conf.get(SCRATCH_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_KEY} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    if root not in _run_scratch_dirs:
        run_dir = Folder.at(spark, root) / f"tunehouse-{uuid.uuid4().hex}"
        run_dir.create()
        run_dir.remove_at_exit()
        _run_scratch_dirs[root] = run_dir.uri
    return f"{_scoped_scratch_dir.get() or _run_scratch_dirs[root]}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a scratch directory that is deleted when the context exits, so long-running jobs do not accumulate files."""
    scoped_dir = Folder.at(spark, scratch_folder(spark, "block"))
    token = _scoped_scratch_dir.set(scoped_dir.uri)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        scoped_dir.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the scratch directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the SQL `aggregates` in the same pass."""
    observed_df, observation = observe_metrics(rows, aggregates)
    return materialize(observed_df, label), observation.get


def observe_metrics(
    rows: DataFrame, aggregates: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an `Observation` that holds its SQL `aggregates` once it has been written."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} as {name}") for name, sql in aggregates.items())
        ),
        observation,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
