"""Utilities for running this package's Python code on the executors."""

from __future__ import annotations

import contextvars
import io
import threading
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tunehouse.folders import Folder
from tunehouse.session import scratch_folder

# Values use several times more memory as Python objects than in Arrow, so each batch is converted in slices.
_BATCH_BYTES = 4 << 20

_ARCHIVE_NAME = "tunehouse-workers.zip"
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application. No-op if it already runs from a zip."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        archive = io.BytesIO()
        with ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        # Executors that start later also fetch the archive, so it must outlive the caller's scratch folder.
        folder = Folder.at(
            spark, contextvars.Context().run(scratch_folder, spark, "library")
        )
        folder.write(_ARCHIVE_NAME, archive.getvalue())
        spark.sparkContext.addPyFile((folder / _ARCHIVE_NAME).uri)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def map_batches(
    func: Callable[[list], Iterable], column: Column, result_type: str
) -> Column:
    """Apply `func` to `column` in an Arrow UDF, passing the values as lists of a few megabytes each.

    Spark broadcasts a large `func`, such as a model's bound method, so each executor fetches it only once.
    """
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        slice_size = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        slices = (
            batch.slice(start, slice_size).to_pylist()
            for start in range(0, max(len(batch), 1), slice_size)
        )
        return pa.concat_arrays(
            [pa.array(func(values), arrow_type) for values in slices]
        )

    return process_batch(column)


def map_values(func: Callable[[Any], Any], column: Column, result_type: str) -> Column:
    """Apply `func` to each value of `column` using `map_batches`."""
    return map_batches(
        lambda batch: [func(value) for value in batch], column, result_type
    )
