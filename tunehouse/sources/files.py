"""Readers for raw deliveries. They return unparsed text, so bad records can be quarantined unmodified.

A location is either a directory of JSON files, read recursively, or a Parquet archive of such files (`*.parquet`). As
usual in Spark, files and directories whose names begin with `_` or `.` are treated as hidden and skipped, so marker
files and incomplete uploads can be stored alongside the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from tunehouse.operators.skew import lookup, ensure_parallelism
from tunehouse.session import materialize

LOG_ARCHIVE_SCHEMA = "path string, line_no bigint, line string"
SONG_ARCHIVE_SCHEMA = "path string, content string"

_PATHS_PER_TASK = 10_000


def is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_logs(spark: SparkSession, location: str, per_file: bool = False) -> DataFrame:
    """Read log files as one row per `line`, with its `path`. Large files are split across tasks.

    With `per_file`, each file holds one possibly multiline event and is read as a single line.
    """
    if per_file and not is_archive(location):
        return _read_whole_files(spark, location).selectExpr(
            "path", "1L as line_no", "content as line"
        )
    return prepare_for_parsing(_scan_logs(spark.read, location))


def read_log_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read a log archive as stored."""
    return spark.read.schema(LOG_ARCHIVE_SCHEMA).parquet(location)


def stream_logs(spark: SparkSession, location: str, **options: str | int) -> DataFrame:
    """Stream log lines as files arrive. `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger`."""
    return _scan_logs(spark.readStream.options(**options), location)


def prepare_for_parsing(lines: DataFrame) -> DataFrame:
    """Repartition freshly scanned lines for parallelism. Without `line_no`, first record their order in `serial`."""
    if "line_no" in lines.columns:
        return ensure_parallelism(lines, "path", "line_no")
    return ensure_parallelism(
        lines.withColumn("serial", monotonically_increasing_id()), "serial"
    )


def with_line_numbers(subset_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file `line_no` to `subset_df`, a subset of `lines`.

    A task reading a split in the middle of a file cannot know how many lines precede it. Numbering only the required
    lines afterwards, from per-split counts, avoids a second pass over the raw files.
    """
    if "line_no" in subset_df.columns:
        return subset_df
    splits_df = lines.groupBy("path", "split").agg(
        count("*").alias("lines"), F.min("serial").alias("first_serial")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("path").orderBy("split")
    ) - col("lines")
    offsets_df = splits_df.select(
        "path", "split", (lines_before + 1 - col("first_serial")).alias("shift")
    )
    return (
        lookup(subset_df, offsets_df, ["path", "split"])
        .withColumn("line_no", expr("serial + shift"))
        .drop("shift")
    )


def read_song_files(
    spark: SparkSession, location: str, per_line: bool = False
) -> DataFrame:
    """Read one row per song file, with its `path` and full `content`. Many small files are packed into each task.

    With `per_line` (one song per line, suited to large catalogs), each non-blank line is treated as a file.
    """
    if is_archive(location):
        return ensure_parallelism(
            spark.read.schema(SONG_ARCHIVE_SCHEMA).parquet(location), "path"
        )
    if per_line:
        return (
            read_logs(spark, location)
            .filter(r"line rlike r'\S'")
            .selectExpr("path", "line as content")
        )
    return _read_whole_files(spark, location)


def _read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    files_df = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    path_sql = f"{_normalize_path_sql('_metadata.file_path')} as path"

    # Spark lists empty files but never scans them. They are bad input and must not be silently dropped, so detect
    # them separately by anti-joining the file listing against a path-only scan.
    scanned_df = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True
    ).selectExpr(path_sql)
    empty_files_df = materialize(
        _list_input_paths(files_df).join(scanned_df, "path", "left_anti"), "empty-files"
    )
    return files_df.selectExpr(path_sql, "value as content").unionByName(
        empty_files_df.selectExpr("path", "'' as content")
    )


def _list_input_paths(files_df: DataFrame) -> DataFrame:
    """Return a scan's existing file listing as a DataFrame, parallelized directly from the JVM."""
    spark = files_df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles())
    paths = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    num_partitions = max(1, math.ceil(paths.size() / _PATHS_PER_TASK))
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_ds = spark._jsparkSession.createDataset(
        spark._jsc.parallelize(paths, num_partitions).rdd(), encoder
    )
    return DataFrame(paths_ds.toDF(), spark).selectExpr(
        f"{_normalize_path_sql('value')} as path"
    )


def _scan_logs(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read an archive as stored, or text files as `path`, `split` (the file split's start offset) and `line`."""
    if is_archive(location):
        return reader.schema(LOG_ARCHIVE_SCHEMA).parquet(location)
    text_df = reader.option("recursiveFileLookup", True).text(location)
    return text_df.selectExpr(
        "_metadata.file_path as path",
        "_metadata.file_block_start as split",
        "value as line",
    )


def _normalize_path_sql(uri: str) -> str:
    """Build SQL that normalizes 'file:///a' to 'file:/a', since Spark uses both forms."""
    return f"regexp_replace({uri}, '^([^:/]+):///', '$1:/')"
