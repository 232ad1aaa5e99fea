"""Mappings from log keys to staging columns, for logs whose keys differ from the column names."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A field map is configuration that is inlined into the query, so an oversized one is rejected as a mistake.
MAX_KEYS = 10_000


def read_field_map(spark: SparkSession, location: str) -> dict[str, str]:
    """Read a Parquet table of `json_key` and `column_name` into a dict. Multiple keys can map to the same column."""
    entries = (
        spark.read.schema("json_key string, column_name string")
        .parquet(location)
        .take(MAX_KEYS + 1)
    )
    if len(entries) > MAX_KEYS:
        raise ValueError(f"a field map may have at most {MAX_KEYS} keys")
    return dict(entries)
