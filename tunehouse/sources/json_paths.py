"""Parsing of JSON paths files, which map values in a log record to staging columns.

A file looks like `{"jsonpaths": ["$.artist", "$['relay']['place']", "$.relay.seen[0]", ...]}`. The mapping is
positional: the nth path maps to the nth column in schema order.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from tunehouse.functions.json_text import JsonPath
from tunehouse.schema import STAGING_EVENTS

_SEGMENT_PATTERN = re.compile(
    r"""\.([^.\[\]'"\s*]+)|\['([^']*)'\]|\["([^"]*)"\]|\[(?P<index>[0-9]{1,9})\]"""
)
_PATH_PATTERN = re.compile(rf"\$(?:{_SEGMENT_PATTERN.pattern})*")


class InvalidPaths(ValueError):
    """Raised when a JSON paths file is missing or invalid."""


def read_json_paths(spark: SparkSession, location: str) -> list[JsonPath]:
    row = spark.read.text(location, wholetext=True).first()
    return parse_json_paths(row.value if row else "")


def parse_json_paths(content: str) -> list[JsonPath]:
    """Validate a JSON paths file and split each path into segments: string keys and integer array indexes."""
    try:
        document = json.loads(content)
    except ValueError as error:
        raise InvalidPaths(f"the paths file is missing or not JSON: {error}") from error
    paths = document.get("jsonpaths") if isinstance(document, dict) else None
    columns = STAGING_EVENTS.data_columns
    if not isinstance(paths, list) or len(paths) != len(columns):
        raise InvalidPaths(
            f"'jsonpaths' must list {len(columns)} paths, one for each of {columns}"
        )
    for path in paths:
        if not (isinstance(path, str) and _PATH_PATTERN.fullmatch(path)):
            raise InvalidPaths(f"not a path: {path!r}")
    return [
        tuple(map(_parse_segment, _SEGMENT_PATTERN.finditer(path))) for path in paths
    ]


def _parse_segment(found: re.Match) -> str | int:
    return int(found["index"]) if found["index"] else found[found.lastindex]
