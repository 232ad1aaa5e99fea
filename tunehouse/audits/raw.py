"""Pre-load audits of raw JSON: key and value profiles, and malformed files that may hide records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tunehouse.functions import json_text, numbers
from tunehouse.functions.sql_text import let, map_lookup
from tunehouse.operators.frames import summarize
from tunehouse.sources.records import EVENT_KEYS, SONG_KEYS, plain_notation_sql

# JSON keys whose columns the source declares as 16-bit integers.
SMALLINT_EVENT_KEYS = ("itemInSession", "sessionId", "status", "userId")
SMALLINT_SONG_KEYS = ("year",)

_RANGE_CATEGORIES = ("missing", "in_range", "out_of_range", "not_whole")


def smallint_range(lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Count the missing, in-range, out-of-range and non-integer values of each smallint field."""
    event_counts = _count_by_range_category(lines, "line", SMALLINT_EVENT_KEYS)
    return event_counts.unionByName(
        _count_by_range_category(song_files, "content", SMALLINT_SONG_KEYS)
    )


def profile_json_keys(lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Count records by source, case-sensitive key and JSON type, with the column each key maps to, if any."""
    event_counts = _count_keys(lines, "line", "events", EVENT_KEYS)
    return event_counts.unionByName(
        _count_keys(song_files, "content", "songs", SONG_KEYS)
    )


def find_malformed_song_files(song_files: DataFrame) -> DataFrame:
    """Find files that are not exactly one JSON object.

    `objects` counts the valid leading objects and `leftover` flags any trailing content.
    """
    object_counts = song_files.selectExpr(
        "path", f"inline(array({json_text.count_leading_objects('content')}))"
    )
    return object_counts.filter("objects != 1 or leftover")


def _count_by_range_category(
    df: DataFrame, json_column: str, keys: Sequence[str]
) -> DataFrame:
    category_sql = f"""case
        when number is null then 'missing'
        when number = '{numbers.NOT_A_NUMBER}' or not {numbers.is_whole("number")} then 'not_whole'
        when {numbers.to_integer("number", "smallint")} is null then 'out_of_range'
        else 'in_range'
    end"""
    values_sql = plain_notation_sql(json_text.tokens(json_column, keys))
    categorized_df = df.selectExpr(
        f"posexplode(transform({values_sql}, number -> {category_sql})) as (i, fit)"
    )
    count_exprs = [
        f"""('{key}', {", ".join(f"count_if(i = {i} and fit = '{category}')" for category in _RANGE_CATEGORIES)})"""
        for i, key in enumerate(keys)
    ]
    totals = categorized_df.selectExpr(f"array({', '.join(count_exprs)}) as totals")
    return totals.selectExpr(
        f"inline(totals) as (field, {', '.join(_RANGE_CATEGORIES)})"
    )


def _count_keys(
    df: DataFrame, json_column: str, source: str, keys_by_column: Mapping[str, str]
) -> DataFrame:
    types_sql = (
        f"transform(map_values(members), token -> {json_text.token_type('token')})"
    )
    schema_sql = let(
        "members",
        json_text.members(json_column),
        f"struct(map_keys(members) as keys, {types_sql} as types)",
    )
    # Records have few distinct schemas, so aggregate by schema before exploding the keys.
    schema_counts = summarize(
        df.selectExpr(f"inline(array({schema_sql}))"),
        ["keys", "types"],
        records="count(*)",
    )
    typed_keys = schema_counts.selectExpr(
        "*", "explode(array_distinct(keys)) as json_key"
    ).selectExpr(
        "json_key",
        "element_at(types, -cast(array_position(reverse(keys), json_key) as int)) as value_type",
        "records",
    )
    column_name_sql = map_lookup(
        "lower(json_key)", {key.lower(): name for name, key in keys_by_column.items()}
    )
    counts = summarize(typed_keys, ["json_key", "value_type"], records="sum(records)")
    return counts.selectExpr(
        f"'{source}' as source", "*", f"{column_name_sql} as column_name"
    )
