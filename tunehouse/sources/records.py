"""Parse raw JSON into typed records, each either accepted or rejected with a reason.

A record must be exactly one JSON object. Its top-level keys are matched to the schema's columns; if several match one
column the last is used, unknown keys are ignored and missing keys become null. Numbers may be quoted and padded with
spaces, and empty ones become null. Decimals are truncated toward zero; other numbers must be integers. Strings are
unchanged, and other scalars in a string column keep their original JSON text.

`reason` is null for an accepted record and otherwise the first of these that applies:

- malformed: not exactly one JSON object
- bad_value: a column's value is an object, an array, or not a number that fits its numeric column
- too_long: a string exceeds its column's limit in UTF-8 bytes
- missing_required: a required column is null
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tunehouse.functions import json_text, numbers
from tunehouse.functions.sql_text import identifier, let
from tunehouse.schema import STAGING_EVENTS, STAGING_SONGS, Field, Table

BLANK = "blank"
IS_REJECTED = f"reason != '{BLANK}'"

# IDs that the source declares as 16-bit integers but whose values now exceed that range.
WIDENED_IDS = ("session_id", "user_id")

# The JSON key for each staging column, in the order they usually appear in records. Logs use camel case.
EVENT_KEYS = {
    name: re.sub("_(.)", lambda match: match[1].upper(), name)
    for name in STAGING_EVENTS.data_columns
}
SONG_KEYS = {name: name for name in STAGING_SONGS.data_columns}

# These affect only performance: numeric fields that most clients quote, and patterns that never overflow their type.
_USUALLY_QUOTED = ("user_id",)
_SAFE_INTEGER_PATTERNS = {
    "smallint": "-?[0-9]{1,4}+",
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
}
_SAFE_DECIMAL_PATTERN = (
    r"[0-9]\.[0-9]{1,18}+[eE](?:1[0-7]|[0-9])|-?[0-9]{1,18}+(?:\.[0-9]{1,18}+)?+"
)


def with_narrow_ids(table: Table) -> Table:
    """Return a copy of an event table with user and session IDs as smallint, as the source declares them."""
    narrowed = (
        replace(field, type="smallint") if field.name in WIDENED_IDS else field
        for field in table.fields
    )
    return replace(table, fields=tuple(narrowed))


def parse_events(
    lines: DataFrame,
    field_map: Mapping[str, str] | None = None,
    decimals: int = 0,
    wide_ids: bool = True,
    json_paths: Sequence[json_text.JsonPath] | None = None,
) -> DataFrame:
    """Parse log lines into the staging columns and a reject `reason`. Blank lines get the reason 'blank'.

    Keys match columns case-insensitively. With a `field_map` from key to column, only exact key matches are used, and
    with `json_paths` each column is extracted by its own path instead. If `wide_ids` is False, user and session IDs
    must fit in 16 bits. The raw `line` is kept only where `reason` is not null.
    """
    fields = (
        (STAGING_EVENTS if wide_ids else with_narrow_ids(STAGING_EVENTS))
        .with_decimals(decimals)
        .data_fields
    )
    if json_paths is None:
        keys, key_aliases = (
            (EVENT_KEYS, None) if field_map is None else _resolve_field_map(field_map)
        )
        typed_df = _parse_fields_by_key(lines, "line", fields, keys, key_aliases)
    else:
        typed_df = _expand_record(
            lines,
            _fallback_record_sql(fields, json_text.extract_tokens("line", json_paths)),
        )
    return _with_reject_reason(
        typed_df,
        lines.columns,
        "line",
        fields,
        unreadable=rf"if(line rlike r'\S', 'malformed', '{BLANK}')",
    )


def parse_songs(files: DataFrame, decimals: int = 0) -> DataFrame:
    """Parse song files into the staging columns and a reject `reason`. Only rejected rows keep the raw `content`."""
    fields = STAGING_SONGS.with_decimals(decimals).data_fields
    typed_df = _parse_fields_by_key(files, "content", fields, SONG_KEYS, spellings=None)
    return _with_reject_reason(
        typed_df, files.columns, "content", fields, unreadable="'malformed'"
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason is null")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(IS_REJECTED)


def plain_notation_sql(tokens: str) -> str:
    """Build SQL that converts an array of numeric `tokens` to plain (non-scientific) notation."""
    texts = f"transform({tokens}, token -> {json_text.token_text('token')})"
    return f"transform({texts}, number -> {numbers.to_plain_notation('number')})"


def _resolve_field_map(
    field_map: Mapping[str, str],
) -> tuple[dict[str, str], dict[str, str]]:
    """Resolve a field map into two mappings: column to canonical key, and key alias to canonical key."""
    fallback_keys = {column: key for key, column in sorted(field_map.items())}
    canonical_keys = {
        column: (
            default_key
            if field_map.get(default_key) == column
            else fallback_keys[column]
        )
        for column, default_key in EVENT_KEYS.items()
        if column in fallback_keys
    }
    return canonical_keys, {
        key: canonical_keys[column]
        for key, column in field_map.items()
        if column in canonical_keys
    }


def _parse_fields_by_key(
    df: DataFrame,
    json_col: str,
    fields: Sequence[Field],
    keys: Mapping[str, str],
    spellings: Mapping[str, str] | None,
) -> DataFrame:
    """Parse `json_col` and add its `fields` as typed columns. Fields with no entry in `keys` are null."""
    mapped_fields = [field for field in fields if field.name in keys]
    tokens = json_text.tokens(
        json_col, [keys[field.name] for field in mapped_fields], spellings
    )
    record_sql = f"coalesce({_fast_path_record_sql(json_col, mapped_fields, keys)}, {_fallback_record_sql(mapped_fields, tokens)})"
    return _expand_record(
        df,
        record_sql,
        *(
            f"cast(null as {f.type}) as {f.name}"
            for f in fields
            if f not in mapped_fields
        ),
    )


def _expand_record(df: DataFrame, record_sql: str, *extra_exprs: str) -> DataFrame:
    # The generator blocks predicate pushdown, which would make every downstream filter parse the JSON again.
    return df.selectExpr("*", f"inline_outer(array({record_sql}))", *extra_exprs)


def _with_reject_reason(
    typed_df: DataFrame,
    source_cols: Sequence[str],
    json_col: str,
    fields: Sequence[Field],
    unreadable: str,
) -> DataFrame:
    """Select `source_cols`, the parsed `fields` and each record's reject `reason`."""
    reason_sql = f"""case
        when has_bad_value is null then {unreadable}
        when has_bad_value then 'bad_value'
        when {_any_of_sql([f"octet_length({f.name}) > {f.max_bytes}" for f in fields if f.max_bytes])} then 'too_long'
        when {_any_of_sql([f"{f.name} is null" for f in fields if f.required])} then 'missing_required'
    end as reason"""
    passthrough_cols = [name for name in source_cols if name != json_col]
    return typed_df.selectExpr(
        *passthrough_cols,
        *(f.name for f in fields),
        reason_sql,
        f"if(reason is null, null, {json_col}) as {json_col}",
    )


def _fast_path_record_sql(
    json_col: str, fields: Sequence[Field], keys: Mapping[str, str]
) -> str:
    """Build SQL that parses records with only the expected keys and safely castable values. Others yield null."""
    layout, field_exprs = {}, []
    for field in fields:
        key = keys[field.name]
        value = f"regular.{identifier(key)}"
        if key.lower() in map(str.lower, layout):
            # Schema field names are case-insensitive, so records with this key cannot use the fast path.
            value = "null"
        elif field.type == "string":
            layout[key] = json_text.STRING, "string"
        elif field.decimals is not None:
            layout[key] = _SAFE_DECIMAL_PATTERN, "decimal(36,18)"
            value = f"if({value} < 0, ceil({value}, {field.decimals}), floor({value}, {field.decimals}))"
        elif field.name in _USUALLY_QUOTED:
            layout[key] = (
                f'"{_SAFE_INTEGER_PATTERNS[field.type]}"|""|{_SAFE_INTEGER_PATTERNS[field.type]}',
                "string",
            )
            value = f"nullif({value}, '')"
        else:
            layout[key] = _SAFE_INTEGER_PATTERNS[field.type], field.type
        field_exprs.append(f"cast({value} as {field.type}) as {field.name}")
    record_sql = f"struct({', '.join([*field_exprs, 'false as has_bad_value'])})"
    return let(
        "regular",
        json_text.parse_fixed_layout(json_col, layout),
        f"if(regular is null, null, {record_sql})",
    )


def _fallback_record_sql(fields: Sequence[Field], tokens: str) -> str:
    """Build SQL that converts `tokens` to a struct of typed fields and a `has_bad_value` flag. Null in, null out."""
    number_tokens, field_exprs = [], []
    error_conditions = [f"exists(tokens, token -> {json_text.is_nested('token')})"]
    for position, field in enumerate(fields):
        value = json_text.token_text(f"tokens[{position}]")
        if field.type != "string":
            plain_number = f"numbers[{len(number_tokens)}]"
            number_tokens.append(f"tokens[{position}]")
            value = _cast_number_sql(field, plain_number)
            error_conditions.append(f"{plain_number} is not null and {value} is null")
        field_exprs.append(f"{value} as {field.name}")
    record_sql = f"struct({', '.join([*field_exprs, f'({_any_of_sql(error_conditions)}) is true as has_bad_value'])})"
    record_sql = let(
        "numbers",
        plain_notation_sql(f"cast(array({', '.join(number_tokens)}) as array<string>)"),
        record_sql,
    )
    return let("tokens", tokens, f"if(tokens is null, null, {record_sql})")


def _cast_number_sql(field: Field, plain_number: str) -> str:
    if field.decimals is None:
        return numbers.to_integer(plain_number, field.type)
    return numbers.to_decimal(plain_number, field.type, field.decimals)


def _any_of_sql(conditions: Sequence[str]) -> str:
    return " or ".join(conditions) or "false"
