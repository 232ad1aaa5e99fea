"""Reference implementation of the load rules, applied per record with the standard library JSON parser."""

import json
import re
from decimal import Decimal
from fractions import Fraction

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}


class JsonNumber(str):
    """A JSON number stored as its source text."""


class JsonObject(tuple):
    """A JSON object stored as key-value pairs in source order."""


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    object_pairs_hook=JsonObject,
    parse_int=JsonNumber,
    parse_float=JsonNumber,
    parse_constant=_reject_constant,
)


def members(text) -> JsonObject | None:
    try:
        value = _DECODER.decode(text)
    except ValueError:
        return None
    return value if isinstance(value, JsonObject) else None


def count_leading_objects(text) -> tuple[int, bool]:
    count = 0
    while (text := text.lstrip(" \t\r\n")).startswith("{"):
        try:
            text = text[_DECODER.raw_decode(text)[1] :]
        except ValueError:
            break
        count += 1
    return count, bool(text)


def type_name(value) -> str:
    names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        JsonObject: "object",
        list: "array",
        type(None): "null",
    }
    return names[type(value)]


def number(value) -> Fraction | None:
    """Parse `value` as an exact fraction. Return None if null or blank; raise ValueError if not numeric."""
    if value is None or isinstance(value, str) and not value.strip(" "):
        return None
    if not isinstance(value, str) or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    ):
        raise ValueError(value)
    mantissa, _, exponent = value.strip().lower().partition("e")
    return Fraction(mantissa) * Fraction(10) ** max(
        -2000, min(2000, int(exponent or 0))
    )


def cast_value(value, field):
    if isinstance(value, JsonObject | list):
        raise ValueError(value)
    if field.type == "string":
        return json.dumps(value) if isinstance(value, bool) else value
    parsed = number(value)
    if parsed is None:
        return None
    if field.decimals is not None and abs(parsed) < 10**18:
        return Decimal(int(parsed * 10**field.decimals)).scaleb(-field.decimals)
    if (
        field.decimals is None
        and parsed.denominator == 1
        and -1 <= parsed / 2 ** (_INTEGER_BITS[field.type] - 1) < 1
    ):
        return int(parsed)
    raise ValueError(value)


def get_value_at_path(value, path):
    for segment in path:
        children = (
            value
            if isinstance(value, JsonObject)
            else enumerate(value) if isinstance(value, list) else ()
        )
        value = dict(children).get(segment)
    return value


def load(text, table, field_map=None, paths=None) -> dict | str:
    """Parse and validate a record, returning its staging row or the rejection reason."""
    pairs = members(text)
    if pairs is None:
        return "malformed"
    column_by_key = {
        name.replace("_", "") if table.name == "staging_events" else name: name
        for name in table.data_columns
    }
    values = {
        (
            column_by_key.get(key.lower()) if field_map is None else field_map.get(key)
        ): value
        for key, value in pairs
    }
    if paths:
        values = {
            name: get_value_at_path(pairs, path)
            for name, path in zip(table.data_columns, paths, strict=True)
        }
    try:
        row = {
            field.name: cast_value(values.get(field.name), field)
            for field in table.data_fields
        }
    except ValueError:
        return "bad_value"
    if any(
        f.max_bytes and len((row[f.name] or "").encode()) > f.max_bytes
        for f in table.data_fields
    ):
        return "too_long"
    return (
        "missing_required"
        if any(row[name] is None for name in table.required_columns)
        else row
    )


def load_valid_rows(texts, table, field_map=None, paths=None) -> list[dict]:
    return [
        row
        for text in texts
        if isinstance(row := load(text, table, field_map, paths), dict)
    ]
