"""SQL expressions for strict parsing of JSON objects in the JVM.

On its own, `from_json` ignores content after the first value, reformats numbers (1.50 becomes 1.5) and returns the same
text for an object as for a string that looks like one. A load must distinguish these cases, in one of two ways:

- `parse_fixed_layout` is the fast path. A regex first checks that a record contains nothing `from_json` mishandles.
- `members` handles any record by rewriting it before parsing. Each value becomes a *token*: null, the JSON source of
  a number, boolean, object or array, or a string's content, prefixed with a colon if it would otherwise be ambiguous.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from tunehouse.functions.sql_text import (
    array_literal,
    identifier,
    let,
    literal,
    map_lookup,
)

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

STRING = f'"{_STRING_BODY}"'

# Matches everything up to and including the next value that is a number or an ambiguous string. \G anchors each match
# to the end of the previous one, so a match never starts inside a string.
_NEXT_TO_REWRITE = (
    rf'(?s)\G((?:{STRING}|[^":]++|:(?!{_WHITESPACE}(?:"[-0-9tf:{{\[\\]|[-0-9])))*+)'
    rf'(?:(:){_WHITESPACE}"({_STRING_BODY})"|:{_WHITESPACE}({_NUMBER}))'
)

# As above, but for every string and number that is not a key, including array elements.
_NEXT_SCALAR = rf'(?s)\G((?:{STRING}{_WHITESPACE}:|[^-"0-9]++)*+)(?:"({_STRING_BODY})"|({_NUMBER})(?!{_WHITESPACE}:))'

# The path to a value within a record: object keys and zero-based array indices.
JsonPath = tuple[str | int, ...]

# Each record is parsed between two sentinels to detect content outside the object. A record cannot spoof a sentinel,
# because the rewrite prefixes a colon to any string value that starts with a minus.
_SENTINEL = '{"edge":"-"}'
_STRICT_JSON_OPTIONS = "map('columnNameOfCorruptRecord', '_bad', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Matches a brace or the text between braces, ignoring braces in strings. An unterminated string consumes the rest.
_BRACE_OR_SEGMENT = rf'(?s)[{{}}]|(?:{STRING}?|[^"{{}}])++'


def parse_fixed_layout(text: str, layout: Mapping[str, tuple[str, str]]) -> str:
    """Parse `text` into a struct, or return null unless it is a single valid object matching `layout`.

    `layout` maps each key, in order, to the regex and SQL type of its value. A member may be null or missing.
    """
    members_pattern = "".join(
        rf"(?:{re.escape(json.dumps(key))}: ?+(?:{pattern}|null),?+{_WHITESPACE})?+"
        for key, (pattern, _) in layout.items()
    )
    matches_layout = f"{text} rlike {literal(rf'\A\{{{_WHITESPACE}{members_pattern}\}}{_WHITESPACE}\z')}"
    schema = (
        "".join(
            f"{identifier(key)} {data_type}, " for key, (_, data_type) in layout.items()
        )
        + "_bad string"
    )
    parsed = f"if({matches_layout}, from_json({text}, {literal(schema)}, {_STRICT_JSON_OPTIONS}), null)"
    return let("parsed", parsed, "if(parsed._bad is null, parsed, null)")


def members(text: str) -> str:
    """Return an ordered map of top-level keys (possibly duplicated) to tokens, or null unless `text` is one object."""
    return _parse_single_object(
        f"""regexp_replace({text}, {literal(_NEXT_TO_REWRITE)}, '$1:"$2$3$4"')"""
    )


def _parse_single_object(rewritten: str) -> str:
    wrapped = f"""concat('{{"items":[{_SENTINEL},', {rewritten}, ',{_SENTINEL}]}}')"""
    parsed = f"from_json({wrapped}, 'items array<map<string,string>>, _bad string', {_STRICT_JSON_OPTIONS})"
    is_valid = "parsed._bad is null and get(parsed.items, 0).edge = '-' and get(parsed.items, 2).edge = '-'"
    return let("parsed", parsed, f"if({is_valid}, parsed.items[1], null)")


def tokens(
    text: str, keys: Sequence[str], key_mapping: Mapping[str, str] | None = None
) -> str:
    """Return the tokens for the top-level `keys` in the given order, or null unless `text` is exactly one object.

    Keys match case-insensitively, or only through `key_mapping` if given. The last match wins; missing keys yield null.
    """
    if key_mapping is None:
        resolved_key = "lower(key)"
        target_keys = [key.lower() for key in keys]
    else:
        resolved_key = map_lookup("key", key_mapping)
        target_keys = keys
    token = "element_at(map_values(members), -cast(nullif(array_position(names, name), 0) as int))"
    names = f"reverse(transform(map_keys(members), key -> {resolved_key}))"
    selected_tokens = let(
        "names", names, f"transform({array_literal(target_keys)}, name -> {token})"
    )
    return let(
        "members", members(text), f"if(members is null, null, {selected_tokens})"
    )


def extract_tokens(text: str, paths: Sequence[JsonPath]) -> str:
    """Extract the token at each of `paths`, with numbers as strings; return null unless `text` is exactly one object.

    Keys match exactly, and the last occurrence of a duplicate key wins. A missing path yields null.
    """

    def get_member(map_expr: str, key: str) -> str:
        position = f"array_position(reverse(map_keys({map_expr})), {literal(key)})"
        return (
            f"element_at(map_values({map_expr}), -cast(nullif({position}, 0) as int))"
        )

    def get_child(token: str, step: str | int) -> str:
        if isinstance(step, int):
            child = f"if(startswith(outer, '['), get(from_json(outer, 'array<string>'), {step}), null)"
        else:
            map_expr = "if(startswith(outer, '{'), from_json(outer, 'map<string,string>'), null)"
            child = let("pairs", map_expr, get_member("pairs", step))
        return let("outer", token, child)

    def resolve_path(path: JsonPath) -> str:
        if not path:
            return "'{}'"
        return (
            reduce(get_child, path[1:], get_member("members", path[0]))
            if isinstance(path[0], str)
            else "string(null)"
        )

    record = _parse_single_object(
        f"""regexp_replace({text}, {literal(_NEXT_SCALAR)}, '$1":$2$3"')"""
    )
    return let(
        "members",
        record,
        f"if(members is null, null, array({', '.join(map(resolve_path, paths))}))",
    )


def token_text(token: str) -> str:
    """Return a token's text: the content of a string, the JSON source of any other value, or null."""
    return f"if(startswith({token}, ':'), substring({token}, 2), {token})"


def is_nested(token: str) -> str:
    """Return whether a token is an object or an array."""
    return f"(startswith({token}, '{{') or startswith({token}, '['))"


def token_type(token: str) -> str:
    """Return the name of a token's JSON type."""
    return f"""case
        when {token} is null then 'null'
        when ascii({token}) between ascii('0') and ascii('9') or startswith({token}, '-') then 'number'
        when startswith({token}, '{{') then 'object'
        when startswith({token}, '[') then 'array'
        when {token} in ('true', 'false') then 'boolean'
        else 'string'
    end"""


def count_leading_objects(text: str) -> str:
    """Return a struct with the count of valid `objects` at the start of `text` and a `leftover` flag for other content.

    The scan tracks only an offset (`done`) into the segments and slices each object once, so it runs in linear time.
    """

    def build_state(objects: str, depth: str, offset: str, stopped: str) -> str:
        return f"struct({objects} as objects, {depth} as depth, {offset} as done, {stopped} as stopped)"

    depth = "seen.depth + cast(pieces[place] = '{' as int) - cast(pieces[place] = '}' as int)"
    object_text = "array_join(slice(pieces, seen.done + 1, place + 1 - seen.done), '')"
    trailing_text = "array_join(slice(pieces, seen.done + 1, size(pieces)), '')"
    scan = f"""aggregate(
        transform(pieces, (piece, place) -> place),
        {build_state("0", "0", "0", "false")},
        (seen, place) -> case
            when seen.stopped then seen
            when pieces[place] != '}}' or seen.depth > 1 then {build_state("seen.objects", depth, "seen.done", "false")}
            when {members(object_text)} is not null then {build_state("seen.objects + 1", "0", "place + 1", "false")}
            else {build_state("seen.objects", "0", "seen.done", "true")}
        end,
        seen -> struct(seen.objects as objects, {trailing_text} not rlike {literal(rf"\A{_WHITESPACE}\z")} as leftover)
    )"""
    return let(
        "pieces", f"regexp_extract_all({text}, {literal(_BRACE_OR_SEGMENT)}, 0)", scan
    )
