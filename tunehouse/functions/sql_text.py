"""Helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable[str]) -> str:
    return f"cast(array({', '.join(map(literal, values))}) as array<string>)"


def map_lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Build SQL that looks up the expression `key` in `mapping`, yielding null if it is missing."""
    return f"try_element_at(map_from_arrays({array_literal(mapping)}, {array_literal(mapping.values())}), {key})"


def let(name: str, value: str, body: str) -> str:
    """Build SQL for `body` with `name` bound to `value`, which is evaluated once even inside a conditional branch."""
    return f"transform(array({value}), {name} -> {body})[0]"
