"""SQL expressions for exact conversion of numeric strings.

Spark's casts round to the nearest value, and casting through double loses precision. A length of 218.93179 must become
218 to match the catalog, so values are truncated as strings before any cast.
"""

from __future__ import annotations

NOT_A_NUMBER = "?"

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_ANY_NUMBER_PATTERN = (
    r"\A(?:\+|(-))?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
)

# Exceeds any column's precision, so shifting the decimal point further past the input digits cannot change the result.
_SPARE_DIGITS = 40


def to_plain_notation(text: str) -> str:
    """Convert a numeric string of any magnitude to digits with an optional decimal point and no exponent.

    Surrounding spaces are ignored. Empty input yields null, and non-numeric input yields `NOT_A_NUMBER`.
    """
    trimmed = f"trim({text})"
    sign, int_part, fraction, exponent = (
        f"regexp_extract({trimmed}, r'{_ANY_NUMBER_PATTERN}', {i})"
        for i in (1, 2, 3, 4)
    )
    max_shift = f"(length({text}) + {_SPARE_DIGITS})"
    shift = f"cast(greatest(-{max_shift}, least({max_shift}, coalesce(try_cast({exponent} as double), 0))) as int)"
    padding = f"repeat('0', {max_shift} + 1)"
    digits = f"concat({padding}, {int_part}, {fraction}, {padding})"
    expanded = f"concat({sign}, overlay({digits} placing '.' from {max_shift} + length({int_part}) + {shift} + 2 for 0))"
    return f"""case
        when {text} rlike r'{_PLAIN_NUMBER_PATTERN}' then {text}
        when {trimmed} rlike r'{_ANY_NUMBER_PATTERN}' then {expanded}
        when {trimmed} != '' then '{NOT_A_NUMBER}'
    end"""


def is_whole(number: str) -> str:
    """Return whether the fractional part of a number in plain notation is absent or all zeros."""
    return f"(not contains({number}, '.') or endswith(trim(trailing '0' from {number}), '.'))"


def to_integer(number: str, integer_type: str) -> str:
    """Cast a number in plain notation to `integer_type`; return null if it is fractional or overflows."""
    return f"if({is_whole(number)}, try_cast(substring_index({number}, '.', 1) as {integer_type}), null)"


def to_decimal(number: str, decimal_type: str, scale: int) -> str:
    """Truncate a number in plain notation to `scale` decimal places and cast it; return null on overflow."""
    truncated = f"if(contains({number}, '.'), substring({number}, 1, instr({number}, '.') + {scale}), {number})"
    return f"try_cast({truncated} as {decimal_type})"
