"""Column expressions for text normalisation and user agent parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    substring,
    substring_index,
    trim,
    when,
)


def trim_and_lower(column: str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(column))


def normalize_text(column: str) -> Column:
    """Apply `trim_and_lower` and Unicode NFC normalisation, so precomposed and decomposed accents compare equal."""
    # Spark has no normalisation function, but it ships the ICU library.
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        trim_and_lower(column),
        lit(False),
    )
    return when(isnotnull(column), normalized)


def platform(user_agent: str) -> Column:
    """Extract the device platform: the text between the first '(' and the next ';' or ')', defaulting to 'unknown'."""
    after_paren = substring(
        user_agent, nullif(instr(user_agent, "("), lit(0)) + 1, octet_length(user_agent)
    )
    token = substring_index(substring_index(after_paren, ";", 1), ")", 1)
    return when((token != after_paren) & (trim(token) != ""), trim(token)).otherwise(
        "unknown"
    )
