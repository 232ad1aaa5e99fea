"""Document column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

_FRACTION_BITS = 53


def text_or_empty(text: Column | str) -> Column:
    """Return the text with invalid UTF-8 replaced, or an empty string for null."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes of the text, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text_bytes(text), 256))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def explode_ngrams(
    df: DataFrame, words_expr: str, output_cols: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Emit a row for the n-gram starting at each element of the SQL array `words_expr`, split across `output_cols`.

    Positions past the end are null. Unlike a higher-order function over the array, this supports code generation.
    """
    slices = ", ".join(
        f"slice(words, {start}, size(words))"
        for start in range(1, len(output_cols) + 1)
    )
    ngrams_expr = f"inline(arrays_zip({slices})) as ({', '.join(output_cols)})"
    return df.selectExpr(*keep_cols, f"{words_expr} as words").selectExpr(
        *keep_cols, ngrams_expr
    )


def document_key() -> Column:
    """Build a join key from `doc_id` and `text` that tolerates null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def deterministic_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1), so a retried task produces the same value."""
    return shiftrightunsigned(
        xxhash64(lit(seed), *columns), 64 - _FRACTION_BITS
    ) / float(1 << _FRACTION_BITS)


def pack_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Add `extra_cols`, packing the input columns into a `row` struct to avoid name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo `pack_columns`, keeping `extra_cols`, which replace any input columns with the same names."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *extra_cols
    )
