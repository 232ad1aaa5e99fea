"""Prefilter corpus words or shingles with a Bloom filter before a shuffle join to a table too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tunehouse.operators.frames import summarize

# Maximum filter size in 64-bit words, regardless of key count. The false positive rate is 1% at 10 million keys.
_WORDS = 1 << 21
_BITS_PER_KEY = 4


def sieved(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Apply a blocked Bloom filter to `df`, keeping all rows whose `column` is in `keys` and a few false positives."""
    hash_sql = f"xxhash64({column})"
    slot_sql = f"pmod({hash_sql}, {_WORDS}) as _slot"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {58 - 6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter = broadcast(summarize(keys, [slot_sql], _mask=f"bit_or({mask_sql})"))
    return (
        df.selectExpr("*", slot_sql)
        .join(bloom_filter, "_slot")
        .filter(f"(~_mask & ({mask_sql})) = 0")
        .select(df.columns)
    )
