"""64-bit hashes of a text's words, characters and n-grams, deterministic across processes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# N-grams are generated in chunks of this size to bound memory usage on very long texts.
_CHUNK_SIZE = 1 << 16

# The increment and the first multiplier of the SplitMix64 generator.
_HASH_SEED = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_HALF_WIDTH_BITS = np.uint64(32)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngram_hashes(
    symbols: np.ndarray, lengths: Sequence[int], separator: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams of `symbols` with the given `lengths`, in chunks of bounded size.

    An n-gram may start or end with `separator`, but may not span it.
    """
    max_length = max(lengths)
    for start in range(0, len(symbols), _CHUNK_SIZE):
        chunk = symbols[start : start + _CHUNK_SIZE + max_length - 1].astype(np.uint64)
        hashes = np.full(min(len(chunk), _CHUNK_SIZE), _HASH_SEED)
        valid_mask = np.ones(len(hashes), bool)
        for length in range(1, min(max_length, len(chunk)) + 1):
            last_symbols = chunk[length - 1 : length - 1 + _CHUNK_SIZE]
            hashes = (hashes[: len(last_symbols)] ^ last_symbols) * _MULTIPLIER
            hashes ^= hashes >> _HALF_WIDTH_BITS
            if length in lengths:
                yield (
                    hashes
                    if separator is None
                    else hashes[valid_mask[: len(last_symbols)]]
                )
            if separator is not None and length > 1:
                valid_mask[: len(last_symbols)] &= last_symbols != separator


def to_bucket_indices(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to an index into a table of 2^bits entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
