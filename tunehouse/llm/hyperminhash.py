"""HyperMinHash sketches of sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of an element's hash select one of `BUCKETS` buckets. For each bucket's minimum hash, a 16-bit register
stores the position of the first 1 among the remaining bits and the `MANTISSA_BITS` after it. Empty buckets store 0.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

# The number of hash bits that a double can represent exactly.
_VALUE_BITS = 53
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def _build_densification_order() -> np.ndarray:
    """Build fixed random ranks of the source buckets (rows) for each target bucket (columns).

    Each entry packs the rank above the source bucket's index. Every bucket ranks itself first.
    """
    ranks = np.random.RandomState(0).randint(
        1, 1 << 23, (BUCKETS, BUCKETS), dtype=np.int32
    )
    np.fill_diagonal(ranks, 0)
    return ranks << BUCKET_BITS | np.arange(BUCKETS, dtype=np.int32)[:, None]


_DENSIFICATION_ORDER = _build_densification_order()


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the registers of a set from its sorted 64-bit hashes."""
    offsets = np.searchsorted(hashes, _BUCKET_STARTS)
    non_empty = offsets < np.append(offsets[1:], len(hashes))
    values = (
        hashes[offsets[non_empty]]
        << np.uint64(BUCKET_BITS)
        >> np.uint64(64 - _VALUE_BITS)
    )
    fractions, bit_lengths = np.frexp(np.maximum(values, 1.0))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(int)
    registers = np.zeros(BUCKETS, REGISTER_DTYPE)
    registers[non_empty] = (_VALUE_BITS - bit_lengths + 1) << MANTISSA_BITS | mantissas
    return registers


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each LSH band of `band_width` registers. The set must be non-empty.

    Empty buckets are first filled from non-empty ones (Shrivastava, "Optimal Densification for Fast and Accurate
    Minwise Hashing"). Otherwise all small sets would collide on their mostly empty bands.
    """
    dense = registers[
        _DENSIFICATION_ORDER[registers > 0].min(axis=0) % BUCKETS
    ].tobytes()
    step = band_width * REGISTER_DTYPE.itemsize
    keys = [
        xxh3_64_intdigest(dense[start : start + step], start)
        for start in range(0, len(dense) - step + 1, step)
    ]
    return np.array(keys, np.uint64).view(np.int64)


def max_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at the given `similarity` is at most `miss_rate`."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def exponent_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count (columns) in a register, for each set size (rows)."""
    survival_probs = np.exp(
        np.outer(sizes, np.log1p(-np.exp2(-np.arange(_VALUE_BITS + 1.0) - BUCKET_BITS)))
    )
    return np.diff(survival_probs, axis=1)


def estimate_similarity(
    registers: np.ndarray,
    probs: np.ndarray,
    other_registers: np.ndarray,
    other_probs: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to several others from their registers and `exponent_probabilities`.

    Registers are short enough to collide by chance, so the expected number of collisions between unrelated sets of
    these sizes is subtracted.
    """
    num_matches = ((other_registers == registers) & (registers > 0)).sum(axis=1)
    num_non_empty = np.count_nonzero(other_registers | registers, axis=1)
    expected_collisions = BUCKETS * (other_probs @ probs) / (1 << MANTISSA_BITS)
    return (num_matches - expected_collisions) / (num_non_empty - expected_collisions)
