"""A set-similarity join that generates candidates with whichever of two strategies produces fewer join rows.

- Prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection") has no false negatives. With
  each set sorted rarest item first, the prefixes of similar sets must overlap, so sets are joined only on rare items.
- If no items are rare, prefix filtering pairs nearly all sets. MinHash LSH is then used instead, with enough bands to
  find a pair exactly at the threshold with probability `RECALL`.

Either way, every candidate pair is verified against the full sets.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tunehouse.operators.frames import summarize
from tunehouse.operators.sequence import with_sequence
from tunehouse.operators.skew import skew_aware_join, lookup, ensure_parallelism
from tunehouse.session import materialize, materialize_with_metrics

# Sets that share a token are split into blocks of about this many, to spread the join across tasks.
BLOCK_SETS = 1024

RECALL = 0.995
_MAX_BANDS = 256
_TRIAL_BANDS = 8

# Up to this many join rows per set member, computing MinHash bands would cost more than it saves.
_CHEAP_JOIN_FACTOR = 32

log = logging.getLogger(__name__)


def similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return owner pairs (`first` < `second`) with a `jaccard` of at least `threshold`, and their `shared` item count.

    `members` must hold distinct (`owner`, `item`) rows. Sets with fewer than `min_size` items are excluded.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    candidates = materialize(
        candidate_pairs(members, threshold, min_size, block_sets), "candidates"
    )
    candidate_items = skew_aware_join(candidates, members, ["owner"])
    shared_items = candidate_items.join(
        members.selectExpr("owner as other", "item"), ["other", "item"], "left_semi"
    )
    overlap_counts = summarize(shared_items, candidates.columns, shared="count(*)")
    return overlap_counts.filter(
        f"shared * {denominator} >= (sizes - shared) * {numerator}"
    ).selectExpr(
        "least(owner, other) as first",
        "greatest(owner, other) as second",
        "shared",
        "shared / (sizes - shared) as jaccard",
    )


def candidate_pairs(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return distinct (`owner`, `other`) candidate pairs, with the sum of their set sizes as `sizes`."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    # Requiring two prefix matches instead of one prunes most false positives before verification.
    min_prefix_matches = min(
        2, math.ceil(Fraction(2 * min_size * numerator, numerator + denominator))
    )

    def in_prefix_sql(position: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for the prefix that must contain a similar pair's first `min_prefix_matches` matches."""
        return f"({size} - {position} + {min_prefix_matches}) * {numerator + denominator} >= ({size} + {other_size}) * {numerator}"

    def select_candidates(matches: DataFrame, min_matches: int) -> DataFrame:
        matches = matches.filter(f"size * {denominator} >= other_size * {numerator}")
        match_counts = summarize(
            matches, ["owner", "other", "size + other_size as sizes"], met="count(*)"
        )
        return match_counts.filter(f"met >= {min_matches}").drop("met")

    set_sizes = summarize(members, ["owner"], size="count(*)").filter(
        f"size >= {min_size}"
    )
    with_frequency = lookup(
        lookup(members, set_sizes, ["owner"]),
        summarize(members, ["item"], owners="count(*)"),
        ["item"],
    )
    tokens = with_sequence(with_frequency, ["owner"], ["owners", "item"]).selectExpr(
        "owner", "size", "step", "item as token"
    )
    tokens, metrics = materialize_with_metrics(
        tokens, "ordered-sets", members="count(*)"
    )

    # Prefix length depends on a lower bound for the other set's size: `size` for the smaller set of a pair, and
    # `threshold` * `size` for the larger one.
    smaller_prefixes = tokens.filter(in_prefix_sql("step", "size", "size"))
    larger_prefixes = tokens.filter(
        in_prefix_sql("step", "size", f"size * {numerator} div {denominator}")
    )
    if (
        prefix_join_rows := _count_join_rows(smaller_prefixes, larger_prefixes)
    ) > _CHEAP_JOIN_FACTOR * metrics["members"]:
        band_size, num_bands = _choose_lsh_params(threshold)
        trial_bands = _hash_bands(tokens, band_size, _TRIAL_BANDS)
        if (
            _count_join_rows(trial_bands, trial_bands) * num_bands / _TRIAL_BANDS
            < prefix_join_rows
        ):
            log.info(
                "too few items are rare, so sets meet on %d MinHash bands with a recall of %s",
                num_bands,
                RECALL,
            )
            band_tokens = materialize(
                _hash_bands(ensure_parallelism(tokens, "owner"), band_size, num_bands),
                "bands",
            )
            return select_candidates(
                _join_on_token(band_tokens, band_tokens, block_sets), 1
            )
    in_both_prefixes = f"{in_prefix_sql('step', 'size', 'other_size')} and {in_prefix_sql('other_step', 'other_size', 'size')}"
    return select_candidates(
        _join_on_token(smaller_prefixes, larger_prefixes, block_sets).filter(
            in_both_prefixes
        ),
        min_prefix_matches,
    )


def _choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return (hashes per band, number of bands), preferring the widest bands that reach `RECALL` within `_MAX_BANDS`."""

    def required_bands(band_size: int) -> int:
        return (
            math.ceil(math.log(1 - RECALL, 1 - threshold**band_size))
            if threshold < 1
            else 1
        )

    band_size = max(
        (
            band_size
            for band_size in range(1, 17)
            if required_bands(band_size) <= _MAX_BANDS
        ),
        default=1,
    )
    return band_size, required_bands(band_size)


def _hash_bands(tokens: DataFrame, band_size: int, num_bands: int) -> DataFrame:
    """Return one `token` per set and band, computed by hashing `band_size` of the set's MinHash values."""
    hashed = tokens.selectExpr("owner", "size", "xxhash64(token) as item")
    minhashes_sql = ", ".join(
        f"min(xxhash64(item, band * {band_size} + {i}))" for i in range(band_size)
    )
    banded = hashed.selectExpr("*", f"explode(sequence(0, {num_bands - 1})) as band")
    return summarize(
        banded, ["owner", "size", "band"], token=f"xxhash64({minhashes_sql})"
    ).drop("band")


def _token_counts(smaller_sets: DataFrame, larger_sets: DataFrame) -> DataFrame:
    combined = smaller_sets.selectExpr("token", "true as is_small").unionByName(
        larger_sets.selectExpr("token", "false as is_small")
    )
    return summarize(
        combined,
        ["token"],
        owners="count_if(is_small)",
        others="count_if(not is_small)",
    )


def _count_join_rows(smaller_sets: DataFrame, larger_sets: DataFrame) -> float:
    """Compute the row count of a join on `token` without running the join."""
    return (
        _token_counts(smaller_sets, larger_sets)
        .selectExpr("coalesce(sum(double(owners) * others), 0)")
        .first()[0]
    )


def _join_on_token(
    smaller_sets: DataFrame, larger_sets: DataFrame, block_sets: int
) -> DataFrame:
    """Return one row for each token that a set shares with a larger `other` set, breaking size ties by owner.

    Frequent tokens are split into blocks on both sides of the join to limit skew.
    """
    block_counts = _token_counts(smaller_sets, larger_sets).selectExpr(
        "token",
        f"owners div {block_sets} + 1 as blocks",
        f"others div {block_sets} + 1 as other_blocks",
    )
    left_df = lookup(smaller_sets, block_counts, ["token"]).selectExpr(
        *smaller_sets.columns,
        "pmod(xxhash64(owner), blocks) as block",
        "explode(sequence(0, other_blocks - 1)) as other_block",
    )
    right_df = lookup(larger_sets, block_counts, ["token"]).selectExpr(
        "token",
        "owner as other",
        *(
            f"{name} as other_{name}"
            for name in larger_sets.columns
            if name not in ("token", "owner")
        ),
        "pmod(xxhash64(owner), other_blocks) as other_block",
        "explode(sequence(0, blocks - 1)) as block",
    )
    matches = left_df.join(right_df, ["token", "block", "other_block"])
    return matches.filter("size < other_size or size = other_size and owner < other")
