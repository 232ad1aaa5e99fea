import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal, to_multiset
from tests.llm.made_up import with_extra_columns, make_df, numbered, make_prose, words
from tunehouse.llm import hyperminhash, near_duplicates
from tunehouse.llm.blocks import compare_in_blocks
from tunehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_groups(texts, width):
    shingles = []
    for text in texts:
        tokens = text.lower().split()
        shingles.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width, 0) + 1)
            }
            - {()}
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"w{rng.randrange(10**6)}"
    return tokens


def make_edge_case_corpus():
    """Generate borderline clusters, a long chain of edits, tiny texts, and distinct texts with shared boilerplate."""
    rng = random.Random(6)
    texts = [
        apply_random_edits(words(cluster, 100), rng.randint(0, 8), rng)
        for cluster in range(4)
        for _ in range(60)
    ]
    texts.append(words(10, 100))
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [words(20 + seed, length) for seed in range(15) for length in range(10)]
    texts += [words(50, 60) + words(100 + seed, 12) for seed in range(40)]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def build_sketch(hashes):
    return (
        hyperminhash.sketch(np.sort(hashes)),
        hyperminhash.exponent_probabilities(np.array([len(hashes)]))[0],
    )


def estimate_jaccard(left, right):
    return hyperminhash.estimate_similarity(
        *build_sketch(left), *(part[None] for part in build_sketch(right))
    )[0]


def test_groups_match_brute_force(spark):
    texts = make_edge_case_corpus()
    assert_rows_equal(
        near_duplicate_groups(numbered(spark, texts)), brute_force_groups(texts, 5)
    )


def test_groups_spanning_many_blocks_match_brute_force(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(near_duplicates, "_CROWD", 2)
    texts = make_edge_case_corpus()
    assert_rows_equal(
        near_duplicate_groups(
            numbered(spark, texts), SimilarityConfig(shingle_words=2)
        ),
        brute_force_groups(texts, 2),
    )


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def compare_spy(left, right, key, *args, **kwargs):
        pair_counts.append(left.select(key).join(right.select(key), key).count())
        return compare_in_blocks(left, right, key, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "compare_in_blocks", compare_spy)
    originals = [
        f"{make_prose('passage', 100)} {make_prose(seed, 16 + seed % 30)}"
        for seed in range(3000)
    ]
    texts = originals + [f"{text} again" for text in originals[:1000]]
    groups = near_duplicate_groups(numbered(spark, texts))
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        [(n, n % len(originals)) for n in range(len(texts))],
    )
    assert sum(pair_counts) < 50 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = make_prose(1, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t"),
        (5, "One\x0bTwo"),
        (6, "one  two"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (5, "One\x0bTwo"),
        (None, "one two"),
        (9, long_text),
        (-9, f"{long_text} more"),
    ]
    docs = with_extra_columns(make_df(spark, rows), "kept", "size", "component_id")
    groups = near_duplicate_groups(docs).collect()
    assert to_multiset((row.doc_id, row.component_id) for row in groups) == to_multiset(
        (n, {6: 5, 9: -9}.get(n, n)) for n, _ in rows
    )
    assert {row.doc_id for row in groups if not row.n_shingles} == {1, 2, 3, 4}

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 4, 5, 7, 8, None, -9)],
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("00000011" + "0001" + "1010101011" + "1" * 42, 2)
    registers = hyperminhash.sketch(
        np.array([min_hash, min_hash + (1 << 54)], np.uint64)
    )
    assert registers[3] == 4 << 10 | 0b1010101011 and np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [30, 300, 30_000])
def test_estimates_are_unbiased(size):
    unions = np.random.default_rng(size).integers(
        1 << 64, size=(60, size), dtype=np.uint64
    )
    estimates = [
        estimate_jaccard(union[: size * 9 // 10], union[size // 10 :])
        for union in unions
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01) and min(estimates) > 0.7


def test_estimates_correct_for_random_collisions():
    pairs = np.random.default_rng(0).integers(
        1 << 64, size=(2000, 2, 1000), dtype=np.uint64
    )
    estimates = np.array([estimate_jaccard(*pair) for pair in pairs])
    assert abs(estimates.mean()) < 0.3 * -estimates.min()
