from collections import Counter
from itertools import product

import numpy as np

from tests.llm.made_up import make_df
from tunehouse.llm.blocks import compare_in_blocks
from tunehouse.llm.hashing import code_points, ngram_hashes
from tunehouse.llm.sampling import sample_within_budget
from tunehouse.llm.sieve import sieved


def test_compares_each_same_key_pair_once_in_bounded_blocks(spark):
    def emit_pairs(left, right):
        return (
            (a, b, len(left), len(right))
            for a in left["id"].to_pylist()
            for b in right["id"].to_pylist()
        )

    left = spark.range(60).selectExpr("id", "if(id < 50, 0, id) as key")
    right = spark.range(100, 300).selectExpr("id", "if(id < 280, 0, id - 225) as key")
    schema = "a bigint, b bigint, left_rows int, right_rows int"
    pairs = compare_in_blocks(
        left, right, "key", emit_pairs, schema, weight="1", block_weight=20
    ).collect()
    expected = [
        (a.id, b.id)
        for a, b in product(left.collect(), right.collect())
        if a.key == b.key
    ]
    assert sorted(row[:2] for row in pairs) == expected
    assert max(max(row[2:]) for row in pairs) < 40


def test_sample_respects_budget_and_covers_every_label(spark):
    rows = (
        [("common", f"{n:010}") for n in range(3000)]
        + [("rare", "x")]
        + [("copied", "y" * 10)] * 3000
    )
    examples = make_df(
        spark, [*rows, (None, "z"), ("void", None)], "label string, text string"
    )
    sample = sample_within_budget(examples, 3000, cost="length(text)").collect()
    sample_counts = Counter((row.label, row.stands_for) for row in sample)
    assert sample_counts == {("common", 30): 100, ("rare", 1): 1, ("copied", 3000): 1}


def test_ngrams_span_chunk_boundaries_but_not_separators():
    text = " ab cde f" * 20_000 + " "
    hashes = np.concatenate(
        list(ngram_hashes(code_points(text), (1, 3, 4), separator=ord(" ")))
    )
    ngrams = [
        text[start : start + length]
        for length in (1, 3, 4)
        for start in range(len(text) - length + 1)
    ]
    expected = Counter(ngram for ngram in ngrams if " " not in ngram[1:-1])
    assert sorted(Counter(hashes.tolist()).values()) == sorted(expected.values())


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in sieved(
            spark.range(300_000), spark.range(0, 300_000, 10), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 300_000, 10)) and len(retained_ids) < 30_010
