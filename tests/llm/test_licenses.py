import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.compare import read_input_rows
from tests.llm.made_up import with_extra_columns, make_df, numbered, make_prose
from tunehouse.llm import queries
from tunehouse.llm.licenses import load_default_templates, with_licenses


def dice(left, right):
    left = Counter(pairwise(left))
    right = Counter(pairwise(right))
    return 2 * (left & right).total() / (left.total() + right.total())


def detect_licenses(spark, texts, **kwargs):
    return [
        row.licenses
        for row in sorted(with_licenses(numbered(spark, texts), **kwargs).collect())
    ]


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(2)
    template = "a b c a b d a b c d".split()
    texts = [rng.choices("abcd", k=rng.randint(1, 40)) for _ in range(300)]
    result = detect_licenses(
        spark,
        map(" ".join, texts),
        templates={"T": [" ".join(template)]},
        least_dice=0.6,
    )
    assert 30 < sum(map(bool, result)) < 270
    for words, matches in zip(texts, result, strict=True):
        best_score = max(
            dice(words[start:end], template)
            for start, end in combinations(range(len(words) + 1), 2)
        )
        assert bool(matches) == (best_score >= 0.6)
        for match in matches:
            assert match.dice == pytest.approx(
                dice(" ".join(words)[match.start : match.end].split(), template)
            )


def test_distinguishes_default_templates_inside_code_comments(spark):
    variants = [
        (name, text)
        for name, texts in load_default_templates().items()
        for text in texts
    ]
    texts = [
        f"{make_prose(1, 50)}\n * {text.upper().replace('\n', '\n * ')}\n{make_prose(2, 50)}"
        for _, text in variants
    ]
    for (name, _), matches in zip(variants, detect_licenses(spark, texts), strict=True):
        assert [(match.license, match.dice) for match in matches] == [(name, 1.0)]


def test_detects_edited_and_multiple_licenses_and_ignores_near_misses(spark):
    edited = load_default_templates()["MIT"][-1].replace(
        "THE AUTHORS OR", "THE GARDEN CLUB AND OTHER"
    )
    two_licenses = "İ😀 Under the MIT licence. Pictures: CC BY-SA 4.0."
    near_misses = "SPDX-License-Identifier: Other. Under the Kite License. All rights."
    result = detect_licenses(spark, [edited, two_licenses, near_misses])
    assert result[0][0].license == "MIT" and 0.9 < result[0][0].dice < 1
    assert {two_licenses[match.start : match.end] for match in result[1]} == {
        "Under the MIT licence",
        "CC BY-SA 4.0",
    }
    assert result[2] == []


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, f"{make_prose(3, 200_000)} {notice}"),
    ]
    templates = {"B": [notice], "A": [notice, "all", ""]}
    result = with_licenses(
        with_extra_columns(make_df(spark, rows), "licenses"), templates
    ).collect()
    assert [[match.license for match in row.licenses] for row in result] == [
        [],
        [],
        ["A"],
        ["A"],
        ["A"],
        ["A"],
    ]


def test_report_identifies_licenses_in_sample_extract(spark, sample_extract):
    report = {
        row.doc_id: row
        for row in queries.license_report(spark, sample_extract).collect()
    }
    docs = read_input_rows(sample_extract, "documents")
    assert len(report) == len(docs)
    for name, phrase in {
        "MIT": "MIT License",
        "GPL-3.0": "General Public",
        "Apache-2.0": "Apache License",
    }.items():
        expected = {doc["doc_id"] for doc in docs if phrase in doc["text"]}
        assert expected and expected == {
            doc_id
            for doc_id, row in report.items()
            if name in row.all_licenses.split(",")
        }
