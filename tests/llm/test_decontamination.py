import random

import pytest

from tests.compare import assert_rows_equal, to_multiset
from tests.llm.made_up import with_extra_columns, make_df, numbered, make_prose, words
from tunehouse.llm import decontamination
from tunehouse.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    with_benchmark_items,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def make_shingles(tokens, width):
    return {
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    }


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_matches_brute_force_for_all_item_sizes(spark, any_plans, share):
    rng = random.Random(8)
    items = [
        words(seed, length)
        for seed, length in enumerate([3, 4, 5, 6, 9, 14, 20, 37, 70, 150, 600] * 2)
    ]
    items += [words(40, 12) + words(50 + seed, 1 + 2 * seed) for seed in range(12)]
    items += [words(41, 90) + words(70 + seed, 20 + 30 * seed) for seed in range(12)]
    texts = []
    for seed in range(250):
        item = rng.choice(items)
        excerpt = item[: round(len(item) * rng.uniform(0.35, 1.2))]
        texts.append(
            words(1000 + seed, rng.randint(0, 300))
            + excerpt
            + words(2000 + seed, rng.randint(0, 30))
        )

    expected = []
    for item_id, item in enumerate(items):
        item_shingles = make_shingles(item, width := min(len(item), 5))
        containment_scores = [
            len(item_shingles & make_shingles(text, width)) / len(item_shingles)
            for text in texts
        ]
        expected += [
            (doc_id, item_id, score)
            for doc_id, score in enumerate(containment_scores)
            if score >= share
        ]
    benchmark = make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    result = with_benchmark_items(
        numbered(spark, map(" ".join, texts)), benchmark, ContainmentRule(share)
    )
    assert_rows_equal(result.selectExpr("doc_id", "inline(items)"), expected)


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    joined_dfs = []
    original_matching = decontamination._matching

    def matching_spy(*args):
        joined_dfs.append(original_matching(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "_matching", matching_spy)
    template = make_prose("template", 15)
    items = [f"{template} {make_prose(seed, 20)}" for seed in range(300)]
    texts = items + [f"{template} {make_prose(1000 + seed, 20)}" for seed in range(300)]
    result = with_benchmark_items(
        numbered(spark, texts), make_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result.selectExpr("doc_id", "inline(items)"),
        [(n, n, 1.0) for n in range(len(items))],
    )
    assert max(df.count() for df in joined_dfs) < sum(
        len(text.split()) for text in texts
    )


def test_handles_edge_case_rows(spark):
    question = "Which river, of all in Åland, runs uphill on Sundays?"
    reformatted = f"**{question.upper().replace(' ', ' |\n')}**"
    items = [
        (1, question),
        (1, question),
        (1, f"{question} Explain."),
        (2, None),
        (3, "skor"),
        (None, make_prose(1, 20)),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, make_prose(1, 20)),
        (3, make_prose(1, 20)),
        (None, "skor"),
        (4, "Which river"),
    ]
    contaminated = [
        (4, question),
        (4, question),
        (None, reformatted),
        (5, f"{make_prose(2, 150_000)} {question}"),
    ]
    docs = with_extra_columns(
        make_df(spark, clean + contaminated),
        "items",
        "item_id",
        "words",
        "start",
        "hash",
    )
    benchmark = with_extra_columns(
        make_df(spark, items, ITEMS_SCHEMA), "doc_id", "size"
    )

    result = with_benchmark_items(docs, benchmark).collect()
    expected = [(*row, ()) for row in clean] + [
        (*row, ((1, 1.0),)) for row in contaminated
    ]
    assert to_multiset(
        (row.doc_id, row.text, row["items"]) for row in result
    ) == to_multiset(expected)
    assert_rows_equal(drop_contaminated(docs, benchmark), docs.collect()[: len(clean)])
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(expected)
