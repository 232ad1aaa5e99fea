import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import read_input_rows
from tests.llm.made_up import SYLLABLES, with_extra_columns, make_df, make_prose
from tunehouse.llm import queries
from tunehouse.llm.language import train_language_model, with_language

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (make_prose(seed, 40, language), language)
    for language in SYLLABLES
    for seed in range(10)
]


def reference_code_length(training_texts, text, order):
    """Return the code length in bits under a naive PPM model with escape method C and symbol exclusion."""
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + training_text for training_text in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1

    bits, text = 0.0, b"\xff" * order + text
    for pos in range(order, len(text)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts.get(text[pos - depth : pos])
                for depth in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2((counts[text[pos]] or len(counts)) / total)
            if text[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(
            spark,
            [*TRAINING_ROWS, (None, "void"), ("123", "void"), ("abc", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    model = train_language_model(make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), order)
    texts = [make_prose(99, 30, language).encode() for language in SYLLABLES] + [
        b"",
        b"q",
        "ZZ 😀\0 skor".encode(),
    ]
    expected = [
        [
            reference_code_length(
                [t.encode() for t, lang in TRAINING_ROWS if lang == name], text, order
            )
            for name in model.trees
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(texts), expected, rtol=1e-9)


def test_long_text_is_scored_in_full_regardless_of_batch(model):
    segment = (make_prose(5, 20) + " ").encode()
    single_bits, double_bits, long_bits = model.code_lengths(
        [segment, segment * 2, segment * 30_000]
    )
    np.testing.assert_allclose(
        long_bits, single_bits + 29_999 * (double_bits - single_bits), rtol=1e-9
    )
    assert (model.code_lengths([segment * 30_000])[0] == long_bits).all()


def test_handles_edge_case_rows(spark, model):
    south_text = make_prose(50, 8, "south")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, south_text),
        (4, south_text),
        (4, south_text),
    ]
    rows.append((5, make_prose(6, 1000) + make_prose(7, 60_000, "east")))
    predictions = with_language(
        with_extra_columns(make_df(spark, rows), "score", "found"), model
    ).collect()
    assert list(model.trees) == ["east", "north", "south"]
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + ["south"] * 3 + [
        "east"
    ]
    assert [round(row.score) for row in predictions] == [0] * 3 + [1] * 4


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = make_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    predictions = with_language(docs, train_language_model(docs)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("a", 0.5)}
    assert {
        row.lang_pred
        for row in with_language(docs, train_language_model(docs.limit(0))).collect()
    } == {"und"}


def test_held_out_accuracy(spark, sample_extract):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_input_rows(sample_extract, "documents")
    }
    rows = queries.language_predictions(spark, sample_extract).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
