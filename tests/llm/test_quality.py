import numpy as np
import pytest

from tests.compare import read_input_rows
from tests.llm.made_up import (
    with_extra_columns,
    make_df,
    make_junk_text,
    numbered,
    make_prose,
)
from tunehouse.llm import queries
from tunehouse.llm.quality import (
    PADDING,
    TrainingConfig,
    keep_good_documents,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXTS = [
    make_prose(seed, 30) if seed % 4 else make_junk_text(seed, 30) for seed in range(80)
] + [None, ""]
LABEL_ROWS = [(seed, int(seed % 4 > 0)) for seed in range(80)] + [
    (80, 0),
    (81, 1),
    (1, 1),
    (2, None),
    (3, 7),
    (None, 0),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        with_extra_columns(numbered(spark, TEXTS), "label", "quality"),
        make_df(spark, LABEL_ROWS, LABELS_SCHEMA),
    )


def score_texts(spark, model, texts):
    return [
        row[0] for row in numbered(spark, texts).select(model.score("text")).collect()
    ]


def test_score_matches_softmax_of_mean_embedding(spark, model):
    texts = [
        make_prose(100, 5),
        make_junk_text(101, 5),
        f"{make_prose(102, 20_000)} {make_junk_text(103, 15_000)}",
        "é",
    ]
    for text, score in zip(texts, score_texts(spark, model, texts), strict=True):
        vectors = model.embeddings[np.concatenate(list(model.settings.features(text)))]
        mean_embedding = vectors.sum(axis=0, dtype=float) / (len(vectors) + PADDING)
        exp_logits = np.exp(mean_embedding @ model.output + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_filter_scores_full_text_and_leaves_rows_unchanged(spark, model):
    good_text = make_prose(200, 40)
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, make_junk_text(201, 40)),
        (3, f"{make_prose(202, 2000)} {make_junk_text(203, 100_000)}"),
    ]
    docs = with_extra_columns(make_df(spark, rows), "score")
    assert keep_good_documents(docs, model).collect() == docs.collect()[:3]


def test_null_and_blank_texts_are_scored_from_bias_only(spark, model):
    assert score_texts(spark, model, [None, "", " \n"]) == pytest.approx(
        [1 / (1 + np.exp(model.bias @ [1, -1]))] * 3
    )


def test_training_is_invariant_to_partitioning_and_duplicates(spark, model):
    docs = numbered(spark, TEXTS)
    retrained_model = train_quality_model(
        docs.union(docs).repartition(5), make_df(spark, LABEL_ROWS[::-1], LABELS_SCHEMA)
    )
    assert model.examples == 82
    assert (retrained_model.embeddings == model.embeddings).all() and (
        retrained_model.bias == model.bias
    ).all()


def test_training_respects_max_examples_and_untrained_model_keeps_all_documents(spark):
    docs = numbered(spark, TEXTS)
    capped_model = train_quality_model(
        docs,
        make_df(spark, LABEL_ROWS, LABELS_SCHEMA),
        TrainingConfig(max_examples=20, rounds=1),
    )
    assert 0 < capped_model.examples <= 20
    untrained_model = train_quality_model(docs, make_df(spark, [], LABELS_SCHEMA))
    assert score_texts(spark, untrained_model, ["anything"]) == [0.5]
    assert keep_good_documents(docs, untrained_model).count() == len(TEXTS)


def test_held_out_accuracy(spark, sample_extract):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_input_rows(sample_extract, "labels")
    }
    rows = [
        row
        for row in queries.quality_scores(spark, sample_extract).collect()
        if row.held_out
    ]
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert (
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == 1]) > 0.97
    )
    assert (
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == 0]) < 0.15
    )
