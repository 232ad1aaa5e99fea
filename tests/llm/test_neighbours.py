import itertools
import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal, read_input_rows
from tests.llm.made_up import with_extra_columns, make_df
from tunehouse.llm import neighbours, queries
from tunehouse.llm.neighbours import (
    HashTables,
    TuningConfig,
    exact_neighbours,
    nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def assert_high_recall(actual, vectors, step):
    expected = {
        (row[0], row[2]): row[3]
        for row in brute_force_neighbours(vectors, range(0, len(vectors), step), 5)
    }
    actual = {(row.query_id, row.vec_id): row.score for row in actual.collect()}
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected.keys()
    )


def test_recall_with_unsampled_queries_and_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_NUMBERS", 8000)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.4, (3000, 24)
    )
    vectors[1::3] = vectors[1]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert_high_recall(
        nearest_neighbours(vectors_df, queries_df, 5, TuningConfig(sample_queries=80)),
        vectors,
        10,
    )
    assert_rows_equal(
        exact_neighbours(vectors_df, queries_df, 5),
        brute_force_neighbours(vectors, range(0, 3000, 10), 5),
    )


def test_recall_on_sample_extract(spark, sample_extract):
    rows = sorted(
        read_input_rows(sample_extract, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert_high_recall(queries.embedding_neighbours(spark, sample_extract), vectors, 50)


def test_probes_are_ordered_by_distance():
    tables = HashTables.drawn(
        TuningConfig(tables=1, max_probes=40), functions=5, dimensions=2, slot_width=1.0
    )
    projection = tables.directions[0] @ [0.6, 0.8] + tables.offsets[0]
    perturbations = np.array(list(itertools.product([-1, 0, 1], repeat=5)))
    costs = (
        np.where(perturbations < 0, projection % 1, 1 - projection % 1) ** 2
        * np.abs(perturbations)
    ).sum(axis=1)
    slots = (
        np.floor(projection).astype(np.int64) + perturbations[np.argsort(costs)[:40]]
    )
    assert (
        tables.probe_order([3.0, 4.0])[0] == slots @ tables.weights[0] + tables.salt
    ).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2e300, 0.0]),
        (2, [5.0]),
        (2, [5.0]),
        (4, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    rows = with_extra_columns(
        make_df(spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA),
        "score",
        "rank",
        "vector",
    )
    result = nearest_neighbours(rows, rows.filter("vec_id = 1 or vec_id >= 10"), 5)
    assert_rows_equal(result, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 0.0)])
