import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, read_input_rows
from tests.llm.made_up import with_extra_columns, make_df
from tunehouse.llm import queries
from tunehouse.llm.mixing import (
    MixtureConfig,
    mix,
    assign_cyclic_weights,
    with_copy_counts,
)

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, words bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, scale, max_copies):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget = scale * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(mix_plan, source_by_id, weights):
    sizes = Counter()
    for row in mix_plan:
        sizes[source_by_id[row.doc_id]] += row.size
    for source, target in reference_targets(sizes, weights, 1.5, 2).items():
        source_rows, rate = [
            row for row in mix_plan if source_by_id[row.doc_id] == source
        ], target / sizes[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows))
            < 1.001
        )
        assert abs(
            sum(row.copies * row.size for row in source_rows) - target
        ) < 1.1 * max(row.size for row in source_rows)


def test_sources_meet_targets_regardless_of_partitioning(spark, any_plans):
    rng = random.Random(10)
    weights = {"hot": 1.0, "": 5.0, "tiny": 9.0, "plain": 4.0, None: 2.0}
    sources = rng.choices(list(weights), [40, 20, 1, 20, 20], k=4000)
    rows = [
        (n, source, 77 if n % 3 == 0 else int(rng.lognormvariate(4, 1)))
        for n, source in enumerate(sources)
    ]
    docs = make_df(spark, rows, SIZED_DOCS_SCHEMA)
    weights_df = make_df(spark, weights.items(), WEIGHTS_SCHEMA)
    mix_plan = with_copy_counts(
        docs, weights_df, MixtureConfig(1.5), col("words")
    ).collect()
    assert len(mix_plan) == len(rows)
    assert_meets_targets(mix_plan, sources, weights)
    assert_rows_equal(
        with_copy_counts(
            docs.repartition(3), weights_df, MixtureConfig(1.5), col("words")
        ),
        mix_plan,
    )


def test_different_seeds_sample_different_documents(spark):
    docs = make_df(spark, [(n, "a", 1) for n in range(100)], SIZED_DOCS_SCHEMA)
    weights = make_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    first, second = (
        set(mix(docs, weights, MixtureConfig(0.25, seed=seed), col("words")).collect())
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 25 and first != second


def test_handles_edge_case_rows(spark):
    upsampled = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        (3, "x " * 200_000, None),
        *[(4, "x", "a")] * 2,
    ]
    dropped = [(5, "x", "unlisted"), (6, "x", "unweighted"), (7, "", "wordless")]
    docs = with_extra_columns(
        make_df(
            spark, upsampled + dropped, "doc_id bigint, text string, source string"
        ),
        "size",
        "copies",
    )
    weights = make_df(
        spark,
        [("a", 1.0), ("a", 1.0), (None, 1.0), ("unweighted", None), ("wordless", 1.0)],
        WEIGHTS_SCHEMA,
    )
    assert_rows_equal(
        mix(docs, weights, MixtureConfig(scale=5)), docs.collect()[: len(upsampled)] * 2
    )


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, [(source,) for source in ["é", None, "a", "B", "a", ""]], "source string"
    )
    assert_rows_equal(
        assign_cyclic_weights(docs, (5, 2, 1)),
        [("", 5), ("B", 2), ("a", 1), ("é", 5), (None, 2)],
    )


def test_source_mix_meets_targets_on_sample_extract(spark, sample_extract):
    docs = read_input_rows(sample_extract, "documents")
    source_by_id = {doc["doc_id"]: doc["source"] for doc in docs}
    mix_plan = queries.source_mix(spark, sample_extract).collect()
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    assert {row.doc_id: row.size for row in mix_plan} == sizes
    assert all(row.taken == row.size * row.copies for row in mix_plan)
    weights = {
        source: (5, 2, 1)[index % 3]
        for index, source in enumerate(sorted(set(source_by_id.values())))
    }
    assert_meets_targets(mix_plan, source_by_id, weights)
