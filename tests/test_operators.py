"""Tests for the generic operators against brute-force results on skewed and edge-case input."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests import plain_graphs
from tests.compare import assert_rows_equal
from tunehouse.operators import baskets, graph, sequence, similarity, skew
from tunehouse.operators.identity import with_position
from tunehouse.session import configured


def make_df(spark, rows, column_names):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*rows, strict=True), strict=True)))
    )


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the rows have key 0 and some have a null key."""
    return spark.range(900, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 100, 99)) as key"
    )


def test_only_hot_key_is_detected_and_salted_across_partitions(spark, cluster_plans):
    df = make_skewed_df(spark)
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert {row.key for row in df.filter(hot_keys.matches).collect()} == {0}
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.salted_join(
            df, spark.range(50).toDF("key"), hot_keys
        ).selectExpr("key", "spark_partition_id()")
        assert (
            len({partition_id for key, partition_id in joined_df.collect() if key == 0})
            > 1
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, cluster_plans, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(80).selectExpr("id % 50 as key", "id as payload")
    assert_rows_equal(
        skew.skew_aware_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_limit(spark):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) as text")
    for limit, should_broadcast in [(90_000, False), (110_000, True)]:
        with configured(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": 1,
                "spark.tunehouse.broadcastBytes": limit,
            },
        ):
            assert skew.LookupTable.of(lookup_df).fits == should_broadcast


@pytest.mark.parametrize(
    "wrapped",
    [
        "binary(text)",
        "struct(id, text)",
        "array(text, null)",
        "map(id, text)",
        "array(struct(array(text)))",
    ],
)
def test_lookup_size_includes_binary_and_nested_values(spark, wrapped):
    text_df = spark.range(101).selectExpr(
        "id", "if(id > 0, repeat('x', 10000), null) as text"
    )
    lookup_df = text_df.selectExpr("id", f"{wrapped} as `the payload`")
    for limit, should_broadcast in [(1_000_000, False), (1_100_000, True)]:
        with configured(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": 1,
                "spark.tunehouse.broadcastBytes": limit,
            },
        ):
            assert skew.LookupTable.of(lookup_df).fits == should_broadcast


def test_positions_are_contiguous_across_range_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_position(
            spark.range(1000).selectExpr("id * 37 % 1000 as value"), ["value"], "place"
        )
        assert_rows_equal(indexed_df, [(value, value) for value in range(1000)])


def test_sequence_operators_match_window_functions_for_hot_and_regular_keys(
    spark, any_plans
):
    df = (
        make_skewed_df(spark)
        .filter("key is not null")
        .selectExpr("*", "id div 7 as moment", "nullif(id % 5, 0) as value")
    )
    window_sql = "over (partition by key order by id)"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        expected = df.selectExpr(
            "*", f"row_number() {window_sql}", f"lead(value) {window_sql}"
        ).collect()
        assert_rows_equal(
            sequence.with_sequence(df, ["key"], ["id"], ["value"]), expected
        )
        next_value_sql = "min(moment) over (partition by key order by moment range between 1 following and unbounded following)"
        assert_rows_equal(
            sequence.with_next_value(df, ["key"], "moment"),
            df.selectExpr("*", next_value_sql).collect(),
        )


def test_running_total_accumulates_across_blocks(spark):
    rng = random.Random(1)
    positions = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (4, 22, 24, 40, 60)
            for _ in range(20)
        }
    )
    values = [rng.randrange(-5, 9) for _ in positions]
    df = make_df(spark, zip(positions, values, strict=True), "position value")
    expected = [
        (position, values[i], sum(values[: i + 1]))
        for i, position in enumerate(positions)
    ]
    assert_rows_equal(
        sequence.running_totals(df, "position", "value", value="sum(value)"), expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, cluster_plans):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = list(zip(path_nodes, path_nodes[1:], strict=False)) + [
        (199, leaf) for leaf in range(100, 199)
    ]
    edges += [(200, 201), (201, 202), (202, 200), (202, 200), (300, 300)]
    expected = [(node, node // 100 * 100) for node in range(203)]
    assert_rows_equal(
        graph.connected_components(make_df(spark, edges, "src dst")), expected
    )


def test_pagerank_handles_hub_dangling_node_self_loop_and_isolated_node(
    spark, cluster_plans
):
    edges = [(0, leaf, leaf) for leaf in range(1, 20)] + [
        (1, 0, 1),
        (1, 0, 2),
        (2, 2, 1),
        (2, 3, 5),
        (30, None, 1),
    ]
    scores = dict(graph.pagerank(make_df(spark, edges, "src dst weight")).collect())
    assert scores == pytest.approx(plain_graphs.pagerank(edges), abs=1e-8)


def test_community_detection_separates_weakly_linked_cliques(spark):
    cliques = [range(0, 5), range(5, 11), range(11, 15), range(20, 22)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)] + [
        (0, 5, 1),
        (6, 11, 1),
    ]
    labels = dict(graph.communities(make_df(spark, edges, "src dst weight")).collect())
    communities = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert communities == set(map(frozenset, cliques))


def test_communities_of_complete_graph_have_non_negative_modularity(spark):
    edges = [(a, b, 1) for a, b in combinations(range(9), 2)]
    labels = dict(graph.communities(make_df(spark, edges, "src dst weight")).collect())
    assert plain_graphs.modularity(edges, labels) >= -1e-12


def random_baskets():
    rng = random.Random(3)
    return [
        sorted(rng.sample(range(18), size))
        for size in [18, 18, 17, 15, 12, 9, 7] + [1, 2, 3, 4] * 8
    ]


@pytest.mark.parametrize("least", [1, 3, 9])
def test_co_occurrence_counts_are_exact_for_large_baskets(spark, least):
    items_df = make_df(
        spark,
        [(i, item) for i, items in enumerate(random_baskets()) for item in items],
        "basket item",
    )
    pairs_df = (
        baskets.co_occurrences(items_df, ["basket"], least, block_items=4)
        .groupBy("first", "second")
        .count()
    )
    expected = Counter(
        pair for items in random_baskets() for pair in combinations(items, 2)
    )
    assert_rows_equal(
        pairs_df.filter(f"count >= {least}"),
        [(*pair, n) for pair, n in expected.items() if n >= least],
    )


def test_co_occurrences_avoid_pair_explosion_for_two_large_baskets(spark):
    large_basket_rows = [(basket, item) for basket in (0, 1) for item in range(20_000)]
    items_df = make_df(spark, [*large_basket_rows, (2, 5), (2, 6)], "basket item")
    assert_rows_equal(
        baskets.co_occurrences(items_df, ["basket"], least=3),
        [(basket, 5, 6) for basket in range(3)],
    )


def test_frequent_itemsets_match_brute_force_for_large_baskets(spark):
    items_df = make_df(
        spark,
        [(i, item) for i, items in enumerate(random_baskets()) for item in items],
        "basket item",
    )
    counts = Counter(
        itemset
        for items in random_baskets()
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    expected = [(items, count) for items, count in counts.items() if count >= 6]
    assert_rows_equal(
        baskets.frequent_itemsets(
            items_df, ["basket"], least=6, longest=4, block_items=4
        ),
        expected,
    )


@pytest.mark.parametrize(("threshold", "least_size"), [(0.25, 1), (0.4, 3), (1.0, 1)])
def test_all_similar_sets_are_found(spark, threshold, least_size):
    sets = [set(items) for items in random_baskets() + random_baskets()[-6:]]
    items_df = make_df(
        spark,
        [(i, item) for i, items in enumerate(sets) for item in items],
        "owner item",
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= least_size and len(a & b) / len(a | b) >= threshold
    ]
    assert_rows_equal(
        similarity.similar_sets(items_df, threshold, least_size, block_sets=2), expected
    )


def test_candidate_pairs_are_pruned_for_sets_without_rare_items(spark):
    rng = random.Random(5)
    sets = [rng.sample(range(200), 20) for _ in range(4000)]
    sets += [items[:12] + list(range(200, 208)) for items in sets[:40]]
    items_df = make_df(
        spark,
        [(i, item) for i, items in enumerate(sets) for item in items],
        "owner item",
    )
    candidates = {
        row[:2] for row in similarity.candidate_pairs(items_df, 0.4, 10).collect()
    }
    assert len(candidates) < 0.02 * 4000 * 3999 / 2
    assert sum((i, 4000 + i) in candidates for i in range(40)) >= 39


@pytest.mark.parametrize("block_items", [4, 100])
def test_top_similar_items_match_brute_force(spark, block_items):
    item_lists = (
        random_baskets()
        + [range(10, 40)] * 3
        + [range(25, 45), [30, 31], [38, 2], [44]]
    )
    items_df = make_df(
        spark,
        [(i, item) for i, items in enumerate(item_lists) for item in items],
        "basket item",
    )
    basket_ids_by_item = {
        item: {i for i, items in enumerate(item_lists) if item in items}
        for item in range(45)
    }
    expected = []
    for item, ids in basket_ids_by_item.items():
        scored = [
            (-len(ids & other_ids) / len(ids | other_ids), other, len(ids & other_ids))
            for other, other_ids in basket_ids_by_item.items()
        ]
        top_k = sorted(entry for entry in scored if entry[1] != item and entry[2] >= 3)[
            :2
        ]
        expected += [
            (item, other, overlap, -score, rank)
            for rank, (score, other, overlap) in enumerate(top_k, 1)
        ]
    assert_rows_equal(
        baskets.top_similar_items(
            items_df, ["basket"], least=3, k=2, block_items=block_items
        ),
        expected,
    )


def test_top_similar_items_avoid_pair_explosion_for_large_baskets(spark):
    items_df = spark.range(300_000).selectExpr("id % 3 as basket", "id div 3 as item")
    neighbour_counts_df = (
        baskets.top_similar_items(items_df, ["basket"], least=3, k=2)
        .groupBy("other")
        .count()
    )
    assert_rows_equal(neighbour_counts_df, [(0, 99_999), (1, 99_999), (2, 2)])
