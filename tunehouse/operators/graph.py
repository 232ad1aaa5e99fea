"""Graph algorithms as iterative joins and aggregations over an edge table with the columns `src` and `dst`.

The neighbours of a high-degree node are never collected in one task: such nodes are partially aggregated and salted in
joins. Every pass is materialized, so losing an executor costs at most one pass.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame

from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.skew import (
    LookupTable,
    skew_aware_join,
    find_hot_keys,
    lookup,
    estimate_partition_count,
    salted_join,
)
from tunehouse.session import (
    CODEGEN_CACHE_SETTINGS,
    configured,
    materialize,
    materialize_with_metrics,
)

_PAGERANK_STEPS_PER_PASS = 12
_EDGES_PER_CHUNK = 4096

# If all nodes moved at once, neighbours would swap communities forever, so each iteration skips one in this many nodes.
_SKIP_MOVE_ONE_IN = 4

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with the smallest node reachable from it as its `component`.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond") turn
    each component into a star centred on its smallest node. The number of passes is logarithmic in the path length.
    """
    # Orient every edge from the larger node to the smaller one.
    star_edges = (
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) as src", "least(src, dst) as dst")
        .distinct()
    )
    star_edges = materialize(star_edges, "links")
    while True:
        min_neighbours = summarize(star_edges, ["src as dst"], least="min(dst)")
        large_star = skew_aware_join(
            star_edges, min_neighbours, ["dst"], "left"
        ).selectExpr("src", "coalesce(least, dst) as dst", "least is not null as moved")
        small_star = skew_aware_join(
            large_star, summarize(large_star, ["src"], least="min(dst)"), ["src"]
        ).selectExpr(
            "if(dst = least, src, dst) as src",
            "least as dst",
            "moved or dst != least as moved",
        )
        star_edges = summarize(small_star, ["src", "dst"], moved="any(moved)")
        star_edges, metrics = materialize_with_metrics(
            star_edges, "links", moved="any(moved)"
        )
        if not metrics["moved"]:
            return star_edges.selectExpr(
                "explode(array(src, dst)) as node", "dst as component"
            ).distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each `node` with its PageRank `score`, converged to an L1 error of at most `tolerance`.

    Edges have a `weight`; a row with a null `dst` only adds its `src` as a node. Dangling nodes teleport uniformly to
    all nodes. This scales all scores equally, so the final normalization accounts for it.
    """
    node_ids, encoded_edges = _encode_node_ids(edges)
    adjacency, graph_metrics = materialize_with_metrics(
        _build_adjacency_chunks(node_ids, encoded_edges),
        "links",
        nodes="count_if(bundle = 0)",
    )
    hot_keys = find_hot_keys(encoded_edges, ["src"])

    # Every iteration has the same plan and data size, so adaptive query execution would only add overhead.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": estimate_partition_count(adjacency),
        **CODEGEN_CACHE_SETTINGS,
    }
    ranks = node_ids.selectExpr("id as src", f"{1 / (1 - damping)}D as value")
    total_rank = 1.0
    while graph_metrics["nodes"]:
        for _ in range(_PAGERANK_STEPS_PER_PASS):
            ranks = summarize(
                salted_join(adjacency, ranks.hint("shuffle_hash"), hot_keys).selectExpr(
                    "value", "inline(links)"
                ),
                ["dst as src"],
                value=f"1 + {damping}D * coalesce(sum(share * value), 0)",
                previous="sum(if(share is null, value, 0))",
            )
        with configured(edges.sparkSession, static_plan_conf):
            ranks, rank_metrics = materialize_with_metrics(
                ranks,
                "ranks",
                total="sum(value)",
                growth="sum(value - previous)",
                change="sum(abs(value - previous))",
            )
        total_rank = rank_metrics["total"]
        if (
            2 * rank_metrics["change"] / total_rank * damping / (1 - damping)
            <= tolerance
        ):
            break
        # The total rank converges slowest, so rescale it to the steady state where teleportation balances lost rank.
        scale = graph_metrics["nodes"] / (
            graph_metrics["nodes"] - rank_metrics["growth"]
        )
        ranks = ranks.selectExpr("src", f"1 + {scale}D * (value - 1) as value")
    return node_ids.join(ranks.withColumnRenamed("src", "id"), "id").selectExpr(
        "node", f"value / {total_rank}D as score"
    )


def communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Label each connected `node` with a `community`, optimizing modularity. Edges are undirected and have a `weight`.

    Uses the Louvain method (Blondel et al., "Fast unfolding of communities in large networks"): nodes move to the
    neighbouring community with the highest gain, then each community is collapsed into one node and the process
    repeats. Either phase ends when it improves modularity by less than `min_gain`. Labels propagate only along edges.
    """
    node_ids, encoded_edges = _encode_node_ids(edges)
    level_edges, total_weight = _with_self_loops(
        encoded_edges.selectExpr("stack(2, src, dst, dst, src) as (src, dst)", "weight")
    )
    if not total_weight:
        return node_ids.withColumnRenamed("id", "community")
    labels, modularity, gain = _optimize_modularity(level_edges, total_weight, min_gain)
    assignments = labels
    while gain >= min_gain:
        level_edges, _ = _with_self_loops(
            _map_edges_to_communities(level_edges, labels)
        )
        labels, modularity, gain = _optimize_modularity(
            level_edges, total_weight, min_gain
        )
        merged_labels = labels.selectExpr("node as community", "community as merged")
        assignments = lookup(assignments, merged_labels, ["community"]).selectExpr(
            "node", "merged as community"
        )
    if modularity < 0:
        log.warning(
            "the graph shows no communities, so its connected components stand in for them"
        )
        assignments = connected_components(encoded_edges).withColumnRenamed(
            "component", "community"
        )
    return node_ids.join(assignments.withColumnRenamed("node", "id"), "id").drop("id")


def _encode_node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from `node` to numeric `id`, and the edges between ids with their summed `weight`.

    Numeric keys join and group much faster than strings. Ids are hashes, so they are stable across runs and edges can
    be encoded without a join. A hash collision triggers a retry with the next seed.
    """
    summed_edges = materialize(
        summarize(edges, ["src", "dst"], weight="sum(weight)"), "edges"
    )
    nodes = filter_not_null(
        summed_edges.selectExpr("explode(array(src, dst)) as node"), "node"
    ).distinct()
    for seed in itertools.count():
        hashed = summarize(
            nodes,
            [f"xxhash64({seed}, node) as id"],
            node="first(node)",
            nodes="count(*)",
        )
        node_ids, metrics = materialize_with_metrics(
            hashed, "nodes", clashes="count_if(nodes > 1)"
        )
        if not metrics["clashes"]:
            break
    endpoint_exprs = [
        f"xxhash64({seed}, {endpoint}) as {endpoint}" for endpoint in ("src", "dst")
    ]
    return node_ids.select("node", "id"), filter_not_null(
        summed_edges, "dst"
    ).selectExpr(*endpoint_exprs, "weight")


def _build_adjacency_chunks(node_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Build each node's adjacency list (`links`) with normalized weights, split into chunks of bounded size.

    An iteration then joins about one row per node instead of one per edge. Chunk 0 also has a self-loop with a null
    `share`, which keeps the node in every iteration and carries its previous value forward.
    """
    out_stats = summarize(
        edges,
        ["src"],
        total="sum(weight)",
        bundles=f"ceil(count(*) / {_EDGES_PER_CHUNK})",
    )
    normalized_edges = lookup(edges, out_stats, ["src"]).selectExpr(
        "src",
        "pmod(xxhash64(dst), bundles) as bundle",
        "struct(dst, weight / total as share) as link",
    )
    self_loops = node_ids.selectExpr(
        "id as src", "0L as bundle", "struct(id as dst, double(null) as share) as link"
    )
    return summarize(
        normalized_edges.unionByName(self_loops),
        ["src", "bundle"],
        links="collect_list(link)",
    )


def _map_edges_to_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints with their communities. Each of the two passes maps `dst` and reverses the edge."""
    dst_labels = LookupTable.of(labels.selectExpr("node as dst", "community"))
    for _ in range(2):
        edges = dst_labels.join(edges, ["dst"]).selectExpr(
            "community as src", "src as dst", "weight"
        )
    return edges


def _with_self_loops(edges: DataFrame) -> tuple[DataFrame, float]:
    """Merge parallel edges and add zero-weight self-loops. Return the edges and their total weight.

    The self-loops ensure that a node's own community is always among its candidates.
    """
    with_loops = edges.selectExpr(
        "inline(array(struct(src, dst, weight), struct(src, src as dst, 0 as weight)))"
    )
    # Co-locate each node's edges so every iteration can aggregate them map-side. Spark splits skewed partitions.
    edges = summarize(with_loops, ["src", "dst"], weight="sum(weight)").hint(
        "rebalance", "src"
    )
    edges, metrics = materialize_with_metrics(edges, "links", total="sum(weight)")
    return edges, float(metrics["total"] or 0)


def _optimize_modularity(
    edges: DataFrame, total_weight: float, min_gain: float
) -> tuple[DataFrame, float, float]:
    """Run Louvain local moves from singleton communities until an iteration gains less than `min_gain`.

    Return the best labels, their modularity and the gain over the initial modularity.
    """
    labels = summarize(edges, ["src as node", "src as community"], degree="sum(weight)")
    history: list[tuple[float, DataFrame]] = []
    for iteration in itertools.count():
        next_labels, metrics = materialize_with_metrics(
            _reassign_communities(edges, labels, total_weight, iteration),
            "labels",
            modularity="sum(modularity)",
        )
        history.append((metrics["modularity"], labels))
        if iteration and history[-1][0] - history[-2][0] < min_gain:
            break
        labels = next_labels
    modularity, labels = max(history, key=lambda entry: entry[0])
    return labels.select("node", "community"), modularity, modularity - history[0][0]


def _reassign_communities(
    edges: DataFrame, labels: DataFrame, total_weight: float, iteration: int
) -> DataFrame:
    """Return each node's next `community` and its contribution to the `modularity` of the current `labels`."""
    volumes = summarize(labels, ["community"], volume="sum(degree)")
    dst_labels = lookup(labels, volumes, ["community"]).selectExpr(
        "node as dst", "community", "volume"
    )
    candidates = summarize(
        lookup(edges, dst_labels, ["dst"]),
        ["src as node", "community", "volume"],
        ties="sum(if(src = dst, 0, weight))",
        inside="sum(weight)",
        is_own="any(src = dst)",
    )
    candidates = lookup(candidates, labels.select("node", "degree"), ["node"])
    gain_sql = f"ties - degree / {total_weight}D * (volume - if(is_own, degree, 0))"
    # In the first iteration all communities are singletons, and a node may only move to a higher-degree neighbour (or
    # a lower id at equal degree). This prevents swaps without skipping any nodes.
    is_active = f"pmod(xxhash64(node, {iteration}), {_SKIP_MOVE_ONE_IN}) > 0"
    can_move = (
        is_active
        if iteration
        else "volume > degree or volume = degree and community < node"
    )
    return summarize(
        candidates.filter(f"is_own or {can_move}"),
        ["node", "degree"],
        community=f"max_by(community, struct({gain_sql}, is_own, community))",
        modularity=f"sum(if(is_own, inside - degree / {total_weight}D * volume, 0)) / {total_weight}D",
    )
