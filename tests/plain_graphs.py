"""Reference implementations of graph metrics over a (source, target, weight) edge list."""

from collections import Counter

import numpy as np


def pagerank(edges, damping=0.85) -> dict:
    """Solve the PageRank equations exactly. A target of None adds the source node without an edge."""
    node_index = {
        node: i
        for i, node in enumerate(
            {node for edge in edges for node in edge[:2] if node is not None}
        )
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        if target is not None:
            transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * transitions.T,
        np.full(len(node_index), (1 - damping) / len(node_index)),
    )
    return dict(zip(node_index, scores, strict=True))


def modularity(edges, labels) -> float:
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for source, target, weight in edges:
        volumes[labels[source]] += weight
        volumes[labels[target]] += weight
    internal_weight = sum(
        weight for source, target, weight in edges if labels[source] == labels[target]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
