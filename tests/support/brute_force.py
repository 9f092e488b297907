"""In-memory reference implementations of graph algorithms."""

from collections.abc import Sequence

import numpy as np

Edge = tuple[int, int, int]


def pagerank(edges: Sequence[Edge], damping: float = 0.85) -> dict[int, float]:
    """Compute each node's PageRank by solving the linear system directly."""
    nodes, weights = _to_adjacency_matrix(edges, absent=0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def shortest_paths(edges: Sequence[Edge]) -> list[tuple[int, int, int, int]]:
    """Return (source, target, distance, hops) for each shortest path, using Floyd-Warshall."""
    nodes, dist = _to_adjacency_matrix(edges, absent=np.inf)
    hops = np.ones_like(dist)
    for via in range(len(nodes)):
        new_dist = dist[:, [via]] + dist[[via], :]
        new_hops = hops[:, [via]] + hops[[via], :]
        improved = (new_dist < dist) | (new_dist == dist) & (new_hops < hops)
        dist, hops = np.where(improved, new_dist, dist), np.where(
            improved, new_hops, hops
        )
    return [
        (nodes[a], nodes[b], int(dist[a, b]), int(hops[a, b]))
        for a, b in np.argwhere(np.isfinite(dist))
        if a != b
    ]


def _to_adjacency_matrix(
    edges: Sequence[Edge], absent: float
) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    matrix = np.full((len(nodes), len(nodes)), absent)
    for source, target, weight in edges:
        matrix[nodes.index(source), nodes.index(target)] = weight
    return nodes, matrix
