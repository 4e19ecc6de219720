"""Batched construction and search of a per-shard Vamana graph index (Subramanya et al., 2019).

Points are unit vectors, so maximizing the inner product minimizes the distance. Matrices of node ids are
padded with -1.
"""

from typing import NamedTuple

import numpy as np

from contentrec.batches import get_parent_indices, concat_ranges
from contentrec.llm.vectors import kmeans

_NUM_MEDOIDS = 32
_EXPANSIONS_PER_STEP = 4
_BATCH_SIZE = 256


class GraphSettings(NamedTuple):
    """Maximum out-``degree``, search ``beam`` width and pruning factor ``alpha`` (above 1 keeps longer edges)."""

    degree: int = 32
    beam: int = 64
    alpha: float = 1.2


class Graph(NamedTuple):
    """Points, their adjacency lists, and the entry nodes from which all other nodes are reachable."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray


def build_adjacency_lists(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return one padded row of targets per node. The input edges must be sorted by source."""
    degrees = np.bincount(source, minlength=num_nodes)
    edges = np.full((num_nodes, degrees.max(initial=1)), -1, np.int32)
    edges[source, concat_ranges(np.zeros_like(degrees), degrees)] = target
    return edges


def build_search_graph(points: np.ndarray, edges: np.ndarray) -> Graph:
    """Build a graph whose entry nodes are the cluster medoids plus any nodes unreachable from them."""
    points = points.astype(np.float32)
    frontier = medoids = np.unique(
        (points @ kmeans(points, _NUM_MEDOIDS).T).argmax(axis=0)
    )
    unvisited = np.append(np.ones(len(points), bool), False)
    while len(frontier):
        unvisited[frontier] = False
        frontier = np.unique(edges[frontier][unvisited[edges[frontier]]])
    return Graph(
        points, edges, np.append(medoids, np.flatnonzero(unvisited)).astype(np.int32)
    )


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


def _score_nodes(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes >= 0, (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], -np.inf
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _search_batch(
    graph: Graph, queries: np.ndarray, beam_width: int, seed_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and all nodes expanded during its search."""
    visited = np.zeros((len(queries), len(graph.points) + 1), bool)
    nodes = np.full((len(queries), beam_width), -1, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    is_open = np.zeros(nodes.shape, bool)
    candidates = np.hstack(
        [
            graph.entries[
                _top_k_indices(queries @ graph.points[graph.entries].T, beam_width)
            ],
            seed_nodes,
        ]
    )
    active, history = np.arange(len(queries)), []
    while len(active):
        query_idx = active[:, None]
        row_idx = np.arange(len(active))[:, None]
        candidates = _deduplicate_nodes(
            np.where(visited[query_idx, candidates], -1, candidates)
        )
        candidates = candidates[:, (candidates >= 0).any(axis=0)]
        visited[query_idx, candidates] = True
        merged_scores = np.hstack(
            [scores[active], _score_nodes(graph.points, candidates, queries[active])]
        )
        top_idx = _top_k_indices(merged_scores, beam_width)
        scores[active] = merged_scores[row_idx, top_idx]
        nodes[active] = np.hstack([nodes[active], candidates])[row_idx, top_idx]
        is_open[active] = np.hstack([is_open[active], candidates >= 0])[
            row_idx, top_idx
        ]

        active = np.flatnonzero(is_open.any(axis=1))
        expand_idx = active[:, None], _top_k_indices(
            np.where(is_open[active], scores[active], -np.inf), _EXPANSIONS_PER_STEP
        )
        history.append(np.full((len(queries), expand_idx[1].shape[1]), -1, np.int32))
        expanded = history[-1][active] = np.where(
            is_open[expand_idx], nodes[expand_idx], -1
        )
        is_open[expand_idx] = False
        candidates = np.hstack(
            [
                np.where(column[:, None] >= 0, graph.edges[column], -1)
                for column in expanded.T
            ]
        )
    return nodes, np.hstack(history)


def beam_search(
    graph: Graph,
    queries: np.ndarray,
    beam_width: int,
    seed_nodes: np.ndarray | None = None,
) -> np.ndarray:
    """Return the top ``beam_width`` nodes found by greedy search for each query, unordered.

    ``seed_nodes`` holds additional entry nodes for each query. A beam as wide as the graph returns every node.
    """
    seed_nodes = (
        np.empty((len(queries), 0), np.int32) if seed_nodes is None else seed_nodes
    )
    batches = (
        slice(start, start + _BATCH_SIZE)
        for start in range(0, len(queries), _BATCH_SIZE)
    )
    return np.vstack(
        [
            _search_batch(
                graph, queries[batch].astype(np.float32), beam_width, seed_nodes[batch]
            )[0]
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbors nearest first, pruning candidates that are much closer to a selected neighbor.

    A strict pass runs before the relaxed pass so that a dense cluster cannot exhaust the degree budget.
    """
    candidates = _deduplicate_nodes(
        np.where(candidates == nodes[:, None], -1, candidates)
    )
    distances = np.maximum(1 - _score_nodes(points, candidates, points[nodes]), 1e-7)
    row_idx = np.arange(len(nodes))[:, None]
    order = np.argsort(distances, axis=1)[
        :, : min((candidates >= 0).sum(axis=1).max(initial=1), 2 * settings.beam)
    ]
    candidates = candidates[row_idx, order]
    distances = distances[row_idx, order]
    candidate_points = points.take(candidates, axis=0)
    similarities = candidate_points @ candidate_points.transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), settings.degree)
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    # Distances are squared here, so alpha is squared too.
    for relaxation in (1, settings.alpha**2):
        for i in range(candidates.shape[1]):
            rows = np.flatnonzero(
                ~selected[:, i]
                & (free_slots > 0)
                & (distances[:, i] < relaxation * dist_to_selected[:, i])
            )
            selected[rows, i] = True
            free_slots[rows] -= 1
            dist_to_selected[rows, i:] = np.minimum(
                dist_to_selected[rows, i:], 1 - similarities[rows, i, i:]
            )
    edges = np.full((len(nodes), settings.degree), -1, np.int32)
    edges[np.arange(settings.degree) < settings.degree - free_slots[:, None]] = (
        candidates[selected]
    )
    return edges


def _add_reverse_edges(
    graph: Graph, new_nodes: np.ndarray, settings: GraphSettings
) -> None:
    targets = graph.edges[new_nodes]
    source = new_nodes[get_parent_indices((targets >= 0).sum(axis=1))]
    target = targets[targets >= 0]
    order = np.argsort(target, kind="stable")
    nodes, inverse = np.unique(target[order], return_inverse=True)
    candidates = -np.sort(
        -np.hstack(
            [
                graph.edges[nodes],
                build_adjacency_lists(len(nodes), inverse, source[order]),
            ]
        ),
        axis=1,
    )
    graph.edges[nodes] = candidates[:, : settings.degree]
    degrees = (candidates >= 0).sum(axis=1)
    rows_to_prune = np.argsort(degrees, kind="stable")[
        np.count_nonzero(degrees <= settings.degree) :
    ]
    for start in range(0, len(rows_to_prune), _BATCH_SIZE):
        batch = rows_to_prune[start : start + _BATCH_SIZE]
        batch_candidates = candidates[batch, : degrees[batch[-1]]]
        graph.edges[nodes[batch]] = robust_prune(
            graph.points, nodes[batch], batch_candidates, settings
        )


def build_edges(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Insert points in growing batches: search for each point, prune its expanded nodes, and add reverse edges."""
    points = points.astype(np.float32)
    medoid = (points @ points.mean(axis=0)).argmax()
    graph = Graph(
        points,
        np.full((len(points), settings.degree), -1, np.int32),
        np.array([medoid], np.int32),
    )
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), medoid)
    )
    while len(pending):
        new_nodes, pending = np.split(
            pending, [min(len(points) - len(pending), len(points) // 16 + 1)]
        )
        for batch in np.array_split(new_nodes, -(-len(new_nodes) // _BATCH_SIZE)):
            _, expanded = _search_batch(
                graph, points[batch], settings.beam, graph.edges[batch, :0]
            )
            graph.edges[batch] = robust_prune(points, batch, expanded, settings)
        _add_reverse_edges(graph, new_nodes, settings)
    return graph.edges
