"""A single-layer proximity graph over unit vectors with robust pruning, built and searched within one task.

Implements the Vamana graph (Subramanya et al., "DiskANN", NeurIPS 2019). Search is vectorized across each
batch of queries, so each step takes a few array operations. The graph is stored as a matrix with one
adjacency list per vertex, padded with `NONE`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from claimflow.llm.arrays import lengths_to_offsets

NONE = -1

# Prune a candidate that is alpha times closer to a selected neighbour than to the vertex. The strict pass runs first.
_ALPHAS = (1.0, 1.2)
_NUM_ENTRY_POINTS = 16
_QUERIES_PER_BATCH = 512
_MAX_ELEMENTS_PER_CHUNK = 2**18
_UNVISITED_SCORE = -2.0


class ProximityGraph:
    """A nearest-neighbour index with several medoid entry points, so one dense cluster cannot trap every search.

    `min_similarity` is the cosine similarity at or above which two vectors are considered in range.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, min_similarity: float):
        self.vectors = vectors
        self.edges = edges
        self.near = min_similarity
        self.entries = _find_medoids(vectors)
        self._is_short = self._short_edges(np.arange(len(edges)))

    @classmethod
    def build(
        cls, vectors: np.ndarray, min_similarity: float, degree: int, beam_width: int
    ) -> ProximityGraph:
        """Insert vectors in batches of increasing size: search for candidates, prune them and add reverse edges."""
        graph = cls(
            vectors,
            np.full((len(vectors), degree + degree // 2), NONE, np.int32),
            min_similarity,
        )
        entry_points = graph.entries
        graph._set_edges(
            entry_points, np.tile(entry_points, (len(entry_points), 1)), degree
        )
        pending = np.setdiff1d(np.arange(len(vectors)), entry_points)
        while len(pending):
            batch_size = min(
                len(vectors) - len(pending),
                max(len(vectors) // 12, 1),
                _QUERIES_PER_BATCH,
            )
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            graph._set_edges(
                batch,
                _top_k_indices(
                    graph.greedy_search(vectors[batch], beam_width), 2 * degree
                ),
                degree,
            )
            graph._link_back(batch, degree)
        return graph

    def greedy_search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Run best-first beam search and return query-by-vertex cosine similarities (`_UNVISITED_SCORE` if unvisited)."""
        scores = np.full(
            (len(queries), len(self.vectors) + 1), _UNVISITED_SCORE, np.float32
        )
        scores[:, self.entries] = queries @ self.vectors[self.entries].T
        # By the triangle inequality, a short edge can only lead into range from within twice the threshold angle.
        short_edge_threshold = np.cos(min(2 * np.arccos(self.near), np.pi))
        active = np.arange(len(queries))
        beam = np.tile(self.entries, (len(queries), 1))
        beam_scores = scores[:, self.entries]
        is_open = np.ones(beam.shape, bool)
        while (has_open := is_open.any(axis=1)).any():
            active = active[has_open]
            beam = beam[has_open]
            beam_scores = beam_scores[has_open]
            is_open = is_open[has_open]
            rows = np.arange(len(active))
            best_cols = np.where(is_open, beam_scores, -np.inf).argmax(axis=1)
            is_open[rows, best_cols], vertices = False, beam[rows, best_cols]
            neighbours = self.edges[vertices]
            is_new = (neighbours != NONE) & (
                scores[active[:, None], neighbours] == _UNVISITED_SCORE
            )
            is_new &= (
                ~self._is_short[vertices]
                | (beam_scores[rows, best_cols] >= short_edge_threshold)[:, None]
            )
            new_scores = np.full(neighbours.shape, _UNVISITED_SCORE, np.float32)
            query_ids = np.repeat(active, is_new.sum(axis=1))
            new_scores[is_new] = scores[query_ids, neighbours[is_new]] = (
                compute_dot_products(
                    queries, query_ids, self.vectors, neighbours[is_new]
                )
            )
            beam = np.hstack([beam, neighbours])
            beam_scores = np.hstack([beam_scores, new_scores])
            is_open = np.hstack([is_open, is_new])
            top_indices = (
                rows[:, None] * beam.shape[1]
                + np.argsort(-beam_scores, axis=1)[:, :beam_width]
            )
            beam = beam.take(top_indices)
            beam_scores = beam_scores.take(top_indices)
            is_open = is_open.take(top_indices)
        return scores[:, :-1]

    def range_search(
        self, queries: np.ndarray, known_neighbours: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of in-range (query, vertex) index pairs, with no limit on the number of results.

        After greedy search, visit each query's `known_neighbours`, then expand breadth-first from every
        in-range vertex along incoming and outgoing edges until no new in-range vertices are found.
        """
        adjacency = np.zeros((len(self.vectors), len(self.vectors) + 1), bool)
        adjacency[np.arange(len(self.edges))[:, None], self.edges] = True
        adjacency = np.packbits(adjacency[:, :-1] | adjacency[:, :-1].T, axis=1)
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            scores = self.greedy_search(batch, beam_width)
            to_visit = np.zeros((len(batch), len(self.vectors) + 1), bool)
            to_visit[
                np.arange(len(batch))[:, None],
                known_neighbours[start : start + len(batch)],
            ] = True
            to_visit = to_visit[:, :-1]
            in_range = np.zeros(scores.shape, bool)
            while True:
                query_ids, vertices = np.nonzero(
                    to_visit & (scores == _UNVISITED_SCORE)
                )
                scores[query_ids, vertices] = compute_dot_products(
                    batch, query_ids, self.vectors, vertices
                )
                query_ids, vertices = np.nonzero((scores >= self.near) & ~in_range)
                if not len(query_ids):
                    break
                in_range[query_ids, vertices] = True
                active, offsets = np.unique(query_ids, return_index=True)
                neighbour_bits = [
                    np.bitwise_or.reduce(adjacency[frontier])
                    for frontier in np.split(vertices, offsets[1:])
                ]
                to_visit[active] = np.unpackbits(
                    neighbour_bits, axis=1, count=len(self.vectors)
                )
            query_ids, vertices = np.nonzero(in_range)
            yield start + query_ids, vertices

    def _link_back(self, vertices: np.ndarray, degree: int) -> None:
        """Add reverse edges for newly inserted vertices and prune any adjacency lists that overflow."""
        rows, cols = np.nonzero(self.edges[vertices] != NONE)
        targets, target_indices = np.unique(
            self.edges[vertices[rows], cols], return_inverse=True
        )
        merged_edges = -np.sort(
            -np.hstack(
                [
                    self.edges[targets],
                    build_padded_matrix(target_indices, vertices[rows], len(targets)),
                ]
            ),
            axis=1,
        )
        width = self.edges.shape[1]
        fits = (merged_edges[:, width:] == NONE).all(axis=1)
        self.edges[targets[fits]] = merged_edges[fits, :width]
        self._is_short[targets[fits]] = self._short_edges(targets[fits])
        self._set_edges(targets[~fits], merged_edges[~fits], degree)

    def _set_edges(
        self, vertices: np.ndarray, candidates: np.ndarray, degree: int
    ) -> None:
        self.edges[vertices] = NONE
        width = candidates.shape[1]
        chunk_size = max(
            8 * _MAX_ELEMENTS_PER_CHUNK // (width * max(self.vectors.shape[1], width)),
            1,
        )
        for start in range(0, len(vertices), chunk_size):
            chunk = slice(start, start + chunk_size)
            neighbours = robust_prune(
                self.vectors, vertices[chunk], candidates[chunk], degree, self.near
            )
            self.edges[vertices[chunk], : neighbours.shape[1]] = neighbours
        self._is_short[vertices] = self._short_edges(vertices)

    def _short_edges(self, vertices: np.ndarray) -> np.ndarray:
        is_short = self.edges[vertices] != NONE
        sources = np.repeat(vertices, is_short.sum(axis=1))
        targets = self.edges[vertices][is_short]
        is_short[is_short.copy()] = (
            compute_dot_products(self.vectors, sources, self.vectors, targets)
            >= self.near
        )
        return is_short


def robust_prune(
    vectors: np.ndarray,
    vertices: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    min_similarity: float,
) -> np.ndarray:
    """Select up to `degree` candidates per vertex, nearest first, skipping those occluded by a selected neighbour.

    In-range neighbours fill at most half the slots, leaving room for edges out of a dense cluster.
    """
    candidates = candidates[:, (candidates != NONE).any(axis=0)]
    distances = 1 - np.einsum("vcd,vd->vc", vectors[candidates], vectors[vertices])
    distances[(candidates == NONE) | (candidates == vertices[:, None])] = np.inf
    order = np.argsort(distances, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    candidate_vectors = vectors[candidates]
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    is_selected = np.zeros(candidates.shape, bool)
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    counts = np.zeros(len(vertices), np.int64)
    limits = np.where(distances <= 1 - min_similarity, max(degree // 2, 1), degree)
    for alpha in _ALPHAS:
        for col in range(candidates.shape[1]):
            is_eligible = alpha**2 * dist_to_selected[:, col] > distances[:, col]
            rows = np.flatnonzero(
                is_eligible & ~is_selected[:, col] & (counts < limits[:, col])
            )
            is_selected[rows, col] = True
            counts[rows] += 1
            dist_to_selected[rows, col:] = np.minimum(
                dist_to_selected[rows, col:], pairwise_distances[rows, col, col:]
            )
    return build_padded_matrix(
        np.nonzero(is_selected)[0], candidates[is_selected], len(vertices)
    )


def build_padded_matrix(
    rows: np.ndarray, values: np.ndarray, row_count: int
) -> np.ndarray:
    """Group `values` by row index into a matrix padded with `NONE`."""
    order = np.argsort(rows, kind="stable")
    row_lengths = np.bincount(rows, minlength=row_count)
    matrix = np.full((row_count, row_lengths.max(initial=1)), NONE, np.int32)
    matrix[
        rows[order], np.arange(len(rows)) - lengths_to_offsets(row_lengths)[rows[order]]
    ] = values[order]
    return matrix


def compute_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given row pairs in chunks."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = max(_MAX_ELEMENTS_PER_CHUNK // (4 * left.shape[1]), 1)
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.einsum(
            "pd,pd->p",
            left.take(left_rows[chunk], 0),
            right.take(right_rows[chunk], 0),
            out=products[chunk],
        )
    return products


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    top_indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    return np.where(
        np.take_along_axis(scores, top_indices, 1) == _UNVISITED_SCORE,
        NONE,
        top_indices,
    )


def _find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Cluster the vectors around seeds chosen by farthest-point sampling and return each cluster's medoid index."""
    max_similarity = vectors @ vectors[0]
    labels = np.zeros(len(vectors), np.int64)
    for cluster_id in range(1, _NUM_ENTRY_POINTS):
        seed_similarity = vectors @ vectors[max_similarity.argmin()]
        labels[seed_similarity > max_similarity] = cluster_id
        max_similarity = np.maximum(max_similarity, seed_similarity)
    clusters = (
        np.flatnonzero(labels == cluster_id) for cluster_id in np.unique(labels)
    )
    return np.array(
        [
            rows[(vectors[rows] @ vectors[rows].sum(axis=0)).argmax()]
            for rows in clusters
        ],
        np.int32,
    )
