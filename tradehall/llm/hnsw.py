"""A per-shard hierarchical navigable small-world (HNSW) graph in flat arrays (Malkov and Yashunin, TPAMI 2020).

To keep all operations vectorized, queries traverse the graph in lockstep and nodes are inserted in batches that
are small relative to the current graph.
"""

from __future__ import annotations

import numpy as np

from tradehall.llm.batches import sizes_to_offsets

NO_NODE = -1

# Maximum number of vector components and visited flags per batch.
_BATCH_COMPONENTS = 2**15
_BATCH_VISITED_FLAGS = 2**25


class HnswGraph:
    """An HNSW graph with nodes sorted by descending level, so node 0 is the entry point.

    ``neighbours`` has one adjacency row per node and layer, lowest layer first, padded with ``NO_NODE``.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, neighbours: np.ndarray):
        self.vectors = vectors
        self.levels = levels
        self.neighbours = neighbours
        self.first_rows = sizes_to_offsets(levels + 1)
        self._batch = max(
            min(
                _BATCH_COMPONENTS // vectors.shape[1],
                _BATCH_VISITED_FLAGS // len(vectors),
            ),
            1,
        )

    @classmethod
    def build(
        cls, vectors: np.ndarray, links: int, beam: int, random: np.random.Generator
    ) -> HnswGraph:
        """Build a graph from ``vectors``, which must be distinct and in random order.

        Each node gets up to ``links`` edges on insertion and has a maximum degree of ``2 * links`` per layer.
        """
        levels = np.sort(random.geometric(1 - 1 / links, len(vectors)) - 1)[::-1]
        graph = cls(
            vectors, levels, np.full((np.sum(levels + 1), 2 * links), NO_NODE, np.int32)
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(
                    num_inserted + np.clip(num_inserted // 8, 1, graph._batch),
                    len(vectors),
                ),
            )
            graph._insert(batch, links, beam)
            num_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first and padded with ``NO_NODE``."""
        results = []
        for start in range(0, len(queries), self._batch):
            batch = queries[start : start + self._batch]
            nearest = np.zeros((len(batch), 1), np.int32)
            for layer in range(self.levels[0], -1, -1):
                nearest = self._search_layer(
                    batch, nearest, layer, beam if layer == 0 else 1
                )
            results.append(nearest)
        return np.vstack(results)

    def _insert(self, nodes: np.ndarray, links: int, beam: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in range(self.levels[0], -1, -1):
            in_layer = self.levels[nodes] >= layer
            nearest = self._search_layer(
                self.vectors[nodes], nearest, layer, beam if in_layer.any() else 1
            )
            if in_layer.any():
                selected = self._diverse(nodes[in_layer], nearest[in_layer], links)
                self.neighbours[self.first_rows[nodes[in_layer]] + layer, :links] = (
                    selected
                )
                self._link_back(nodes[in_layer], selected, layer)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Run a best-first search, expanding the nearest unexpanded node in each query's beam until none remain."""
        # NO_NODE indexes the extra last column, so padding always counts as visited.
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, NO_NODE] = True
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        unexpanded = np.zeros(nodes.shape, bool)

        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            diffs = (
                self.vectors[candidates[unvisited]]
                - queries[np.repeat(active, unvisited.sum(axis=1))]
            )
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[unvisited] = np.einsum("ij,ij->i", diffs, diffs)

            improves = new_distances.min(axis=1) < distances[active, -1]
            rows = active[improves]
            order = np.argsort(
                np.hstack([distances[rows], new_distances[improves]]),
                axis=1,
                kind="stable",
            )[:, :beam]
            for current, new in (
                (distances, new_distances),
                (nodes, candidates),
                (unexpanded, unvisited),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new[improves]]), order, axis=1
                )

            active = active[unexpanded[active].any(axis=1)]
            beam_idx = unexpanded[active].argmax(axis=1)
            unexpanded[active, beam_idx] = False
            candidates = self.neighbours[
                self.first_rows[nodes[active, beam_idx]] + layer
            ]
        return nodes

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, pruning those closer to a selected neighbour than to the node."""
        selected = np.full((len(nodes), limit), NO_NODE, np.int32)
        for start in range(0, len(nodes), self._batch):
            batch = slice(start, start + self._batch)
            batch_candidates = candidates[batch]
            rows = np.arange(len(batch_candidates))
            diffs = self.vectors[batch_candidates] - self.vectors[nodes[batch], None]
            sq_distances = np.einsum("ijk,ijk->ij", diffs, diffs)
            is_eligible = batch_candidates != NO_NODE
            for slot in range(limit):
                best = np.where(is_eligible, sq_distances, np.inf).argmin(axis=1)
                selected[batch, slot] = np.where(
                    is_eligible[rows, best], batch_candidates[rows, best], NO_NODE
                )
                is_eligible &= (
                    2 * (diffs @ diffs[rows, best, :, None])[..., 0]
                    <= sq_distances[rows, best, None]
                )
                is_eligible[rows, best] = False
        return selected

    def _link_back(self, nodes: np.ndarray, selected: np.ndarray, layer: int) -> None:
        """Add reverse edges from the ``selected`` neighbours to the new nodes, pruning adjacency rows that overflow."""
        max_degree = self.neighbours.shape[1]
        sources = np.repeat(nodes, (selected != NO_NODE).sum(axis=1))
        targets = selected[selected != NO_NODE]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        # Update nodes with many new edges over several rounds to keep the candidate matrix narrow.
        rounds, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), max_degree // 4
        )
        for round_idx in np.unique(rounds):
            round_targets, rows = np.unique(
                targets[rounds == round_idx], return_inverse=True
            )
            new_neighbours = np.full(
                (len(round_targets), max_degree // 4), NO_NODE, np.int32
            )
            new_neighbours[rows, slots[rounds == round_idx]] = sources[
                rounds == round_idx
            ]
            adjacency_rows = self.first_rows[round_targets] + layer
            merged = -np.sort(
                -np.hstack([self.neighbours[adjacency_rows], new_neighbours]), axis=1
            )
            overflows = merged[:, max_degree] != NO_NODE
            merged[overflows, :max_degree] = self._diverse(
                round_targets[overflows], merged[overflows], max_degree
            )
            self.neighbours[adjacency_rows] = merged[:, :max_degree]
