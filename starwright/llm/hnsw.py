"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard's unit vectors.

Inserts and searches are batched so that NumPy can vectorize them. Nodes must be in random order: each layer
holds the first sixteenth of the layer below, and node 0 is the entry point. The sentinel -1 marks an empty slot.
"""

from __future__ import annotations

import numpy as np

from starwright.llm.arrays import concat_ranges, run_offsets

LINKS_PER_NODE = 16
MAX_DEGREE = 2 * LINKS_PER_NODE
BUILD_BEAM_WIDTH = 48
BATCH_SIZE = 512


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from the bottom up."""
    sizes = [num_nodes]
    while sizes[-1] > LINKS_PER_NODE:
        sizes.append(sizes[-1] // LINKS_PER_NODE)
    return sizes


class HnswGraph:
    def __init__(self, unit_vectors: np.ndarray, layers: list[np.ndarray]):
        """``layers`` holds one adjacency array per layer, from the bottom up, with ``MAX_DEGREE`` slots per node."""
        self.units = unit_vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, unit_vectors: np.ndarray) -> HnswGraph:
        sizes = layer_sizes(len(unit_vectors))
        graph = cls(
            unit_vectors, [np.full((size, MAX_DEGREE), -1, np.int32) for size in sizes]
        )
        num_inserted = 1
        while num_inserted < len(unit_vectors):
            end = min(
                2 * num_inserted,
                num_inserted + BATCH_SIZE,
                *(size for size in sizes if size > num_inserted),
            )
            graph._insert(np.arange(num_inserted, end))
            num_inserted = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest visited nodes for each unit query vector, and their cosine similarities."""
        queries, entry_points = queries.astype(np.float32), np.zeros(
            len(queries), np.int32
        )
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes >= 0,
            (self.units.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
            -np.inf,
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search on one layer, expanding each beam's closest unexpanded node until none remain."""
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, :1] = entry_points, self._cosines(
            queries, entry_points[:, None]
        )
        unexpanded = nodes >= 0
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = True
        while len(active):
            closest = np.where(unexpanded[active], cosines[active], -np.inf).argmax(
                axis=1
            )
            unexpanded[active, closest] = False
            neighbours = layer[nodes[active, closest]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True

            scores = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            top_k = (
                np.argpartition(scores, -beam_width, axis=1)[:, -beam_width:]
                + scores.shape[1] * np.arange(len(active))[:, None]
            )
            cosines[active] = scores.take(top_k)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_k)
            unexpanded[active] = np.hstack([unexpanded[active], neighbours >= 0]).take(
                top_k
            )
            active = active[unexpanded[active].any(axis=1)]
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray) -> None:
        queries = self.units[new_nodes]
        entry_points = np.zeros(len(new_nodes), np.int32)
        # Nodes in the same batch aren't reachable through the graph yet, so compare them directly.
        batch_cosines = queries @ queries.T
        np.fill_diagonal(batch_cosines, -np.inf)
        batch_neighbours = new_nodes[
            np.argsort(-batch_cosines, axis=1)[
                :, : min(LINKS_PER_NODE, len(new_nodes) - 1)
            ]
        ]
        for layer in reversed(self.layers):
            in_layer = new_nodes[-1] < len(layer)
            nodes, cosines = self._search_layer(
                layer, queries, entry_points, BUILD_BEAM_WIDTH if in_layer else 1
            )
            entry_points = nodes[np.arange(len(new_nodes)), cosines.argmax(axis=1)]
            if in_layer:
                layer[new_nodes, :LINKS_PER_NODE] = self._diverse(
                    new_nodes, np.hstack([nodes, batch_neighbours]), LINKS_PER_NODE
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes, and prune adjacency lists that exceed ``MAX_DEGREE``."""
        sources = np.repeat(new_nodes, MAX_DEGREE)
        targets = layer[new_nodes].ravel()
        missing = (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.argsort(targets[missing], kind="stable")
        sources = sources[missing][order]
        targets = targets[missing][order]
        chunk_ids, columns = np.divmod(
            concat_ranges(0, np.diff(run_offsets(targets))), LINKS_PER_NODE
        )
        for chunk_id in np.unique(chunk_ids):
            nodes, rows = np.unique(targets[chunk_ids == chunk_id], return_inverse=True)
            adjacency = np.hstack(
                [layer[nodes], np.full((len(nodes), LINKS_PER_NODE), -1, np.int32)]
            )
            adjacency[rows, MAX_DEGREE + columns[chunk_ids == chunk_id]] = sources[
                chunk_ids == chunk_id
            ]
            adjacency = -np.sort(-adjacency, axis=1)
            overflowing = adjacency[:, MAX_DEGREE] >= 0
            layer[nodes] = adjacency[:, :MAX_DEGREE]
            layer[nodes[overflowing]] = self._diverse(
                nodes[overflowing], adjacency[overflowing], MAX_DEGREE
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` neighbours, closest first, using the HNSW diversity heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the node. Pruned
        candidates backfill short lists; otherwise most nodes in a tight cluster would be unreachable.
        """
        cosines = self._cosines(self.units[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        candidate_vectors = self.units.take(candidates, axis=0)
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :]
        )
        selected = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        top_indices = np.argsort(~selected, axis=1, kind="stable")[:, :limit]
        keep_mask = np.take_along_axis(selected, top_indices, 1) | (
            np.arange(limit) < LINKS_PER_NODE
        )
        return np.where(keep_mask, np.take_along_axis(candidates, top_indices, 1), -1)
