"""A Burkhard-Keller tree of 64-bit fingerprints, built and searched breadth-first."""

from typing import NamedTuple

import numpy as np

from ledgerdock.llm.arrays import concat_ranges

_NUM_DISTANCES = 65


class BKTree(NamedTuple):
    """A BK-tree rooted at node 0. ``edges[n]`` encodes the edge to node ``n + 1`` as ``parent * 65 + distance``.

    Edges are sorted in ascending order, so a node's children within any distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more fingerprints. Duplicates are stored once, and input order doesn't matter."""
        distinct = np.unique(fingerprints)
        values = np.full_like(distinct, distinct[0])
        edges = np.empty(len(distinct) - 1, np.int64)
        pending = distinct[1:]
        parents = np.zeros(len(edges), np.int64)
        size = 1
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + hamming_distance(
                pending, values[parents]
            )
            new_edges, first_idx, edge_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            (
                values[size : size + len(new_edges)],
                edges[size - 1 : size - 1 + len(new_edges)],
            ) = (pending[first_idx], new_edges)
            pending = np.delete(pending, first_idx)
            parents = np.delete(size + edge_idx, first_idx)
            size += len(new_edges)
        return cls(values, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance ``radius``.

        By the triangle inequality, only edges within ``radius`` of the query's distance to a node can lead to a match.
        """
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        while len(query_idx):
            distance = hamming_distance(queries[query_idx], self.values[node_idx])
            matches.append(np.stack((query_idx, node_idx))[:, distance <= radius])
            low = self.edges.searchsorted(
                node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            high = self.edges.searchsorted(
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            )
            query_idx = query_idx.repeat(high - low)
            node_idx = concat_ranges(low + 1, high - low)
        return tuple(np.concatenate(matches, axis=1))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
