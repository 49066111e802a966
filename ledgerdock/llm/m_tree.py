"""An M-tree for exact maximum inner product search (MIPS).

The tree is from Ciaccia et al., "M-tree: An Efficient Access Method for Similarity Search in Metric Spaces" (1997).
The inner product is not a metric, so each vector is augmented with a component that raises its norm to the maximum
norm M, and each query is padded with a zero. Then distance^2 = |query|^2 + M^2 - 2 * inner product, so the nearest
neighbour has the highest score. Distances are used only for pruning, with a tolerance for rounding error. Results are
ranked by the inner products themselves.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEAF_ENTRIES = 128
ROUTING_ENTRIES = 16

# Square roots of rounded differences have an error of up to 1e-8 relative to the norms involved.
_MARGIN = 1e-6
_NO_ID = np.iinfo(np.int64).max


class Page(NamedTuple):
    """A tree node. Leaf entries reference vector ids; routing entries reference the child pages their radii cover."""

    is_leaf: bool
    refs: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> list[Page]:
    """Bulk-load a balanced tree of one or more vectors. Page 0 is the root."""
    squared_norms = np.square(vectors).sum(axis=1)
    points = np.column_stack((vectors, np.sqrt(squared_norms.max() - squared_norms)))
    pages = []
    subtrees = [(np.arange(len(ids)), np.zeros(points.shape[1]))]
    for indices, parent in subtrees:
        if len(indices) <= LEAF_ENTRIES:
            leaf_points = points[indices]
            pages.append(
                Page(
                    True,
                    ids[indices],
                    leaf_points,
                    np.zeros(len(indices)),
                    _distances(leaf_points, parent),
                )
            )
            continue
        groups = [indices]
        while len(groups) < ROUTING_ENTRIES and len(groups[0]) > LEAF_ENTRIES:
            groups = [
                half
                for group in groups
                for half in _split_balanced(group, points[group])
            ]
        centres = np.array([_nearest_to_centroid(points[group]) for group in groups])
        radii = np.array(
            [
                _distances(points[group], centre).max()
                for group, centre in zip(groups, centres)
            ]
        )
        pages.append(
            Page(
                False,
                len(subtrees) + np.arange(len(groups)),
                centres,
                radii,
                _distances(centres, parent),
            )
        )
        subtrees += zip(groups, centres)
    return pages


class TopKSearch:
    """Tracks the running top ``k`` candidates for a batch of queries that traverse the tree together.

    ``scores`` and ``ids`` have one row per query, sorted by descending score. Unfilled slots score negative infinity.
    ``computed`` counts the inner products evaluated.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = np.column_stack((queries, np.zeros(len(queries))))
        self._squares = np.square(queries).sum(axis=1)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.computed = 0

    def visit(self, pages: Sequence[Page]) -> None:
        """Update the top k with a best-first search of one tree, ordering pages by their distance lower bound."""
        squared_norm_sums = self._squares + np.square(pages[0].points[0]).sum()
        margins = _MARGIN * np.sqrt(squared_norm_sums)
        # The root's parent is the origin.
        heap = [
            (0.0, 0, np.arange(len(squared_norm_sums)), np.sqrt(self._squares), np.inf)
        ]
        while heap:
            _, page_id, active, parent_dist, radius = heapq.heappop(heap)
            page = pages[page_id]
            search_radii = (
                np.sqrt(
                    np.maximum(
                        squared_norm_sums[active] - 2 * self.scores[active, -1], 0
                    )
                )
                + margins[active]
            )
            # Prune by the triangle inequality: stored distances give lower bounds without computing new distances.
            is_candidate = (
                np.abs(parent_dist[:, None] - page.parent_distances)
                <= search_radii[:, None] + page.radii
            )
            is_candidate[parent_dist - radius > search_radii] = False
            query_mask = is_candidate.any(axis=1)
            entry_mask = is_candidate.any(axis=0)
            active = active[query_mask]
            search_radii = search_radii[query_mask]
            products = self._queries[active] @ page.points[entry_mask].T
            self.computed += products.size
            if page.is_leaf:
                self._admit(active, page.refs[entry_mask], products)
                continue
            distances = np.sqrt(
                np.maximum(squared_norm_sums[active, None] - 2 * products, 0)
            )
            for child, child_radius, child_dist in zip(
                page.refs[entry_mask].tolist(), page.radii[entry_mask], distances.T
            ):
                if (in_range := child_dist - child_radius <= search_radii).any():
                    heapq.heappush(
                        heap,
                        (
                            child_dist.min() - child_radius,
                            child,
                            active[in_range],
                            child_dist[in_range],
                            child_radius,
                        ),
                    )

    def _admit(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates that outrank a query's k-th result into its top k, excluding self-matches."""
        k = self.ids.shape[1]
        is_candidate = scores >= self.scores[active, -1:]
        if is_candidate.sum() > 2 * k * len(active):
            # Only the leaf's top k + 1 scores can qualify. The extra one allows for a self-match.
            is_candidate &= (
                scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
            )
        row, entry = is_candidate.nonzero()
        query = active[row]
        ids = ids[entry]
        scores = scores[row, entry]
        is_better = (
            (scores > self.scores[query, -1]) | (ids < self.ids[query, -1])
        ) & (ids != self._query_ids[query])
        updated_queries = np.unique(query[is_better])
        query = np.concatenate((updated_queries.repeat(k), query[is_better]))
        ids = np.append(self.ids[updated_queries], ids[is_better])
        scores = np.append(self.scores[updated_queries], scores[is_better])
        order = np.lexsort((ids, -scores, query))
        top_k = order[
            query[order].searchsorted(updated_queries)[:, None] + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _nearest_to_centroid(points: np.ndarray) -> np.ndarray:
    return points[_distances(points, points.mean(axis=0)).argmin()]


def _split_balanced(indices: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """Split in half by projection onto the axis between two distant pivots. Even identical points split evenly."""
    pivot_a = points[_distances(points, points[0]).argmax()]
    pivot_b = points[_distances(points, pivot_a).argmax()]
    return np.array_split(
        indices[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
    )
