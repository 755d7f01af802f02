"""One shard of a vector index: a bulk-loaded M-tree (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so every vector is augmented with an extra component that gives all of
them the same norm (Bachrach et al., 2014). Queries are augmented with a zero, so a larger inner product means
a smaller Euclidean distance. Distances are only used for pruning, with a margin; scores are exact integers.
"""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_SCORE = -(2**63) + 1
# The rounding error of a distance is far smaller than this fraction of the vector norms.
_MARGIN = 1e-6


class Page(NamedTuple):
    """An M-tree node. Leaf entries are vectors; internal entries are child pivots with their covering radii.

    ``targets`` holds the vector ids, or the page numbers of the children. ``lifts`` is the extra
    component. ``parent_distances`` are measured to this page's pivot in its parent.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_pages(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load an M-tree from integer vectors and return its pages, with the root last."""
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    lifts = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack([vectors, lifts])
    pages = []
    rng = np.random.default_rng(0)

    def distances(rows: np.ndarray, pivot: int | None) -> np.ndarray:
        return (
            np.zeros(len(rows))
            if pivot is None
            else np.linalg.norm(points[rows] - points[pivot], axis=1)
        )

    def cluster(rows: np.ndarray) -> list[np.ndarray]:
        """Cluster rows around sampled seeds. If one seed dominates, as with duplicates, split by distance to it."""
        seeds = rng.choice(
            rows, min(page_size, math.ceil(2 * len(rows) / page_size)), replace=False
        )
        nearest = np.argmax(points[rows] @ points[seeds].T, axis=1)
        sizes = np.bincount(nearest)
        if sizes.max() > 0.9 * len(rows):
            return np.array_split(
                rows[np.argsort(distances(rows, seeds[sizes.argmax()]))], len(seeds)
            )
        return [rows[nearest == seed] for seed in np.flatnonzero(sizes)]

    def build_subtree(rows: np.ndarray, pivot: int | None) -> int:
        if len(rows) <= page_size:
            pages.append(
                Page(
                    True,
                    ids[rows],
                    vectors[rows],
                    lifts[rows],
                    np.zeros(len(rows)),
                    distances(rows, pivot),
                )
            )
        else:
            groups = cluster(rows)
            pivots = np.array(
                [
                    group[np.argmax(points[group] @ points[group].sum(axis=0))]
                    for group in groups
                ]
            )
            children = np.array(list(map(build_subtree, groups, pivots)))
            radii = np.array(
                [
                    group_distances.max()
                    for group_distances in map(distances, groups, pivots)
                ]
            )
            pages.append(
                Page(
                    False,
                    children,
                    vectors[pivots],
                    lifts[pivots],
                    radii,
                    distances(pivots, pivot),
                )
            )
        return len(pages) - 1

    build_subtree(np.argsort(ids, kind="stable"), None)
    return pages


class BestFirstSearch:
    """Best-first top-k search for a batch of queries that visit each page together.

    ``scores`` and ``ids`` hold each query's current top ``k``, best first, with ``NO_SCORE`` in unused
    slots. ``computed`` counts the distance computations that were not pruned.
    """

    def __init__(
        self, pages: Sequence[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self.pages = pages
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._points = queries.astype(np.float64)
        common_squared_norm = (
            np.square(pages[-1].vectors[0], dtype=np.float64).sum()
            + pages[-1].lifts[0] ** 2
        )
        self._squares = np.square(self._points).sum(axis=1) + common_squared_norm
        self._reach = np.full(len(queries), np.inf)

    def run(self) -> None:
        """Visit pages in order of their minimum lower bound, skipping queries whose results a page cannot improve."""
        all_rows = np.arange(len(self.queries))
        zeros = np.zeros(len(all_rows))
        queue = [(0.0, len(self.pages) - 1, all_rows, zeros, zeros)]
        while queue:
            _, page_number, rows, bounds, pivot_distances = heapq.heappop(queue)
            page = self.pages[page_number]
            is_active = bounds <= self._reach[rows]
            rows = rows[is_active]
            pivot_distances = pivot_distances[is_active]
            # Prune entries by the triangle inequality on stored distances before computing any new ones.
            unpruned = (
                np.abs(pivot_distances[:, None] - page.parent_distances) - page.radii
                <= self._reach[rows, None]
            )
            rows = rows[unpruned.any(axis=1)]
            entries = np.flatnonzero(unpruned.any(axis=0))
            distances = self._distances(
                rows[:, None],
                self._points[rows] @ page.vectors[entries].T.astype(np.float64),
            )
            self.computed += distances.size
            bounds = distances - page.radii[entries]
            in_range = bounds <= self._reach[rows, None]
            if page.is_leaf:
                candidate_rows, candidate_entries = np.nonzero(in_range)
                self._offer(rows[candidate_rows], page, entries[candidate_entries])
                continue
            for column in np.flatnonzero(in_range.any(axis=0)):
                mask = in_range[:, column]
                child = (
                    page.targets[entries[column]],
                    rows[mask],
                    bounds[mask, column],
                    distances[mask, column],
                )
                heapq.heappush(queue, (bounds[mask, column].min(), *child))

    def _distances(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[rows] - 2.0 * scores, 0))

    def _offer(self, rows: np.ndarray, leaf: Page, entries: np.ndarray) -> None:
        """Score entries exactly and merge them into each query's top k, breaking ties by the smaller id."""
        not_self = leaf.targets[entries] != self.query_ids[rows]
        rows, entries = rows[not_self], entries[not_self]
        updated_rows = np.unique(rows)
        query_rows = np.append(np.repeat(updated_rows, self.k), rows)
        scores = np.append(
            self.scores[updated_rows],
            np.einsum("ij,ij->i", self.queries[rows], leaf.vectors[entries]),
        )
        ids = np.append(self.ids[updated_rows], leaf.targets[entries])
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = scores[top_k], ids[top_k]
        full = updated_rows[self.scores[updated_rows, -1] != NO_SCORE]
        self._reach[full] = self._distances(
            full, self.scores[full, -1]
        ) + _MARGIN * np.sqrt(self._squares[full])
