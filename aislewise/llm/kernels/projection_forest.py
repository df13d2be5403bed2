"""Random projection trees for nearest neighbour search: building trees, routing rows to leaves, and reranking."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import Batches, flatten, parent_indices
from aislewise.llm.kernels.ragged import to_list_array
from aislewise.llm.kernels.vectors import (
    top_k_matches,
    matches_to_table,
    to_matrix,
    nearest,
)


class RandomProjectionForest:
    """Trees that split a sample at the median along the line through two random points, down to ``leaf_size`` points.

    Internal nodes are numbered from 0 across all trees. Leaf ``n`` is encoded as node ``~n``. Leaves are numbered in
    depth-first order, so nearby leaf ids correspond to nearby regions.
    """

    def __init__(
        self, sample: np.ndarray, n_trees: int, leaf_size: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        self.width = sample.shape[1]
        self.roots = [0] * n_trees
        self.leaf_sizes = []
        self.leaf_trees = []
        normals, thresholds, children = [], [], []
        for tree in range(n_trees):
            stack = [(sample, self.roots, tree)]
            while stack:
                points, parent, slot = stack.pop()
                plane = (
                    _find_median_hyperplane(points, rng)
                    if len(points) > leaf_size
                    else None
                )
                if plane is None:
                    parent[slot] = ~len(self.leaf_sizes)
                    self.leaf_sizes.append(len(points))
                    self.leaf_trees.append(tree)
                    continue
                parent[slot] = len(normals)
                normals.append(plane[0])
                thresholds.append(plane[1])
                children.append([0, 0])
                is_above = _project(points, plane[0]) > plane[1]
                stack += [
                    (points[is_above], children[-1], 1),
                    (points[~is_above], children[-1], 0),
                ]
        self.normals = np.array(normals).reshape(len(normals), self.width)
        self.cuts = np.array(thresholds)
        self.children = np.array(children, np.int64).reshape(-1, 2)

    def leaves(self, vectors: pa.Array) -> pa.ListArray:
        """Return the leaf id of each vector in each tree."""
        points = to_matrix(vectors, self.width)
        nodes = np.repeat(np.array(self.roots)[:, None], len(points), axis=1)
        for tree_nodes in nodes:
            while len(rows := np.flatnonzero(tree_nodes >= 0)):
                is_above = (
                    _project(points[rows], self.normals[tree_nodes[rows]])
                    > self.cuts[tree_nodes[rows]]
                )
                tree_nodes[rows] = self.children[
                    tree_nodes[rows], is_above.astype(np.intp)
                ]
        return to_list_array(~nodes.T.ravel(), np.full(len(points), len(self.roots)))

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, by total squared distance to the hyperplanes crossed."""
        queue = sorted((0.0, root) for root in self.roots)
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(
                    self.normals[node] @ query[: self.width] - self.cuts[node]
                )
                below, above = self.children[node].tolist()
                node, sibling = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (cost + margin * margin, sibling))
            yield ~node

    def probes(self, queries: pa.Array, n_leaves: int, k: int) -> pa.ListArray:
        """Return each query's best ``n_leaves`` leaves, plus any more needed to guarantee ``k`` other rows."""
        probe_lists = []
        for query in to_matrix(queries, self.width):
            rows_per_tree = [0] * len(self.roots)
            probe_lists.append([])
            for leaf in self.visits(query):
                probe_lists[-1].append(leaf)
                rows_per_tree[self.leaf_trees[leaf]] += self.leaf_sizes[leaf]
                if len(probe_lists[-1]) >= n_leaves and max(rows_per_tree) > k:
                    break
        return pa.array(probe_lists, pa.list_(pa.int32()))


def rerank(rows: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among the rows whose ``leaf`` is one of its ``leaves``."""
    points = to_matrix(rows["vector"], width)
    ids = rows["id"].to_numpy()
    row_leaves = rows["leaf"].to_numpy()
    query_points = to_matrix(queries["vector"], width)
    query_ids = queries["id"].to_numpy()
    probed_leaves, n_probes = flatten(queries["leaves"])
    probe_query_idx = parent_indices(n_probes)
    parts = []
    for leaf in np.intersect1d(row_leaves, probed_leaves):
        query_idx = probe_query_idx[probed_leaves == leaf]
        in_leaf = row_leaves == leaf
        parts += nearest(
            query_points[query_idx],
            query_ids[query_idx],
            points[in_leaf],
            ids[in_leaf],
            k,
        )
    return matches_to_table(top_k_matches(parts, k))


def scan(
    batches: Batches, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> Batches:
    """Find the ``k`` nearest neighbours of a small set of queries by a brute-force scan of one partition."""
    top_k = top_k_matches([], k)
    for batch in batches:
        points = to_matrix(batch["vector"], queries.shape[1])
        top_k = top_k_matches(
            [top_k, *nearest(queries, query_ids, points, batch["id"].to_numpy(), k)], k
        )
    yield from matches_to_table(top_k).to_batches()


def _project(points: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """Compute dot products row by row rather than as a matrix product, so equal vectors always get equal values."""
    return (points * normals).sum(axis=1)


def _find_median_hyperplane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float] | None:
    """Return a unit normal and a threshold in the gap nearest the median, or ``None`` if no split is possible."""
    first, second = points[rng.choice(len(points), 2, replace=False)]
    normal = (
        first - second if (first != second).any() else rng.standard_normal(len(first))
    )
    normal /= np.abs(normal).max()
    normal /= np.linalg.norm(normal)
    projections = np.sort(_project(points, normal))
    midpoints = (projections[1:] + projections[:-1]) / 2
    gaps = np.flatnonzero(projections[1:] > midpoints)
    return (
        (normal, midpoints[gaps[np.abs(gaps + 1 - len(points) / 2).argmin()]])
        if len(gaps)
        else None
    )
