"""Pivot-based Voronoi partitioning of the unit sphere, and the similarity join within one tile of a cell.

Two linked vectors are at most ``radius`` apart. If they lie in different cells, then by the triangle inequality
their distances to the boundary between those cells sum to at most ``radius``, so the closer one is within half the
radius of it. That vector is replicated to the other's cell, and the pair is evaluated only in that cell.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from aislewise.llm.kernels.links import summarize_links
from aislewise.llm.kernels.ragged import to_list_array, to_struct_array
from aislewise.llm.kernels.vectors import to_matrix

# Dot products of unit vectors quantized to this grid are exact in double precision, in any summation order, so cell
# boundaries are deterministic across tasks and retries. The similarity test itself uses the unrounded vectors.
_GRID_SCALE = 2.0**24
_PROBES_PER_STEP = 256


class Pivots:
    """Up to ``count`` sampled pivots, more than two radii apart so that a cluster of near-duplicates has one cell."""

    def __init__(
        self, sample: pa.ChunkedArray, width: int, count: int, min_cosine: float
    ) -> None:
        self.width, self.min_cosine = width, min_cosine
        self.radius = math.sqrt(2 - 2 * min_cosine)
        self._slack = 8 * math.sqrt(width) / _GRID_SCALE
        points = _snap_to_grid(self._directions(sample))
        pivots = []
        while len(points) and len(pivots) < count:
            pivots.append(points[0])
            points = points[1:][
                2 - 2 * (points[1:] @ points[0]) > 4 * self.radius**2 + self._slack
            ]
        self.points = np.array(pivots).reshape(len(pivots), width)

    def place(self, vectors: pa.Array) -> pa.StructArray:
        """Assign each vector to its nearest cell (``home``) and list the cells it is replicated to (``visits``).

        ``is_core`` marks vectors within half the threshold angle of their pivot. Any two core vectors of a cell are
        guaranteed to be linked, so they need no comparison.
        """
        similarity = _snap_to_grid(self._directions(vectors)) @ self.points.T
        home_cells = similarity.argmax(axis=1)
        max_similarity = similarity.max(axis=1)
        sq_norms = np.square(self.points).sum(axis=1)
        pivot_dists = np.sqrt(
            np.maximum(
                sq_norms[home_cells, None]
                + sq_norms
                - 2 * self.points[home_cells] @ self.points.T,
                0,
            )
        )
        replica_mask = (
            max_similarity[:, None] - similarity
            <= pivot_dists * self.radius / 2 + self._slack
        )
        replica_mask[np.arange(len(home_cells)), home_cells] = False
        return to_struct_array(
            home=home_cells,
            is_core=max_similarity
            >= math.sqrt((1 + self.min_cosine) / 2) + self._slack,
            visits=to_list_array(np.nonzero(replica_mask)[1], replica_mask.sum(axis=1)),
        )

    def link(self, members: pa.Table, probes: pa.Table) -> pa.Table:
        """Link a cell's members with its probes, which are its non-core members and the vectors replicated to it."""
        member_vecs = self._directions(members["vector"])
        starts = range(0, max(len(probes), 1), _PROBES_PER_STEP)
        return pa.concat_tables(
            self._link(members, member_vecs, probes.slice(start, _PROBES_PER_STEP))
            for start in starts
        )

    def _link(
        self, members: pa.Table, member_vecs: np.ndarray, probes: pa.Table
    ) -> pa.Table:
        probe_vecs = self._directions(probes["vector"])
        linked = member_vecs @ probe_vecs.T >= self.min_cosine
        matched_idx = np.flatnonzero(linked.any(axis=1))
        members = members.take(matched_idx)
        member_vecs = member_vecs[matched_idx]
        linked = linked[matched_idx]
        if not len(matched_idx):
            return summarize_links(linked, members, probes)
        cell = members["cell"][0].as_py()
        home_cells = probes["home"].to_numpy()
        is_core = members["is_core"].to_numpy()[:, None]
        ids = members["id"].to_numpy()[:, None]
        member_vecs = _snap_to_grid(member_vecs)
        probe_vecs = _snap_to_grid(probe_vecs)
        for home_cell in np.unique(home_cells[linked.any(axis=0)]):
            probe_idx = np.flatnonzero(home_cells == home_cell)
            if home_cell == cell:
                linked[:, probe_idx] &= is_core | (
                    ids < probes["id"].to_numpy()[probe_idx]
                )
            else:
                normal = self.points[cell] - self.points[home_cell]
                margin = (member_vecs @ normal)[:, None] + probe_vecs[
                    probe_idx
                ] @ normal
                linked[:, probe_idx] &= margin >= 0 if home_cell < cell else margin > 0
        return summarize_links(linked, members, probes)

    def _directions(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        points = to_matrix(vectors, self.width)
        points /= np.abs(points).max(axis=1, keepdims=True, initial=0)
        return points / np.linalg.norm(points, axis=1, keepdims=True)


def _snap_to_grid(points: np.ndarray) -> np.ndarray:
    return np.rint(points * _GRID_SCALE) / _GRID_SCALE
