"""Aggregate the links found in one tile into one row per linked ID."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LINK_SUMMARY_SCHEMA = "id bigint, n_links bigint, root bigint"


def summarize_links(adjacency: np.ndarray, left: pa.Table, right: pa.Table) -> pa.Table:
    """For each linked ``id``, return its neighbors' total ``copies`` and the minimum ID in its connected component.

    ``adjacency`` is a boolean matrix with one row per row of ``left`` and one column per row of ``right``.
    """
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    adjacency = adjacency[np.ix_(rows, columns)]
    left_ids = left_ids[rows]
    right_ids = right_ids[columns]
    link_counts = [
        adjacency @ right["copies"].to_numpy()[columns],
        left["copies"].to_numpy()[rows] @ adjacency,
    ]

    left_roots = left_ids.copy()
    right_roots = right_ids.copy()
    left_unvisited = np.ones(len(rows), bool)
    right_unvisited = np.ones(len(columns), bool)
    while left_unvisited.any():
        frontier = np.flatnonzero(left_unvisited)[:1]
        left_nodes = []
        right_nodes = []
        while len(frontier):
            left_unvisited[frontier] = False
            neighbors = np.flatnonzero(
                adjacency[frontier].any(axis=0) & right_unvisited
            )
            right_unvisited[neighbors] = False
            left_nodes.extend(frontier)
            right_nodes.extend(neighbors)
            frontier = np.flatnonzero(
                adjacency[:, neighbors].any(axis=1) & left_unvisited
            )
        left_roots[left_nodes] = right_roots[right_nodes] = min(
            left_ids[left_nodes].min(), right_ids[right_nodes].min()
        )
    return pa.table(
        {
            "id": np.concatenate([left_ids, right_ids]),
            "n_links": np.concatenate(link_counts),
            "root": np.concatenate([left_roots, right_roots]),
        }
    )
