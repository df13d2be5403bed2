"""Brute-force reference implementations for computations that have no reference SQL query."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np

from tests.support import fetch_rows


def load_baskets(
    data_dir: str, key_columns: str, where: str = "true"
) -> dict[tuple, set[str]]:
    """Return the distinct purchased items, grouped by the comma-separated ``key_columns``."""
    rows = fetch_rows(
        data_dir,
        f"SELECT {key_columns}, list_distinct(list(item)) FROM purchase_lines WHERE {where} GROUP BY ALL",
    )
    return {tuple(key): set(items) for *key, items in rows}


def build_incidence_matrix(baskets: Iterable[set[str]]) -> tuple[list[str], np.ndarray]:
    """Return the sorted items and a binary matrix with one row per basket and one column per item."""
    baskets = list(baskets)
    items = sorted(set().union(*baskets))
    item_to_column = {item: column for column, item in enumerate(items)}
    matrix = np.zeros((len(baskets), len(items)))
    for row, basket in enumerate(baskets):
        matrix[row, [item_to_column[item] for item in basket]] = 1
    return items, matrix


def cooccurrence_matrix(incidence: np.ndarray) -> np.ndarray:
    """Count the baskets containing each pair of distinct items."""
    cooccurrence = incidence.T @ incidence
    np.fill_diagonal(cooccurrence, 0)
    return cooccurrence


def page_rank(adjacency: np.ndarray, damping: float = 0.85) -> np.ndarray:
    """Compute PageRank by solving the linear system directly."""
    n_nodes = len(adjacency)
    weighted_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        weighted_degree > 0, adjacency / np.maximum(weighted_degree, 1), 1 / n_nodes
    )
    return np.linalg.solve(
        np.eye(n_nodes) - damping * transitions.T,
        np.full(n_nodes, (1 - damping) / n_nodes),
    )


def count_all_subsets(baskets: Iterable[set]) -> Counter:
    """Count the baskets containing each non-empty itemset, keyed by sorted tuple."""
    return Counter(
        subset
        for basket in baskets
        for size in range(len(basket))
        for subset in combinations(sorted(basket), size + 1)
    )


def contains_sequence(events: Iterable[tuple], sequence: Iterable) -> bool:
    """Return whether the ``(item, day)`` events contain the items of ``sequence`` on strictly increasing days."""
    last_match_day = -np.inf
    for target_item in sequence:
        last_match_day = min(
            (
                day
                for item, day in events
                if item == target_item and day > last_match_day
            ),
            default=np.inf,
        )
    return last_match_day < np.inf
