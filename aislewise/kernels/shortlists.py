"""Cart recommendations from a k-way merge of each item's ranked neighbor list."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import Batches, flatten, parent_indices

RECOMMENDATION_SCHEMA = "cart bigint, rank bigint, other int, similarity double"


class NeighborLists(NamedTuple):
    """Neighbor lists in a CSR-style layout.

    ``others`` and ``scores`` hold all entries in rank order. Each list is a contiguous slice of ``places``, which
    indexes into those arrays, and begins at its offset in ``starts``.
    """

    starts: np.ndarray
    places: np.ndarray
    others: np.ndarray
    scores: np.ndarray


def recommend_for_carts(batches: Batches, neighbor_lists: NeighborLists) -> Batches:
    """For rows of ``cart``, ``wanted`` and ``codes``, yield the top distinct items not already in the cart.

    Each cart has one cursor per item's neighbor list, plus one for the zero-similarity fallback list. Cursors skip
    items that are in the cart or already recommended, and the best-ranked cursor supplies the next recommendation.
    """
    stride = len(neighbor_lists.starts)
    n_codes = stride - 1
    for batch in batches:
        cart_ids = batch["cart"].to_numpy()
        limits = batch["wanted"].to_numpy()
        codes, lengths = flatten(batch["codes"])
        excluded_keys = np.sort(parent_indices(lengths) * stride + codes)
        carts = parent_indices(lengths + 1)
        cursors = neighbor_lists.starts[np.insert(codes, np.cumsum(lengths), n_codes)]
        results = []
        while len(carts):
            pending = np.arange(len(carts))
            while len(pending):
                pending = pending[
                    _isin_sorted(
                        excluded_keys,
                        carts[pending] * stride
                        + neighbor_lists.others[
                            neighbor_lists.places[cursors[pending]]
                        ],
                    )
                ]
                cursors[pending] += 1
            cart_starts = np.flatnonzero(np.diff(carts, prepend=-1))
            best = np.minimum.reduceat(neighbor_lists.places[cursors], cart_starts)
            rank = len(results) + 1
            found = (neighbor_lists.others[best] < n_codes) & (
                limits[carts[cart_starts]] >= rank
            )
            matched_carts = carts[cart_starts][found]
            best = best[found]
            results.append(
                (
                    cart_ids[matched_carts],
                    np.full(len(matched_carts), rank),
                    neighbor_lists.others[best],
                    neighbor_lists.scores[best],
                )
            )

            recommended_keys = matched_carts * stride + neighbor_lists.others[best]
            excluded_keys = np.insert(
                excluded_keys,
                np.searchsorted(excluded_keys, recommended_keys),
                recommended_keys,
            )
            is_active = np.isin(carts, matched_carts[limits[matched_carts] > rank])
            carts = carts[is_active]
            cursors = cursors[is_active]
        if results:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))),
                ["cart", "rank", "other", "similarity"],
            )


def build_neighbor_lists(entries: pa.Table, n_codes: int, depth: int) -> NeighborLists:
    """Build neighbor lists from rows of ``code``, ``other``, ``similarity`` and the ``rounded`` similarity sort key.

    A *fallback list* of the first ``depth`` codes with zero similarity is added under the code ``n_codes``. That
    code also ranks last in every list as an end-of-list sentinel.
    """
    n_fallbacks = min(depth, n_codes)
    n_lists = n_codes + 1
    padding_scores = np.r_[np.zeros(n_fallbacks), np.full(n_lists, -1.0)]
    codes = np.r_[
        entries["code"].to_numpy(), np.full(n_fallbacks, n_codes), np.arange(n_lists)
    ]
    neighbors = np.r_[
        entries["other"].to_numpy(), np.arange(n_fallbacks), np.full(n_lists, n_codes)
    ].astype(np.int32)
    scores = np.r_[entries["similarity"].to_numpy(), padding_scores]
    rounded = np.r_[entries["rounded"].to_numpy(), padding_scores]
    ranking = np.lexsort((-scores, neighbors, -rounded))
    positions = np.argsort(codes[ranking], kind="stable")
    starts = np.searchsorted(codes[ranking][positions], np.arange(n_lists))
    return NeighborLists(starts, positions, neighbors[ranking], scores[ranking])


def _isin_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
