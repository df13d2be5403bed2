"""Hill climbing over the section assignments of a bounded working set of items."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PROPOSAL_SCHEMA = "start int, gain bigint, codes array<int>, sections array<int>"


def propose_sections(edges: pa.Table, n_sections: int) -> pa.Table:
    """Swap items between sections until no swap increases within-section co-occurrence.

    Each row of ``edges`` records that item ``code`` in ``section`` co-occurs in ``n`` baskets with item ``other``
    in ``other_section``; ``other`` is -1 for items outside the working set, whose sections are fixed.
    ``start`` 0 begins from the current assignment; any other value seeds a random permutation of it.
    """
    start, code, section, other, other_section, n = (
        edges[name].to_numpy()
        for name in ("start", "code", "section", "other", "other_section", "n")
    )
    codes, first_idx, item_idx = np.unique(code, return_index=True, return_inverse=True)
    is_movable = other >= 0
    pair_counts = np.zeros((len(codes), len(codes)), np.int64)
    pair_counts[item_idx[is_movable], np.searchsorted(codes, other[is_movable])] = n[
        is_movable
    ]
    np.fill_diagonal(pair_counts, 0)
    fixed_counts = np.zeros((len(codes), n_sections), np.int64)
    fixed_counts[item_idx[~is_movable], other_section[~is_movable]] = n[~is_movable]

    current = section[first_idx]
    candidate = (
        np.random.default_rng(start[0]).permutation(current)
        if start[0]
        else current.copy()
    )
    _hill_climb(candidate, pair_counts, fixed_counts)
    gain = _within_section_score(
        candidate, pair_counts, fixed_counts
    ) - _within_section_score(current, pair_counts, fixed_counts)
    return pa.table(
        {"start": start[:1], "gain": [gain], "codes": [codes], "sections": [candidate]}
    )


def _hill_climb(
    sections: np.ndarray, pair_counts: np.ndarray, fixed_counts: np.ndarray
) -> None:
    affinity = (
        fixed_counts
        + pair_counts @ np.eye(fixed_counts.shape[1], dtype=np.int64)[sections]
    )
    while True:
        move_gains = (
            affinity[:, sections]
            - affinity[np.arange(len(sections)), sections][:, None]
        )
        swap_gains = move_gains + move_gains.T - 2 * pair_counts
        a, b = np.unravel_index(swap_gains.argmax(), swap_gains.shape)
        if swap_gains[a, b] <= 0:
            return
        affinity[:, sections[a]] += pair_counts[b] - pair_counts[a]
        affinity[:, sections[b]] += pair_counts[a] - pair_counts[b]
        sections[[a, b]] = sections[[b, a]]


def _within_section_score(
    sections: np.ndarray, pair_counts: np.ndarray, fixed_counts: np.ndarray
) -> int:
    movable_score = pair_counts[sections[:, None] == sections].sum() // 2
    return int(movable_score + fixed_counts[np.arange(len(sections)), sections].sum())
