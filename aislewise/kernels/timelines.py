"""Support counting for prefix extensions in sequential pattern mining of member purchases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import Batches, flatten, rebatch, parent_indices

EXTENSION_SCHEMA = "prefix bigint, code bigint, n_members bigint"

# Events are encoded as ``code * 2**DAY_BITS + day``, where ``day`` counts from an epoch that precedes all dates.
DAY_BITS = 33

_BLOCK_MEMBERS = 1 << 14


def count_extensions(batches: Batches, prefixes: np.ndarray, n_codes: int) -> Batches:
    """For each prefix (a row of codes) and each code, count members who bought the code after the prefix.

    Each input row holds one member's ``events``. It is sufficient to find the earliest match of the prefix and
    check whether the member's last purchase of the code came after it.
    """
    support = np.zeros((len(prefixes), n_codes), np.int64)
    for block in rebatch(batches, _BLOCK_MEMBERS):
        events, lengths = flatten(block["events"])
        if not len(events):
            continue
        unique_days, day_indices = np.unique(
            events & ((1 << DAY_BITS) - 1), return_inverse=True
        )
        shape = (n_codes, len(lengths), len(unique_days))
        event_keys = np.sort(
            np.ravel_multi_index(
                (events >> DAY_BITS, parent_indices(lengths), day_indices), shape
            )
        )
        last_day = np.full(shape[:2], -1, np.min_scalar_type(-len(unique_days) - 1))
        np.maximum.at(
            last_day,
            (events >> DAY_BITS, parent_indices(lengths)),
            day_indices.astype(last_day.dtype),
        )
        last_day_by_member = np.ascontiguousarray(last_day.T)

        initial_state = np.arange(len(lengths)), np.full(
            len(lengths), -1, last_day.dtype
        )
        for prefix_id, prefix in enumerate(prefixes):
            members, match_day = initial_state
            for code in prefix:
                matches = np.flatnonzero(last_day[code].take(members) > match_day)
                members = members[matches]
                search_keys = np.ravel_multi_index(
                    (code, members, match_day[matches] + 1), shape
                )
                match_day = (
                    event_keys[np.searchsorted(event_keys, search_keys)]
                    % len(unique_days)
                ).astype(last_day.dtype)
            support[prefix_id] += np.count_nonzero(
                last_day_by_member[members] > match_day[:, None], axis=0
            )
    prefix_ids, codes = np.nonzero(support)
    yield pa.record_batch(
        {
            "prefix": prefix_ids.copy(),
            "code": codes.copy(),
            "n_members": support[prefix_ids, codes],
        }
    )
