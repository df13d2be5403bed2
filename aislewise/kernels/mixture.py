"""Sufficient statistics and recommendations for a mixture model over member baskets.

Each batch has ``member_id``, ``codes``, and then one log-likelihood column per mixture component. ``odds`` is a shard
of the model, with one row per item code starting at ``first``, holding the item's probability under each component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import Batches, flatten, rebatch, parent_indices

RECOMMENDATION_SCHEMA = "member_id bigint, code int, score double"

# Items are weighted by 1 / (1 + basket size / this value), so that an outlier with a huge basket, such as a shared
# store card, cannot dominate a component.
_HALF_WEIGHT_SIZE = 30
_BLOCK_MEMBERS = 1 << 13
_CODES_PER_STEP = 64


def component_column_names(n_components: int) -> list[str]:
    return [f"taste_{index}" for index in range(n_components)]


def add_evidence(batches: Batches, first: int, odds: np.ndarray) -> Batches:
    """Add the log-probabilities of each basket's items in this shard to its per-component log-likelihoods."""
    log_probs = np.log(odds).T
    for batch in batches:
        codes, member_idx = _purchases_in_code_range(batch, first, len(odds))
        increments = (
            np.bincount(member_idx, column[codes], len(batch)) for column in log_probs
        )
        log_likelihoods = [
            current.to_numpy() + increment
            for current, increment in zip(batch.columns[2:], increments)
        ]
        yield pa.record_batch(
            [*batch.columns[:2], *log_likelihoods], batch.schema.names
        )


def expected_mass(batches: Batches) -> Batches:
    """Run the E-step: sum the baskets' size-weighted posteriors per item and component."""
    for block in rebatch(batches, 8 * _BLOCK_MEMBERS):
        codes, lengths = flatten(block["codes"])
        weighted_posteriors, member_idx = _component_posteriors(block) / (
            1 + lengths / _HALF_WEIGHT_SIZE
        )[:, None], parent_indices(lengths)
        unique_codes, inverse_idx = np.unique(codes, return_inverse=True)
        expected_counts = [
            np.bincount(inverse_idx, weights[member_idx])
            for weights in weighted_posteriors.T
        ]
        yield pa.record_batch(
            [unique_codes.astype(np.int32), *expected_counts],
            ["code", *component_column_names(len(expected_counts))],
        )


def best_unbought(
    batches: Batches, first: int, odds: np.ndarray, wanted: int
) -> Batches:
    """Yield each member's top ``wanted`` items in this shard by probability, excluding items already purchased.

    Codes are ordered by descending popularity and scored in chunks. Scoring stops early for a member once an
    upper bound over all components shows that no remaining item can outscore their current top items.
    """
    suffix_max_probs = np.maximum.accumulate(odds[::-1])[::-1]
    for block in rebatch(batches, _BLOCK_MEMBERS):
        posteriors, (codes, member_idx) = _component_posteriors(
            block
        ), _purchases_in_code_range(block, first, len(odds))
        top_codes = np.zeros((len(block), wanted), np.int32)
        top_scores = np.full((len(block), wanted), -1.0)
        active_members = np.arange(len(block))
        for start in range(0, len(odds), _CODES_PER_STEP):
            active_members = active_members[
                top_scores[active_members, -1]
                < posteriors[active_members] @ suffix_max_probs[start]
            ]
            if not len(active_members):
                break
            chunk_codes = np.arange(start, min(start + _CODES_PER_STEP, len(odds)))
            chunk_scores = posteriors[active_members] @ odds[chunk_codes].T
            is_remaining = (codes >= start) & np.isin(member_idx, active_members)
            codes = codes[is_remaining]
            member_idx = member_idx[is_remaining]
            in_chunk = codes <= chunk_codes[-1]
            chunk_scores[
                np.searchsorted(active_members, member_idx[in_chunk]),
                codes[in_chunk] - start,
            ] = -1

            candidate_scores = np.hstack([top_scores[active_members], chunk_scores])
            candidate_codes = np.hstack(
                [
                    top_codes[active_members],
                    np.tile(chunk_codes, (len(active_members), 1)),
                ]
            )
            top_idx = np.argsort(-candidate_scores, axis=1, kind="stable")[:, :wanted]
            top_scores[active_members] = np.take_along_axis(
                candidate_scores, top_idx, axis=1
            )
            top_codes[active_members] = np.take_along_axis(
                candidate_codes, top_idx, axis=1
            )
        rows, ranks = np.nonzero(top_scores >= 0)
        member_ids = block["member_id"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "member_id": member_ids,
                "code": first + top_codes[rows, ranks],
                "score": top_scores[rows, ranks],
            }
        )


def _purchases_in_code_range(
    members: pa.RecordBatch | pa.Table, first: int, n_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the purchased codes within a shard, as offsets from ``first``, and the member row index of each."""
    codes, lengths = flatten(members["codes"])
    in_range = (codes >= first) & (codes < first + n_codes)
    return codes[in_range] - first, parent_indices(lengths)[in_range]


def _component_posteriors(members: pa.Table) -> np.ndarray:
    """Return the posterior probability of each component for each basket."""
    log_likelihoods = np.column_stack(
        [column.to_numpy() for column in members.columns[2:]]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)
