"""Batched forward, forward-backward and Viterbi algorithms.

Per-element arrays have one row per element, in ``PackedSequences`` order, and one column per state.
"""

from __future__ import annotations

import numpy as np

from aislewise.kernels.batches import element_positions
from aislewise.llm.kernels.ragged import PackedSequences

# Well above the rounding error of float32 scores.
_ROUNDING_TOLERANCE = 0.01
_CACHED_ELEMENTS = 2048


def forward(
    sequences: PackedSequences,
    start: np.ndarray,
    transitions: np.ndarray,
    alphas: np.ndarray,
) -> np.ndarray:
    """Run the scaled forward algorithm and return the scale factors, whose product is a sequence's likelihood.

    On input, ``alphas`` holds each element's emission likelihood per state. It is overwritten in place with the
    filtered probability of each state given the sequence up to that element.
    """
    scales = np.empty((len(alphas), 1), alphas.dtype)
    ones = np.ones((len(start), 1), alphas.dtype)
    prev_alpha = None
    for step in sequences.steps:
        alpha = alphas[step]
        alpha *= (
            start if prev_alpha is None else prev_alpha[: len(alpha)].dot(transitions)
        )
        alpha /= alpha.dot(ones, scales[step])
        prev_alpha = alpha
    return scales[:, 0]


def forward_backward(
    sequences: PackedSequences,
    start: np.ndarray,
    transitions: np.ndarray,
    likelihoods: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the state posteriors, expected transition counts and scale factors.

    ``likelihoods`` is overwritten in place.
    """
    posteriors = likelihoods.copy()
    scales = forward(sequences, start, transitions, posteriors)
    messages = np.divide(likelihoods, scales[:, None], out=likelihoods)
    transitions_t = transitions.T.copy()
    next_messages = messages[:0]
    for step in reversed(sequences.steps):
        current = messages[step]
        non_final = current[: len(next_messages)]
        non_final *= next_messages.dot(transitions_t)
        next_messages = current
    # Only the recursion must be sequential. Chunk the rest, since a few long sequences produce many tiny steps.
    step_sizes = np.array(
        [step.stop - step.start for step in sequences.steps], np.int64
    )
    next_indices = np.arange(len(messages)) + np.repeat(step_sizes, step_sizes)
    is_last = next_indices >= np.repeat(
        np.cumsum(step_sizes) + np.append(step_sizes, 0)[1:], step_sizes
    )
    transition_weights = np.zeros(transitions.shape)
    for offset in range(0, len(messages), _CACHED_ELEMENTS):
        chunk = slice(offset, offset + _CACHED_ELEMENTS)
        next_messages = messages.take(next_indices[chunk], axis=0, mode="clip")
        ends = np.flatnonzero(is_last[chunk])
        next_messages[ends] = 0
        transition_weights += posteriors[chunk].T @ next_messages
        betas = next_messages @ transitions_t
        betas[ends] = 1
        posteriors[chunk] *= betas
    return posteriors, transition_weights * transitions, scales


def viterbi(
    sequences: PackedSequences,
    start: np.ndarray,
    transitions: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Return each element's state on the best path through its sequence. All scores are additive (log space).

    State 0 should be the most common state: decoding is skipped for sequences where no path can beat staying in it.
    """
    sequence_ids = element_positions(
        np.array([step.stop - step.start for step in sequences.steps], np.int64)
    )
    lengths = np.bincount(sequence_ids)
    needs_decoding = np.zeros(len(lengths), bool)
    needs_decoding[
        sequence_ids[
            _max_gain_over_default_state(sequences, start, transitions, scores)
            > -_ROUNDING_TOLERANCE
        ]
    ] = True
    rows = np.flatnonzero(needs_decoding[sequence_ids])
    states = np.zeros(len(scores), np.intp)
    states[rows] = _decode_best_paths(
        PackedSequences(lengths[needs_decoding]),
        start,
        transitions,
        scores.take(rows, axis=0),
    )
    return states


def _max_gain_over_default_state(
    sequences: PackedSequences,
    start: np.ndarray,
    transitions: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score gain over state 0 for a run of other states ending at each element.

    This is the Viterbi recursion with all nonzero states collapsed into one that uses their best transition.
    """
    relative_transitions = transitions - transitions[0, 0]
    state_scores = np.ascontiguousarray(scores.T)
    exit_scores = np.maximum(relative_transitions[1:, 0], 0)
    entry_scores = np.maximum(relative_transitions[0, 1:], start[1:] - start[0])
    extension_scores = (relative_transitions[1:, 1:] - exit_scores[:, None]).max(
        axis=0, initial=-np.inf
    )
    gains, extension_gains = (
        (state_scores[1:] + (transition_scores + exit_scores)[:, None]).max(
            axis=0, initial=-np.inf
        )
        - state_scores[0]
        for transition_scores in (entry_scores, extension_scores)
    )
    for prev_step, step in sequences.moves():
        np.maximum(
            gains[step], gains[prev_step] + extension_gains[step], out=gains[step]
        )
    return gains


def _decode_best_paths(
    sequences: PackedSequences,
    start: np.ndarray,
    transitions: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    path_scores = np.ascontiguousarray(scores.T)
    step_pairs = sequences.moves()
    for first_step in sequences.steps[:1]:
        path_scores[:, first_step] += start[:, None]
    for prev_step, step in step_pairs:
        best_incoming = (path_scores[:, None, prev_step] + transitions[:, :, None]).max(
            axis=0
        )
        # Only score differences matter, so normalize against state 0 to preserve precision on long sequences.
        path_scores[:, step] += best_incoming - best_incoming[0]
    states = path_scores.argmax(axis=0)
    for prev_step, step in reversed(step_pairs):
        states[prev_step] = (
            path_scores[:, prev_step] + transitions.take(states[step], axis=1)
        ).argmax(axis=0)
    return states
