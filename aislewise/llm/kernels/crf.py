"""Linear-chain conditional random field (CRF) for tagging the words in each line."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from aislewise.kernels.batches import parent_indices
from aislewise.llm.kernels.chains import forward_backward, viterbi
from aislewise.llm.kernels.ragged import PackedSequences
from aislewise.llm.kernels.word_shapes import plain, shape_features
from aislewise.llm.kernels.words import Words

Span = tuple[str, int, int]
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SEPARATORS = b'="<>'
_CONTEXT_RADIUS = 2
_MIN_CUE_COUNT = 4
_FORBIDDEN_SCORE = -50.0


class LineFeatures:
    """Word features for a batch of texts, with one sequence per line.

    Words with identical features share a *shape*. ``features`` has one row per shape, plus a final row of zeros
    that pads line boundaries. ``contexts`` holds, for each context window offset, the shape ID of each word's
    neighbor at that offset.
    """

    def __init__(self, texts: pa.Array, cues: pa.Array) -> None:
        self.words = Words(texts, _SEPARATORS)
        distinct_words, codes = self.words.distinct()
        features = shape_features(distinct_words, cues)
        _, unique_indices, shape_ids = np.unique(
            features.sum(axis=1), return_index=True, return_inverse=True
        )
        self.features = np.pad(features[unique_indices], ((0, 1), (0, 0)))

        lengths = np.diff(
            np.searchsorted(self.words.starts, np.flatnonzero(self.words.data == 10)),
            prepend=0,
        )
        lengths = lengths[lengths > 0]
        self.chains = PackedSequences(lengths)
        positions = np.arange(len(codes)) + _CONTEXT_RADIUS * parent_indices(lengths)
        padded_shape_ids = np.full(
            len(codes) + _CONTEXT_RADIUS * (len(lengths) + 2), len(unique_indices)
        )
        padded_shape_ids[positions + _CONTEXT_RADIUS] = shape_ids[codes]
        positions = positions[self.chains.index]
        self.contexts = [
            padded_shape_ids[offset:].take(positions)
            for offset in range(2 * _CONTEXT_RADIUS + 1)
        ]


class CrfTagger:
    """CRF span tagger with BIO labels: 0 is outside, and span kind ``k`` uses ``2k + 1`` (B) and ``2k + 2`` (I)."""

    def __init__(
        self,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        n_steps: int,
        l2_penalty: float,
    ) -> None:
        """Fit the model by maximizing the L2-regularized conditional log-likelihood of the labeled spans."""
        text_array = pa.array(texts, pa.string())
        distinct_words, codes = Words(text_array, _SEPARATORS).distinct()
        word_counts = plain(distinct_words).take(codes).value_counts()
        self.cues = word_counts.field("values").filter(
            word_counts.field("counts").to_numpy() >= _MIN_CUE_COUNT
        )
        self.kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        lines = LineFeatures(text_array, self.cues)
        self.names = np.unique(lines.features)

        n_labels = 2 * len(self.kinds) + 1
        # The last weight row stays zero for unseen features. The last transition row holds the start scores.
        self.weights = np.zeros(
            (len(lines.contexts), len(self.names) + 1, n_labels), np.float32
        )
        self.moves = np.zeros((n_labels + 1, n_labels), np.float32)
        from_label, to_label = np.indices(self.moves.shape)
        is_forbidden = (
            (to_label > 0)
            & (to_label % 2 == 0)
            & (from_label != to_label)
            & (from_label != to_label - 1)
        )
        self.barred = np.where(is_forbidden, _FORBIDDEN_SCORE, 0).astype(np.float32)
        if len(lines.words):
            self._train(
                lines,
                self._labels(lines.words, texts, spans)[lines.chains.index],
                n_steps,
                l2_penalty,
            )

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return ``(row, kind, start, end)`` for each Viterbi-decoded span, in order, with code point offsets."""
        lines = LineFeatures(texts, self.cues)
        transitions = self.moves + self.barred
        labels = lines.chains.restore(
            viterbi(
                lines.chains, transitions[-1], transitions[:-1], self._scores(lines)
            )
        )
        words = lines.words
        first_words = np.flatnonzero(labels % 2)
        boundaries = np.append(
            np.flatnonzero((labels == 0) | (labels % 2 == 1)), len(labels)
        )
        last_words = (
            boundaries[np.searchsorted(boundaries, first_words, side="right")] - 1
        )
        continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
        rows = (
            np.searchsorted(words.offsets, words.starts[first_words], side="right") - 1
        )
        text_offsets, starts, ends = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (
                words.offsets[rows],
                words.starts[first_words],
                words.ends[last_words],
            )
        )
        kinds = [self.kinds[label // 2] for label in labels[first_words]]
        return zip(
            rows.tolist(),
            kinds,
            (starts - text_offsets).tolist(),
            (ends - text_offsets).tolist(),
        )

    def _feature_rows(self, lines: LineFeatures) -> np.ndarray:
        rows = np.minimum(
            np.searchsorted(self.names, lines.features), len(self.names) - 1
        )
        return np.where(self.names[rows] == lines.features, rows, len(self.names))

    def _scores(self, lines: LineFeatures) -> np.ndarray:
        scores = np.zeros((len(lines.words), self.moves.shape[1]), np.float32)
        for shape_scores, context in zip(
            self.weights[:, self._feature_rows(lines)].sum(axis=2), lines.contexts
        ):
            scores += shape_scores.take(context, axis=0)
        return scores

    def _labels(
        self, words: Words, texts: Sequence[str], spans: Sequence[Sequence[Span]]
    ) -> np.ndarray:
        labels = np.zeros(len(words), np.intp)
        for offset, text, text_spans in zip(words.offsets, texts, spans):
            for kind, start, end in text_spans:
                first_word = np.searchsorted(
                    words.ends, offset + len(text[:start].encode()), side="right"
                )
                span_labels = labels[
                    first_word : np.searchsorted(
                        words.starts, offset + len(text[:end].encode())
                    )
                ]
                span_labels[:] = 2 * self.kinds.index(kind) + 2
                span_labels[:1] -= 1
        return labels

    def _train(
        self, lines: LineFeatures, labels: np.ndarray, n_steps: int, l2_penalty: float
    ) -> None:
        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            self.weights.flat, self.moves.flat = (
                params[: self.weights.size],
                params[self.weights.size :],
            )
            loss, grad = self._loss(lines, labels)
            return loss + l2_penalty * params @ params / 2, grad + l2_penalty * params

        objective(
            _minimize_lbfgs(
                objective, np.zeros(self.weights.size + self.moves.size), n_steps
            )
        )

    def _loss(
        self, lines: LineFeatures, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (expected minus observed feature and transition counts)."""
        scores = self._scores(lines).astype(np.float64)
        transitions = (self.moves + self.barred).astype(np.float64)
        scores -= scores.max(axis=1, keepdims=True)
        score_grad, transition_grad, scales = forward_backward(
            lines.chains,
            np.exp(transitions[-1]),
            np.exp(transitions[:-1]),
            np.exp(scores),
        )
        transition_grad = np.vstack(
            [transition_grad, score_grad[lines.chains.steps[0]].sum(axis=0)]
        )
        word_indices = np.arange(len(labels))
        prev_labels = np.full(len(labels), -1)
        for prev_step, step in lines.chains.moves():
            prev_labels[step] = labels[prev_step]
        loss = (
            np.log(scales).sum()
            - scores[word_indices, labels].sum()
            - transitions[prev_labels, labels].sum()
        )
        score_grad[word_indices, labels] -= 1
        np.subtract.at(transition_grad, (prev_labels, labels), 1)

        weight_grad = np.zeros(self.weights.shape)
        rows = self._feature_rows(lines)
        for label, word_grad in enumerate(np.ascontiguousarray(score_grad.T)):
            for context_grad, context in zip(weight_grad, lines.contexts):
                shape_grad = np.bincount(context, word_grad, len(rows))
                context_grad[:, label] = np.bincount(
                    rows.ravel(), shape_grad.repeat(rows.shape[1]), len(context_grad)
                )
        return loss, np.concatenate([weight_grad.ravel(), transition_grad.ravel()])


def _minimize_lbfgs(
    objective: Objective, params: np.ndarray, n_steps: int
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    scale = 1 / (np.linalg.norm(grad) + 1)
    for _ in range(n_steps):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= scale
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
        for _ in range(20):
            new_loss, new_grad = objective(params + direction)
            if new_loss < loss + 1e-4 * grad @ direction:
                break
            direction /= 2
        else:
            break
        if direction @ (grad_diff := new_grad - grad) > 0:
            history.append((direction, grad_diff))
            scale = direction @ grad_diff / (grad_diff @ grad_diff)
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params
