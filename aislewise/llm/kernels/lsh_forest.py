"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005): text signatures and near-duplicate links within a tile."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aislewise.kernels.batches import parent_indices
from aislewise.llm.kernels.links import summarize_links
from aislewise.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sums,
)
from aislewise.llm.kernels.words import GOLDEN_GAMMA, Words, mix64

DIGIT_BYTES = 2

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class LshForest:
    """Links texts whose sets of ``shingle_words``-word shingles have Jaccard similarity of at least ``min_jaccard``.

    Each text has a label of ``depth`` MinHash digits in each of ``n_trees`` prefix trees. ``recall`` is the target
    probability of finding a match at the similarity threshold; recall is much higher for more similar texts.
    """

    min_jaccard: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    n_trees: int = 24
    depth: int = 8

    def __post_init__(self) -> None:
        if (
            not (0 < self.min_jaccard <= 1 and 0 < self.recall < 1)
            or min(self.shingle_words, self.depth) < 1
        ):
            raise ValueError(
                "Similarity and recall must lie between 0 and 1, shingle length and depth above 0"
            )
        if self.miss_rate(1) > 1 - self.recall:
            raise ValueError(
                "Even the shortest prefixes fall short of this recall; use more trees"
            )

    def miss_rate(self, prefix_len: int) -> float:
        """Return the probability that two texts at the threshold do not share a prefix of this length in any tree."""
        return (1 - self.min_jaccard**prefix_len) ** self.n_trees

    @property
    def meeting_prefix(self) -> int:
        """The maximum prefix length that meets the target recall for a single link."""
        return next(
            prefix_len
            for prefix_len in range(self.depth, 0, -1)
            if self.miss_rate(prefix_len) <= 1 - self.recall
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's 128-bit shingle ``digest``, shingle count and MinHash ``labels``, ordered by tree."""
        shingles, counts = self._shingles(texts)
        offsets = lengths_to_offsets(counts)
        hashes = shingles.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.n_trees * self.depth + 1)) | np.uint64(1)
        ).astype(np.uint32)
        starts = offsets[:-1][counts > 0]
        permuted = np.empty_like(hashes)
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        labels = np.zeros((len(texts), len(multipliers)), np.uint16)
        labels[counts > 0] = mix64(np.array(minhashes)).T.astype(np.uint16)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in zip(offsets, offsets[1:])
        ]
        packed = from_byte_buffer(
            labels.ravel(), DIGIT_BYTES * len(multipliers) * np.arange(len(texts) + 1)
        )
        return to_struct_array(
            digest=pa.array(digests, pa.binary()), n_shingles=counts, labels=packed
        )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text."""
        shingles, rows = self._sets(texts)
        return to_list_array(
            shingles[np.argsort(rows)].view(np.int64),
            np.bincount(rows, minlength=len(texts)),
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Find and summarize near-duplicate links between the tile's two blocks, or within its single block."""
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py())
            for side in ("left_block", "right_block")
        )
        adjacency = self._candidates(tile["labels"], left, right)
        if np.array_equal(left, right):
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            adjacency &= (
                self._jaccard(tile["text"].combine_chunks(), left, right)
                >= self.min_jaccard
            )
        id_copies = tile.select(["id", "copies"])
        return summarize_links(adjacency, id_copies.take(left), id_copies.take(right))

    def core(self, block: pa.Table) -> pa.Table:
        """Flag the non-voting texts that are within half the Jaccard distance threshold of the consensus set.

        The consensus set contains the shingles found in a majority of the rows where ``votes`` is true. Jaccard
        distance satisfies the triangle inequality, so any two flagged texts are linked.
        """
        shingles, rows = self._sets(block["text"].combine_chunks())
        is_voter = block["votes"].to_numpy()
        doc_freqs = np.diff(run_starts(shingles), append=len(shingles))
        in_consensus = 2 * sums(is_voter[rows], doc_freqs) > is_voter.sum()
        overlaps = np.bincount(rows, np.repeat(in_consensus, doc_freqs))
        jaccard = overlaps / (np.bincount(rows) + in_consensus.sum() - overlaps)
        return pa.table(
            {"id": block["id"], "is_core": jaccard > (1 + self.min_jaccard) / 2 + 1e-12}
        ).filter(~is_voter)

    def _candidates(
        self, labels: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Find candidate pairs by traversing all tries bottom-up and matching texts that share a node.

        Each text shortens its prefix until it meets the target recall for *all* of its links. More matches imply
        more potential misses, so texts in dense clusters use shorter prefixes than isolated texts.
        """
        nodes = self._trie_nodes(labels)
        candidates = np.zeros((len(left), len(right)), bool)
        active = np.ones(len(labels), bool)
        for prefix_len in range(self.depth, 0, -1):
            level = nodes[prefix_len - 1]
            shares_node = (level[:, left, None] == level[:, None, right]).any(axis=0)
            candidates |= (
                shares_node
                & (active[left, None] | active[right])
                & (left[:, None] != right)
            )
            n_matches = np.zeros(len(labels))
            n_matches[left], n_matches[right] = candidates.sum(axis=1), candidates.sum(
                axis=0
            )
            active &= (
                np.maximum(n_matches, 1) * self.miss_rate(prefix_len) > 1 - self.recall
            )
            if not active.any():
                break
        return candidates

    def _trie_nodes(self, labels: pa.ChunkedArray) -> np.ndarray:
        """Return node IDs indexed by ``[prefix_len - 1, tree, text]``. Each node is a contiguous run of sorted labels."""
        packed = b"".join(labels.to_pylist())
        order = (
            np.frombuffer(packed, f"S{DIGIT_BYTES * self.depth}")
            .reshape(-1, self.n_trees)
            .argsort(axis=0)
        )
        trees = np.arange(self.n_trees)
        digits = np.frombuffer(packed, np.uint16).reshape(-1, self.n_trees, self.depth)[
            order, trees
        ]
        nodes = np.zeros(digits.shape, np.int32)
        nodes[order[1:], trees] = np.logical_or.accumulate(
            digits[1:] != digits[:-1], axis=2
        ).cumsum(axis=0)
        return np.ascontiguousarray(nodes.T)

    def _jaccard(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute exact Jaccard similarities from the incidence matrix of shingles that occur in multiple texts."""
        shingles, rows = self._sets(texts)
        set_sizes = np.bincount(rows, minlength=len(texts))
        doc_freqs = np.diff(run_starts(shingles), append=len(shingles))
        rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]

        overlaps = np.zeros((len(left), len(right)))
        offsets = lengths_to_offsets(doc_freqs)
        chunk_size = max(1, _MATRIX_CELLS // len(texts))
        for start in range(0, len(doc_freqs), chunk_size):
            chunk_freqs = doc_freqs[start : start + chunk_size]
            incidence = np.zeros((len(texts), len(chunk_freqs)), np.float32)
            incidence[
                rows[offsets[start] : offsets[start + len(chunk_freqs)]],
                parent_indices(chunk_freqs),
            ] = 1
            overlaps += incidence[left] @ incidence[right].T
        return overlaps / (set_sizes[left, None] + set_sizes[right] - overlaps)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by shingle hash."""
        shingles, counts = self._shingles(texts)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        rows = parent_indices(counts)[order]
        distinct = run_starts(shingles, rows)
        return shingles[distinct], rows[distinct]

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes in text order and the shingle count per text.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        n_padding = self.shingle_words - 1
        starts = lengths_to_offsets(words.counts + n_padding)
        padded = np.zeros(starts[-1] + n_padding, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        counts = np.maximum(words.counts - n_padding, np.minimum(words.counts, 1))
        return mix64(hashes[concat_ranges(starts[:-1], counts)]), counts
