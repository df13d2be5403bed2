"""Per-partition token counts, Baum-Welch expected counts and likelihoods for a hidden Markov model (HMM)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.kernels.batches import Batches
from aislewise.llm.kernels import shards
from aislewise.llm.kernels.chains import forward, forward_backward
from aislewise.llm.kernels.ragged import (
    PackedSequences,
    to_list_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slices_by_size,
    sums,
)
from aislewise.llm.kernels.words import GOLDEN_GAMMA, Words, index_in, mix64

END_TOKEN = "\n"
N_SUFFIX_BUCKETS = 2048
COUNT_SCHEMA = "token string, ending int, n bigint"
BLOCK_SCHEMA = (
    "lengths array<bigint>, codes binary, rare array<string>, endings array<int>"
)
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, score double"

_BLOCK_BYTES = 12 << 20
_SPLIT_BYTES = 1 << 19
_MAX_PENDING_COUNTS = 1 << 19
_GROUP_TOKENS = 3 << 17
_CACHED_TOKENS = 2048


class TokenizedTexts:
    """Dictionary-encoded lowercase words, with ``END_TOKEN`` appended to each text.

    ``distinct`` is the dictionary, ``codes`` holds the dictionary indices in text order, and ``counts`` holds the
    number of tokens per text.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_arrays, lengths = [], []
        for chunk in slices_by_size(texts, _SPLIT_BYTES):
            words = Words(pc.ascii_lower(chunk))
            word_arrays.append(words.texts())
            lengths.append(words.counts)
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        lengths = np.concatenate(lengths)
        distinct = encoded.dictionary
        self.distinct = pa.concat_arrays(
            [distinct, pa.array([END_TOKEN], distinct.type)]
        )
        self.codes = np.insert(
            encoded.indices.to_numpy(), np.cumsum(lengths), len(distinct)
        )
        self.counts = lengths + 1

    def endings(self) -> np.ndarray:
        """Return the suffix bucket of each distinct token, computed by hashing its last three bytes."""
        data, offsets = to_byte_buffer(self.distinct)
        suffix_bytes = (
            data[np.maximum(offsets[1:] - i, offsets[:-1])].astype(np.int64) << 8 * i
            for i in (1, 2, 3)
        )
        return (mix64(sum(suffix_bytes)) % N_SUFFIX_BUCKETS).astype(np.int32)


@dataclass(frozen=True)
class Alphabet:
    """Vocabulary broadcast to every task: per-token ``counts`` and ``symbols``, and per-symbol ``masses``."""

    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray


@dataclass(frozen=True)
class HmmParameters:
    """HMM probabilities: ``start[state]``, ``transitions[from, to]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def in_single_precision(self) -> HmmParameters:
        return HmmParameters(
            *(probs.astype(np.float32, copy=False) for probs in vars(self).values())
        )

    def empty_counts(self) -> np.ndarray:
        return np.zeros((1 + len(self.start) + len(self.emissions), len(self.start)))

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, marginalized over all state paths."""
        log_likelihoods = np.empty(len(lengths))
        for bucket, sequences, packed_symbols in _bucket_by_length(symbols, lengths):
            scales = forward(
                sequences,
                self.start,
                self.transitions,
                self.emissions.take(packed_symbols, axis=0),
            )
            log_likelihoods[bucket] = sums(
                np.log10(sequences.restore(scales)), lengths[bucket]
            )
        return log_likelihoods

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the E-step and return the stacked start, transition and emission counts, with one column per state.

        Sequences are never split, regardless of length.
        """
        counts = self.empty_counts()
        n_states = len(self.start)
        start, transitions, emissions = vars(self.in_single_precision()).values()
        for _, sequences, packed_symbols in _bucket_by_length(symbols, lengths):
            posteriors, transition_counts, _ = forward_backward(
                sequences, start, transitions, emissions.take(packed_symbols, axis=0)
            )
            counts[0] += posteriors[sequences.steps[0]].sum(axis=0)
            counts[1 : n_states + 1] += transition_counts
            _scatter_add_rows(counts[n_states + 1 :], packed_symbols, posteriors)
            del posteriors
        return counts


def _bucket_by_length(
    symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, PackedSequences, np.ndarray]]:
    """Yield the sequence indices, packed layout and packed symbols for each bucket of similar-length sequences.

    Bucketing bounds the memory used by a recursion, and only the bucket of longest sequences needs many steps.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)
    for bucket in np.split(
        order, run_starts(lengths_to_offsets(lengths[order])[:-1] // _GROUP_TOKENS)[1:]
    ):
        sequences = PackedSequences(lengths[bucket])
        yield bucket, sequences, symbols[
            concat_ranges(starts[bucket], lengths[bucket])
        ][sequences.index]


def _scatter_add_rows(totals: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values[i]`` to ``totals[rows[i]]`` in place, using a complex view to add two columns at once if possible."""
    dtype = np.float64 if totals.shape[1] % 2 else np.complex128
    flat_totals = totals.view(dtype).reshape(-1)
    width = totals.view(dtype).shape[1]
    columns = np.tile(np.arange(width), _CACHED_TOKENS)
    for offset in range(0, len(rows), _CACHED_TOKENS):
        chunk = slice(offset, offset + _CACHED_TOKENS)
        row_offsets = np.repeat(rows[chunk] * width, width)
        np.add.at(
            flat_totals,
            row_offsets + columns[: len(row_offsets)],
            values[chunk].astype(np.float64).view(dtype).ravel(),
        )


@dataclass(frozen=True)
class ModelEstimate:
    """Model statistics needed by every task.

    ``moves`` holds the start and transition counts, ``counts`` the emission counts of the alphabet's symbols, and
    ``totals`` the per-state emission totals over all symbols. Each emission count is smoothed by ``prior`` times
    its symbol's mass; ``totals`` already includes this smoothing.
    """

    moves: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    prior: float

    def parameters(self, block: EncodedBlock) -> HmmParameters:
        """Run the M-step for the symbols of one block."""
        transitions = self.moves / self.moves.sum(axis=1, keepdims=True)
        counts = np.concatenate(
            [self.counts, shards.unpack_cells(block.cells, len(self.totals))]
        )
        emissions = counts + self.prior * block.masses[:, None]
        emissions /= self.totals
        return HmmParameters(transitions[0], transitions[1:], emissions)


class EncodedBlock:
    """A ``spelt_blocks`` row with its rare-token lookup results (``found``) and shard responses (``replies``).

    Rare tokens with a dedicated symbol are numbered after the alphabet's symbols, in the order of ``rows``.
    """

    def __init__(self, row: pa.StructScalar, alphabet: Alphabet) -> None:
        self.lengths = row["lengths"].values.to_numpy()
        decompressed = pa.decompress(
            row["codes"].as_buffer(), 4 * self.lengths.sum(), "zstd"
        )
        byte_planes = np.frombuffer(decompressed, np.uint8).reshape(4, -1)
        suffix_buckets = row["endings"].values.to_numpy()
        n_broadcast = len(alphabet.counts)
        self.codes = np.stack(list(byte_planes), axis=1).view("<u4")[:, 0]
        self.counts = np.concatenate(
            [alphabet.counts, np.zeros(len(suffix_buckets), np.int64)]
        )
        sharded_codes = [np.empty(0, np.int64)]
        rows = [np.empty(0, np.int64)]
        for lookup in row["found"].values or []:
            codes = n_broadcast + lookup["places"].values.to_numpy()
            self.counts[codes] = lookup["counts"].values.to_numpy()
            if lookup["shard"].is_valid:
                sharded_codes.append(codes)
                rows.append(
                    np.int64(lookup["shard"].as_py() << shards.SHARD_BITS)
                    + lookup["offsets"].values.to_numpy()
                )
        sharded_codes = np.concatenate(sharded_codes)
        self.rows = np.concatenate(rows)
        symbols = np.concatenate([alphabet.symbols, suffix_buckets])
        symbols[sharded_codes] = len(alphabet.masses) + np.arange(len(sharded_codes))
        self.symbols = symbols[self.codes]
        self.masses = np.concatenate(
            [alphabet.masses, self.counts[sharded_codes] + 0.5]
        )
        self.cells = b"".join(
            response["cells"].as_py() for response in row["replies"].values or []
        )


def token_counts(batches: Batches) -> Batches:
    """Yield partial token counts for a partition, pre-aggregated in a fixed-size buffer."""

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by(["token", "ending"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"}).to_batches(1 << 16)

    pending = []
    for batch in batches:
        for texts in slices_by_size(batch["text"], _BLOCK_BYTES):
            tokens = TokenizedTexts(texts)
            columns = [
                tokens.distinct.cast(pa.string()),
                tokens.endings(),
                np.bincount(tokens.codes),
            ]
            pending.append(pa.table(columns, ["token", "ending", "n"]))
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from aggregate_counts(pending)
                pending = []
    if pending:
        yield from aggregate_counts(pending)
    # Python workers are reused across tasks and would otherwise retain this memory through every pass.
    pa.default_memory_pool().release_unused()


def spelt_blocks(batches: Batches, shipped: pa.Array) -> Batches:
    """Encode whole texts into blocks of a few megabytes, one row per block, with other columns collected as lists.

    A token's code is its index in the broadcast vocabulary ``shipped`` concatenated with the block's ``rare``
    tokens. Codes are stored as consecutive byte planes because the high-order planes compress very well.
    """
    for batch in _coalesce_batches(batches, _BLOCK_BYTES // 2):
        passthrough = batch.drop_columns(["text"])
        for texts in slices_by_size(batch["text"], _BLOCK_BYTES):
            tokens = TokenizedTexts(texts)
            vocab_indices = index_in(tokens.distinct, shipped).astype("<i4")
            rare_indices = np.flatnonzero(vocab_indices < 0)
            vocab_indices[rare_indices] = len(shipped) + np.arange(len(rare_indices))
            byte_planes = (
                vocab_indices[tokens.codes].view(np.uint8).reshape(-1, 4).T.copy()
            )
            yield pa.record_batch(
                {
                    "lengths": _to_single_list_array(tokens.counts),
                    "codes": [pa.compress(byte_planes.ravel(), "zstd", asbytes=True)],
                    "rare": _to_single_list_array(
                        tokens.distinct.take(rare_indices).cast(pa.string())
                    ),
                    "endings": _to_single_list_array(tokens.endings()[rare_indices]),
                    **{
                        name: _to_single_list_array(passthrough[name][: len(texts)])
                        for name in passthrough.schema.names
                    },
                }
            )
            passthrough = passthrough.slice(len(texts))
            del tokens, byte_planes
            pa.default_memory_pool().release_unused()


def initial_transitions(n_states: int) -> np.ndarray:
    """Return uniform start probabilities and sticky transitions, which let states specialize within a few passes."""
    uniform = np.full(n_states, 1 / n_states)
    return np.vstack([uniform, 0.95 * np.eye(n_states) + 0.05 * uniform])


def initial_emission_counts(
    keys: np.ndarray, masses: np.ndarray, n_states: int
) -> np.ndarray:
    """Scale masses by Gamma(2) samples to break symmetry between states. Samples depend only on the symbol's key."""
    bits = mix64(
        mix64(keys)[:, None]
        + np.arange(1, n_states + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    samples = -np.log(((bits >> 32) + 0.5) * ((bits & 0xFFFFFFFF) + 0.5) / 2.0**64)
    return (masses[:, None] * samples).astype(np.float32)


def initial_pieces(batches: Batches, n_states: int) -> Batches:
    """Yield ``initial_emission_counts`` as shard updates for tokens that have a ``row`` in the sharded counts."""
    for batch in batches:
        rows, keys, counts = (
            column.to_numpy()
            for column in batch.sort_by("row").select(["row", "key", "n"]).columns
        )
        yield from shards.split_into_shard_updates(
            rows, initial_emission_counts(keys, counts + 0.5, n_states)
        )


def compute_expected_counts(
    batches: Batches, alphabet: Alphabet, estimate: ModelEstimate
) -> Batches:
    """Yield the expected counts of each block as shard updates.

    The leading rows (start, transition and alphabet counts) are shared by all blocks and are pre-aggregated here.
    """
    shared_counts = np.zeros(
        (len(estimate.moves) + len(estimate.counts), len(estimate.totals))
    )
    for row in shards.iter_records(batches):
        block = EncodedBlock(row, alphabet)
        counts = (
            estimate.parameters(block)
            .in_single_precision()
            .expected_counts(block.symbols, block.lengths)
        )
        shared_counts += counts[: len(shared_counts)]
        yield from shards.split_into_shard_updates(
            block.rows, counts[len(shared_counts) :]
        )
        del block, counts
        pa.default_memory_pool().release_unused()
    rows = np.flatnonzero(shared_counts.any(axis=1))
    yield from shards.split_into_shard_updates(rows, shared_counts[rows])


def scores(batches: Batches, alphabet: Alphabet, estimate: ModelEstimate) -> Batches:
    """Yield one score row per text. ``log_counts`` is the sum of log10(count + 0.5) over the text's tokens."""
    for row in shards.iter_records(batches):
        pa.default_memory_pool().release_unused()
        block = EncodedBlock(row, alphabet)
        log_counts = sums(np.log10(block.counts + 0.5)[block.codes], block.lengths)
        log_masses = sums(np.log10(block.masses)[block.symbols], block.lengths)
        log_likelihoods = estimate.parameters(block).log10_likelihoods(
            block.symbols, block.lengths
        )
        yield pa.record_batch(
            {
                "n_tokens": block.lengths,
                "n_known": sums((block.counts > 0)[block.codes], block.lengths),
                "log_counts": log_counts,
                "score": log_likelihoods + log_counts - log_masses,
                "doc_id": row["doc_id"].values,
            }
        )


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Coalesce batches until they reach ``min_bytes``, since each block costs one step per token of its longest text."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(buffered.nbytes for buffered in pending) >= min_bytes:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending = []
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return to_list_array(values, np.array([len(values)]))
