"""A hidden Markov language model, trained by Baum-Welch on a whole corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aislewise.execution import ScratchTable, checkpoint_to_parquet
from aislewise.functions.nulls import zero_if_null
from aislewise.kernels.batches import Batches
from aislewise.llm.batching import sanitize_text
from aislewise.llm.kernels import hmm, shards

# Count and byte-length limits for the frequent tokens that are broadcast with their counts and emissions.
# All other tokens are looked up with a join, which is then free of hot keys. The limits do not affect the model.
SHIPPED_TOKENS = 1 << 18
MAX_BROADCAST_TOKEN_BYTES = 48

_PRIOR_TOKENS = 2000
# Each E-step task outputs counts for every broadcast token, so it should read far more tokens than that.
_TOKENS_PER_TASK = 1 << 23
# Lower row indices in the sharded counts are reserved for the transitions and the alphabet.
_FIRST_JOINED_ROW = 1 << 33
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM over word tokens, with A-Z lowercased and one end token appended to each text.

    States emit symbols. Every token seen at least ``min_count`` times gets its own symbol, with no cap on vocabulary
    size. The remaining tokens (by default those seen once) are used to model out-of-vocabulary words: tokens in the
    same suffix bucket share a symbol and split its probability in proportion to their count plus 0.5. An unseen
    token has a pseudocount of 0.5.

    ``shipped`` holds the broadcast tokens. All others are in the ``joined`` table, with their per-state counts in
    ``state_counts``.
    """

    n_tokens: int
    n_distinct: int
    shipped: pa.Array
    alphabet: hmm.Alphabet
    estimate: hmm.ModelEstimate
    joined: DataFrame
    state_counts: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_states: int = 8,
        n_passes: int = 5,
        min_count: int = 2,
        seed: int = 0,
    ) -> HiddenMarkovModel:
        """Train on every token in ``text``. Null texts are treated as empty, and rows are not deduplicated.

        In each pass, blocks of texts look up the emissions of their tokens and compute expected counts, which are
        summed per shard. With empty input, all symbols are equally likely.
        """
        texts = docs.select(sanitize_text().alias("text"))
        with _shuffle_cleanup_enabled(docs.sparkSession):
            partial_counts = texts.mapInArrow(hmm.token_counts, hmm.COUNT_SCHEMA)
            vocabulary = checkpoint_to_parquet(
                partial_counts.groupBy("token", "ending").agg(F.sum("n").alias("n"))
            )
            n_tokens, n_distinct = vocabulary.agg(
                zero_if_null(F.sum("n")), F.count("*")
            ).first()
            vocabulary = vocabulary.withColumn("key", F.xxhash64("token", F.lit(seed)))
            frequent_tokens = _most_frequent_tokens(
                vocabulary, SHIPPED_TOKENS
            ).toArrow()
            broadcast_tokens = frequent_tokens["token"].combine_chunks()
            alphabet, keys = _build_alphabet(
                vocabulary, frequent_tokens, min_count, seed
            )

            rare_tokens = vocabulary.filter(~_is_frequent_token(frequent_tokens))
            has_own_symbol = F.col("n") >= min_count
            row_id = F.monotonically_increasing_id() + _FIRST_JOINED_ROW
            rare_symbols = checkpoint_to_parquet(
                rare_tokens.filter(has_own_symbol).select(
                    "token", "n", "key", row_id.alias("row")
                )
            )
            blocks = ScratchTable(_encode_texts(texts, broadcast_tokens))
            rare_matches = ScratchTable(_lookup_rare_tokens(blocks.frame, rare_symbols))

            updates = rare_symbols.drop("token").mapInArrow(
                partial(hmm.initial_pieces, n_states=n_states),
                shards.SHARD_UPDATE_SCHEMA,
            )
            state_counts, totals = _sum_shard_updates(updates, n_states)
            counts = hmm.initial_emission_counts(keys, alphabet.masses, n_states)
            estimate = hmm.ModelEstimate(
                hmm.initial_transitions(n_states),
                counts,
                totals + counts.sum(0, np.float64),
                0,
            )
            prior = _PRIOR_TOKENS / (
                n_tokens + 0.5 * (n_distinct + hmm.N_SUFFIX_BUCKETS)
            )
            n_tasks = max(
                docs.sparkSession.sparkContext.defaultParallelism,
                math.ceil(n_tokens / _TOKENS_PER_TASK),
            )
            for _ in range(n_passes):
                previous_counts, enriched_blocks = (
                    state_counts,
                    _join_rare_token_counts(
                        blocks.frame, rare_matches.frame, state_counts.frame, n_states
                    ),
                )
                state_counts, totals = _run_e_step(
                    enriched_blocks.coalesce(n_tasks), alphabet, estimate
                )
                previous_counts.drop()
                transitions, counts = np.split(
                    _collect_first_rows(
                        state_counts.frame, 1 + n_states + len(keys), n_states
                    ),
                    [1 + n_states],
                )
                totals += counts.sum(0, np.float64) + _PRIOR_TOKENS
                estimate = hmm.ModelEstimate(
                    transitions.astype(np.float64) + 1 / n_states, counts, totals, prior
                )
            blocks.drop()
            rare_matches.drop()
        rare_vocabulary = rare_symbols.unionByName(
            rare_tokens.filter(~has_own_symbol), allowMissingColumns=True
        ).select("token", "n", "row")
        return cls(
            n_tokens,
            n_distinct,
            broadcast_tokens,
            alphabet,
            estimate,
            rare_vocabulary,
            state_counts.frame,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row, even with null or duplicate ids.

        ``score`` is the exact log10 probability of the full text, without truncation. ``base_score`` is the same
        under a unigram model with add-0.5 smoothing, and ``n_known`` counts the text's tokens seen in training.
        A null or empty text consists of the end token only. Other columns are ignored.
        """
        with _shuffle_cleanup_enabled(docs.sparkSession):
            blocks = checkpoint_to_parquet(
                _encode_texts(
                    docs.select("doc_id", sanitize_text().alias("text")), self.shipped
                )
            )
            rare_matches = checkpoint_to_parquet(
                _lookup_rare_tokens(blocks, self.joined)
            )
        kernel = partial(hmm.scores, alphabet=self.alphabet, estimate=self.estimate)
        schema = StructType.fromDDL(hmm.SCORE_SCHEMA).add(
            "doc_id", blocks.schema["doc_id"].dataType.elementType
        )
        log_total = math.log10(self.n_tokens + 0.5 * (self.n_distinct + 1))
        base_score = (F.col("log_counts") - F.col("n_tokens") * log_total).alias(
            "base_score"
        )
        return (
            _join_rare_token_counts(
                blocks, rare_matches, self.state_counts, len(self.estimate.totals)
            )
            .mapInArrow(kernel, schema)
            .select("doc_id", "n_tokens", "n_known", base_score, "score")
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once its result is written, so they do not accumulate across passes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _most_frequent_tokens(vocabulary: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent short tokens, prefiltering with a count histogram to keep the sort small."""
    short_tokens = vocabulary.filter(
        F.octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES
    )
    count_bucket = F.floor(8 * F.log2("n"))
    min_bucket = running_total = 0
    for min_bucket, n_tokens in sorted(
        short_tokens.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_tokens) >= size:
            break
    return (
        short_tokens.filter(count_bucket >= min_bucket)
        .orderBy(F.desc("n"), "token")
        .limit(size)
    )


def _is_frequent_token(frequent_tokens: pa.Table) -> Column:
    """Test membership in the result of ``_most_frequent_tokens`` by comparing against its last row."""
    if not len(frequent_tokens):
        return F.lit(False)
    last_count = frequent_tokens["n"][-1].as_py()
    last_token = frequent_tokens["token"][-1].as_py()
    within_cutoff = (F.col("n") > last_count) | (F.col("n") == last_count) & (
        F.col("token") <= last_token
    )
    return within_cutoff & (F.octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES)


def _build_alphabet(
    vocabulary: DataFrame, frequent_tokens: pa.Table, min_count: int, seed: int
) -> tuple[hmm.Alphabet, np.ndarray]:
    """Return the alphabet of suffix buckets and frequent tokens, and a random key for each symbol."""
    mass_by_suffix = (
        vocabulary.filter(F.col("n") < min_count)
        .groupBy("ending")
        .agg(F.sum(F.col("n") + 0.5))
        .toArrow()
    )
    suffix_masses = 0.5 + np.bincount(
        *(column.to_numpy() for column in mass_by_suffix.columns), hmm.N_SUFFIX_BUCKETS
    )
    counts, suffix_buckets, keys = (
        frequent_tokens[name].to_numpy() for name in ("n", "ending", "key")
    )
    has_own_symbol = counts >= min_count
    symbols = np.where(
        has_own_symbol, hmm.N_SUFFIX_BUCKETS + np.arange(len(counts)), suffix_buckets
    )
    alphabet = hmm.Alphabet(
        counts, symbols, np.concatenate([suffix_masses, counts[has_own_symbol] + 0.5])
    )
    return alphabet, np.concatenate(
        [
            np.random.default_rng(seed).integers(1 << 63, size=hmm.N_SUFFIX_BUCKETS),
            keys[has_own_symbol],
        ]
    )


def _encode_texts(texts: DataFrame, shipped: pa.Array) -> DataFrame:
    """Encode the texts with ``hmm.spelt_blocks`` and give each block a unique ``block`` id."""
    schema = StructType.fromDDL(hmm.BLOCK_SCHEMA)
    for field in texts.drop("text").schema:
        schema.add(field.name, ArrayType(field.dataType))
    blocks = texts.mapInArrow(partial(hmm.spelt_blocks, shipped=shipped), schema)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _lookup_rare_tokens(blocks: DataFrame, rare_vocabulary: DataFrame) -> DataFrame:
    """Join each block's rare tokens to ``rare_vocabulary`` and group them by ``shard`` (null if ``row`` is null)."""
    entry = F.struct(
        (F.col("row") % shards.SHARD_ROWS).cast("short").alias("offset"), "place", "n"
    )
    return (
        blocks.select("block", F.posexplode("rare").alias("place", "token"))
        .join(rare_vocabulary, "token")
        .withColumn("shard", F.shiftright("row", shards.SHARD_BITS))
        .repartition("block", "shard")
        .groupBy("block", "shard")
        .agg(F.collect_list(entry).alias("entries"))
        .select("block", "shard", "entries.offset", "entries.place", "entries.n")
        .toDF("block", "shard", "offsets", "places", "counts")
    )


def _join_rare_token_counts(
    blocks: DataFrame, found: DataFrame, state_counts: DataFrame, n_states: int
) -> DataFrame:
    """Join each block to its rare-token matches in ``found`` and their per-state counts, both sorted by shard."""
    lookup_results = (
        state_counts.select("shard", "cells")
        .unionByName(
            found.filter(F.isnotnull("shard")).select("shard", "block", "offsets"),
            allowMissingColumns=True,
        )
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("block"))
        .mapInArrow(
            partial(shards.replies, width=n_states), shards.LOOKUP_RESULT_SCHEMA
        )
    )
    enriched_blocks = blocks.drop("rare")
    for name, df in {"found": found, "replies": lookup_results}.items():
        sorted_entries = F.sort_array(
            F.collect_list(F.struct(*df.drop("block").columns))
        ).alias(name)
        enriched_blocks = enriched_blocks.join(
            df.repartition("block").groupBy("block").agg(sorted_entries).hint("merge"),
            "block",
            "left",
        )
    return enriched_blocks


def _run_e_step(
    enriched_blocks: DataFrame, alphabet: hmm.Alphabet, estimate: hmm.ModelEstimate
) -> tuple[ScratchTable, np.ndarray]:
    """Compute and sum the expected counts for one pass, then destroy the model broadcast to free executor disk."""
    model_broadcast = enriched_blocks.sparkSession.sparkContext.broadcast(
        (vars(alphabet), vars(estimate))
    )

    def kernel(batches: Batches) -> Batches:
        return hmm.compute_expected_counts(
            batches,
            hmm.Alphabet(**model_broadcast.value[0]),
            hmm.ModelEstimate(**model_broadcast.value[1]),
        )

    try:
        return _sum_shard_updates(
            enriched_blocks.mapInArrow(kernel, shards.SHARD_UPDATE_SCHEMA),
            len(estimate.totals),
        )
    finally:
        model_broadcast.destroy()


def _sum_shard_updates(
    updates: DataFrame, n_states: int
) -> tuple[ScratchTable, np.ndarray]:
    """Sum the updates by shard. Return the sharded counts and each state's total over the non-broadcast tokens."""
    sorted_updates = updates.repartition("shard").sortWithinPartitions("shard")
    table = ScratchTable(
        sorted_updates.mapInArrow(
            partial(shards.summed, width=n_states), shards.SHARD_SCHEMA
        )
    )
    rare_token_shards = table.frame.filter(
        F.col("shard") >= _FIRST_JOINED_ROW >> shards.SHARD_BITS
    )
    totals = rare_token_shards.agg(
        *(F.sum(F.col("totals")[state]) for state in range(n_states))
    ).first()
    return table, np.array([total or 0.0 for total in totals])


def _collect_first_rows(
    state_counts: DataFrame, n_rows: int, n_states: int
) -> np.ndarray:
    counts = np.zeros((n_rows, n_states), np.float32)
    for shard, packed, _ in state_counts.filter(
        F.col("shard") <= n_rows >> shards.SHARD_BITS
    ).collect():
        cells = shards.unpack_cells(packed, n_states)
        counts[shard * shards.SHARD_ROWS :][: len(cells)] = cells
    return counts
