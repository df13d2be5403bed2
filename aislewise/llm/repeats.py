"""Passage-level deduplication: remove long passages that already appear in an earlier document."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint_to_parquet
from aislewise.llm.batching import apply_kernel, sanitize_text
from aislewise.llm.joins import split_by_bloom_filter, with_group_aggregates
from aislewise.llm.kernels import recompression
from aislewise.llm.rows import pack_rows, text_key, unpack_rows

WINDOW_WORDS = 50

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_WINDOW_RANGE_COLS = [*_DOCUMENT_KEYS, "first", "n_windows"]
_FINGERPRINT_COLS = ["high", "low"]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also appears in a document with a smaller id.

    Adds or replaces ``n_words`` (the count before removal) and ``n_removed``. Windows are compared on the original
    input, ignoring whitespace, and the remaining text keeps its formatting. Every input row is returned once. A null
    text stays null and has zero words. Rows with the same id are never deduplicated against each other, and rows
    with a null id are excluded from matching.
    """
    duplicate_ranges = _collect_ranges_per_document(find_repeated_ranges(docs, window))
    candidate_docs, unaffected_docs = split_by_bloom_filter(
        pack_rows(docs, F.col("doc_id").cast("long"), text_key()),
        duplicate_ranges,
        "doc_id",
    )
    rows = candidate_docs.join(duplicate_ranges, _DOCUMENT_KEYS, "left").unionByName(
        unaffected_docs, allowMissingColumns=True
    )
    kernel_input = F.struct(sanitize_text("doc.text").alias("text"), "stretches")
    return_type = "struct<text: string, n_words: bigint, n_removed: bigint>"
    deduplicated = rows.withColumn(
        "cut",
        apply_kernel(
            partial(recompression.cut, window=window), kernel_input, return_type
        ),
    )
    text = F.when(F.col("doc.text").isNotNull(), F.col("cut.text"))
    return unpack_rows(
        deduplicated,
        text=text,
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
    )


def find_repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(doc_id, text_key, first, n_windows)`` for ranges of duplicate windows starting at word ``first``.

    Recompression gives identical windows the same high-level symbol as their anchor, and consecutive windows
    usually share one. Only these *ranges* of windows are shuffled, about ten times fewer rows than windows, and only
    ranges whose anchor occurs in at least two documents are candidates. Candidates are verified by 128-bit
    fingerprints of their words: first as whole ranges, which resolves all exact copies, and then window by window
    where an anchor occurs in different contexts.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_key(), sanitize_text().alias("text")
    ).dropna(subset="doc_id")
    ranges = checkpoint_to_parquet(
        texts.mapInArrow(
            partial(recompression.stretches, window=window),
            recompression.WINDOW_RANGE_SCHEMA,
        )
    )
    min_doc_id = F.min("doc_id")
    is_duplicate = F.col("earliest") < F.col("doc_id")
    candidates = checkpoint_to_parquet(
        with_group_aggregates(
            ranges,
            ["anchor"],
            earliest=min_doc_id,
            latest=F.max("doc_id"),
            least=F.min("low"),
            most=F.max("low"),
        )
        .filter(F.col("earliest") < F.col("latest"))
        .select(
            *_WINDOW_RANGE_COLS,
            *_FINGERPRINT_COLS,
            (F.col("least") != F.col("most")).alias("varied"),
        )
    )
    checked_ranges = checkpoint_to_parquet(
        with_group_aggregates(candidates, _FINGERPRINT_COLS, earliest=min_doc_id).drop(
            *_FINGERPRINT_COLS
        )
    )

    unresolved_ranges = _collect_ranges_per_document(
        checked_ranges.filter(F.col("varied") & ~is_duplicate)
    )
    unresolved_texts = split_by_bloom_filter(texts, unresolved_ranges, "doc_id")[
        0
    ].join(unresolved_ranges, _DOCUMENT_KEYS)
    windows = checkpoint_to_parquet(
        unresolved_texts.mapInArrow(
            partial(recompression.windows, window=window), recompression.WINDOW_SCHEMA
        )
    )
    checked_windows = with_group_aggregates(
        windows, _FINGERPRINT_COLS, earliest=min_doc_id
    ).withColumn("n_windows", F.lit(1))
    return (
        checked_ranges.filter(is_duplicate)
        .select(*_WINDOW_RANGE_COLS)
        .union(checked_windows.filter(is_duplicate).select(*_WINDOW_RANGE_COLS))
    )


def _collect_ranges_per_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's window ranges into one array, whose size is bounded by the length of its text."""
    distinct_ranges = F.collect_set(F.struct("first", "n_windows")).alias("stretches")
    return checkpoint_to_parquet(ranges.groupBy(*_DOCUMENT_KEYS).agg(distinct_ranges))
