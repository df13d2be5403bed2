"""Exact frequent itemset mining using count distribution (Agrawal and Shafer, 1996).

1. A scan without a large shuffle finds the *leading* items, those with enough lines to be frequent.
2. The only large shuffle encodes the baskets as bitmasks over the leading items. A basket takes a few words
   regardless of its line count, so house cards and trade accounts do not cause skew.
3. Each task converts its baskets into blocks of per-item bitmaps, which are checkpointed.
4. Candidates of increasing size are broadcast in batches, every task counts them on its own blocks, and
   Spark sums the partial counts. Baskets are never shuffled again.

The numbers of leading items and frequent itemsets depend on the support threshold, not on the number of baskets,
and both are checked against a limit. Beyond it, mining falls back to ``pattern_growth``, which gives the same
result and keeps the itemsets distributed too, at the cost of one extra shuffle per itemset size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import BasketModel
from aislewise.execution import (
    checkpoint,
    checkpoint_with,
    run_concurrently,
    get_shuffle_partitions,
)
from aislewise.operators.basket_bitmaps import BasketBitmaps, Candidate
from aislewise.operators.baskets import baskets
from aislewise.operators.containment import join_contained_sets
from aislewise.operators.cooccurrence import Cooccurrence
from aislewise.operators.leading_items import (
    DEFAULT_SEGMENT,
    LeadingItems,
    SearchTooLargeError,
)
from aislewise.operators.pattern_growth import grow_itemsets
from aislewise.sources.tables import create_local_table

log = logging.getLogger(__name__)

ITEMSET_DDL = "items array<string>, freq bigint"

# The planner estimates an array's size as one element, so it would auto-broadcast the many rules of a large result.
_MAX_BROADCAST_SETS = 10_000


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets as rows of sorted ``items`` and ``freq``. ``n_baskets`` is the total, including empty baskets."""

    frame: DataFrame
    n_baskets: int


def compute_min_count(min_support: float, n_baskets: int) -> int:
    """Return the minimum number of baskets an itemset must appear in to be frequent."""
    return max(1, math.ceil(min_support * n_baskets))


def mine_frequent_itemsets(
    lines: DataFrame, model: BasketModel, outline: DataFrame | None = None
) -> Itemsets:
    """Mine all itemsets, of any size, with a support of at least ``model.min_support``.

    If ``lines`` is expensive to compute, pass ``outline`` as a proxy for selecting the leading items, so that ``lines``
    is read only once. Each item must be at least as common in it as in ``lines``, with about as many basket keys.
    """
    try:
        return mine_bounded_itemsets(lines, model, outline=outline)
    except SearchTooLargeError:
        return _mine_with_pattern_growth(lines, model)


def mine_bounded_itemsets(
    lines: DataFrame,
    model: BasketModel,
    max_sets: float = math.inf,
    outline: DataFrame | None = None,
) -> Itemsets:
    """Like ``mine_frequent_itemsets``, but raise ``SearchTooLargeError`` beyond the search limits or ``max_sets``."""
    bitmaps = _encode_baskets(lines, model, F.lit(DEFAULT_SEGMENT), outline)
    return _named(
        bitmaps.search(_get_validated_threshold(bitmaps, model), max_sets=max_sets),
        bitmaps,
    )


def mine_frequent_pairs(lines: DataFrame, model: BasketModel) -> Itemsets:
    """Mine the frequent itemsets of one or two items."""
    try:
        bitmaps = _encode_baskets(lines, model, F.lit(DEFAULT_SEGMENT))
        return _named(
            bitmaps.search(_get_validated_threshold(bitmaps, model), pairs_only=True),
            bitmaps,
        )
    except SearchTooLargeError:
        counts = Cooccurrence.of_frequent_items(lines, model)
        frequent_df = counts.itemsets().filter(
            F.col("freq") >= compute_min_count(model.min_support, counts.n_baskets)
        )
        return Itemsets(checkpoint(frequent_df), counts.n_baskets)


def mine_itemsets_per_segment(
    lines: DataFrame, model: BasketModel, segment: Column, labels: Sequence[str]
) -> dict[str, Itemsets]:
    """Mine each segment separately, sharing one shuffle. ``segment`` is a string derived from the basket keys."""

    def mine_segment(segment_bitmaps: BasketBitmaps, label: str) -> Itemsets:
        return _named(
            segment_bitmaps.search(
                _get_validated_threshold(segment_bitmaps, model, label)
            ),
            segment_bitmaps,
        )

    try:
        items = LeadingItems.find(lines, model.keys, model.min_support, segment, labels)
        bitmaps = BasketBitmaps.build(lines, model.keys, items, segment, labels)
        results = run_concurrently(
            lines.sparkSession,
            *(partial(mine_segment, bitmaps.only(label), label) for label in labels),
        )
    except SearchTooLargeError:
        results = [
            mine_frequent_itemsets(lines.filter(segment == label), model)
            for label in labels
        ]
    return dict(zip(labels, results))


def mine_itemsets_with_breakdown(
    lines: DataFrame, model: BasketModel, segment: Column
) -> tuple[Itemsets, DataFrame]:
    """Return the overall frequent itemsets, and ``(segment, items, freq)`` for each segment they occur in.

    The breakdown includes the empty itemset, whose ``freq`` is the segment's basket count.
    """
    try:
        bitmaps = _encode_baskets(lines, model, segment)
        itemset_counts = bitmaps.search(_get_validated_threshold(bitmaps, model))
        return _named(itemset_counts, bitmaps), bitmaps.count_per_segment(
            itemset_counts
        )
    except SearchTooLargeError:
        itemsets = _mine_with_pattern_growth(lines, model)
        segment_baskets = checkpoint(
            baskets(lines, model.keys).select(segment.alias("segment"), "items")
        )
        matches = join_contained_sets(
            segment_baskets,
            itemsets.frame.select(F.col("items").alias("subset")),
            "subset",
        )
        occurrences = matches.select("segment", F.col("subset").alias("items")).union(
            segment_baskets.select("segment", F.array())
        )
        return itemsets, occurrences.groupBy("segment", "items").agg(
            F.count("*").alias("freq")
        )


def _encode_baskets(
    lines: DataFrame,
    model: BasketModel,
    segment: Column,
    outline: DataFrame | None = None,
) -> BasketBitmaps:
    items = LeadingItems.find(
        lines if outline is None else outline, model.keys, model.min_support
    )
    return BasketBitmaps.build(lines, model.keys, items, segment)


def _get_validated_threshold(
    bitmaps: BasketBitmaps, model: BasketModel, label: str = DEFAULT_SEGMENT
) -> int:
    """Return the exact minimum count, after checking that no pruned item can reach it."""
    threshold = compute_min_count(model.min_support, bitmaps.n_baskets)
    bitmaps.items.require_complete(threshold, label)
    return threshold


def _named(itemset_counts: dict[Candidate, int], bitmaps: BasketBitmaps) -> Itemsets:
    rows = (
        (bitmaps.items.decode(codes), freq) for codes, freq in itemset_counts.items()
    )
    df = create_local_table(
        bitmaps.blocks.sparkSession,
        rows,
        f"items array<{bitmaps.items.item_type}>, freq bigint",
    )
    return Itemsets(
        df if len(itemset_counts) <= _MAX_BROADCAST_SETS else df.hint("merge"),
        bitmaps.n_baskets,
    )


def _mine_with_pattern_growth(lines: DataFrame, model: BasketModel) -> Itemsets:
    log.info(
        "The %s model has too many items or sets to broadcast; growing sets by joins.",
        model.name,
    )
    baskets_df, metrics = checkpoint_with(baskets(lines, model.keys), n=F.count("*"))
    return Itemsets(
        checkpoint(
            grow_itemsets(
                baskets_df, compute_min_count(model.min_support, metrics["n"])
            )
        ),
        metrics["n"],
    )
