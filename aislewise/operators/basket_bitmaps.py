"""Distributed basket bitmaps over the leading items, and level-wise (Apriori) frequent itemset mining on them."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, combinations, groupby, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint_with
from aislewise.functions.arrays import bitmask_aggregates
from aislewise.functions.nulls import zero_if_null
from aislewise.kernels import bitmaps
from aislewise.operators.leading_items import LeadingItems, SearchTooLargeError
from aislewise.sources.tables import create_local_table

# Limits on the candidates broadcast and counted per pass, and on the frequent itemsets held in driver memory.
MAX_CANDIDATES = 1_000_000
MAX_SETS = 1_000_000

# The fixed overhead of a pass is roughly the cost of testing this many candidates against this many baskets,
# so on small inputs several candidate sizes are counted in one pass.
_MAX_LOOKAHEAD_CANDIDATES = 20_000
_MAX_LOOKAHEAD_BASKETS = 500_000

Candidate = tuple[int, ...]


@dataclass(frozen=True)
class BasketBitmaps:
    """Checkpointed ``blocks`` of baskets, each labelled with a segment and holding one bitmap per item."""

    blocks: DataFrame
    items: LeadingItems
    n_baskets: int
    segment_sizes: dict[str, int]

    @classmethod
    def build(
        cls,
        lines: DataFrame,
        keys: Sequence[str],
        items: LeadingItems,
        segment: Column,
        labels: Sequence[str] = (),
    ) -> BasketBitmaps:
        """Group the lines into baskets by ``keys`` and build their bitmaps. Requires a shuffle.

        ``segment`` is a string column derived from ``keys``. Basket counts are recorded for the segments in ``labels``.
        """
        n_items = len(items.names)
        mask_aggs = bitmask_aggregates("code", n_items)
        blocks_df = (
            items.encode(lines)
            .groupBy(*keys)
            .agg(*mask_aggs.values())
            .select(segment.alias("segment"), *mask_aggs)
            .mapInArrow(
                lambda batches: bitmaps.build_item_bitmaps(batches, n_items),
                bitmaps.BLOCK_SCHEMA,
            )
        )
        conditions = [F.lit(True), *(F.col("segment") == label for label in labels)]
        count_aggs = {
            f"n{i}": zero_if_null(F.sum(F.when(condition, F.col("n_baskets"))))
            for i, condition in enumerate(conditions)
        }
        checkpointed_df, metrics = checkpoint_with(blocks_df, **count_aggs)
        n_baskets, *segment_sizes = (metrics[name] for name in count_aggs)
        return cls(checkpointed_df, items, n_baskets, dict(zip(labels, segment_sizes)))

    def only(self, label: str) -> BasketBitmaps:
        """Filter to the baskets of one segment, which must be among the ``labels`` passed to ``build``."""
        return replace(
            self,
            blocks=self.blocks.filter(F.col("segment") == label),
            n_baskets=self.segment_sizes[label],
        )

    def search(
        self, min_count: int, pairs_only: bool = False, max_sets: float = math.inf
    ) -> dict[Candidate, int]:
        """Return the itemsets in at least ``min_count`` baskets, with their counts. ``pairs_only`` stops at size two."""
        lookahead_limit = (
            _MAX_LOOKAHEAD_CANDIDATES
            * _MAX_LOOKAHEAD_BASKETS
            // max(self.n_baskets, _MAX_LOOKAHEAD_BASKETS)
        )
        codes, itemset_size, frequent_itemsets = range(len(self.items.names)), 2, {}
        # There are few enough leading items to count all single items and pairs in one pass.
        passes = [
            [
                list(combinations(codes, n_items))
                for n_items in (1, 2)
                if n_items <= len(codes)
            ]
        ]
        while codes:
            for levels in passes:
                frequent_itemsets |= self._frequent(levels, min_count)
                itemset_size = max(itemset_size, len(levels[-1][0]))
                if len(frequent_itemsets) > min(max_sets, MAX_SETS):
                    raise SearchTooLargeError(
                        f"more than {min(max_sets, MAX_SETS)} frequent sets"
                    )
            frontier = [
                candidate
                for candidate in frequent_itemsets
                if len(candidate) == itemset_size
            ]
            if pairs_only or not frontier:
                break
            passes, itemset_size = (
                _plan_counting_passes(_generate_candidates(frontier), lookahead_limit),
                itemset_size + 1,
            )
        return frequent_itemsets

    def count_per_segment(self, itemsets: Iterable[Candidate]) -> DataFrame:
        """Return ``(segment, items, freq)`` for the given itemsets and the empty set, in each segment where they occur."""
        sorted_itemsets = sorted(itemsets, key=len)
        levels = [list(level) for _, level in groupby(sorted_itemsets, len)] or [[]]
        rows = enumerate(map(self.items.decode, sorted_itemsets))
        itemsets_df = create_local_table(
            self.blocks.sparkSession,
            rows,
            f"candidate bigint, items array<{self.items.item_type}>",
        )
        counts_df = (
            self._count(levels)
            .groupBy("segment", "candidate")
            .agg(F.sum("freq").alias("freq"))
        )
        totals_df = self.blocks.groupBy("segment").agg(F.array(), F.sum("n_baskets"))
        return (
            counts_df.join(itemsets_df, "candidate")
            .select("segment", "items", "freq")
            .union(totals_df)
        )

    def _frequent(
        self, levels: list[list[Candidate]], min_count: int
    ) -> dict[Candidate, int]:
        candidates = list(chain(*levels))
        counts_df = (
            self._count(levels).groupBy("candidate").agg(F.sum("freq").alias("freq"))
        )
        frequent = counts_df.filter(F.col("freq") >= min_count).toArrow().to_pydict()
        return {
            candidates[index]: freq
            for index, freq in zip(frequent["candidate"], frequent["freq"])
        }

    def _count(self, levels: list[list[Candidate]]) -> DataFrame:
        broadcast_levels = self.blocks.sparkSession.sparkContext.broadcast(
            [np.array(level, np.int32) for level in levels]
        )
        return self.blocks.mapInArrow(
            lambda batches: bitmaps.count_candidates(batches, broadcast_levels.value),
            bitmaps.COUNT_SCHEMA,
        )


def _plan_counting_passes(
    candidates: Iterator[Candidate], lookahead_limit: int
) -> Iterator[list[list[Candidate]]]:
    """Yield one batch of candidates per counting pass. If there are few, include the following levels in that pass."""
    levels = [list(islice(candidates, MAX_CANDIDATES))]
    while (
        remaining_capacity := min(lookahead_limit, MAX_CANDIDATES)
        - sum(map(len, levels))
    ) > 0:
        next_level = list(
            islice(_generate_candidates(levels[-1]), remaining_capacity + 1)
        )
        if not 0 < len(next_level) <= remaining_capacity:
            break
        levels.append(next_level)
    while levels[0]:
        yield levels
        levels = [list(islice(candidates, MAX_CANDIDATES))]


def _generate_candidates(level: list[Candidate]) -> Iterator[Candidate]:
    """Yield the (k+1)-itemsets whose k-subsets are all in ``level``. By the Apriori property, no others can be frequent."""
    last_items_by_prefix = defaultdict(set)
    for candidate in level:
        last_items_by_prefix[candidate[:-1]].add(candidate[-1])
    for candidate in level:
        extensions = set.intersection(
            *(
                last_items_by_prefix[subset]
                for subset in combinations(candidate, len(candidate) - 1)
            )
        )
        yield from ((*candidate, item) for item in extensions if item > candidate[-1])
