"""Incremental updates of frequent visit itemsets, without re-mining the full history.

A *baseline* is mined below the target support. Its counts are updated using only the visits affected by new
lines. An itemset outside the baseline had a count below the baseline's threshold, so it can become frequent only
if the affected visits alone make up the difference, which is cheap to check. The threshold is then raised by an
upper bound on the gain of any such itemset, and the result is the baseline for the next update.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import VISIT_KEYS, BasketModel
from aislewise.execution import checkpoint, checkpoint_with
from aislewise.operators.baskets import explode_baskets, filter_to_affected_visits
from aislewise.operators.containment import join_contained_sets
from aislewise.operators.itemsets import (
    ITEMSET_DDL,
    Itemsets,
    mine_bounded_itemsets,
    mine_frequent_itemsets,
    compute_min_count,
)
from aislewise.operators.leading_items import SearchTooLargeError
from aislewise.sources.tables import create_local_table

# The baseline is mined at this fraction of the target support, so that it also tracks near-frequent itemsets.
BASELINE_SLACK = 0.8
# The number of itemsets can explode just below a workable support, e.g. once a house card's visits meet it on
# their own. The searches here are only an optimisation, so they are aborted beyond this many itemsets.
MAX_OPTIONAL_SETS = 50_000
# An update tries to consume at most this fraction of the gap between the threshold and the target support.
THRESHOLD_GAP_RATIO = 1 / 16
_MIN_SEARCH_COUNT = 16

BASELINE_DDL = f"{ITEMSET_DDL}, threshold bigint"


@dataclass(frozen=True)
class Baseline:
    """A snapshot of itemsets with exact counts. Every other itemset had a count below ``threshold``."""

    itemsets: Itemsets
    threshold: int

    @classmethod
    def mine(cls, lines: DataFrame, model: BasketModel) -> Baseline:
        """Mine a baseline at reduced support, falling back to the model's support if the search is too large."""
        support = model.min_support * BASELINE_SLACK
        try:
            itemsets = mine_bounded_itemsets(
                lines, replace(model, min_support=support), MAX_OPTIONAL_SETS
            )
        except SearchTooLargeError:
            itemsets, support = mine_frequent_itemsets(lines, model), model.min_support
        return cls(itemsets, compute_min_count(support, itemsets.n_baskets))

    @classmethod
    def from_rows(cls, df: DataFrame) -> Baseline:
        """Deserialise a baseline from the output of ``to_rows``."""
        metadata_row = df.filter(F.size("items") == 0).first()
        return cls(
            Itemsets(
                df.filter(F.size("items") > 0).drop("threshold"), metadata_row.freq
            ),
            metadata_row.threshold,
        )

    def to_rows(self) -> DataFrame:
        """Serialise the baseline to one table. The empty itemset's row stores the visit count and the threshold."""
        itemsets_df = self.itemsets.frame
        metadata_df = create_local_table(
            itemsets_df.sparkSession,
            [([], self.itemsets.n_baskets, self.threshold)],
            BASELINE_DDL,
        )
        return metadata_df.unionByName(itemsets_df, allowMissingColumns=True)

    def frequent(self, model: BasketModel) -> Itemsets:
        """Return the itemsets that meet the model's minimum support as of this snapshot."""
        min_count = compute_min_count(model.min_support, self.itemsets.n_baskets)
        return replace(
            self.itemsets, frame=self.itemsets.frame.filter(F.col("freq") >= min_count)
        )

    def updated(
        self, old_lines: DataFrame, new_lines: DataFrame, model: BasketModel
    ) -> Baseline | None:
        """Return the baseline updated with ``new_lines``, or ``None`` if it might miss a frequent itemset.

        ``old_lines`` only needs to cover the visits affected by the new lines.
        """
        visits, metrics = checkpoint_with(
            _get_affected_visits(old_lines, new_lines),
            touched=F.count("*"),
            added=F.count_if(~F.col("is_old")),
        )
        baseline_df = self.itemsets.frame
        n_baskets = self.itemsets.n_baskets + metrics["added"]
        headroom = compute_min_count(model.min_support, n_baskets) - self.threshold
        gain_bound = (
            _compute_gain_upper_bound(
                visits, metrics["touched"], baseline_df, headroom, model
            )
            if headroom >= 0
            else math.inf
        )
        if gain_bound > headroom:
            return None

        increments = (
            join_contained_sets(
                visits, baseline_df.select(F.col("items").alias("subset")), "subset"
            )
            .filter(F.size(F.array_except("subset", "old_items")) > 0)
            .select("subset", F.lit(1))
        )
        counts = (
            baseline_df.union(increments)
            .groupBy("items")
            .agg(F.sum("freq").alias("freq"))
        )
        return Baseline(
            Itemsets(checkpoint(counts), n_baskets), self.threshold + gain_bound
        )


def _compute_gain_upper_bound(
    visits: DataFrame,
    n_visits: int,
    baseline_df: DataFrame,
    headroom: int,
    model: BasketModel,
) -> int:
    """Bound the number of ``visits`` containing any one itemset outside the baseline, within ``headroom`` if possible."""
    preferred_min_count = max(
        math.ceil(THRESHOLD_GAP_RATIO * headroom),
        compute_min_count(model.min_support, n_visits),
        _MIN_SEARCH_COUNT,
    )
    for min_count in sorted({min(preferred_min_count, headroom + 1), headroom + 1}):
        if min_count > n_visits:
            break
        try:
            delta_model = replace(model, min_support=(min_count - 0.5) / n_visits)
            delta_itemsets = mine_bounded_itemsets(
                explode_baskets(visits), delta_model, MAX_OPTIONAL_SETS
            ).frame
        except SearchTooLargeError:
            continue
        return (
            delta_itemsets.join(baseline_df, "items", "left_anti")
            .agg(F.max("freq"))
            .first()[0]
            or min_count - 1
        )
    return n_visits


def _get_affected_visits(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return each visit with a new line: all its ``items``, its ``old_items``, and ``is_old`` if it already existed."""
    existing_lines = filter_to_affected_visits(old_lines, new_lines).select(
        *VISIT_KEYS, "item", F.lit(True).alias("is_old")
    )
    return (
        existing_lines.union(new_lines.select(*VISIT_KEYS, "item", F.lit(False)))
        .groupBy(*VISIT_KEYS)
        .agg(
            F.collect_set("item").alias("items"),
            F.collect_set(F.when(F.col("is_old"), F.col("item"))).alias("old_items"),
            F.max("is_old").alias("is_old"),
        )
    )
