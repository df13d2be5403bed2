"""Approximate frequent itemsets from a sample of whole baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import BasketModel
from aislewise.execution import checkpoint
from aislewise.operators.itemsets import mine_frequent_itemsets

# Errors stay within their bound unless a count is off by more than this many standard deviations.
_Z_SCORE = 7


def compute_sample_size(absolute_error: float, relative_error: float) -> int:
    """Return the number of baskets needed to estimate any support within the larger of the two error bounds.

    The worst case is the support at which both bounds are equal.
    """
    worst_case_support = min(absolute_error / relative_error, 0.5)
    return round(
        worst_case_support * (1 - worst_case_support) * (_Z_SCORE / absolute_error) ** 2
    )


def mine_sampled_itemsets(
    lines: DataFrame,
    model: BasketModel,
    absolute_error: float = 0.001,
    relative_error: float = 0.1,
) -> DataFrame:
    """Return ``(items, approx_support)`` for the itemsets that are frequent in a sample of baskets.

    The sample size depends only on the error bounds, so the shuffle does not grow with the history, and a
    short history is mined in full. Baskets are sampled by a hash of their key, which makes runs deterministic.
    """
    n_baskets = lines.agg(F.approx_count_distinct(F.xxhash64(*model.keys))).first()[0]
    sample_fraction = compute_sample_size(absolute_error, relative_error) / max(
        n_baskets, 1
    )
    if sample_fraction < 1:
        normalized_hash = F.xxhash64(F.lit("sample"), *model.keys) / 2.0**64 + 0.5
        lines = checkpoint(
            lines.filter(normalized_hash < sample_fraction).select(*model.keys, "item")
        )
    itemsets = mine_frequent_itemsets(lines, model)
    return itemsets.frame.select(
        "items", (F.col("freq") / itemsets.n_baskets).alias("approx_support")
    )
