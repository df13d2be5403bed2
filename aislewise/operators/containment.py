"""Set containment join between itemsets, such as rule antecedents, and the baskets that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint, measure

# Number of items per set checked individually, which is cheap and rejects nearly all false positives.
_MAX_DIRECT_CHECKS = 3


def join_contained_sets(
    baskets: DataFrame, itemsets: DataFrame, column: str
) -> DataFrame:
    """Join each basket to the rows of ``itemsets`` whose non-empty array ``column`` is a subset of its ``items``.

    Each set is indexed by one anchor, its item that occurs in the fewest sets, and is compared only with baskets
    that contain the anchor. Using the anchor as the join key gives an equi-join that finds each match exactly once.
    """
    set_items = checkpoint(itemsets).withColumn("_anchor", F.explode(column))
    item_counts = set_items.groupBy("_anchor").agg(F.count("*").alias("_uses"))
    anchored_sets = (
        set_items.join(item_counts, "_anchor")
        .groupBy(*itemsets.columns)
        .agg(F.min(F.struct("_uses", "_anchor"))["_anchor"].alias("_anchor"))
        .withColumn("_rest", F.array_remove(column, F.col("_anchor")))
    )
    rest, items = F.col("_rest"), F.col("items")
    is_subset = (F.size(rest) <= _MAX_DIRECT_CHECKS) | (
        F.size(F.array_except(rest, items)) == 0
    )
    for position in range(_MAX_DIRECT_CHECKS):
        is_subset = (
            (F.size(rest) <= position) | F.array_contains(items, F.get(rest, position))
        ) & is_subset
    index = measure(anchored_sets)
    exploded = baskets.withColumn("_anchor", F.explode(items))
    if not index.is_small:
        # A basket is shuffled once per remaining item, so first filter out items that are not an anchor of any set.
        exploded = exploded.join(
            measure(index.frame.select("_anchor").distinct()).lookup,
            "_anchor",
            "left_semi",
        )
    return (
        exploded.join(index.lookup, "_anchor")
        .filter(is_subset)
        .drop("_anchor", "_rest")
    )
