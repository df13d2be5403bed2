"""Mining of any number of frequent itemsets and sequences, extended one item at a time by joins and aggregations.

Everything that scales with the input or the result stays distributed. Counts are pre-aggregated before each shuffle,
so no task collects all baskets of an item, and no row holds more than one basket or one list of purchase days.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import SizedCheckpoint, measure, checkpoint_to_parquet
from aislewise.operators.catalogue import Catalogue


def grow_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``(items, freq)`` for each itemset in at least ``min_count`` baskets, given as key columns and ``items``."""
    keys = baskets.drop("items").columns
    basket_items = baskets.select(*keys, F.explode("items").alias("item"))
    catalogue = _build_frequent_item_catalogue(basket_items, min_count)
    itemsets = reduce(
        DataFrame.union,
        _iter_itemset_levels(catalogue.baskets(basket_items, keys), min_count),
    )
    return catalogue.decode_lists(itemsets).select(
        F.sort_array("items").alias("items"), "freq"
    )


def grow_sequences(purchases: DataFrame, min_count: int) -> DataFrame:
    """Return ``(items, n_members)`` for each sequence of two or more items bought by at least ``min_count`` members.

    Each item in a sequence must be bought on a later day than the previous one.
    ``purchases`` has one row per ``member_id`` and ``item``, with the purchase ``days`` in ascending order.
    """
    catalogue = _build_frequent_item_catalogue(purchases, min_count)
    encoded_purchases = checkpoint_to_parquet(
        catalogue.encode(purchases).select("member_id", "code", "days")
    )
    sequences = reduce(
        DataFrame.union, _iter_sequence_levels(encoded_purchases, min_count)
    )
    return catalogue.decode_lists(sequences).select(
        "items", F.col("freq").alias("n_members")
    )


def _build_frequent_item_catalogue(df: DataFrame, min_count: int) -> Catalogue:
    """Catalogue the frequent items, rarest first. Itemsets grow in that order, so best sellers prefix the fewest."""
    return Catalogue.of_items(
        df.groupBy("item").count().filter(F.col("count") >= min_count),
        ("count", "item"),
    )


def _iter_itemset_levels(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size.

    A projected row represents ``n`` baskets that contain the prefix ``codes`` and share the suffix ``rest`` of items that
    may still extend it. Merging such rows is equivalent to sharing branches in an FP-tree (Han, Pei and Yin, 2000).
    """
    projected_df = baskets.select(F.slice("codes", 1, 0), "codes", F.lit(1)).toDF(
        "codes", "rest", "n"
    )
    while True:
        frequent = _count_frequent_extensions(
            projected_df.withColumn("code", F.explode("rest")), min_count
        )
        yield _extend_prefixes(frequent.frame, "freq")
        prefix_options = frequent.frame.groupBy("codes").agg(
            F.collect_list("code").alias("options")
        )
        prefix_options = measure(prefix_options.filter(F.size("options") > 1))
        if not prefix_options.n_rows:
            return
        extensions = (
            projected_df.join(prefix_options.lookup, "codes")
            .select(
                "codes",
                F.sort_array(F.array_intersect("rest", "options")).alias("rest"),
                "n",
            )
            .select("*", F.posexplode("rest").alias("place", "code"))
            .filter(F.col("place") + 1 < F.size("rest"))
            .withColumn("rest", F.slice("rest", F.col("place") + 2, F.size("rest")))
        )
        projected_df = checkpoint_to_parquet(
            _extend_prefixes(extensions, "rest", "n")
            .groupBy("codes", "rest")
            .agg(F.sum("n").alias("n"))
        )


def _iter_sequence_levels(purchases: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield the frequent sequences of each length. ``reached`` is the earliest day a member completed a sequence."""
    projected_df = purchases.select(
        F.array("code").alias("codes"), "member_id", F.get("days", 0).alias("reached")
    )
    next_purchase_day = F.array_min(
        F.filter("days", lambda day: day > F.col("reached"))
    )
    while True:
        extensions = projected_df.join(purchases.hint("merge"), "member_id").filter(
            F.element_at("days", -1) > F.col("reached")
        )
        frequent = _count_frequent_extensions(
            extensions.withColumn("n", F.lit(1)), min_count
        )
        yield _extend_prefixes(frequent.frame, "freq")
        if not frequent.n_rows:
            return
        matched_df = extensions.join(
            frequent.lookup, ["codes", "code"], "left_semi"
        ).withColumn("reached", next_purchase_day)
        projected_df = checkpoint_to_parquet(
            _extend_prefixes(matched_df, "member_id", "reached")
        )


def _count_frequent_extensions(
    extensions: DataFrame, min_count: int
) -> SizedCheckpoint:
    return measure(
        extensions.groupBy("codes", "code")
        .agg(F.sum("n").alias("freq"))
        .filter(F.col("freq") >= min_count)
    )


def _extend_prefixes(extensions: DataFrame, *columns: str) -> DataFrame:
    return extensions.select(
        F.array_append("codes", F.col("code")).alias("codes"), *columns
    )
