"""Shelf placement suggestions based on the highest- and lowest-ranked frequent itemsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.itemsets import Itemsets
from aislewise.operators.ranking import top_k

# The sections of a suggested layout.
CENTRE_SECTION = "Central Placement"
CHECKOUT_SECTION = "Near Checkouts"
ADJACENT_SECTION = "Near Each Other"
CORNER_SECTION = "Low Priority Corners"


def build_priority_lists(itemsets: Itemsets, k: int = 10) -> DataFrame:
    """Return ``(priority, rank, items, freq)`` for the top (``high``) and bottom (``low``) ``k`` itemsets, which may overlap."""
    top_df, bottom_df = _get_top_and_bottom_itemsets(itemsets, k)
    return top_df.select(F.lit("high").alias("priority"), "*").union(
        bottom_df.select(F.lit("low"), "*")
    )


def build_shelf_pairings(itemsets: Itemsets, k: int = 10) -> DataFrame:
    """Pair the n-th most frequent itemset with the n-th least frequent, so that one draws shoppers to the other."""
    top_df, bottom_df = _get_top_and_bottom_itemsets(itemsets, k)
    return top_df.select("rank", F.col("items").alias("high_items")).join(
        bottom_df.select("rank", F.col("items").alias("low_items")), "rank"
    )


def suggest_layout(itemsets: Itemsets, k: int = 10, n_central: int = 5) -> DataFrame:
    """Assign the itemsets of both priority lists to store sections, as ``(section, rank, items, next_items)``.

    The first ``n_central`` high-priority itemsets go to the centre and the rest to the checkouts. Each is also
    placed near the next-ranked itemset, ``next_items``. Low-priority itemsets go to the corners.
    """
    top_df, bottom_df = _get_top_and_bottom_itemsets(itemsets, k)

    def assign_section(df: DataFrame, section: Column, next_items: Column) -> DataFrame:
        return df.select(
            section.alias("section"), "rank", "items", next_items.alias("next_items")
        )

    high_priority_section = F.when(
        F.col("rank") <= n_central, CENTRE_SECTION
    ).otherwise(CHECKOUT_SECTION)
    next_itemset = F.lead("items").over(Window.orderBy("rank"))
    return (
        assign_section(top_df, high_priority_section, F.lit(None))
        .union(
            assign_section(top_df, F.lit(ADJACENT_SECTION), next_itemset).filter(
                F.isnotnull("next_items")
            )
        )
        .union(assign_section(bottom_df, F.lit(CORNER_SECTION), F.lit(None)))
    )


def _get_top_and_bottom_itemsets(
    itemsets: Itemsets, k: int
) -> tuple[DataFrame, DataFrame]:
    return top_k(itemsets.frame, [F.desc("freq"), "items"], k), top_k(
        itemsets.frame, ["freq", "items"], k
    )
