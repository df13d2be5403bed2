"""Reports on manually created floor plans, given as rows of ``layout_id``, ``section_name`` and ``item_names``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import measure
from aislewise.functions.nulls import zero_if_null
from aislewise.operators.catalogue import count_sold_items
from aislewise.operators.containment import join_contained_sets
from aislewise.operators.itemsets import Itemsets

SECTION_KEY = ("layout_id", "section_name")


def explode_section_items(sections: DataFrame) -> DataFrame:
    """Return one row per listed item, keeping duplicates and nulls."""
    return sections.select(*SECTION_KEY, F.explode("item_names").alias("item"))


def compute_section_demand(sections: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the distinct items, unsold items and purchase lines of each section."""
    return (
        _explode_section_items_outer(sections)
        .distinct()
        .join(measure(count_sold_items(lines)).lookup, "item", "left")
        .groupBy(*SECTION_KEY)
        .agg(
            F.count("item").alias("n_items"),
            (F.count("item") - F.count("n_lines")).alias("n_unsold"),
            zero_if_null(F.sum("n_lines")).alias("n_lines"),
        )
    )


def compute_pair_coverage(sections: DataFrame, itemsets: Itemsets) -> DataFrame:
    """Count the frequent pairs that each layout stocks and those it co-locates in one section.

    ``coverage`` is the co-located pairs' share of the total frequency of all frequent pairs. Only items in
    frequent pairs are collected, so a layout's item set stays small regardless of its row count.
    """
    pairs = itemsets.frame.filter(F.size("items") == 2).withColumnRenamed(
        "items", "pair"
    )
    pair_items = measure(pairs.select(F.explode("pair").alias("paired")).distinct())
    stocked_items = (
        _explode_section_items_outer(sections)
        .join(pair_items.lookup, F.col("item") == F.col("paired"), "left")
        .groupingSets([list(SECTION_KEY), ["layout_id"]], *SECTION_KEY)
        .agg(
            (F.grouping("section_name") == 0).alias("is_section"),
            F.collect_set("paired").alias("items"),
        )
    )
    matched_pairs = (
        join_contained_sets(stocked_items, pairs, "pair")
        .groupBy("layout_id", "pair", "freq")
        .agg(F.max("is_section").alias("together"))
    )
    covered_freq = zero_if_null(F.sum(F.when(F.col("together"), F.col("freq"))))
    return (
        matched_pairs.unionByName(
            sections.select("layout_id"), allowMissingColumns=True
        )
        .groupBy("layout_id")
        .agg(
            F.count("freq").alias("n_pairs_placed"),
            F.count_if("together").alias("n_pairs_together"),
            covered_freq.alias("coverage"),
        )
        .withColumn(
            "coverage", F.col("coverage") / pairs.select(F.sum("freq")).scalar()
        )
    )


def _explode_section_items_outer(sections: DataFrame) -> DataFrame:
    """Like ``explode_section_items``, but keep one row for a section with no items."""
    return sections.select(*SECTION_KEY, F.explode_outer("item_names").alias("item"))
