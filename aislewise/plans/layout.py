"""Store layout and product placement jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.defaults import MEMBER_MODEL, VISIT_MODEL, BasketModel
from aislewise.operators import floor_plans, graph, layout
from aislewise.operators.itemsets import mine_frequent_itemsets, mine_frequent_pairs
from aislewise.operators.section_search import assign_sections
from aislewise.sources.tables import read_lines, read_table


def priority_itemsets(
    spark: SparkSession, data_dir: str, model: BasketModel = MEMBER_MODEL
) -> DataFrame:
    """Rank the top ten and bottom ten frequent member itemsets by frequency."""
    return layout.build_priority_lists(
        mine_frequent_itemsets(read_lines(spark, data_dir), model)
    )


def priority_placement(
    spark: SparkSession, data_dir: str, model: BasketModel = MEMBER_MODEL
) -> DataFrame:
    """Pair each of the most frequent member itemsets with one of the least frequent, to be shelved together."""
    return layout.build_shelf_pairings(
        mine_frequent_itemsets(read_lines(spark, data_dir), model)
    )


def layout_suggestions(
    spark: SparkSession, data_dir: str, model: BasketModel = MEMBER_MODEL
) -> DataFrame:
    """Assign the ranked member itemsets to the centre, the checkouts, adjacent shelves and the corners."""
    return layout.suggest_layout(
        mine_frequent_itemsets(read_lines(spark, data_dir), model)
    )


def section_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the manually defined floor plans to one row per placed item."""
    return floor_plans.explode_section_items(
        read_table(spark, data_dir, "store_sections")
    )


def section_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical purchase lines and unsold items for each planned section."""
    sections = read_table(spark, data_dir, "store_sections")
    return floor_plans.compute_section_demand(sections, read_lines(spark, data_dir))


def layout_pair_coverage(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Score each floor plan by how many frequent visit pairs it places in the same section."""
    pairs = mine_frequent_pairs(read_lines(spark, data_dir), model)
    return floor_plans.compute_pair_coverage(
        read_table(spark, data_dir, "store_sections"), pairs
    )


def optimized_section_assignment(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Partition the frequent items into seven equal-sized sections, keeping co-occurring items together."""
    return assign_sections(read_lines(spark, data_dir), model=model)


def item_affinity_groups(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Find connected components of positively associated items, for use as shelf groups."""
    return graph.find_affinity_groups(
        mine_frequent_pairs(read_lines(spark, data_dir), model)
    )


def item_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank on the visit co-occurrence graph; the highest belong in high-traffic areas."""
    return graph.compute_pagerank(read_lines(spark, data_dir))
