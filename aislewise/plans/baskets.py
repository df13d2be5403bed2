"""Basket, item co-occurrence and purchase behaviour jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.defaults import MEMBER_KEYS, VISIT_KEYS
from aislewise.operators import baskets, cooccurrence, habits
from aislewise.sources.tables import read_lines


def visit_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct items of each visit (one member on one day)."""
    return baskets.baskets(read_lines(spark, data_dir), VISIT_KEYS)


def member_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct items that each member has ever bought."""
    return baskets.baskets(read_lines(spark, data_dir), MEMBER_KEYS)


def member_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each member's items with their purchase counts."""
    return baskets.build_member_histories(read_lines(spark, data_dir))


def top_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 items by visit count, which gives an upper bound on rule support."""
    return baskets.top_basket_items(read_lines(spark, data_dir))


def approx_basket_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the size percentiles of visits, member baskets and histories, which drive the cost of mining."""
    return baskets.compute_size_percentiles(read_lines(spark, data_dir))


def item_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each item pair, the pairs of lines within the same member's history."""
    return cooccurrence.count_history_pairs(read_lines(spark, data_dir))


def top_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent item pairs within member histories."""
    return cooccurrence.get_top_history_pairs(read_lines(spark, data_dir))


def shared_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cards with too many purchases for a single household, with each card's share of the pair counts."""
    return habits.shared_cards(read_lines(spark, data_dir))


def item_repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's median repurchase interval in days, for scheduling reminders and offers."""
    return habits.compute_repurchase_intervals(read_lines(spark, data_dir))


def item_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each item's top ten co-occurring items by visit count, even for items too rare to have a rule."""
    return cooccurrence.get_top_companions(read_lines(spark, data_dir))


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for member cohorts defined by first purchase month."""
    return habits.compute_cohort_retention(read_lines(spark, data_dir))
