"""Jobs that mine frequent itemsets, association rules and sequential patterns."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.defaults import MEMBER_MODEL, VISIT_MODEL, BasketModel
from aislewise.execution import run_concurrently
from aislewise.operators import rules
from aislewise.operators.itemset_samples import mine_sampled_itemsets
from aislewise.operators.itemsets import mine_frequent_itemsets
from aislewise.operators.rule_search import mine_top_rules
from aislewise.operators.sequences import mine_frequent_sequences
from aislewise.operators.taxonomy import replace_items_with_categories
from aislewise.sources.orders import build_lines_from_orders, build_order_outline
from aislewise.sources.sinks import publish_table
from aislewise.sources.tables import (
    read_line_table,
    read_lines,
    read_table,
    read_taxonomy,
)

log = logging.getLogger(__name__)


def visit_association_rules(
    spark: SparkSession,
    data_dir: str,
    model: BasketModel = VISIT_MODEL,
    work_dir: str | None = None,
) -> DataFrame:
    """Mine association rules for items bought in the same visit.

    Logs the most frequent items and the rule count, plus advice on the thresholds if no rules are found.
    If ``work_dir`` is set, also writes them there as ``top_basket_items`` and ``rule_count``.
    """
    report = rules.build_rule_report(read_lines(spark, data_dir), model)
    report.write_to_log()
    if work_dir:
        publish_table(report.top_items, work_dir, "top_basket_items")
        publish_table(report.summary(), work_dir, "rule_count")
    return report.rules


def visit_frequent_itemsets(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Mine frequent itemsets from visit baskets, with a default minimum support of 0.3%."""
    return mine_frequent_itemsets(read_lines(spark, data_dir), model).frame


def member_frequent_itemsets(
    spark: SparkSession, data_dir: str, model: BasketModel = MEMBER_MODEL
) -> DataFrame:
    """Mine frequent itemsets from members' all-time baskets, with a default minimum support of 1%."""
    return mine_frequent_itemsets(read_lines(spark, data_dir), model).frame


def maximal_itemsets(
    spark: SparkSession, data_dir: str, model: BasketModel = MEMBER_MODEL
) -> DataFrame:
    """Return the frequent member itemsets that have no frequent superset, as candidates for product bundles."""
    return rules.find_maximal_itemsets(
        mine_frequent_itemsets(read_lines(spark, data_dir), model)
    )


def approx_visit_itemsets(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Estimate frequent visit itemsets from a deterministic sample of visits, for quick exploration."""
    return mine_sampled_itemsets(read_lines(spark, data_dir), model)


def rule_recommendations(
    spark: SparkSession, data_dir: str, model: BasketModel = MEMBER_MODEL
) -> DataFrame:
    """Build a table of purchased and recommended items from rules mined on members' all-time baskets."""
    return rules.build_recommendation_table(
        rules.mine_rules(read_lines(spark, data_dir), model)
    )


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baskets and rules for the visit model and the member model."""
    return rules.summarise_models(read_lines(spark, data_dir))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visit itemsets and rules over a grid of support and confidence thresholds, to help tune them."""
    return rules.sweep_thresholds(read_lines(spark, data_dir))


def rule_support_search(
    spark: SparkSession,
    data_dir: str,
    n_rules: int = 1000,
    min_confidence: float = VISIT_MODEL.min_confidence,
    min_support: float | None = None,
) -> DataFrame:
    """Return the web shop's top visit rules by support, avoiding manual tuning of the support threshold.

    The effective threshold is the support of the lowest-ranked rule, and is also logged.
    """
    lines = read_line_table(spark, data_dir, "web_purchase_lines")
    result = mine_top_rules(lines, n_rules, min_confidence, min_support)
    log.info(
        "%d of the %d rules wanted are reached at a support of %s.",
        result.n_rules,
        n_rules,
        result.least_support,
    )
    return result.rules


def category_association_rules(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Mine category-level visit rules, to help decide which departments to place next to each other."""
    lines = replace_items_with_categories(
        read_lines(spark, data_dir), read_taxonomy(spark, data_dir)
    )
    return rules.mine_rules(lines, model)


def seasonal_association_rules(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Mine visit rules separately for each season, to help plan seasonal displays."""
    return rules.mine_seasonal_rules(read_lines(spark, data_dir), model=model)


def significant_visit_rules(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Return the visit rules that are statistically significant and not explained by a simpler rule."""
    itemsets = mine_frequent_itemsets(read_lines(spark, data_dir), model)
    return rules.find_significant_rules(itemsets, model.min_confidence)


def order_association_rules(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Mine rules for items a customer orders on the same day, directly from the order, line item and product tables."""
    tables = [
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    ]
    itemsets = mine_frequent_itemsets(
        build_lines_from_orders(*tables), model, build_order_outline(*tables)
    )
    return rules.association_rules(itemsets, model.min_confidence)


def rule_monthly_tracking(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Compute the monthly confidence of each visit rule, to track trends and seasonality."""
    return rules.compute_monthly_rule_confidence(
        read_lines(spark, data_dir), model=model
    )


def rule_drift(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Compare the visit rules mined from the feed with those mined from the history."""
    period_dfs = [
        read_line_table(spark, data_dir, name)
        for name in ("purchase_lines", "purchase_feed")
    ]
    history_rules, feed_rules = run_concurrently(
        spark, *(partial(rules.mine_rules, lines, model) for lines in period_dfs)
    )
    return rules.compare_rules(history_rules, feed_rules)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns: items bought in the same order by at least 1% of members."""
    return mine_frequent_sequences(read_lines(spark, data_dir))
