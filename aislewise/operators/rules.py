"""Association rule mining and reporting.

A rule ``X -> y`` states that baskets containing all of ``X`` tend to contain ``y``. Its *support* is the fraction of
all baskets that contain both, its *confidence* is the fraction of baskets with ``X`` that also contain ``y``, and its
*lift* is the confidence divided by the fraction of all baskets that contain ``y``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import MEMBER_MODEL, VISIT_MODEL, BasketModel
from aislewise.execution import checkpoint, checkpoint_with, run_concurrently
from aislewise.functions import dates
from aislewise.functions.nulls import zero_if_null
from aislewise.operators.baskets import top_basket_items
from aislewise.operators.itemsets import (
    ITEMSET_DDL,
    Itemsets,
    mine_frequent_itemsets,
    mine_itemsets_per_segment,
    mine_itemsets_with_breakdown,
    compute_min_count,
)
from aislewise.operators.ranking import top_k
from aislewise.sources.tables import create_local_table

log = logging.getLogger(__name__)

RULE_KEY = ("antecedent", "consequent")
SWEEP_SUPPORTS = (0.003, 0.005, 0.01, 0.02)
SWEEP_CONFIDENCES = (0.05, 0.1, 0.3, 0.5)


def association_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Return ``(antecedent, consequent, confidence, lift, support)`` for each rule that meets ``min_confidence``."""
    consequent_counts = _get_single_item_counts(itemsets).toDF(
        "consequent", "consequent_freq"
    )
    return (
        _generate_candidate_rules(itemsets)
        .filter(F.col("confidence") >= min_confidence)
        .join(consequent_counts, "consequent")
        .select(
            *RULE_KEY,
            "confidence",
            (
                F.col("confidence") / (F.col("consequent_freq") / itemsets.n_baskets)
            ).alias("lift"),
            (F.col("freq") / itemsets.n_baskets).alias("support"),
        )
    )


def mine_rules(lines: DataFrame, model: BasketModel) -> DataFrame:
    """Mine association rules from ``lines`` using the basket keys and thresholds of ``model``."""
    return association_rules(mine_frequent_itemsets(lines, model), model.min_confidence)


@dataclass(frozen=True)
class RuleReport:
    """Mined rules, with summary statistics for tuning the thresholds."""

    model: BasketModel
    rules: DataFrame
    n_rules: int
    top_items: DataFrame

    def describe(self) -> str:
        """Format the most frequent items and the rule count as text."""
        item_rows = [
            f"{row.rank:>4}  {row.n_baskets:>12,}  {row.item}"
            for row in self.top_items.collect()
        ]
        heading = f"Items in the most {self.model.name} baskets:"
        return "\n".join([heading, *item_rows, f"Association rules: {self.n_rules:,}"])

    def summary(self) -> DataFrame:
        """Return a single-row DataFrame with the thresholds, the rule count and any advice."""
        row = (
            self.model.min_support,
            self.model.min_confidence,
            self.n_rules,
            self.advice,
        )
        schema = (
            "min_support double, min_confidence double, n_rules bigint, advice string"
        )
        return create_local_table(self.rules.sparkSession, [row], schema)

    def write_to_log(self) -> None:
        """Log the description, and any advice as a warning."""
        log.info("%s", self.describe())
        if self.advice:
            log.warning("%s", self.advice)

    @property
    def advice(self) -> str | None:
        """A suggestion to lower the thresholds if no rules were found, otherwise ``None``."""
        if self.n_rules:
            return None
        return (
            f"No rule reaches support {self.model.min_support} with confidence {self.model.min_confidence}. "
            "Lower min_support or min_confidence."
        )


def build_rule_report(
    lines: DataFrame, model: BasketModel = VISIT_MODEL, k: int = 20
) -> RuleReport:
    """Mine and count rules, and list the top ``k`` items by basket count."""
    itemsets = mine_frequent_itemsets(lines, model)
    item_counts = _get_single_item_counts(itemsets)
    (rules, metrics), n_frequent_items = run_concurrently(
        lines.sparkSession,
        partial(
            checkpoint_with,
            association_rules(itemsets, model.min_confidence),
            n=F.count("*"),
        ),
        item_counts.count,
    )
    # If at least k items are frequent, reuse their counts to avoid shuffling the lines again.
    has_enough_items = n_frequent_items >= k
    top_items = (
        top_k(item_counts, [F.desc("n_baskets"), "item"], k)
        if has_enough_items
        else top_basket_items(lines, model.keys, k)
    )
    return RuleReport(model, rules, metrics["n"], top_items)


def build_recommendation_table(rules: DataFrame) -> DataFrame:
    """Project rules to ``(item_bought, recommended_item)``."""
    return rules.select(*RULE_KEY).toDF("item_bought", "recommended_item")


def find_maximal_itemsets(itemsets: Itemsets) -> DataFrame:
    """Return the frequent itemsets with no frequent superset. Only supersets one item larger need to be checked."""
    non_maximal = _explode_consequents(itemsets.frame).select(
        F.col("antecedent").alias("items")
    )
    return itemsets.frame.join(non_maximal, "items", "left_anti")


def summarise_models(
    lines: DataFrame, models: Sequence[BasketModel] = (VISIT_MODEL, MEMBER_MODEL)
) -> DataFrame:
    """Return one row per model with its basket count, its rule count and a ``has_rules`` flag."""

    def summarise_model(model: BasketModel) -> DataFrame:
        itemsets = mine_frequent_itemsets(lines, model)
        n_rules = F.count_if(F.col("confidence") >= model.min_confidence)
        return _generate_candidate_rules(itemsets).select(
            F.lit(model.name).alias("model"),
            F.lit(itemsets.n_baskets).cast("long").alias("n_baskets"),
            n_rules.alias("n_rules"),
            (n_rules > 0).alias("has_rules"),
        )

    summaries = run_concurrently(
        lines.sparkSession, *(partial(summarise_model, model) for model in models)
    )
    return reduce(DataFrame.unionByName, summaries)


def sweep_thresholds(
    lines: DataFrame,
    model: BasketModel = VISIT_MODEL,
    supports: Sequence[float] = SWEEP_SUPPORTS,
    confidences: Sequence[float] = SWEEP_CONFIDENCES,
) -> DataFrame:
    """Count itemsets and rules for each support and confidence combination, mining once at the lowest support."""
    itemsets = mine_frequent_itemsets(lines, replace(model, min_support=min(supports)))
    patterns = _generate_candidate_rules(itemsets).select("freq", "confidence")
    patterns = patterns.unionByName(
        itemsets.frame.select("freq"), allowMissingColumns=True
    )
    grid_cells = []
    for support in supports:
        is_frequent = F.col("freq") >= compute_min_count(support, itemsets.n_baskets)
        grid_cells += [
            F.struct(
                F.lit(float(support)).alias("min_support"),
                F.lit(float(confidence)).alias("min_confidence"),
                F.count_if(is_frequent & F.isnull("confidence")).alias("n_itemsets"),
                F.count_if(is_frequent & (F.col("confidence") >= confidence)).alias(
                    "n_rules"
                ),
            )
            for confidence in confidences
        ]
    return patterns.agg(F.array(*grid_cells).alias("cells")).select(F.inline("cells"))


def mine_rules_per_segment(
    lines: DataFrame,
    label_col: str,
    segment: Column,
    labels: Sequence[str],
    model: BasketModel = VISIT_MODEL,
) -> DataFrame:
    """Mine rules per segment, with support relative to the segment's basket count and its label in ``label_col``."""
    segment_rules = [
        association_rules(itemsets, model.min_confidence).select(
            F.lit(label).alias(label_col), "*"
        )
        for label, itemsets in mine_itemsets_per_segment(
            lines, model, segment, labels
        ).items()
    ]
    return reduce(DataFrame.unionByName, segment_rules)


def mine_seasonal_rules(
    lines: DataFrame, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Mine rules separately for each season's visits."""
    return mine_rules_per_segment(
        lines, "season", dates.season("purchase_date"), dates.SEASONS, model
    )


def find_significant_rules(
    itemsets: Itemsets, min_confidence: float, min_z: float = 4.0
) -> DataFrame:
    """Return ``(antecedent, consequent, confidence, z_score)`` for rules whose antecedent items are all significant.

    Among baskets that contain the rest of the antecedent, those with a given item must contain the consequent
    more often than those without it (Webb, 2007). ``z_score`` is the minimum two-proportion z-test statistic over
    the antecedent items. This removes rules explained by a popular consequent or by a more general rule.
    """
    empty_itemset = create_local_table(
        itemsets.frame.sparkSession, [([], itemsets.n_baskets)], ITEMSET_DDL
    )
    counts = itemsets.frame.union(empty_itemset)
    n_with_item = F.col("antecedent_freq")
    n_without_item = F.col("rest_freq") - F.col("antecedent_freq")
    pooled_rate = F.col("rest_hits") / F.col("rest_freq")
    rate_diff = F.col("confidence") - F.try_divide(
        F.col("rest_hits") - F.col("freq"), n_without_item
    )
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / n_with_item + F.try_divide(F.lit(1), n_without_item))
    )
    return (
        _generate_candidate_rules(itemsets)
        .filter(F.col("confidence") >= min_confidence)
        .withColumn("condition", F.explode("antecedent"))
        .withColumn("rest", F.array_remove("antecedent", F.col("condition")))
        .withColumn(
            "rest_hit", F.sort_array(F.array_append("rest", F.col("consequent")))
        )
        .join(counts.toDF("rest", "rest_freq"), "rest")
        .join(counts.toDF("rest_hit", "rest_hits"), "rest_hit")
        .groupBy(*RULE_KEY, "confidence")
        .agg(F.min(zero_if_null(F.try_divide(rate_diff, std_error))).alias("z_score"))
        .filter(F.col("z_score") >= min_z)
    )


def compute_monthly_rule_confidence(
    lines: DataFrame, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """Mine rules over all lines, then compute each rule's confidence in every month where its antecedent occurs."""
    itemsets, breakdown = mine_itemsets_with_breakdown(
        lines, model, dates.month_start("purchase_date").cast("string")
    )
    monthly_counts = checkpoint(
        breakdown.filter(F.isnotnull("segment")).select(
            F.col("segment").cast("date"), "items", "freq"
        )
    )
    visit_counts = (
        monthly_counts.filter(F.size("items") == 0)
        .drop("items")
        .toDF("month_start", "n_visits")
    )
    return (
        association_rules(itemsets, model.min_confidence)
        .select(
            *RULE_KEY,
            F.sort_array(F.array_append("antecedent", F.col("consequent"))).alias(
                "both"
            ),
        )
        .join(
            monthly_counts.toDF("month_start", "antecedent", "n_antecedent"),
            "antecedent",
        )
        .join(visit_counts, "month_start")
        .join(
            monthly_counts.toDF("month_start", "both", "n_both"),
            ["month_start", "both"],
            "left",
        )
        .select(
            *RULE_KEY,
            "month_start",
            "n_visits",
            "n_antecedent",
            zero_if_null("n_both").alias("n_both"),
        )
        .withColumn("month_confidence", F.col("n_both") / F.col("n_antecedent"))
    )


def compare_rules(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two rule tables, marking each rule ``kept``, ``new`` or ``lost``, with each side's confidence and lift."""
    sides = [
        rules.select(
            *RULE_KEY,
            *(
                F.col(metric).alias(f"{metric}_{side}")
                for metric in ("confidence", "lift")
            ),
        )
        for side, rules in (("before", before), ("after", after))
    ]
    status = (
        F.when(F.isnull("lift_before"), "new")
        .when(F.isnull("lift_after"), "lost")
        .otherwise("kept")
    )
    metric_cols = ["confidence_before", "confidence_after", "lift_before", "lift_after"]
    return (
        sides[0]
        .join(sides[1], list(RULE_KEY), "full")
        .select(*RULE_KEY, status.alias("status"), *metric_cols)
    )


def _get_single_item_counts(itemsets: Itemsets) -> DataFrame:
    singletons = itemsets.frame.filter(F.size("items") == 1)
    return singletons.select(
        F.get("items", 0).alias("item"), F.col("freq").alias("n_baskets")
    )


def _explode_consequents(itemsets_df: DataFrame) -> DataFrame:
    return (
        itemsets_df.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .select(
            F.array_remove("items", F.col("consequent")).alias("antecedent"),
            "consequent",
            "freq",
        )
    )


def _generate_candidate_rules(itemsets: Itemsets) -> DataFrame:
    """Generate every single-consequent rule from the frequent itemsets, with its ``freq`` and ``confidence``."""
    antecedents = itemsets.frame.toDF("antecedent", "antecedent_freq")
    joined = _explode_consequents(itemsets.frame).join(antecedents, "antecedent")
    return joined.withColumn("confidence", F.col("freq") / F.col("antecedent_freq"))
