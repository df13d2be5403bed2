"""Top-k association rule mining, which needs no minimum support.

Rules are ranked by basket count and then by length, shortest first. Itemsets are therefore counted level-wise, and
the count of the current k-th rule is a threshold that every larger itemset must exceed. The threshold never
decreases, so even with a large catalogue or repeated bulk orders, only itemsets that can affect the result are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import VISIT_KEYS, VISIT_MODEL
from aislewise.execution import (
    checkpoint,
    checkpoint_by_key,
    checkpoint_with,
    checkpoint_to_parquet,
)
from aislewise.operators.baskets import explode_baskets, baskets
from aislewise.operators.catalogue import Catalogue
from aislewise.operators.containment import join_contained_sets
from aislewise.operators.cooccurrence import Cooccurrence
from aislewise.operators.itemsets import Itemsets, compute_min_count
from aislewise.operators.ranking import top_k
from aislewise.operators.rules import RULE_KEY, association_rules

# Number of best sellers whose pairs set the initial threshold. All items that meet that threshold are then paired.
PROBED_ITEMS = 1000


@dataclass(frozen=True)
class RankedRules:
    """The top-ranked rules, their count, and the basket count and support of the lowest-ranked one."""

    rules: DataFrame
    n_rules: int
    least_visits: int | None
    least_support: float | None


def mine_top_rules(
    lines: DataFrame,
    n_rules: int = 1000,
    min_confidence: float = VISIT_MODEL.min_confidence,
    min_support: float | None = None,
    keys: Sequence[str] = VISIT_KEYS,
) -> RankedRules:
    """Return the top ``n_rules`` rules by ``n_visits``, then fewest items, then item names. Exact at any scale."""
    if n_rules < 1 or not 0 <= min_confidence <= 1 or not 0 <= (min_support or 0) <= 1:
        raise ValueError(
            "At least one rule must be wanted, and both thresholds must lie between 0 and 1"
        )
    # Codes preserve name order, so the whole search runs on codes and only the result is decoded.
    catalogue = Catalogue.of_lines(lines)
    visits, n_baskets = checkpoint_by_key(
        baskets(catalogue.abbreviate(lines), keys), keys, catalogue.count_lines()
    )
    item_counts = checkpoint(
        visits.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
    )
    min_count = compute_min_count(min_support or 0, n_baskets)
    freq = F.col("freq")

    def get_top_rules(itemsets: DataFrame) -> RankedRules:
        return _rank_rules(Itemsets(itemsets, n_baskets), min_confidence, n_rules)

    def mine_pairs(candidate_items: DataFrame, min_freq: int) -> DataFrame:
        pair_catalogue = Catalogue.of_items(
            candidate_items.filter(freq >= min_freq).select("item")
        )
        counts = Cooccurrence.count(explode_baskets(visits), keys, pair_catalogue)
        return checkpoint_to_parquet(
            counts.itemsets().filter(
                freq
                >= max(
                    min_freq,
                    _compute_pair_support_bound(counts, min_confidence, n_rules),
                )
            )
        )

    itemsets = mine_pairs(
        item_counts.orderBy(freq.desc(), "item").limit(PROBED_ITEMS), min_count
    )
    top_rules = get_top_rules(itemsets)
    threshold = top_rules.least_visits if top_rules.n_rules == n_rules else min_count
    if item_counts.filter(freq >= threshold).count() > PROBED_ITEMS:
        itemsets = mine_pairs(item_counts, threshold)
        top_rules = get_top_rules(itemsets)

    level = itemsets.filter(F.size("items") == 2)
    while True:
        threshold = (
            top_rules.least_visits + 1 if top_rules.n_rules == n_rules else min_count
        )
        matches = join_contained_sets(
            visits.select("items"),
            _generate_candidates(level.filter(freq >= threshold)),
            "superset",
        )
        candidate_counts = matches.groupBy(F.col("superset").alias("items")).agg(
            F.count("*").alias("freq")
        )
        level = checkpoint_to_parquet(candidate_counts.filter(freq >= threshold))
        if level.isEmpty():
            return replace(top_rules, rules=_named(top_rules.rules, catalogue))
        itemsets = itemsets.union(level)
        top_rules = get_top_rules(itemsets)


def _compute_pair_support_bound(
    counts: Cooccurrence, min_confidence: float, n_rules: int
) -> int:
    """Return the lowest basket count among the top ``n_rules`` two-item rules, or 0 if there are fewer rules.

    An itemset with a lower count can be neither a top rule nor a subset of one.
    """
    pairs = counts.links().join(
        counts.catalogue.table.as_lookup(counts.items()), "code"
    )
    top_pairs = (
        pairs.filter(F.col("n") / F.col("freq") >= min_confidence)
        .select("n")
        .orderBy(F.desc("n"))
        .limit(n_rules)
    )
    n_found, min_freq = top_pairs.agg(F.count("*"), F.min("n")).first()
    return min_freq if n_found == n_rules else 0


def _rank_rules(itemsets: Itemsets, min_confidence: float, n_rules: int) -> RankedRules:
    n_visits = (
        F.round(F.col("support") * itemsets.n_baskets).cast("long").alias("n_visits")
    )
    rules = association_rules(itemsets, min_confidence).select(
        *RULE_KEY, n_visits, "confidence", "lift", "support"
    )
    top_rules, metrics = checkpoint_with(
        top_k(rules, [F.desc("n_visits"), F.size("antecedent"), *RULE_KEY], n_rules),
        n_rules=F.count("*"),
        least_visits=F.min("n_visits"),
        least_support=F.min("support"),
    )
    return RankedRules(top_rules, **metrics)


def _named(rules: DataFrame, catalogue: Catalogue) -> DataFrame:
    decoded = catalogue.spell_out_lists(
        catalogue.spell_out(rules, "consequent"), "antecedent"
    )
    return checkpoint(decoded.orderBy("rank"))


def _generate_candidates(level: DataFrame) -> DataFrame:
    """Generate Apriori candidates: itemsets one item larger whose immediate subsets are all in ``level``."""
    prefixes = level.select(
        F.slice("items", 1, F.size("items") - 1).alias("stem"),
        F.element_at("items", -1).alias("a"),
    )
    candidates = (
        prefixes.join(prefixes.toDF("stem", "b"), "stem")
        .filter(F.col("a") < F.col("b"))
        .select(
            F.concat("stem", F.array("a", "b")).alias("superset"),
            F.explode("stem").alias("left_out"),
        )
    )
    subset_matches = candidates.join(
        level,
        F.array_remove("superset", F.col("left_out")) == F.col("items"),
        "left_semi",
    )
    return (
        subset_matches.groupBy("superset")
        .count()
        .filter(F.col("count") == F.size("superset") - 2)
        .select("superset")
    )
