"""Recommendations from association rules for members, carts and single items, and a backtest to evaluate them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import (
    HOLDOUT_START,
    MEMBER_KEYS,
    MEMBER_MODEL,
    NUM_RECOMMENDATIONS,
    BasketModel,
)
from aislewise.execution import (
    DataFrameTransform,
    checkpoint,
    checkpoint_by_key,
    run_concurrently,
)
from aislewise.functions.arrays import smallest_missing_codes, collect_sorted_set
from aislewise.operators.baskets import explode_baskets
from aislewise.operators.catalogue import Catalogue, count_sold_items
from aislewise.operators.containment import join_contained_sets
from aislewise.operators.ranking import top_k_per_group
from aislewise.operators.rules import RULE_KEY, mine_rules


def predict_items(
    baskets: DataFrame,
    rules: DataFrame,
    key: str = "member_id",
    spell_out: DataFrameTransform = lambda df: df,
) -> DataFrame:
    """Return each basket's sorted ``predicted_items``: the consequents of matching rules not already in the basket.

    If baskets and rules are dictionary-encoded, ``spell_out`` decodes the ``item`` column back to names.
    """
    # Deduplicate first: many rules offer the same item, and collecting a set would sort all the duplicates in memory.
    offers = spell_out(
        _match_rules(baskets, rules.withColumn("confidence", F.lit(1.0)))
        .select(key, "item")
        .distinct()
    )
    offers_with_all_keys = offers.unionByName(
        baskets.select(key), allowMissingColumns=True
    )
    return offers_with_all_keys.groupBy(key).agg(
        collect_sorted_set("item").alias("predicted_items")
    )


def get_top_offers(carts: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Return the top ``wanted`` items not in each ``(key, wanted, items)`` cart, ranked by rule confidence."""
    candidates = (
        _match_rules(carts, rules)
        .groupBy(key, "wanted", "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    ranked = top_k_per_group(
        candidates, [key], [F.desc("confidence"), "item"], F.col("wanted")
    )
    return ranked.select(key, "rank", "item", "confidence")


def get_single_item_offers(rules: DataFrame) -> DataFrame:
    """Return ``(item, offer_item, confidence)`` for the highest-confidence rule of each single-item antecedent."""
    single_item_rules = rules.filter(F.size("antecedent") == 1).select(
        F.get("antecedent", 0).alias("item"),
        F.col("consequent").alias("offer_item"),
        "confidence",
    )
    return top_k_per_group(
        single_item_rules, ["item"], [F.desc("confidence"), "offer_item"], 1
    ).drop("rank")


def get_best_seller_offers(
    carts: DataFrame, key: str, wanted: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``wanted`` items not in each materialised ``(key, items)`` cart, ranked by cart count."""
    cart_items = explode_baskets(carts.select(key, "items"))
    catalogue = Catalogue.of_items(
        count_sold_items(cart_items), [F.desc("n_lines"), "item"]
    )
    missing_codes = F.posexplode(
        smallest_missing_codes(F.col("codes"), F.lit(wanted), catalogue.size)
    )
    offers = catalogue.baskets(cart_items, [key]).select(
        key, missing_codes.alias("place", "code")
    )
    return catalogue.decode(offers, item="item").select(
        key, (F.col("place") + 1).cast("long").alias("rank"), "item"
    )


def backtest(
    lines: DataFrame,
    split_date: date = HOLDOUT_START,
    model: BasketModel = MEMBER_MODEL,
    wanted: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Compare the holdout hit rates of rule-based and best-seller offers trained on purchases before ``split_date``."""
    is_training = F.col("purchase_date") < split_date
    # Codes preserve name order, so ties break the same way. The output has only counts, so no decoding is needed.
    catalogue = Catalogue.of_lines(lines)
    histories = (
        catalogue.abbreviate(
            lines.dropna(subset=["member_id", "purchase_date", "item"])
        )
        .groupBy("member_id")
        .agg(
            F.collect_set(F.when(is_training, F.col("item"))).alias("items"),
            F.collect_set(F.when(~is_training, F.col("item"))).alias("later"),
        )
        .filter(F.size("items") > 0)
    )
    members, _ = checkpoint_by_key(histories, MEMBER_KEYS, catalogue.count_lines())
    carts = members.select("member_id", F.lit(wanted).alias("wanted"), "items")
    rule_offers, popular_offers = run_concurrently(
        lines.sparkSession,
        lambda: get_top_offers(
            carts, mine_rules(explode_baskets(carts), model), "member_id"
        ),
        lambda: get_best_seller_offers(carts, "member_id", wanted),
    )
    return _count_hits("rules", rule_offers, members).unionByName(
        _count_hits("popular", popular_offers, members)
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per basket and matching rule, with the offered ``item`` and the rule's ``confidence``."""
    outcome = F.struct(F.col("consequent").alias("item"), "confidence")
    grouped_rules = (
        _prune_redundant_rules(rules)
        .groupBy("antecedent")
        .agg(collect_sorted_set(outcome).alias("outcomes"))
    )
    matches = join_contained_sets(baskets, grouped_rules, "antecedent").select(
        *baskets.columns, F.inline("outcomes")
    )
    return matches.filter(~F.array_contains("items", F.col("item")))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose confidence is no higher than that of the same rule with one antecedent item removed."""
    rules = checkpoint(rules.select(*RULE_KEY, "confidence"))
    redundant = (
        rules.withColumn("condition", F.explode("antecedent"))
        .withColumn("simpler", F.array_remove("antecedent", F.col("condition")))
        .join(
            rules.toDF("simpler", "consequent", "simpler_confidence"),
            ["simpler", "consequent"],
        )
        .filter(F.col("simpler_confidence") >= F.col("confidence"))
    )
    return rules.join(redundant.select(*RULE_KEY), list(RULE_KEY), "left_anti")


def _count_hits(method: str, offers: DataFrame, members: DataFrame) -> DataFrame:
    n_hits = F.count_if(F.array_contains("later", F.col("item")))
    return offers.join(members.hint("merge"), "member_id").select(
        F.lit(method).alias("method"),
        F.count_if(F.col("rank") == 1).alias("n_members"),
        F.count("*").alias("n_recommended"),
        n_hits.alias("n_hits"),
        F.try_divide(n_hits, F.count("*")).alias("hit_rate"),
    )
