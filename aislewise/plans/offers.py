"""Jobs that generate recommendations from association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.defaults import MEMBER_KEYS, MEMBER_MODEL, VISIT_MODEL, BasketModel
from aislewise.execution import checkpoint_by_key
from aislewise.operators import rule_offers
from aislewise.operators.baskets import explode_baskets, baskets, build_request_carts
from aislewise.operators.catalogue import Catalogue
from aislewise.operators.rules import mine_rules
from aislewise.sources.tables import read_lines, read_table


def member_rule_predictions(
    spark: SparkSession, data_dir: str, model: BasketModel = MEMBER_MODEL
) -> DataFrame:
    """Predict items for each member from the member rules, excluding items they have already bought."""
    lines = read_lines(spark, data_dir)
    catalogue = Catalogue.of_lines(lines)
    member_baskets, _ = checkpoint_by_key(
        baskets(catalogue.abbreviate(lines), MEMBER_KEYS),
        MEMBER_KEYS,
        catalogue.count_lines(),
    )
    return rule_offers.predict_items(
        member_baskets,
        mine_rules(explode_baskets(member_baskets), model),
        spell_out=catalogue.spell_out,
    )


def cart_rule_recommendations(
    spark: SparkSession, data_dir: str, model: BasketModel = VISIT_MODEL
) -> DataFrame:
    """For each cart request, recommend the top items not already in the cart, ranked by visit rule confidence."""
    carts = build_request_carts(read_table(spark, data_dir, "cart_requests"))
    return rule_offers.get_top_offers(
        carts, mine_rules(read_lines(spark, data_dir), model), "request_id"
    )


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the member rules against a best-seller baseline, using later purchases as the holdout set."""
    return rule_offers.backtest(read_lines(spark, data_dir))
