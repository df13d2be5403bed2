"""Test join-based itemset and sequence mining against brute-force references."""

import random
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from aislewise.defaults import MEMBER_KEYS, BasketModel
from aislewise.operators import leading_items
from aislewise.operators.itemsets import mine_frequent_itemsets
from aislewise.operators.sequences import mine_frequent_sequences
from tests.brute_force import count_all_subsets, contains_sequence
from tests.support import make_lines_df, collect_rows

MODEL = BasketModel("member", MEMBER_KEYS, 0.05, 0)


@pytest.fixture
def no_leading_items(monkeypatch):
    monkeypatch.setattr(leading_items, "MAX_LEADING_ITEMS", 0)


def collect_itemset_counts(df):
    return {tuple(items): count for items, count, *_ in collect_rows(df)}


def test_itemset_mining_handles_hot_item_shared_card_and_empty_baskets(
    spark, no_leading_items
):
    rng = random.Random(0)
    baskets = [
        {"hot", *rng.sample("abcdefgh", rng.randint(0, 5))} for _ in range(197)
    ] + [set("abcdefghijk")]
    lines = [
        (member_id, None, item)
        for member_id, basket in enumerate(baskets)
        for item in basket
    ]
    itemsets = mine_frequent_itemsets(
        make_lines_df(spark, 2 * lines + [(None, None, None), (-1, None, None)]), MODEL
    )
    assert itemsets.n_baskets == 200
    assert collect_itemset_counts(itemsets.frame) == {
        items: count
        for items, count in count_all_subsets(baskets).items()
        if count >= 10
    }


def test_sequence_mining_handles_shared_card_buying_every_item_daily(
    spark, no_leading_items
):
    rng = random.Random(0)
    histories = [
        [(rng.choice("aabc"), rng.randrange(4)) for _ in range(6)] for _ in range(39)
    ]
    histories.append(list(product("abcxyz", range(300))))
    start_date = date(2025, 1, 1)
    lines = [
        (member_id, start_date + timedelta(day), item)
        for member_id, history in enumerate(histories)
        for item, day in history
    ]
    candidates = [
        items for length in (2, 3, 4) for items in product("abc", repeat=length)
    ]
    expected = {
        items: count
        for items in candidates
        if (count := sum(contains_sequence(history, items) for history in histories))
        >= 4
    }
    assert (
        collect_itemset_counts(
            mine_frequent_sequences(make_lines_df(spark, lines), 0.1)
        )
        == expected
    )


def test_overestimated_basket_count_does_not_drop_itemsets(spark):
    lines_df = make_lines_df(spark, [(1, None, "a"), (1, None, "b"), (2, None, "a")])
    superset_df = lines_df.unionByName(
        spark.range(1000).select(F.col("id").alias("member_id")),
        allowMissingColumns=True,
    )
    assert collect_itemset_counts(
        mine_frequent_itemsets(lines_df, MODEL, superset_df).frame
    ) == {("a",): 2, ("b",): 1, ("a", "b"): 1}
