"""Test mining of the top-k association rules by support against brute-force subset counts."""

from aislewise.operators import rule_search
from aislewise.plans import mining
from aislewise.plans.shared_sql import VISIT_KEYS
from aislewise.plans.shared_sql import build_mining_ctes as mining_tables
from tests.brute_force import count_all_subsets, load_baskets
from tests.support import (
    assert_same_rows,
    check_each,
    fetch_rows,
    make_lines_df,
    collect_rows,
)


def test_top_rules_match_brute_force(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(rule_search, "PROBED_ITEMS", 12)
    visits = load_baskets(awkward_dir, "member_id, purchase_date")
    counts = count_all_subsets(visits.values())
    n_visits = len(visits)
    rules = sorted(
        (-n, len(items), [item for item in items if item != consequent], consequent)
        for items, n in counts.items()
        for consequent in items
        if len(items) > 1
    )

    def check_top_rules(params):
        n_rules, min_confidence, min_support = params
        scored_rules = [
            (antecedent, consequent, -n, -n / counts[tuple(antecedent)])
            for n, _, antecedent, consequent in rules
        ]
        filtered_rules = [
            rule
            for rule in scored_rules
            if rule[3] >= min_confidence and rule[2] >= (min_support or 0) * n_visits
        ]
        expected = [
            (
                rank,
                antecedent,
                consequent,
                n,
                confidence,
                confidence * n_visits / counts[(consequent,)],
                n / n_visits,
            )
            for rank, (antecedent, consequent, n, confidence) in enumerate(
                filtered_rules[:n_rules], 1
            )
        ]
        assert_same_rows(
            collect_rows(mining.rule_support_search(spark, awkward_dir, *params)),
            expected,
        )

    check_each(
        spark,
        [(30, 0.05, None), (300, 0.05, None), (10**5, 0.3, None), (1000, 0.05, 0.01)],
        check_top_rules,
    )


def test_top_web_shop_rules_match_reference_sql(spark, larger_dir):
    actual = sorted(
        collect_rows(mining.rule_support_search(spark, larger_dir).drop("n_visits"))
    )
    ctes = mining_tables(
        "web", "web_purchase_lines", VISIT_KEYS, 0.999 * actual[-1][-1], 0.05
    )
    top_rules_sql = f"WITH RECURSIVE {ctes} FROM web_rules ORDER BY support DESC, len(antecedent), 1, 2 LIMIT 1000"
    assert_same_rows(
        actual,
        [
            (rank, *rule)
            for rank, rule in enumerate(fetch_rows(larger_dir, top_rules_sql), 1)
        ],
    )
    assert len(actual) == 1000


def test_repeated_bulk_order_does_not_enumerate_all_subsets(spark):
    lines_df = make_lines_df(
        spark,
        [(member_id, None, f"{n:03}") for member_id in (1, 2) for n in range(200)]
        + [(3, None, None)],
    )
    result = rule_search.mine_top_rules(lines_df)
    assert (result.n_rules, result.least_support) == (1000, 2 / 3)
    assert collect_rows(result.rules.filter("rank = 1000")) == [
        (1000, ["005"], "004", 2, 1.0, 1.5, 2 / 3)
    ]


def test_prunes_pairs_below_top_k_support_threshold(spark, monkeypatch):
    # The most frequent pair is below min_confidence, so it cannot set the support threshold. Two pairs tie at the threshold and one is below it.
    carts = ["ab"] * 4 + ["a", "b"] * 5 + ["ef", "cd"] * 3 + ["gh"] * 2
    lines_df = make_lines_df(
        spark,
        [
            (member_id, None, item)
            for member_id, cart in enumerate(carts)
            for item in cart
        ],
    )
    original_association_rules = rule_search.association_rules
    pair_counts = []

    def spy_association_rules(itemsets, min_confidence):
        pair_counts.append(itemsets.frame.filter("size(items) = 2").count())
        return original_association_rules(itemsets, min_confidence)

    monkeypatch.setattr(rule_search, "association_rules", spy_association_rules)
    result = rule_search.mine_top_rules(lines_df, n_rules=3, min_confidence=0.5)
    assert [row[:4] for row in collect_rows(result.rules)] == [
        (1, ["c"], "d", 3),
        (2, ["d"], "c", 3),
        (3, ["e"], "f", 3),
    ]
    assert pair_counts == [3]
