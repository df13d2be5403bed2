"""Tests for shuffle behavior and edge-case handling in jobs that checkpoint and reuse baskets."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from aislewise import execution
from aislewise.defaults import MEMBER_KEYS
from aislewise.execution import BROADCAST_LIMIT_CONF
from aislewise.jobs import JOBS
from aislewise.operators import rule_offers, rule_search
from aislewise.operators.baskets import explode_baskets, baskets
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, make_lines_df, collect_rows, settings
from tests.test_scaling import get_executed_plan, measure_task_peaks

ENCODED_JOBS = [
    "recommender_backtest",
    "member_rule_predictions",
    "rule_support_search",
]

EARLY, LATE = date(2025, 6, 30), date(2025, 7, 1)
# Synthetic data: nulls in every column, duplicate rows, an empty item name and names that differ only in case.
EDGE_CASE_LINES = [
    *[(1, EARLY, item) for item in ("a", "a", "B", "", "é", None)],
    *[(2, EARLY, "a"), (2, LATE, "B"), (2, LATE, "B"), (2, None, "")],
    *[(3, LATE, "b"), (4, EARLY, None), (None, EARLY, "é"), (None, None, None)],
]


@pytest.fixture
def stored(spark, monkeypatch):
    """Record the executed plan and column types of each DataFrame checkpointed during a test."""
    df_class, checkpoints = type(spark.range(1)), []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        checkpoints.append(
            SimpleNamespace(
                plan=get_executed_plan(df), kinds={dtype for _, dtype in df.dtypes}
            )
        )
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return checkpoints


@pytest.fixture(
    params=[{}, {BROADCAST_LIMIT_CONF: "0"}], ids=["small lookups", "large lookups"]
)
def either_route(spark, request):
    with settings(spark, request.param):
        yield


def find_baskets(checkpoints):
    (match,) = [
        entry
        for entry in checkpoints
        if "FileScan" in entry.plan and "collect_set" in entry.plan
    ]
    return match


@pytest.mark.parametrize("name", ENCODED_JOBS)
def test_baskets_are_shuffled_and_checkpointed_as_integer_codes(
    spark, sample_dir, stored, name
):
    JOBS[name](spark, sample_dir)
    dtypes = find_baskets(stored).kinds
    assert "array<int>" in dtypes and "array<string>" not in dtypes


@pytest.mark.parametrize("name", ENCODED_JOBS)
def test_large_catalogue_is_not_broadcast_or_joined_to_lines(
    spark, awkward_dir, stored, name
):
    with settings(spark, {BROADCAST_LIMIT_CONF: "0"}):
        JOBS[name](spark, awkward_dir)
    assert "Join" not in find_baskets(stored).plan


@pytest.mark.parametrize("name", ENCODED_JOBS)
def test_checkpointed_baskets_are_not_reshuffled(spark, sample_dir, stored, name):
    result = JOBS[name](spark, sample_dir)
    plans = get_executed_plan(result) + "".join(entry.plan for entry in stored)
    # The backtest shuffles twice: once for the purchase lines and once for the best sellers selected per member.
    assert plans.count("Exchange hashpartitioning(member_id") == (
        2 if name == "recommender_backtest" else 1
    )
    assert (
        "Exchange hashpartitioning(_stored" not in plans
        and result.sparkSession is spark
    )


@pytest.mark.parametrize("n_lines, n_partitions", [(0, 1), (5000, 10), (15_000, 30)])
def test_checkpoint_partitions_scale_with_row_count_without_changing_session_conf(
    spark, monkeypatch, n_lines, n_partitions
):
    monkeypatch.setattr(execution, "GROUPING_TASK_ROWS", 1000)
    lines = spark.range(n_lines).select(
        F.expr("nullif(id % 100, 0) AS member_id"), F.col("id").alias("item")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        conf_before = spark.conf.getAll
        members, n_members = execution.checkpoint_by_key(
            baskets(lines, MEMBER_KEYS), MEMBER_KEYS, n_lines
        )
        regrouped = baskets(explode_baskets(members), MEMBER_KEYS)
        assert spark.conf.getAll == conf_before and "Exchange" not in get_executed_plan(
            regrouped
        )
    assert (members.rdd.getNumPartitions(), n_members) == (
        n_partitions,
        min(n_lines, 100),
    )
    assert_same_rows(collect_rows(regrouped), collect_rows(baskets(lines, MEMBER_KEYS)))


def test_backtest_avoids_task_skew_on_hot_member_id(spark):
    member_id = F.expr("if(id % 100 = 0, id, -1) AS member_id")
    lines = spark.range(50_000).select(
        member_id, F.lit(EARLY).alias("purchase_date"), F.expr("string(id % 3) AS item")
    )
    assert (
        measure_task_peaks(
            spark, "house card", lambda: rule_offers.backtest(lines).collect()
        ).shuffled_rows
        < 5000
    )


@pytest.mark.usefixtures("either_route")
def test_backtest_skips_incomplete_lines_and_breaks_ties_by_name(spark):
    actual = collect_rows(rule_offers.backtest(make_lines_df(spark, EDGE_CASE_LINES)))
    assert_same_rows(actual, [("rules", 1, 2, 1, 0.5), ("popular", 1, 2, 1, 0.5)])
    actual_top_1 = collect_rows(
        rule_offers.backtest(make_lines_df(spark, EDGE_CASE_LINES), wanted=1)
    )
    assert_same_rows(actual_top_1, [("rules", 1, 1, 0, 0.0), ("popular", 1, 1, 0, 0.0)])


@pytest.mark.parametrize(
    "lines", [[], [(1, EARLY, None)]], ids=["no lines", "no items"]
)
def test_backtest_reports_both_methods_when_input_has_no_items(spark, lines):
    actual = collect_rows(rule_offers.backtest(make_lines_df(spark, lines)))
    assert_same_rows(actual, [("rules", 0, 0, 0, None), ("popular", 0, 0, 0, None)])


def run_predictions(spark, directory, lines):
    data_dir = write_tables(
        directory,
        {"purchase_lines": [(*line, None, None, None, None) for line in lines]},
    )
    return collect_rows(JOBS["member_rule_predictions"](spark, data_dir))


@pytest.mark.usefixtures("either_route")
def test_predictions_are_sorted_item_names_for_every_member_including_null(
    spark, tmp_path
):
    expected = [(1, []), (2, ["é"]), (3, []), (4, []), (None, ["", "B", "a"])]
    assert_same_rows(run_predictions(spark, tmp_path, EDGE_CASE_LINES), expected)


def test_predictions_keep_one_row_per_member_when_input_has_no_items(spark, tmp_path):
    assert_same_rows(
        run_predictions(spark, tmp_path, [(1, EARLY, None), (None, None, None)]),
        [(1, []), (None, [])],
    )


@pytest.mark.usefixtures("either_route")
def test_rule_search_counts_null_keys_and_empty_visits_and_ranks_by_name(spark):
    actual = collect_rows(
        rule_search.mine_top_rules(make_lines_df(spark, EDGE_CASE_LINES)).rules
    )
    assert [rank for rank, *_ in actual] == list(range(1, 29))
    assert actual[0] == (1, [""], "B", 1, 0.5, 2.0, 1 / 8)
    assert actual[-1] == (28, ["B", "a", "é"], "", 1, 1.0, 4.0, 1 / 8)


@pytest.mark.parametrize(
    "lines", [[], [(1, EARLY, None)]], ids=["no lines", "no items"]
)
def test_rule_search_preserves_schema_when_input_has_no_items(spark, lines):
    result = rule_search.mine_top_rules(make_lines_df(spark, lines))
    assert (collect_rows(result.rules), result.n_rules, result.least_support) == (
        [],
        0,
        None,
    )
    assert result.rules.dtypes[:3] == [
        ("rank", "bigint"),
        ("antecedent", "array<string>"),
        ("consequent", "string"),
    ]
