"""Test jobs against their DuckDB reference SQL on sample, dirty and empty data, and on the large-data code paths."""

import logging

import pytest

from aislewise.execution import BROADCAST_LIMIT_CONF
from aislewise.jobs import JOBS
from aislewise.operators import basket_bitmaps, leading_items, sequences
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    check_each,
    make_lines_df,
    collect_rows,
    settings,
)

JOB_MODULES = sorted({JOBS[name].__module__.rpartition(".")[2] for name in STATEMENTS})
INEXACT_JOBS = sorted(JOBS.keys() - STATEMENTS.keys())


def check_jobs(spark, job_names, data_dir):
    check_each(
        spark,
        job_names,
        lambda name: assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, STATEMENTS[name]
        ),
    )


def check_module_jobs(spark, module_name, data_dir):
    check_jobs(
        spark,
        [name for name in STATEMENTS if JOBS[name].__module__.endswith(module_name)],
        data_dir,
    )


@pytest.mark.parametrize("area", JOB_MODULES)
def test_jobs_match_sql_on_sample_tables(spark, sample_dir, area):
    check_module_jobs(spark, area, sample_dir)


@pytest.mark.parametrize("area", JOB_MODULES)
def test_jobs_match_sql_on_edge_case_tables(spark, awkward_dir, area):
    check_module_jobs(spark, area, awkward_dir)


@pytest.mark.parametrize("area", JOB_MODULES)
def test_jobs_match_sql_on_empty_tables(spark, empty_dir, area):
    check_module_jobs(spark, area, empty_dir)


@pytest.mark.parametrize("item", ["a", "  ", None])
def test_content_jobs_match_sql_on_single_line_history(spark, tmp_path, item):
    tables = {
        **generate_edge_case_tables(),
        "purchase_lines": [(1, None, item, 1, 1, 1, 1)],
    }
    check_module_jobs(spark, "content", write_tables(tmp_path, tables))


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("area", JOB_MODULES)
def test_jobs_match_sql_when_size_limits_are_exceeded(spark, awkward_dir, area):
    check_module_jobs(spark, area, awkward_dir)


def test_counts_candidates_in_batches_when_candidate_limit_is_exceeded(
    spark, awkward_dir, monkeypatch, caplog
):
    monkeypatch.setattr(basket_bitmaps, "MAX_CANDIDATES", 7)
    with caplog.at_level(logging.INFO, "aislewise"):
        check_jobs(
            spark, ["member_frequent_itemsets", "visit_frequent_itemsets"], awkward_dir
        )
    assert "growing sets" not in caplog.text


def test_mining_falls_back_to_joins_when_result_limit_is_exceeded(
    spark, awkward_dir, monkeypatch, caplog
):
    monkeypatch.setattr(basket_bitmaps, "MAX_SETS", 10)
    monkeypatch.setattr(sequences, "MAX_CANDIDATES", 100)
    with caplog.at_level(logging.INFO, "aislewise"):
        check_jobs(
            spark, ["member_frequent_itemsets", "purchase_sequences"], awkward_dir
        )
    assert "growing sets" in caplog.text and "growing lists" in caplog.text


def test_inaccurate_basket_count_estimate_does_not_drop_items(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(leading_items, "_ESTIMATE_MARGIN", 30)
    check_jobs(
        spark,
        ["visit_frequent_itemsets", "seasonal_association_rules", "purchase_sequences"],
        awkward_dir,
    )


def test_bulk_purchases_of_rare_items_do_not_displace_frequent_items(
    spark, monkeypatch
):
    monkeypatch.setattr(leading_items, "MAX_LEADING_ITEMS", 2)
    lines = [(member_id, None, "a") for member_id in range(50)] + [
        (0, None, item) for item in "bcde" * 60
    ]
    assert leading_items.LeadingItems.find(
        make_lines_df(spark, lines), ["member_id"], 0.5
    ).names == ["a"]


def test_truncated_neighbor_lists_fall_back_to_index_for_large_carts(
    spark, awkward_dir
):
    with settings(spark, {BROADCAST_LIMIT_CONF: "2400"}):
        check_jobs(
            spark, ["recommend_items", "member_content_recommendations"], awkward_dir
        )


@pytest.mark.parametrize(
    "lines", [[], [(None,) * 7]], ids=["no lines", "one line of nulls"]
)
def test_inexact_jobs_handle_empty_and_all_null_input(spark, tmp_path, lines):
    data_dir = write_tables(tmp_path, {"purchase_lines": lines})

    def check_row_count(name):
        expected = 15 if lines and name == "approx_basket_size_percentiles" else 0
        assert len(JOBS[name](spark, data_dir).collect()) == expected

    check_each(spark, INEXACT_JOBS, check_row_count)


@pytest.mark.parametrize(
    "name, columns, descending",
    [
        ("item_counts", ["n_lines"], True),
        ("category_counts", ["n_lines"], True),
        ("item_similarity", ["similarity"], True),
        ("monthly_counts", ["month"], False),
        ("purchases_by_month", ["cal_year", "cal_month"], False),
    ],
)
def test_results_are_sorted(spark, sample_dir, name, columns, descending):
    result_df = JOBS[name](spark, sample_dir)
    column_indices = [result_df.columns.index(column) for column in columns]
    sort_keys = [
        [(row[i] is not None, row[i]) for i in column_indices]
        for row in collect_rows(result_df)
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)
