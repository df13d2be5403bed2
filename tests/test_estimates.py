"""Tests that approximate jobs (sketches and sampling) stay within their error bounds."""

import math
from datetime import date

from pyspark.sql import functions as F

from aislewise.defaults import VISIT_MODEL
from aislewise.operators.itemset_samples import (
    compute_sample_size,
    mine_sampled_itemsets,
)
from aislewise.plans import baskets, mining, mining_sql, reports
from aislewise.plans.shared_sql import SEASON
from tests.support import fetch_rows, collect_rows


def test_approx_item_reach_is_within_error_bounds(spark, larger_dir):
    query = f"""
        SELECT item, coalesce(season, 'All'), count(*), count(DISTINCT member_id)
        FROM (SELECT *, {SEASON} AS season FROM purchase_lines WHERE member_id NOTNULL AND item NOTNULL)
        GROUP BY item, ROLLUP (season)"""
    exact = {row[:2]: row[2:] for row in fetch_rows(larger_dir, query)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_item_reach(spark, larger_dir))
    }

    assert {key: n for key, (n, _) in estimated.items()} == {
        key: n for key, (n, _) in exact.items()
    }
    errors = [
        (abs(estimated[key][1] - n_members), n_members)
        for key, (_, n_members) in exact.items()
    ]
    assert all(error <= max(0.15 * n_members, 3) for error, n_members in errors)
    assert sum(
        error <= max(0.05 * n_members, 1) for error, n_members in errors
    ) >= 0.95 * len(errors)


def check_size_percentiles(spark, data_dir):
    measure_sql = {
        "visit_basket": "count(DISTINCT item) FROM purchase_lines GROUP BY member_id, purchase_date",
        "member_basket": "count(DISTINCT item) FROM purchase_lines GROUP BY member_id",
        "member_history": "count(item) FROM purchase_lines GROUP BY member_id",
    }
    rows = baskets.approx_basket_size_percentiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == [
        (name, p) for name in sorted(measure_sql) for p in (25, 50, 75, 90, 99)
    ]
    for row in rows:
        sizes = sorted(
            size
            for (size,) in fetch_rows(data_dir, f"SELECT {measure_sql[row.measure]}")
        )
        min_rank = math.floor((row.percentile / 100 - 0.002) * len(sizes))
        max_rank = math.ceil((row.percentile / 100 + 0.002) * len(sizes)) + 1
        assert (row.n_groups, row.max_size) == (len(sizes), sizes[-1])
        assert row.approx_size in sizes[min_rank - 1 : max_rank]


def test_size_percentiles_are_within_error_bounds(spark, larger_dir, awkward_dir):
    check_size_percentiles(spark, larger_dir)
    check_size_percentiles(spark, awkward_dir)


def test_size_percentiles_with_large_catalogue(spark, awkward_dir, tight_limits):
    check_size_percentiles(spark, awkward_dir)


def test_small_input_is_mined_without_sampling(spark, sample_dir):
    [(n_visits,)] = fetch_rows(
        sample_dir,
        "SELECT count(DISTINCT (member_id, purchase_date)) FROM purchase_lines",
    )
    exact = [
        (items, freq / n_visits)
        for items, freq in fetch_rows(sample_dir, mining_sql.VISIT_ITEMSETS)
    ]
    assert sorted(
        collect_rows(mining.approx_visit_itemsets(spark, sample_dir))
    ) == sorted(exact)


def test_large_input_is_sampled_deterministically_within_error_bounds(spark):
    # Visit n contains item "p" if the prime p divides n, so an itemset's support is 1 / (product of its primes).
    primes = [2, 3, 37, 101, 241, 503, 997]
    visits = spark.range(2 * compute_sample_size(0.001, 0.1)).withColumn(
        "prime", F.explode(F.lit(primes))
    )
    lines = visits.filter(
        (F.col("id") % F.col("prime") == 0) | (F.col("prime") == 2)
    ).select(
        F.col("id").alias("member_id"),
        F.lit(date(2025, 1, 1)).alias("purchase_date"),
        F.when(F.col("id") % F.col("prime") == 0, F.col("prime").cast("string")).alias(
            "item"
        ),
    )
    rows = collect_rows(mine_sampled_itemsets(lines, VISIT_MODEL))
    supports = {math.prod(map(int, items)): support for items, support in rows}

    assert {2, 3, 6, 37, 74, 101, 111, 202, 222, 241} <= supports.keys()
    assert max(supports) <= 500
    assert all(
        abs(support - 1 / product) <= max(0.001, 0.1 / product)
        for product, support in supports.items()
    )
    assert supports[2] != 0.5
    assert sorted(
        collect_rows(mine_sampled_itemsets(lines.repartition(3), VISIT_MODEL))
    ) == sorted(rows)
