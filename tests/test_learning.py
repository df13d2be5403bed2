"""Test the machine learning models on held-out data or against brute-force references."""

import logging
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from aislewise.operators import tastes
from aislewise.operators.classifier import predict_categories
from aislewise.operators.forecast import forecast_month
from aislewise.operators.sales import category_counts
from aislewise.operators.segments import cluster_members
from aislewise.operators.substitutes import find_item_substitutes
from aislewise.sources.tables import (
    create_local_table,
    read_lines,
    read_taxonomy,
    taxonomy_table,
)
from tests.support import get_data_dir, make_lines_df, collect_rows

NOT_NULL_FILTER = "member_id IS NOT NULL AND item IS NOT NULL"
DAY = date(2025, 1, 1)


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_recommendation_count_is_limited_by_unpurchased_items(spark):
    baskets = enumerate(["abc", "ab", "a"])
    lines_df = make_lines_df(
        spark,
        [(member_id, DAY, item) for member_id, items in baskets for item in items],
    )
    assert Counter(
        row.member_id
        for row in tastes.recommend_by_latent_factors(lines_df, passes=1).collect()
    ) == {1: 1, 2: 2}


@pytest.mark.parametrize("n_profiles", [1, 4, 6])
def test_rare_profiles_get_separate_segments_despite_dominant_profile(
    spark, n_profiles
):
    names = "abcdef"[:n_profiles]
    lines = [(member_id, DAY, "a") for member_id in range(10, 3000)] + [
        (i, DAY, name) for i, name in enumerate(names)
    ]
    taxonomy = taxonomy_table(spark, {name: [name] for name in names})
    segments_df = (
        cluster_members(make_lines_df(spark, lines), taxonomy)
        .select("segment")
        .distinct()
    )
    assert segments_df.count() == n_profiles


def test_single_member_forms_single_segment(spark):
    assert collect_rows(
        cluster_members(make_lines_df(spark, [(1, DAY, "soda")]), taxonomy_table(spark))
    ) == [(1, 1, 0)]


def test_classifier_uses_discriminative_token_and_defaults_to_most_common_category(
    spark,
):
    training_rows = [
        ("big acme kefir", "Dairy"),
        ("big acme bun", "Bakery"),
        ("big acme roll", "Bakery"),
    ]
    training_rows += [("acme tea", "Tea"), ("big tea", "Tea")]
    items_df = create_local_table(
        spark, [("Big ACME kefir, 1l",), ("",), ("???",)], "item string"
    )
    predictions_df = predict_categories(
        create_local_table(spark, training_rows, "item string, category string"),
        items_df,
    )
    assert dict(collect_rows(predictions_df)) == {
        "Big ACME kefir, 1l": "Dairy",
        "": "Bakery",
        "???": "Bakery",
    }


@pytest.mark.parametrize(
    "case", ["800 stray days", "sudden growth", "a stray line in an unseen month"]
)
def test_forecast_beats_baseline_on_distorted_history(spark, case):
    lines_df = read_lines(spark, get_data_dir("sf0.1")).select(
        "member_id", "purchase_date", "item"
    )
    holdout_start = date(2025, 12, 1)
    outlier_lines = [(1, DAY - timedelta(367 + n), "a") for n in range(800)]
    lines_df, max_error_ratio = {
        "800 stray days": (lines_df.union(make_lines_df(spark, outlier_lines)), 0.5),
        "sudden growth": (
            lines_df.filter(
                "purchase_date >= '2025-03-01' OR xxhash64(member_id) % 20 = 0"
            ),
            0.9,
        ),
        # Seasonality cannot be learned without a previous December, but the level estimate must stay accurate.
        "a stray line in an unseen month": (
            lines_df.filter(F.col("purchase_date") >= DAY).union(
                make_lines_df(spark, [(1, date(2024, 12, 15), "a")])
            ),
            1.0,
        ),
    }[case]
    taxonomy = read_taxonomy(spark, get_data_dir("sf0.1"))
    prior_year_df = lines_df.filter(
        F.col("purchase_date").between(
            holdout_start - timedelta(365), holdout_start - timedelta(1)
        )
    )
    prior_year_counts = dict(collect_rows(category_counts(prior_year_df, taxonomy)))

    rows = collect_rows(forecast_month(lines_df, taxonomy))

    total_error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    assert total_error <= max_error_ratio * sum(
        abs(prior_year_counts[category] / 365 - actual)
        for category, _, actual, _ in rows
    )


def test_forecast_ignores_holdout_month_and_is_robust_to_outlier_dates_and_bulk_load(
    spark,
):
    history = [(1, date(1900, 1, 1), "old"), (1, None, "a")] + [
        (1, DAY + timedelta(n), "a") for n in range(300)
    ]
    history += [(1, date(2025, 3, 3), "a")] * 150
    holdout = [(1, date(2025, 12, 24), item) for item in ["a"] * 500 + ["new"]]
    taxonomy = taxonomy_table(spark, {"Old": ["old"], "New": ["new"]})

    without_holdout, with_holdout = (
        sorted(
            collect_rows(
                forecast_month(make_lines_df(spark, lines), taxonomy).drop(
                    "actual_lines"
                )
            )
        )
        for lines in (history, history + holdout)
    )

    assert [row[2] for row in without_holdout] == pytest.approx(
        [row[2] for row in with_holdout]
    )
    assert Counter(row[0] for row in with_holdout) == {"Old": 31, "Other": 31}
    assert all(
        0.8 < row[2] < 1.2 if row[0] == "Other" else 0 <= row[2] < 0.1
        for row in with_holdout
    )


def test_finds_substitutes_by_shared_context_and_excludes_complements(spark):
    rng = random.Random(0)
    meals = [
        [(f"m{meal} slot{slot} x", f"y{slot}{meal}") for slot in range(4)]
        for meal in range(8)
    ]
    expected_substitutes = {
        a: b for meal in meals for pair in meal for a, b in (pair, pair[::-1])
    }
    lines = [
        (visit, DAY, rng.choice(pair))
        for visit in range(2000)
        for pair in rng.choice(meals)
    ]
    lines += [(None, None, None), (-1, DAY, "always alone"), (0, DAY, "")]

    rows = find_item_substitutes(make_lines_df(spark, lines), k=2).collect()

    assert sorted(row[:3] for row in rows) == [
        (item, 1, substitute)
        for item, substitute in sorted(expected_substitutes.items())
    ]


def test_finds_substitutes_with_many_context_items_despite_noise_and_shared_card(spark):
    rng = random.Random(0)
    side_items = [f"side {n}" for n in range(400)]
    context_items = [rng.sample(side_items, 40) for _ in range(20)]
    lines = [
        (-1, DAY + timedelta(n), item)
        for n in range(20)
        for item in rng.sample(side_items, 200)
    ]
    for visit in range(20_000):
        product_type, brand = rng.randrange(20), rng.choice("xy")
        # The strongest co-occurrences are accessories shared by four products of one brand, which carry no substitution signal.
        accessories = [
            f"accessory {brand}{product_type % 5} {n}" for n in rng.sample(range(8), 2)
        ]
        basket = [
            f"{product_type} {brand}",
            *accessories,
            *rng.sample(context_items[product_type], 5),
        ]
        lines += [(visit, DAY, item) for item in basket + rng.sample(side_items, 2)]

    top_substitutes = {
        row.item: row.substitute
        for row in find_item_substitutes(make_lines_df(spark, lines), k=1).collect()
    }

    assert all(
        top_substitutes[f"{product_type} {item_brand}"]
        == f"{product_type} {other_brand}"
        for product_type in range(20)
        for item_brand, other_brand in ("xy", "yx")
    )
