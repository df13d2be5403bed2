"""Tests for the loyalty card usage reports, using hand-computed expected values."""

from datetime import date

import pytest

from aislewise.operators import habits
from tests.support import make_lines_df, collect_rows


def test_mean_repurchase_interval_is_not_rounded(spark):
    lines_df = make_lines_df(
        spark, [(1, date(2025, 1, day), "tea") for day in (1, 3, 5, 6, 6)]
    )
    assert collect_rows(habits.compute_repurchase_intervals(lines_df)) == [
        ("tea", 1, 3, pytest.approx(5 / 3))
    ]


def test_shared_card_detection_ignores_null_member_ids(spark):
    member_ids = [1, 2, 3] + [9] * 27 + [None] * 500
    assert collect_rows(
        habits.shared_cards(
            make_lines_df(spark, [(m, None, "tea") for m in member_ids])
        )
    ) == [(9, 27, 0.9, 1.0)]


def test_cohort_retention_fills_gaps_through_latest_month(spark):
    december = date(2024, 12, 1)
    february = date(2025, 2, 1)
    lines = [
        (1, date(2024, 12, 31), None),
        (2, december, "a"),
        (2, february, "a"),
        (3, date(2025, 2, 9), "a"),
    ]
    lines += [(None, date(2030, 1, 1), "a"), (4, None, "a")]
    assert sorted(
        collect_rows(habits.compute_cohort_retention(make_lines_df(spark, lines * 2)))
    ) == [
        (december, 0, 2, 2, 1.0),
        (december, 1, 2, 0, 0.0),
        (december, 2, 2, 1, 0.5),
        (february, 0, 1, 1, 1.0),
    ]
