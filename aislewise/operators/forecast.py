"""Forecast daily demand per category as a moving level multiplied by month, weekday and first-of-month factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.defaults import FORECAST_START
from aislewise.execution import checkpoint
from aislewise.functions.nulls import zero_if_null
from aislewise.operators.promotions import count_daily_category_lines

# Factors in fitting order, as (grouping columns, pseudo-count of lines that shrinks the factor towards 1).
# Store-wide factors are fitted first, so a small category deviates from them only on strong evidence.
_FACTORS = (
    (("weekday",), 20),
    (("month",), 20),
    (("is_first",), 20),
    (("category", "month"), 300),
    (("category", "weekday"), 2000),
)
_CATEGORY_SHARE_FACTOR = (("category",), 0)
_LEVEL_WINDOW_MONTHS = 6
_RECENCY_HALF_LIFE_DAYS = 60
# A day this many times above or below the baseline gets half weight; more extreme days get progressively less.
_OUTLIER_RATIO = 4


def forecast_month(
    lines: DataFrame, taxonomy: DataFrame, start: date = FORECAST_START
) -> DataFrame:
    """Return ``(category, forecast_date, actual_lines, forecast_lines)`` from ``start`` to the end of its month.

    The model is fitted on all trading days before ``start`` and no later data. The store level is a moving median
    over months, which tracks growth and level shifts but not seasonality. Each factor is the ratio of actual lines
    to those expected from the preceding factors, so low-volume periods have little influence. The forecast level is
    fitted last, weighted towards recent and high-volume days. All steps operate on one row per category and day.
    """
    daily_counts = checkpoint(
        count_daily_category_lines(lines.filter(F.isnotnull("purchase_date")), taxonomy)
    )
    grid = _build_category_day_grid(daily_counts, start).withColumns(
        {
            "weekday": F.dayofweek("purchase_date"),
            "month": F.month("purchase_date"),
            "is_first": F.dayofmonth("purchase_date") == 1,
            "expected": F.coalesce("level", F.lit(1.0)),
        }
    )
    for group_keys, pseudo_count in (_CATEGORY_SHARE_FACTOR, *_FACTORS):
        grid = grid.withColumn(
            "expected", _rescale_expected(group_keys, pseudo_count, "trust")
        )
    return (
        grid.withColumn("expected", F.col("expected") / F.coalesce("level", F.lit(1.0)))
        .select(
            "category",
            "purchase_date",
            "n_lines",
            _rescale_expected(*_CATEGORY_SHARE_FACTOR, "relevance"),
        )
        .filter(F.col("purchase_date") >= start)
        .toDF("category", "forecast_date", "actual_lines", "forecast_lines")
    )


def _build_category_day_grid(daily_counts: DataFrame, start: date) -> DataFrame:
    """Return zero-filled line counts for each known category on every past trading day and forecast day."""
    history = daily_counts.filter(F.col("purchase_date") < start)
    horizon = F.explode(F.sequence(F.lit(start), F.last_day(F.lit(start)))).alias(
        "purchase_date"
    )
    days = _compute_daily_levels(history).unionByName(
        daily_counts.sparkSession.range(1).select(horizon), allowMissingColumns=True
    )
    return (
        history.select("category")
        .distinct()
        .withColumn("days", days.select(F.collect_list(F.struct("*"))).scalar())
        .select("category", F.inline("days"))
        .join(daily_counts, ["category", "purchase_date"], "left")
        .fillna({"n_lines": 0})
    )


def _compute_daily_levels(history: DataFrame) -> DataFrame:
    """Return each day's ``level`` and its weights for fitting factors (``trust``) and final level (``relevance``)."""
    month_index = (12 * F.year("purchase_date") + F.month("purchase_date")).alias(
        "month_no"
    )
    totals = history.groupBy("purchase_date", month_index).agg(
        F.sum("n_lines").alias("total")
    )
    window = Window.orderBy("month_no").rangeBetween(
        -_LEVEL_WINDOW_MONTHS, _LEVEL_WINDOW_MONTHS
    )
    monthly_medians = totals.groupBy("month_no").agg(F.median("total").alias("usual"))
    age_days = F.datediff(
        F.max("purchase_date").over(Window.partitionBy()), "purchase_date"
    )
    level_weight = (
        _outlier_weight("usual")
        * F.col("usual")
        * F.pow(0.5, age_days / _RECENCY_HALF_LIFE_DAYS)
    )
    return totals.join(
        monthly_medians.withColumn("level", F.percentile("usual", 0.5).over(window)),
        "month_no",
    ).select(
        "purchase_date",
        "level",
        _outlier_weight("level").alias("trust"),
        level_weight.alias("relevance"),
    )


def _outlier_weight(baseline_column: str) -> Column:
    """Return a weight near 1 for typical days, decaying smoothly for bulk loads and days of a few misdated lines."""
    ratio = F.col("total") / F.col(baseline_column)
    return 1 / (1 + F.pow(F.greatest(ratio, 1 / ratio) / _OUTLIER_RATIO, 4))


def _rescale_expected(
    group_keys: tuple[str, ...], pseudo_count: float, weight_column: str
) -> Column:
    """Scale ``expected`` by the group's ratio of weighted ``n_lines`` to ``expected``, with additive smoothing."""
    actual_sum, expected_sum = (
        zero_if_null(
            F.sum(F.col(weight_column) * F.col(name)).over(
                Window.partitionBy(*group_keys)
            )
        )
        + pseudo_count
        for name in ("n_lines", "expected")
    )
    return zero_if_null(F.try_divide(F.col("expected") * actual_sum, expected_sum))
