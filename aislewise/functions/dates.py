"""Column expressions derived from the purchase date: calendar parts, month, season and promotion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.defaults import NO_PROMOTION, PROMOTIONS, Promotion

SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, month, day and weekday (1 = Sunday), keyed by their purchase line column names."""
    return {
        "cal_year": F.year(date_col),
        "cal_month": F.month(date_col),
        "cal_day": F.dayofmonth(date_col),
        "day_of_week": F.dayofweek(date_col),
    }


def year_month(date_col: Column | str) -> Column:
    """Return a label such as ``2025-3``, empty for a null date. It is not zero-padded, so do not sort on it."""
    return F.concat_ws("-", F.year(date_col), F.month(date_col))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def season(date_col: Column | str) -> Column:
    """Return the meteorological season, with winter from December to February. Null dates map to autumn."""
    index = (F.month(date_col) % 12 / 3).cast("int")
    return F.coalesce(F.get(F.lit(list(SEASONS)), index), F.lit("Autumn"))


def days_late(date_col: Column | str, arrival_col: Column | str) -> Column:
    """Return the calendar days from purchase date to record arrival; negative for future-dated records."""
    return F.datediff(F.to_date(arrival_col), date_col)


def promotion_label(
    date_col: Column | str, calendar: Sequence[Promotion] = PROMOTIONS
) -> Column:
    """Return the label of the first promotion in ``calendar`` active on the date. Null dates get ``NO_PROMOTION``."""
    return F.coalesce(
        *(
            F.when(_is_promotion_active(promotion, date_col), promotion.label)
            for promotion in calendar
        ),
        F.lit(NO_PROMOTION),
    )


def _is_promotion_active(promotion: Promotion, date_col: Column | str) -> Column:
    is_active = F.isnotnull(date_col)
    if promotion.day is not None:
        is_active &= F.dayofmonth(date_col) == promotion.day
    if promotion.month is not None:
        is_active &= F.month(date_col) == promotion.month
    if promotion.weekdays is not None:
        is_active &= F.dayofweek(date_col).isin(*promotion.weekdays)
    return is_active
