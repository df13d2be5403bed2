"""Predicates and defaults for null values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.text import quote_identifier


def any_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true if any named column is null. It can be pushed down to skip Parquet row groups."""
    has_null = F.lit(False)
    for name in column_names:
        has_null |= F.isnull(quote_identifier(name))
    return has_null


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count, such as one from an outer join or an empty group, with 0."""
    return F.coalesce(count, F.lit(0))
