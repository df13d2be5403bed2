"""Column expressions for baskets stored as arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_set(col: Column | str) -> Column:
    """Aggregate the distinct non-null values into a sorted array. Values are deduplicated before the shuffle."""
    return F.sort_array(F.collect_set(col))


def bitmask_aggregates(code_col: str, n_codes: int) -> dict[str, Column]:
    """Return aggregates that encode the values of ``code_col`` as a bitmask of 64-bit words, one bit per code.

    Unlike ``collect_set``, these are fixed-width, so Spark computes them with code generation and without sorting.
    """
    return {
        f"_word{word}": F.expr(
            f"bit_or(if({code_col} >> 6 = {word}, shiftleft(1L, {code_col} & 63), 0L)) AS _word{word}"
        )
        for word in range(max(1, math.ceil(n_codes / 64)))
    }


def smallest_missing_codes(codes: Column, limit: Column, n_codes: int) -> Column:
    """Return the ``limit`` smallest codes below ``n_codes`` that are not in the array ``codes``."""
    limit = F.least(limit, F.lit(n_codes)).cast("int")
    max_code = F.least(F.size(codes) + limit, F.lit(n_codes)) - 1
    return F.slice(F.array_except(F.sequence(F.lit(0), max_code), codes), 1, limit)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two numeric arrays of equal length."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def non_empty_subsets(elements: Column) -> Column:
    """Return all non-empty subsets of a short, non-empty array, preserving element order."""
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(elements)).cast("int") - 1)
    return F.transform(
        masks,
        lambda mask: F.filter(elements, lambda _, index: F.getbit(mask, index) == 1),
    )
