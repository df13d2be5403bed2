"""Strict parsers for CSV fields. Malformed values become null instead of raising or being coerced."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

ISO_DATE_FORMAT = "yyyy-MM-dd"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+\.[0-9]+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are kept."""
    return F.when(text != "", text)


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer that fits ``data_type``. ``12.0`` and space-padded values become null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as ``yyyy-MM-dd``."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a valid calendar date using the first of the Spark date ``formats`` that matches exactly."""

    def parse_with_format(pattern: str) -> Column:
        if pattern == ISO_DATE_FORMAT:
            return parse_iso_date(text)
        parsed_date = F.try_to_date(text, pattern)
        validated_date = F.when(
            (F.date_format(parsed_date, pattern) == text) & (F.year(parsed_date) > 0),
            parsed_date,
        )
        if not re.fullmatch(r"(?:(?:yyyy|MM(?!M)|dd)[-/. ]?)+", pattern):
            return validated_date
        # A failed parse throws internally, which is slow, so pre-filter values with a regex.
        return F.when(
            text.rlike(r"\A" + re.sub("[yMd]", "[0-9]", re.escape(pattern)) + r"\z"),
            validated_date,
        )

    return F.coalesce(*map(parse_with_format, formats))


def strict_cast(
    text: Column, data_type: DataType, date_formats: Sequence[str] = (ISO_DATE_FORMAT,)
) -> Column:
    """Cast a CSV field to a date, an integer type or a non-empty string."""
    if isinstance(data_type, DateType):
        return parse_date(text, date_formats)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    return null_if_empty(text)


def infer_narrowest_type(text: Column) -> Column:
    """Infer a value's type: ``int``, ``bigint``, ``double``, ``date`` or ``string``, or ``empty`` if empty or null."""
    # A failed cast throws internally, which is slow, so range-check values such as card numbers instead of casting to int.
    bigint_value = text.try_cast("bigint")
    integer_type = F.when(bigint_value.between(-(2**31), 2**31 - 1), "int").when(
        bigint_value.isNotNull(), "bigint"
    )
    return (
        F.when(null_if_empty(text).isNull(), "empty")
        .when(text.rlike(_INTEGER_PATTERN), F.coalesce(integer_type, F.lit("string")))
        .when(text.rlike(_DECIMAL_PATTERN), "double")
        .when(parse_iso_date(text).isNotNull(), "date")
        .otherwise("string")
    )
