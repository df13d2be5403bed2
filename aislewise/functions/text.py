"""Tokenisation and normalisation of item names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRAILING_SPACE_PATTERN = r"(?<!\s)\s++\z"


def quote_identifier(name: str) -> str:
    """Quote a string as a column identifier, so that it may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def lower_case(name: Column) -> Column:
    """Convert to Unicode lower case, using the root collation so the result does not depend on the system locale."""
    return F.lower(F.collate(name, "UNICODE")).cast("string")


def words(name: Column) -> Column:
    """Tokenise a name by lower-casing it and splitting on each ASCII whitespace character.

    Matches MLlib's ``Tokenizer``: only trailing empty tokens are dropped, so a whitespace-only name
    has no tokens, while an empty string has one.
    """
    trimmed = F.regexp_replace(name, _TRAILING_SPACE_PATTERN, "")
    is_blank = (trimmed == "") & (name != "")
    return F.when(is_blank, F.array().cast("array<string>")).otherwise(
        F.split(lower_case(trimmed), r"\s")
    )


def normalize_name(name: Column) -> Column:
    """Lower-case a name, collapse runs of whitespace into single spaces and trim it."""
    return F.trim(F.regexp_replace(lower_case(name), r"\s+", " "))
