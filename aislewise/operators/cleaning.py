"""Validate purchase lines for mining and standardise their item names."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import VISIT_KEYS
from aislewise.execution import checkpoint, measure
from aislewise.functions.nulls import any_null
from aislewise.functions.parsing import parse_date, parse_integer
from aislewise.functions.text import normalize_name
from aislewise.operators.catalogue import count_sold_items
from aislewise.operators.enrich import with_date_parts
from aislewise.operators.quality import resent_files
from aislewise.sources.csv_files import HEADER, extract_fields_by_header
from aislewise.sources.tables import LINE_COLUMNS


def validate_export_lines(raw_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Parse and validate member, date and item for each raw data line, locating fields by its file's header.

    ``problem`` is the first of ``bad_header``, ``bad_member``, ``bad_date`` and ``missing_value`` that applies, or
    null. Only the invalid field is set to null, so the rest of the line can still be inspected.
    """
    raw_member, raw_date, raw_item = map(F.col, HEADER[:3])
    parsed_df = extract_fields_by_header(raw_df, HEADER[:3]).withColumns(
        {
            "member_id": parse_integer(raw_member),
            "purchase_date": parse_date(raw_date, date_formats),
            "item": raw_item,
        }
    )
    problem = (
        F.when(~F.col("has_all_names"), "bad_header")
        .when(raw_member.isNotNull() & F.isnull("member_id"), "bad_member")
        .when(raw_date.isNotNull() & F.isnull("purchase_date"), "bad_date")
        .when(any_null([*VISIT_KEYS, "item"]), "missing_value")
    )
    return parsed_df.select(
        *raw_df.columns, *VISIT_KEYS, "item", problem.alias("problem")
    )


def clean_lines(history: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines of both tables, and the rejected lines with their rejection ``reason``.

    Valid lines get date parts derived from their date. ``item`` becomes the most frequent spelling among names that
    differ only in Unicode form, case or whitespace; ``raw_item`` keeps the original name.
    """
    duplicate_files = measure(
        resent_files(feed).select("file_id", F.lit("resent_file").alias("reason"))
    )
    feed_lines = feed.select("file_id", *LINE_COLUMNS).join(
        duplicate_files.lookup, "file_id", "left"
    )
    lines = (
        history.select(F.lit("history").alias("source"), *LINE_COLUMNS)
        .unionByName(
            feed_lines.withColumn("source", F.lit("feed")), allowMissingColumns=True
        )
        .withColumn(
            "reason",
            F.coalesce(
                "reason", F.when(any_null([*VISIT_KEYS, "item"]), "missing_value")
            ),
        )
    )
    spellings = measure(_get_canonical_spellings(lines.filter(F.isnull("reason"))))
    reason = F.coalesce("reason", F.when(F.isnull("spelling"), "blank_name"))
    flagged_df = lines.join(spellings.lookup, "item", "left").withColumn(
        "reason", reason
    )
    valid_df = flagged_df.filter(F.isnull("reason")).select(
        "source", *VISIT_KEYS, "spelling", "item"
    )
    clean_df = with_date_parts(valid_df.toDF("source", *VISIT_KEYS, "item", "raw_item"))
    return clean_df, flagged_df.filter(F.isnotnull("reason")).select(*lines.columns)


def _get_canonical_spellings(lines: DataFrame) -> DataFrame:
    """Return ``(item, spelling)`` for each non-blank name, breaking frequency ties by code point."""

    # Spark has no built-in Unicode normalisation. This UDF runs once per distinct name.
    @F.arrow_udf("string")
    def to_nfkc(names: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFKC", name) for name in names.to_pylist()],
            pa.string(),
        )

    names = checkpoint(
        count_sold_items(lines).withColumn(
            "tidy", normalize_name(to_nfkc(F.make_valid_utf8("item")))
        )
    )
    most_frequent = F.min_by("item", F.struct(-F.col("n_lines"), "item")).alias(
        "spelling"
    )
    canonical_names = (
        names.filter(F.col("tidy") != "").groupBy("tidy").agg(most_frequent)
    )
    return names.join(canonical_names, "tidy").select("item", "spelling")
