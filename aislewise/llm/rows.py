"""Helpers for packing input columns to avoid name collisions with intermediate columns, and for bounded sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_rows(frame: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a struct column ``doc``, and select the given intermediate columns alongside it."""
    return frame.select(F.struct("*").alias("doc"), *columns)


def unpack_rows(frame: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand ``doc`` back into top-level columns, adding ``result_cols`` or replacing columns of the same name."""
    doc = F.col("doc")
    for name, value in result_cols.items():
        doc = doc.withField(name, value)
    return frame.select(doc.alias("doc")).select("doc.*")


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes different texts sharing a ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def bounded_sample(
    frame: DataFrame, key: str, size: int, n_rows: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected and ordered by a hash of the unique ``key``."""
    n_rows = frame.count() if n_rows is None else n_rows
    uniform_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 52)) / (1 << 52)
    # Prefilter so that the limit does not pull ``size`` rows from every task into a single partition.
    return (
        frame.filter(uniform_hash < (1.25 * size + 64) / max(n_rows, 1))
        .orderBy(uniform_hash, key)
        .limit(size)
    )
