"""Validation and shape helpers for embedding tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(id, vector)``, dropping null ids and vectors that are null, zero, or contain null, NaN or infinity.

    Duplicate ids are resolved by keeping the smallest valid vector.
    """
    is_float32 = (
        dict(embeddings.select("embedding").toDF("vector").dtypes)["vector"]
        == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return (
        df.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def get_vector_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum length."""
    n_rows, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, n_dims or 0
