"""Helpers for building small corpora and brute-force reference results. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.tables import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï\xa0cödé 漢字 \U0001f350\x00 x\x1fy",
    "z" * 100_000,
    "again " * 3000,
]

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "doc id key row word bits text_key first stretches cut features prediction stream part winner a.b".split()


def words(n_words: int, seed: object, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "w" + "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object, vocabulary: int = 5000) -> str:
    return " ".join(words(n_words, seed, vocabulary))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with ``CONFLICTING_COLUMNS`` appended."""
    return with_conflicting_columns(
        create_local_table(spark, rows, "doc_id bigint, text string")
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    df = create_local_table(spark, rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df).withColumn("vector", F.lit("mine"))


def brute_force_components(
    ids: Iterable[int], is_linked: Callable[[int, int], bool]
) -> dict[int, tuple[int, int]]:
    """Map each id to the smallest id in its connected component and its own degree, by testing every pair."""
    ids = sorted(ids)
    neighbors = {a: [b for b in ids if a != b and is_linked(a, b)] for a in ids}
    components: dict[int, int] = {}
    for root in ids:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return {a: (components[a], len(neighbors[a])) for a in ids}
