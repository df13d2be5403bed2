"""URL filtering with allow/block rules and a trained classifier, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import checkpoint_with

ALLOW, BLOCK = "allow", "block"
NUM_FEATURES = 1 << 15
NGRAM_LENGTHS = (4, 5)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(
            f".{self.host.lower()}"
        ) & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on the L2-normalized, hashed character n-grams of the host and path."""

    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, reg_param: float = 3e-5, max_iter: int = 25
    ) -> UrlModel:
        """Train on rows with a ``url`` and a ``blocked`` label. Nulls and duplicates are dropped.

        If only one class is present, the model always predicts it. If the input is empty, every URL is allowed.
        """
        host, path = parse_host_and_path(F.col("url"))
        urls_df = labelled_df.select(
            "url", F.col("blocked").cast("boolean").cast("double").alias("label")
        )
        feature_indices = _hash_ngrams(host, path).cast("array<string>").alias("slots")
        examples_df, metrics = checkpoint_with(
            urls_df.dropna().distinct().select(feature_indices, "label"),
            share=F.avg("label"),
        )
        weights = [0.0] * NUM_FEATURES
        if metrics["share"] in (None, 0, 1):
            return cls(weights, 10.0 if metrics["share"] else -10.0)
        stages = [
            CountVectorizer(
                inputCol="slots", outputCol="present", vocabSize=NUM_FEATURES
            ),
            Normalizer(inputCol="present", outputCol="features"),
            LogisticRegression(
                regParam=reg_param, maxIter=max_iter, standardization=False
            ),
        ]
        vectorizer_model, _, lr_model = Pipeline(stages=stages).fit(examples_df).stages
        for feature_index, weight in zip(
            vectorizer_model.vocabulary, lr_model.coefficients
        ):
            weights[int(feature_index)] = round(float(weight), 4)
        return cls(weights, round(lr_model.intercept, 4))

    def block_chance(self, host: Column, path: Column) -> Column:
        # Spark constant-folds this into a single array; one literal per weight would bloat the query plan.
        weights = F.split(
            F.lit(" ".join(f"{weight:g}" for weight in self.weights)), " "
        ).cast("array<double>")

        def predict_probability(feature_indices: Column) -> Column:
            weight_sum = F.aggregate(
                feature_indices,
                F.lit(0.0),
                lambda acc, index: acc + F.get(weights, index),
            )
            return 1 / (
                1
                + F.exp(
                    -self.intercept
                    - weight_sum / F.sqrt(F.greatest(F.size(feature_indices), F.lit(1)))
                )
            )

        return F.transform(F.array(_hash_ngrams(host, path)), predict_probability)[0]


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_chance`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, ``rule`` is null
    and the model decides. All input rows (including duplicates) and columns are preserved. No shuffle is needed.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is either {ALLOW} or {BLOCK}")
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matched_rule_field(field: str) -> Column:
        values = (
            F.when(rule.fits(host, path), getattr(rule, field)) for rule in sorted_rules
        )
        return F.coalesce(*values, F.lit(None).cast("string"))

    model_verdict = F.when(F.col("block_chance") >= block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages_df.withColumns(
            dict(zip(["host", "path"], parse_host_and_path(F.col("url"))))
        )
        .withColumns(
            {
                "rule": get_matched_rule_field("name"),
                "block_chance": model.block_chance(host, path),
            }
        )
        .withColumn(
            "verdict", F.coalesce(get_matched_rule_field("verdict"), model_verdict)
        )
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(
            F.coalesce(url.cast("string"), F.lit("")), _HOST_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Return the distinct feature indices of the hashed n-grams.

    Non-alphanumeric characters become spaces, so a word yields the same n-grams regardless of its delimiters.
    """

    def hash_part(part: Column, name: str, length: int) -> Column:
        normalized = F.regexp_replace(
            F.concat(F.lit(" "), F.lower(part), F.lit(" ")), r"[^\p{L}\p{N}]+", " "
        )
        ngrams = F.regexp_extract_all(normalized, F.lit(f"(?=(.{{{length}}}))"), 1)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(NUM_FEATURES)),
        )

    parts = {"host": host, "path": path}
    return F.array_distinct(
        F.concat(
            *(
                hash_part(part, name, n)
                for name, part in parts.items()
                for n in NGRAM_LENGTHS
            )
        )
    )
