"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage processes the full output of the
previous stage, and all but the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import checkpoint_to_parquet
from aislewise.llm.batching import limit_arrow_batch_size, sanitize_text
from aislewise.llm.jaccard_join import drop_near_duplicates
from aislewise.llm.mixing import select_mixture, compute_tempered_weights
from aislewise.llm.personal_data import PersonalDataFinder
from aislewise.llm.starter_spans import generate_synthetic_spans
from aislewise.llm.tokenizer import BytePairTokenizer
from aislewise.llm.toxicity import ToxicityModel
from aislewise.session import build_session
from aislewise.sources.sinks import publish_table
from aislewise.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop the documents it flags. Null text is scored as empty."""
    limit_arrow_batch_size(spark)
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest id. Rows with a null id or no words are retained."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and adjust ``n_chars`` by the change in length. Preserves all rows and null values."""
    limit_arrow_batch_size(spark)
    pii_finder = PersonalDataFinder.fit(generate_synthetic_spans(spark))
    text_length = F.length(sanitize_text())
    redacted_df = pii_finder.redact(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downsampling oversized ones to their target weight. Null counts as its own source."""
    return select_mixture(docs, compute_tempered_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` check. Null text yields no token ids."""
    limit_arrow_batch_size(spark)
    decoded_df = BytePairTokenizer.from_file().round_trip(docs)
    return decoded_df.withColumn(
        "round_trip", F.col("decoded") == sanitize_text().cast("binary")
    ).drop("text", "decoded")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mixing", mix),
    ("byte_pair_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing intermediate results to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder in which to store the table `tokens`"
    )
    args = parser.parse_args()
    publish_table(
        run_pipeline(build_session(), args.data_dir), args.output_dir, "tokens"
    )
