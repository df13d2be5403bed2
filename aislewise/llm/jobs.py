"""Predefined corpus jobs over a directory of Parquet tables. Each job scans its full input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.batching import limit_arrow_batch_size
from aislewise.llm.embedding_dedup import find_similar_embeddings
from aislewise.llm.jaccard_join import near_duplicates
from aislewise.llm.language_model import HiddenMarkovModel
from aislewise.llm.mixing import mix_sources, compute_tempered_weights
from aislewise.llm.nearest_neighbors import ProjectionIndex
from aislewise.llm.personal_data import PATTERN_KINDS, PersonalDataFinder
from aislewise.llm.repeats import remove_repeated_passages
from aislewise.llm.starter_spans import generate_synthetic_spans
from aislewise.llm.starter_urls import generate_synthetic_urls
from aislewise.llm.tokenizer import BytePairTokenizer
from aislewise.llm.toxicity import REJECT_THRESHOLD, ToxicityModel
from aislewise.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlModel, classify_urls
from aislewise.sources.tables import read_table

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each embedding whose id is a multiple of 100."""
    embeddings = _load_table(spark, data_dir, "embeddings")
    result = ProjectionIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0)
    )
    return result.neighbors.withColumn("audited_recall", F.lit(result.recall))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on four fifths of the corpus."""
    docs = _load_table(spark, data_dir, "documents")
    model = HiddenMarkovModel.fit(docs.filter(~_is_held_out(5)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in every document. The counts and the digest cover only pattern-matched spans."""
    finder = PersonalDataFinder.fit(generate_synthetic_spans(spark))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return finder.find(_load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    return (
        BytePairTokenizer.from_file()
        .round_trip(_load_table(spark, data_dir, "documents"), packed=True)
        .select(
            "doc_id",
            "n_tokens",
            F.sha2("token_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and summarize each document's remaining text."""
    cleaned = remove_repeated_passages(
        _load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's near-duplicate cluster and link count using five-word shingles."""
    return near_duplicates(_load_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of two thirds of the corpus."""
    docs = _load_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    )
    return model.score(docs).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using the longest matching rule and falling back to the model."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        UrlModel.fit(generate_synthetic_urls(spark)),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a data mixture that downweights overrepresented sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_tempered_weights(docs))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.95, and keep one per connected component."""
    return find_similar_embeddings(_load_table(spark, data_dir, "embeddings"))


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by kind (``PATTERN_KINDS`` first), then start."""

    def to_sortable_entry(span: Column) -> Column:
        kind_position = F.array_position(F.lit(list(PATTERN_KINDS)), span["kind"])
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            kind_position == 0,
            kind_position,
            span["kind"],
            span["start"],
            text.alias("text"),
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
