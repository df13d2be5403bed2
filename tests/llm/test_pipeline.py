"""Tests for each stage of the corpus pipeline. The toxic phrase and the email address are synthetic."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.execution import checkpoint_to_parquet
from aislewise.sources.tables import create_local_table, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
)


def write_corpus(spark, data_dir, rows, labels):
    source = F.expr(
        "CASE WHEN doc_id >= 300 THEN 'hot' WHEN doc_id >= 200 THEN 'small' END"
    )
    docs = make_documents_df(spark, rows).withColumns(
        {"source": source, "n_chars": F.length("text").cast("long")}
    )
    pq.write_table(docs.toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        create_local_table(spark, labels, "doc_id bigint, toxic int").toArrow(),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    toxic_ids = set(range(100, 700, 6))
    rows = [
        (n, generate_text(60, n) + " you idiot" * (n in toxic_ids))
        for n in range(100, 700)
    ] + [*enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (701, generate_text(60, 101) + " more"),
        (102, generate_text(60, 102)),
        (None, "no id"),
        (50, "write to jo@example.com"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n in toxic_ids)) for n in range(100, 400)]
    )
    docs = read_table(spark, data_dir, "documents")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
        results.append(docs.collect())

    non_toxic, deduplicated, redacted, mixed, encoded = (
        {row.doc_id: row for row in result} for result in results
    )
    assert non_toxic.keys() == {doc_id for doc_id, _ in rows} - toxic_ids
    assert deduplicated.keys() == non_toxic.keys() - {701} and len(results[1]) == len(
        deduplicated
    )
    changed = {
        n: (row.text, row.n_chars)
        for n, row in redacted.items()
        if row != deduplicated[n]
    }
    assert changed == {50: ("write to [EMAIL]", 16)}
    assert {redacted[n].source for n in redacted.keys() - mixed.keys()} == {"hot"}
    assert encoded.keys() == mixed.keys() and preserves_conflicting_columns(results[-1])
    assert all(
        row.round_trip and bool(row.token_ids) == bool(mixed[n].text)
        for n, row in encoded.items()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, [], [])
    )
    assert encoded_df.collect() == [] and "token_ids" in encoded_df.columns
