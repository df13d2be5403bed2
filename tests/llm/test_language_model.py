"""Test the hidden Markov model against brute-force path enumeration and on held-out text."""

import math
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from aislewise import execution
from aislewise.llm import jobs, jobs_sql, language_model
from aislewise.llm.kernels import hmm
from aislewise.llm.language_model import HiddenMarkovModel
from aislewise.sources.folders import Location
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, connect_duckdb, collect_rows

SEQUENCES = [[0], [3, 1, 1, 2, 0], [2, 2], [1, 0, 3, 3]]


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    return hmm.HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def path_probabilities(model, symbols):
    start = model.start
    transitions = model.transitions
    emissions = model.emissions
    paths = product(range(3), repeat=len(symbols))
    return {
        p: start[p[0]]
        * transitions[p[:-1], p[1:]].prod()
        * emissions[symbols, p].prod()
        for p in paths
    }


def test_forward_algorithm_matches_sum_over_all_paths(model):
    actual = model.log10_likelihoods(
        np.concatenate(SEQUENCES), np.array([*map(len, SEQUENCES)])
    )
    assert actual == pytest.approx(
        [
            math.log10(sum(path_probabilities(model, symbols).values()))
            for symbols in SEQUENCES
        ],
        rel=1e-12,
    )


def test_expected_counts_match_weighted_sum_over_all_paths(model):
    expected = model.empty_counts()
    for symbols in SEQUENCES:
        probabilities = path_probabilities(model, symbols)
        for path, probability in probabilities.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected,
                (row_indices, path * 2),
                probability / sum(probabilities.values()),
            )
    counts = model.expected_counts(
        np.concatenate(SEQUENCES), np.array([*map(len, SEQUENCES)])
    )
    assert counts == pytest.approx(expected, rel=1e-4)


def test_long_sequence_counts_one_start_and_every_transition(model):
    symbols = np.random.default_rng(1).integers(4, size=3000)
    counts = model.expected_counts(symbols, np.array([len(symbols)]))
    assert [part.sum() for part in np.split(counts, [1, 4])] == pytest.approx(
        [1, 2999, 3000], rel=1e-4
    )


def test_sample_corpus_counts_match_sql_and_held_out_scores_beat_unigram_baseline(
    spark, larger_dir
):
    scores = jobs.language_model_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1)
        for row in scores
    )
    connection = connect_duckdb(larger_dir)
    connection.register(
        "training",
        pa.table({"doc_id": [row.doc_id for row in scores if not row.held_out]}),
    )
    assert_same_rows(
        [row[:1] + row[2:6] for row in scores],
        connection.sql(jobs_sql.UNIGRAM_SCORES).fetchall(),
    )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_edge_case_scores_match_whether_counts_are_broadcast_or_joined(
    spark, monkeypatch
):
    train_df = make_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *((n, generate_text(100, n, 300)) for n in range(10, 40)),
        ],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ONE unseen"),
        (9, generate_text(40, 1)),
        (9, generate_text(40, 1)),
        (9, generate_text(30_000, 2)),
    ]

    def fit_and_score():
        return collect_rows(
            HiddenMarkovModel.fit(train_df, n_passes=1, min_count=15).score(
                make_documents_df(spark, rows)
            )
        )

    broadcast_scores = fit_and_score()
    monkeypatch.setattr(language_model, "SHIPPED_TOKENS", 0)
    assert_same_rows(fit_and_score(), broadcast_scores)
    assert {(0, 1, 1), (1, 1, 1), (2, 1, 1), (5, 2, 2), (None, 3, 2)} <= {
        row[:3] for row in broadcast_scores
    }
    assert len(broadcast_scores) == len(rows) and all(
        -math.inf < row[4] < 0 for row in broadcast_scores
    )


@pytest.mark.parametrize("n_shipped", [100, language_model.SHIPPED_TOKENS])
def test_repeated_tokens_in_large_vocabulary_have_distinct_emissions(
    spark, monkeypatch, n_shipped
):
    monkeypatch.setattr(language_model, "SHIPPED_TOKENS", n_shipped)
    # These words have the same frequency and suffix, so any two mapped to the same symbol would get equal scores.
    words = [f"{n:05}ing" for n in range(20_000)]
    train_df = make_documents_df(
        spark, enumerate(2 * [" ".join(words[offset::200]) for offset in range(200)])
    )
    scores = (
        HiddenMarkovModel.fit(train_df, n_passes=1)
        .score(make_documents_df(spark, enumerate(words)))
        .collect()
    )
    assert len({row.base_score for row in scores}) == 1 and len(
        {row.score for row in scores}
    ) == len(words)


def test_multi_pass_training_leaves_only_model_tables_on_disk(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(execution, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "table-of-another-job").mkdir()
    shared_dir = Location(spark, str(tmp_path))
    existing_paths = set(shared_dir.children())
    fitted_model = HiddenMarkovModel.fit(
        make_documents_df(spark, [(n, generate_text(50, n)) for n in range(5)]),
        n_passes=2,
    )
    # Three tables remain: the vocabulary, the tokens looked up by join, and the counts from the final pass.
    assert len(
        set(shared_dir.children()) - existing_paths
    ) == 3 and existing_paths <= set(shared_dir.children())
    assert (
        fitted_model.score(make_documents_df(spark, [(1, generate_text(50, 1))]))
        .first()
        .score
        < 0
    )


def test_small_batches_are_coalesced_into_one_block_preserving_ids():
    batches = [pa.record_batch({"doc_id": [n], "text": ["a " * n]}) for n in range(3)]
    blocks = [
        block.to_pylist()[0]
        for block in hmm.spelt_blocks(iter(batches), pa.array(["a"]))
    ]
    assert [(block["doc_id"], block["lengths"]) for block in blocks] == [
        ([0, 1, 2], [1, 2, 3])
    ]


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_model = HiddenMarkovModel.fit(make_documents_df(spark, []), n_passes=1)
    scores = collect_rows(empty_model.score(make_documents_df(spark, [(1, "a")])))
    assert_same_rows(scores, [(1, 2, 0, 0.0, -2 * math.log10(hmm.N_SUFFIX_BUCKETS))])
    assert empty_model.score(make_documents_df(spark, [])).collect() == []
