"""Tests for passage deduplication against a brute-force reference implementation."""

import random

import numpy as np
import pytest

from aislewise.llm import jobs, jobs_sql, joins
from aislewise.llm.kernels.recompression import compute_anchors
from aislewise.llm.kernels.words import mix64
from aislewise.llm.repeats import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows


def brute_force_remove_repeats(rows, window):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, words in sorted(
        (row for row in tokenized if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            {
                words[start : start + window]: doc_id
                for start in range(len(words) - window + 1)
            }
        )
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        removed = {
            i + offset
            for i in starts
            if min_doc_ids[words[i : i + window]] < doc_id
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def check_repeat_removal(spark, rows, window):
    result = remove_repeated_passages(make_documents_df(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in result
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, window))
    assert preserves_conflicting_columns(result)
    return {row.doc_id: row.text for row in result}


@pytest.mark.parametrize("window", [1, 4, 12, 50])
@pytest.mark.parametrize("n_letters", [1, 2, 3, 1000])
def test_equal_windows_have_equal_anchors_regardless_of_context(window, n_letters):
    rng = random.Random(window)
    passages = [
        rng.choices(range(n_letters), k=rng.choice([1, 2, 3, 7, 70]))
        * rng.randint(1, 30)
        for _ in range(12)
    ]
    words = [
        word
        for _ in range(400)
        for word in rng.choice(passages)[rng.randrange(5) :][: rng.randrange(120)]
    ]
    starts = np.arange(len(words) - window + 1)
    anchor_by_window = {}
    for start, anchor in zip(
        starts, compute_anchors(mix64(np.array(words) + 1), starts, window)
    ):
        assert (
            anchor_by_window.setdefault(tuple(words[start : start + window]), anchor)
            == anchor
        )


def test_anchors_are_sparse_and_rarely_collide():
    word_hashes = mix64(np.random.default_rng(0).zipf(1.2, 200_000))
    anchors = compute_anchors(word_hashes, np.arange(len(word_hashes) - 49), 50)
    n_runs = np.count_nonzero(np.diff(anchors)) + 1
    assert n_runs < len(word_hashes) / 10 and len(set(anchors)) > 0.9 * n_runs


def test_handles_repeated_passages_duplicate_documents_and_edge_cases(spark):
    passage = generate_text(50, "passage")
    rows = [
        (n, f"{generate_text(n % 9, n)} {passage} {generate_text(n % 7, -n)}")
        for n in range(100, 700)
    ]
    rows += [
        (
            800 + n,
            f"{generate_text(30, n)} {generate_text(49, 'too short')} {generate_text(30, -n)}",
        )
        for n in (1, 2)
    ]
    rows += [
        (900, generate_text(60, "own") + "\n" + generate_text(60, "own")),
        (901, f"\n Start:\t{passage}\n\nend  of it\n"),
    ]
    rows += [
        (None, passage),
        (950, generate_text(70, 1)),
        (950, generate_text(70, 1)),
        (950, passage),
        (-5, generate_text(20_000, "long")),
    ]
    rows += [
        (990, generate_text(20_000, "long").replace(" ", "\n")),
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 50),
    ]
    texts = check_repeat_removal(spark, rows, 50)
    assert (texts[901], texts[990], texts[0], texts[52]) == (
        "\n Start:\tend  of it\n",
        "",
        None,
        EDGE_CASE_TEXTS[2],
    )


def test_short_windows_and_small_vocabulary_with_join_limits_exceeded(
    spark, monkeypatch
):
    for name, value in {
        "SAMPLE_STEP": 2,
        "MAX_CROWDED_KEYS": 8,
        "BITMAP_WORDS": 1,
    }.items():
        monkeypatch.setattr(joins, name, value)
    check_repeat_removal(
        spark, [(n, generate_text(n % 40, n, vocabulary=3)) for n in range(200)], 8
    )


def test_handles_empty_input(spark):
    assert check_repeat_removal(spark, [], 50) == {}


def test_repeated_passages_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, sample_dir),
        sample_dir,
        jobs_sql.REPEATED_PASSAGES,
    )
