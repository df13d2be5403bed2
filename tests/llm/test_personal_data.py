"""Tests for PII detection: patterns against reference regexes, Viterbi against brute force, and tagger accuracy.

All addresses, numbers, names and keys in this module are synthetic.
"""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import jobs
from aislewise.llm.kernels import personal_spans
from aislewise.llm.kernels.chains import PackedSequences, viterbi
from aislewise.llm.kernels.crf import CrfTagger
from aislewise.llm.personal_data import PersonalDataFinder
from aislewise.llm.starter_spans import LABELLED_SCHEMA, generate_synthetic_spans
from aislewise.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
)
from tests.support import fetch_rows


@pytest.fixture(scope="module")
def finder(spark):
    return PersonalDataFinder.fit(generate_synthetic_spans(spark))


def find_pii_reference(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


TEXT_FRAGMENTS = [
    "a@b.c",
    "@",
    ".",
    "_",
    "x" * 17,
    "1.2",
    "256",
    "0007",
    "4111111111111111",
    "+1",
    " ",
    "-",
    "(555)",
    "é",
    "\n",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_patterns_return_leftmost_valid_matches(text):
    [spans] = personal_spans.find(pa.array([text]), CrfTagger([], [], 0, 0.0))
    assert sorted((span.kind, span.start, span.end) for span in spans) == sorted(
        find_pii_reference(text)
    )


@settings(max_examples=150, deadline=None)
@given(seed=st.integers(0, 10**6), outside_bias=st.sampled_from([0, 2, 4, 50]))
def test_viterbi_matches_brute_force(seed, outside_bias):
    rng = np.random.default_rng(seed)
    lengths = np.array([2, 5, 1, 4, 5])
    start = rng.normal(size=3)
    transitions = 2 * rng.normal(size=(3, 3))
    emissions = rng.normal(size=(lengths.sum(), 3))
    emissions[:, 0] += outside_bias

    def find_best_path(scores):
        paths = product(range(3), repeat=len(scores))
        return max(
            paths,
            key=lambda p: start[p[0]]
            + transitions[p[:-1], p[1:]].sum()
            + scores[range(len(scores)), p].sum(),
        )

    sequences = PackedSequences(lengths)
    actual = sequences.restore(
        viterbi(sequences, start, transitions, emissions[sequences.index])
    )
    assert actual.tolist() == [
        state
        for scores in np.split(emissions, np.cumsum(lengths)[:-1])
        for state in find_best_path(scores)
    ]


def test_tagger_precision_and_recall_on_held_out_data(spark, finder):
    held_out = generate_synthetic_spans(spark, 1000, seed=1).collect()
    expected = {
        (i, span.kind, span.start)
        for i, row in enumerate(held_out)
        for span in row.spans
    }
    predicted = {
        span[:3] for span in finder.tagger.tag(pa.array([row.text for row in held_out]))
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redact_handles_tagger_only_formats_and_edge_cases(spark, finder):
    redactions = {
        "Ünï 漢字: write to jo.b@example.com, or ring (212) 555-0147.": "Ünï 漢字: write to [EMAIL], or ring [PHONE].",
        "\U0001f350 hello, my name is Ada Quill and\nmy ssn is 000-12-3456": "\U0001f350 hello, my name is [NAME] and\n"
        "my ssn is [NATIONAL_ID]",
        "please ask quill at example dot org today": "please ask [EMAIL] today",
        'we set token = "0123456789abcdef0123456789abcdef" there': 'we set token = "[SECRET]" there',
        "x@10.0.0.1 paid by 4111 1111 1111 1111": "[EMAIL] paid by [CARD]",
    }
    clean = [
        "Version 2.0. came out on 2024-03-01 in New York",
        "999.1.1.1 and 4111111111111112 are not real",
    ]
    clean += [*EDGE_CASE_TEXTS, "a" * 200_000 + " @", "1.2.3 and " + "4" * 200_000]
    rows = finder.redact(
        make_documents_df(
            spark, [(None, text) for text in [*redactions, *clean, *clean]]
        )
    ).collect()
    assert [row.text for row in rows] == [
        *redactions.values(),
        *clean,
        *clean,
    ] and preserves_conflicting_columns(rows)
    assert finder.find(make_documents_df(spark, [])).collect() == []


def test_patterns_still_match_after_fitting_on_null_and_empty_rows(spark):
    labelled_df = create_local_table(
        spark,
        [(None, None), ("", []), ("a b", [None, {"kind": None}])],
        LABELLED_SCHEMA,
    )
    [row] = (
        PersonalDataFinder.fit(labelled_df)
        .find(make_documents_df(spark, [(1, "to a@b.c")]))
        .collect()
    )
    assert [tuple(span) for span in row.spans] == [(3, 8, "email", True)]


def test_personal_data_spans_job_on_sample_corpus(spark, larger_dir):
    texts = dict(fetch_rows(larger_dir, "SELECT doc_id, text FROM documents"))
    rows = jobs.personal_data_spans(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    ids_with_extra_spans = set()
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in find_pii_reference(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in personal_spans.PATTERNS
        ]
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        if row.spans != ",".join(base_spans):
            ids_with_extra_spans.add(row.doc_id)
    ids_with_secrets = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)password=|token =|AKIA", text)
    }
    assert len(ids_with_extra_spans & ids_with_secrets) >= 0.9 * len(
        ids_with_extra_spans | ids_with_secrets
    )
