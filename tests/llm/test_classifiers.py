"""Test the toxicity and URL classifiers on held-out rows. The insults and URLs here are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm import jobs
from aislewise.llm.kernels import tone
from aislewise.llm.starter_urls import generate_synthetic_urls
from aislewise.llm.toxicity import ToxicityModel
from aislewise.llm.url_filter import UrlModel, classify_urls
from aislewise.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, fetch_rows

LABELS_DDL = "doc_id bigint, toxic int"


def test_tone_features_match_hand_computed_values():
    lexicon = tone.Lexicon(
        pa.array(["grub", "snar" + tone.STEM_MARKER]), np.array([7.0, 9.0])
    )
    texts = pa.array(["YOU 1d10t! a b Grub, snarling c d e you", "idiot", ""])
    first, second, empty = (
        dict(zip(tone.FEATURES, row))
        for row in tone.features(texts, lexicon).to_pylist()
    )
    assert [first[f"{name}_density"] for name in ("insult", "word", "stem")] == [
        1 / 10
    ] * 3
    assert (
        first["word_evidence"],
        first["best_evidence"],
        first["obfuscation_rate"],
    ) == (7, 9, 1 / 10)
    assert (first["second_person_rate"], first["second_person_proximity"]) == (
        2 / 10,
        1 / 3,
    )
    assert (
        first["capital_rate"],
        first["punctuation_rate"],
        first["exclamation_rate"],
    ) == (4 / 40, 2 / 40, 1 / 40)
    assert (second["insult_hits"], second["second_person_proximity"]) == (
        1,
        0,
    ) and not any(empty.values())


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    labels = dict(fetch_rows(get_data_dir("sf0.1"), "SELECT doc_id, toxic FROM labels"))
    rows = jobs.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    eval_rows = [
        (labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred, scores = np.array(eval_rows).T
    assert (
        y_true @ y_pred >= 0.95 * y_pred.sum() and y_true @ y_pred >= 0.9 * y_true.sum()
    )
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.01)


def test_toxicity_model_learns_lexicon_from_dirty_training_data(spark):
    rows = [
        (n, generate_text(40, n) + " grubnik" * (n % 4 == 0)) for n in range(100, 400)
    ] + [*enumerate(EDGE_CASE_TEXTS)]
    labels = [(n, int(n >= 100 and n % 4 == 0)) for n, _ in rows] + [
        (None, 1),
        (101, None),
        (100, 0),
        (9999, 1),
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, rows + rows[:50]),
        create_local_table(spark, labels, LABELS_DDL),
        n_trees=3,
    )

    test_df = make_documents_df(
        spark,
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, generate_text(30_000, 0) + " GRUBN1K!")] * 2,
    )
    scored_rows = model.score(test_df).collect()
    assert [row.toxicity > 0.7 for row in scored_rows] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True] * 2 and preserves_conflicting_columns(scored_rows)
    assert [row.text for row in model.drop_toxic(test_df).collect()] == EDGE_CASE_TEXTS
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_toxicity_falls_back_to_base_rate_without_positive_labels(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, "b")])
    model = ToxicityModel.fit(
        docs, create_local_table(spark, [(1, 0), (2, 0)], LABELS_DDL)
    )
    assert [row.toxicity for row in model.score(docs).collect()] == [0.25, 0.25]


@pytest.fixture(scope="module")
def url_model(spark):
    return UrlModel.fit(generate_synthetic_urls(spark))


def test_url_model_accuracy_on_held_out_urls(spark, url_model):
    rows = classify_urls(
        generate_synthetic_urls(spark, 1000, seed=1), url_model
    ).collect()
    assert np.mean([(row.verdict == "block") == row.blocked for row in rows]) >= 0.95


def test_longest_matching_rule_takes_precedence_over_model(spark, url_model):
    expected = {
        "https://casino.example.com/fr/1?x=/en/": (
            "casino.example.com",
            "/fr/1",
            "com/",
            "allow",
        ),
        "HTTP://Example.COM/en/A#b": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://news.example.net/es/http://a.com/": (
            "news.example.net",
            "/es/http://a.com/",
            "net/es/",
            "block",
        ),
        "https://news.example.net/ES/": ("news.example.net", "/ES/", None, "allow"),
        "https://poker-casino.example.com?/": (
            "poker-casino.example.com",
            "",
            None,
            "block",
        ),
        "https://ÉCOLE.example.org:80/a\nb": (
            "École.example.org:80",
            "/a\nb",
            None,
            "allow",
        ),
        "https://a.org/"
        + "news/" * 20_000: ("a.org", "/" + "news/" * 20_000, None, "allow"),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(
        create_local_table(
            spark,
            [(url, "stale") for url in [*expected, None]],
            "url string, host string",
        )
    )
    classified_df = classify_urls(pages_df, url_model, jobs.URL_RULES)
    rows = classified_df.collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values(),
        expected[None],
    ]
    assert (
        preserves_conflicting_columns(rows) and classified_df.columns.count("host") == 1
    )
    assert classify_urls(pages_df.limit(0), url_model).collect() == []


@pytest.mark.parametrize(
    "rows, verdict",
    [([], "allow"), ([("x://a", True), (None, False), ("b", None)], "block")],
)
def test_url_model_handles_empty_or_single_class_training_data(spark, rows, verdict):
    model = UrlModel.fit(create_local_table(spark, rows, "url string, blocked boolean"))
    assert (
        classify_urls(create_local_table(spark, [("x://b",)], "url string"), model)
        .first()
        .verdict
        == verdict
    )


def test_sample_urls_are_classified_without_python_udfs_or_shuffle(spark):
    verdicts_df = jobs.url_verdicts(spark, get_data_dir("sf0.1"))
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )
    # In the sample data, the sites that should be blocked are those with a hyphen in the hostname.
    unmatched_rows = [row for row in verdicts_df.collect() if row.rule is None]
    for should_block in (True, False):
        assert (
            np.mean(
                [
                    row.verdict == "block"
                    for row in unmatched_rows
                    if ("-" in row.host) == should_block
                ]
            )
            == should_block
        )
