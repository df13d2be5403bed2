"""Test the n-gram Jaccard similarity join against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm import jaccard_join, jobs, jobs_sql
from aislewise.llm.jaccard_join import drop_near_duplicates, near_duplicates
from aislewise.llm.kernels.lsh_forest import LshForest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def apply_random_edits(text, n_edits, rng):
    for position in rng.sample(range(len(text)), n_edits):
        text[position] = f"edit{rng.randrange(3)}"
    return " ".join(text)


def test_matches_brute_force_on_dense_clusters_chains_borderline_pairs_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 32)
    rng = random.Random(0)
    texts = [
        apply_random_edits(words(120, "crowd"), rng.randrange(4), rng)
        for _ in range(300)
    ]
    texts += [
        " ".join(words(400, "chain")[start : start + 100]) for start in range(0, 300, 8)
    ]
    # Sharing 40 of 50 shingles is exactly at the Jaccard threshold; 39 is just below it.
    texts += [
        generate_text(n_words, pair_id)
        for pair_id in range(100)
        for n_words in (54, 44 - pair_id % 2)
    ]
    texts += [
        generate_text(60, "shared") + " " + generate_text(40, -n) for n in range(1, 60)
    ] + EDGE_CASE_TEXTS * 2
    texts += [generate_text(30_000, "long"), generate_text(29_000, "long").upper()]
    rng.shuffle(texts)
    shingle_sets = [*map(shingles, texts)]

    def is_near_duplicate(a, b):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        return n_shared > 0 and 5 * n_shared >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        )

    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    actual = sorted(collect_rows(near_duplicates(make_documents_df(spark, rows))))

    expected = brute_force_components(range(len(texts)), is_near_duplicate)
    assert actual == [
        (n, root, n_links, n == root, 1 + (n == 3))
        for n, (root, n_links) in expected.items()
    ]


def test_skips_pairwise_comparison_for_near_identical_texts_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 32)
    captured_routes = []
    original_routes = jaccard_join._routes
    monkeypatch.setattr(
        jaccard_join,
        "_routes",
        lambda df: captured_routes.append(original_routes(df)) or captured_routes[-1],
    )
    rows = [
        (n, f"{generate_text(60, 'head')} own{n} {generate_text(60, 'tail')}")
        for n in range(3000)
    ]
    rows += [
        (n, f"{generate_text(80, 'passage')} {generate_text(30, n)}")
        for n in range(3000, 6000)
    ]

    counts_df = (
        near_duplicates(make_documents_df(spark, rows))
        .groupBy("n_links", "kept")
        .count()
    )

    assert (
        sorted(collect_rows(counts_df))
        == [(0, True, 3000), (2999, False, 2999), (2999, True, 1)]
        and captured_routes[0].isEmpty()
    )


def test_label_collision_rate_matches_jaccard_similarity():
    forest = LshForest()
    sketches = forest.sketch(
        pa.array(
            [
                generate_text(n_words, pair_id)
                for pair_id in range(500)
                for n_words in (54, 44)
            ]
        )
    )
    labels = np.frombuffer(
        b"".join(sketches.field("labels").to_pylist()), np.uint16
    ).reshape(500, 2, -1, forest.depth)
    collisions = labels[:, 0] == labels[:, 1]
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions[:, :, :5].all(axis=2).mean() == pytest.approx(0.8**5, abs=0.02)


def test_prefix_length_decreases_with_higher_recall_or_lower_threshold():
    forests = [LshForest(recall=0.9), LshForest(), LshForest(min_jaccard=0.6)]
    assert [forest.meeting_prefix for forest in forests] == [8, 5, 2]
    with pytest.raises(ValueError, match="more trees"):
        LshForest(min_jaccard=0.1)


@pytest.mark.parametrize("crowd, found", [(1, False), (40, True)])
def test_texts_in_dense_clusters_match_on_shorter_prefixes(crowd, found):
    labels = np.zeros((crowd + 1, 24, 8), np.uint16)
    labels[crowd, :, 3:] = 1
    constant_columns = {
        name: [1] * len(labels)
        for name in ("copies", "block", "left_block", "right_block")
    }
    columns = {
        "id": range(len(labels)),
        "text": ["a b"] * len(labels),
        "labels": [row.tobytes() for row in labels],
    }
    assert (
        crowd
        in LshForest().link(pa.table(constant_columns | columns))["id"].to_pylist()
    ) == found


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    first_text = generate_text(100, 1)
    second_text = generate_text(100, 2)
    expected = [
        (2, first_text + " more"),
        (7, second_text),
        (None, first_text),
        (8, None),
        (9, ""),
    ]
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(
            spark, [(5, first_text), (5, first_text), (7, second_text), *expected]
        )
    ).collect()
    assert_same_rows([row[:2] for row in deduplicated_rows], expected)
    assert preserves_conflicting_columns(deduplicated_rows)


def test_matches_sql_on_sample_corpus(spark, larger_dir):
    assert_matches_sql(
        jobs.near_duplicate_documents(spark, larger_dir),
        larger_dir,
        jobs_sql.NEAR_DUPLICATE_DOCUMENTS,
    )
