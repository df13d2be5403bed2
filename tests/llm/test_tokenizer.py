"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

import base64
import hashlib
import os
import random
import unicodedata
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import jobs
from aislewise.llm.kernels import bpe
from aislewise.llm.tokenizer import DEFAULT_RANKS_FILE, BytePairTokenizer
from aislewise.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
)
from tests.support import fetch_rows, collect_rows


def load_encoders(file_name):
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Encoder(ranks), reference.encode_ordinary


@pytest.fixture(scope="module")
def pair():
    return load_encoders(DEFAULT_RANKS_FILE)


def assert_same_ids(encoders, texts):
    encoder, reference_encode = encoders
    packed = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    for text, ids in zip(texts, packed, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference_encode(text), text[:200]


TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\t!",
        "  ",
        "'s",
        "'ll",
        "'",
        "the",
        "aaa",
        "1",
        "é",
        "\xa0",
        "\u2003",
        "\x1c",
    ]
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            TEXT_FRAGMENTS | st.text(st.characters(max_codepoint=0x52F), max_size=3)
        ).map("".join),
        max_size=4,
    )
)
def test_matches_tiktoken_on_mixed_whitespace_and_symbols(pair, texts):
    assert_same_ids(pair, texts)


def test_pretokenize_matches_regex_on_short_texts_regardless_of_next_text():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n\xa0s'é1.", repeat=length)
    ]
    chunks, _ = bpe._split_into_chunks(pa.array(texts))
    expected = [
        match.encode()
        for text in texts
        for match in regex.findall(bpe.SPLIT_PATTERN, text)
    ]
    assert bpe._pretokenize(chunks)[0].to_pylist() == expected


def test_trailing_spaces_merge_when_another_text_follows():
    encoder = bpe.Encoder(
        {**{bytes([value]): value for value in range(256)}, b"  ": 256}
    )
    ids, counts = bpe.unpack_token_ids(encoder.encode(pa.array(["a  ", "b"])))
    assert (ids.tolist(), counts.tolist()) == ([97, 256, 98], [2, 1])


def test_matches_tiktoken_on_assigned_code_points(pair):
    characters = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    assert_same_ids(pair, [f"{character}'s {character}" for character in characters])


def test_pretokenize_keeps_only_letter_runs_as_single_piece():
    chunks = [
        f" a{chr(code)}" for code in range(0x32400) if not 0xD800 <= code < 0xE000
    ] + ["a", " a", "  a", "'sa"]
    expected = list(map(regex.compile(bpe.SPLIT_PATTERN).findall, chunks))
    pieces, counts = bpe._pretokenize(pa.array(chunks, pa.large_string()))
    assert counts.tolist() == [len(matches) for matches in expected]
    assert pieces.to_pylist() == [
        match.encode() for matches in expected for match in matches
    ]


def test_matches_tiktoken_at_and_above_bucket_widths(pair):
    rng = random.Random(0)
    lengths = [width + offset for width in bpe.BUCKET_WIDTHS for offset in (0, 1)] + [
        5000
    ]
    alphabets = ["a", "etain", "=-", " "]
    assert_same_ids(
        pair,
        [
            "".join(rng.choices(alphabet, k=n))
            for n in lengths
            for alphabet in alphabets
        ],
    )


def test_matches_tiktoken_with_multilingual_vocabulary():
    assert_same_ids(
        load_encoders("byte_bpe_multi_50k.tiktoken"),
        ["Größe, ciónñue; 漢字かな  привет\n\n мир"],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, packed):
    tokenizer = BytePairTokenizer.from_file()
    rows = [(None, "<|endoftext|>"), *enumerate(EDGE_CASE_TEXTS), (3, "one")]
    decoded = tokenizer.decode(
        tokenizer.encode(make_documents_df(spark, rows), packed)
    ).collect()
    assert [(row.doc_id, bytes(row.decoded).decode()) for row in decoded] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert all(
        row.n_tokens * (4 if packed else 1) == len(row.token_ids) for row in decoded
    ) and preserves_conflicting_columns(decoded)
    round_tripped = tokenizer.round_trip(
        make_documents_df(spark, rows), packed
    ).collect()
    assert [row.asDict() for row in round_tripped] == [row.asDict() for row in decoded]
    assert (
        tokenizer.decode(
            tokenizer.encode(make_documents_df(spark, []), packed)
        ).collect()
        == []
    )


def test_decode_handles_unknown_and_null_ids(spark):
    ids_df = create_local_table(
        spark, [([64, 10**6, -1, None],), (None,), ([],)], "token_ids array<int>"
    )
    decoded = [
        bytes(row.decoded).decode()
        for row in BytePairTokenizer.from_file().decode(ids_df).collect()
    ]
    assert decoded == ["a" + 3 * "\N{REPLACEMENT CHARACTER}", "", ""]


def test_token_round_trip_job_matches_tiktoken(spark, sample_dir, pair):
    def build_expected_row(doc_id, text):
        ids = np.array(pair[1](text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids.tobytes()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in fetch_rows(
            sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    ]
    assert sorted(collect_rows(jobs.token_round_trip(spark, sample_dir))) == expected
