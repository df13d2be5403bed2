"""Byte-level BPE encoding and decoding with a given table of merge ranks."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batching import apply_kernel, sanitize_text
from aislewise.llm.kernels import bpe
from aislewise.llm.kernels.ragged import to_list_array, to_struct_array

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class BytePairTokenizer:
    """BPE tokenizer that produces the same ids as ``tiktoken`` for ordinary text. Special tokens are not supported.

    The pre-tokenized pieces of a batch are bucketed by length into padded matrices, so merges are vectorized
    across rows. No shuffle is needed. All input rows (including duplicates) and columns are preserved, except
    that an output column replaces an existing column of the same name.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._encoder = bpe.Encoder(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [
                tokens_by_rank.get(rank, _REPLACEMENT_BYTES)
                for rank in range(max(tokens_by_rank) + 2)
            ],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairTokenizer:
        """Load a file of ``<base64 token> <rank>`` lines. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        ranks_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        fields = ranks_path.read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[0::2], fields[1::2])
            }
        )

    def encode(self, docs_df: DataFrame, packed: bool = False) -> DataFrame:
        """Tokenize the full ``text`` and add ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens.

        The ids are an integer array or, if ``packed``, a binary value of little-endian 32-bit integers.
        """
        encoder = self._encoder

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return ids if packed else to_list_array(*bpe.unpack_token_ids(ids))

        token_ids = apply_kernel(encode_batch, sanitize_text(), _token_ids_type(packed))
        return docs_df.withColumn("token_ids", token_ids).withColumn(
            "n_tokens", _count_tokens(packed)
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode array or packed ``token_ids`` into a binary ``decoded`` column.

        Null is treated as empty, and unknown ids decode to U+FFFD.
        """
        return encoded_df.withColumn(
            "decoded",
            apply_kernel(partial(bpe.decode, self._tokens), "token_ids", "binary"),
        )

    def round_trip(self, docs_df: DataFrame, packed: bool = False) -> DataFrame:
        """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
        encoder, tokens = self._encoder, self._tokens

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            ids = ids if packed else to_list_array(*bpe.unpack_token_ids(ids))
            return to_struct_array(ids=ids, decoded=bpe.decode(tokens, ids))

        result_struct = apply_kernel(
            round_trip_batch,
            sanitize_text(),
            f"struct<ids: {_token_ids_type(packed)}, decoded: binary>",
        )
        output_cols = {
            "token_ids": F.col("token_ids.ids"),
            "decoded": F.col("token_ids.decoded"),
        }
        return (
            docs_df.withColumn("token_ids", result_struct)
            .withColumns(output_cols)
            .withColumn("n_tokens", _count_tokens(packed))
        )


def _token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _count_tokens(packed: bool) -> Column:
    return (F.length("token_ids") / 4 if packed else F.size("token_ids")).cast("long")
