"""Byte-level byte-pair encoding (BPE) and decoding using a vocabulary of merge ranks."""

import base64
import os
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm import pre_tokens
from kerbline.llm.batches import pieces, make_struct_array, make_text_udf
from kerbline.llm.frames import with_struct_fields
from kerbline.llm.merging import BpeMerger, MergeRules
from kerbline.plans.sizes import MEGABYTE
from kerbline.storage.shipping import ship_library

# Chunk size for encoding. BPE runs once per distinct pre-token in a chunk, and about 10% of pre-tokens are distinct.
_TEXT_BYTES = 6 * MEGABYTE
_DECODE_BATCH_ROWS = 256


class Tokenizer:
    """A BPE tokenizer that matches tiktoken with ``pre_tokens.SPLIT_PATTERN`` and no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> "Tokenizer":
        """Load a vocabulary with one Base64 token and rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        pre_token_lists = pa.concat_arrays(
            [pre_tokens.split(texts[chunk]) for chunk in pieces(texts)]
        )
        dict_encoded = pre_token_lists.values.dictionary_encode()
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_token_lists.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it is null or contains a null or unknown id."""
        batches = (
            ids[start : start + _DECODE_BATCH_ROWS]
            for start in range(0, len(ids), _DECODE_BATCH_ROWS)
        )
        return pa.concat_arrays(list(map(self._decode, batches)))

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return make_struct_array(token_ids=ids, decoded=self.decode(ids))

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _rules(self) -> MergeRules:
        return MergeRules(self.ranks)

    def _encode_distinct(self, unique_pre_tokens: pa.Array) -> pa.ListArray:
        """Encode distinct pre-tokens. An exact vocabulary match takes precedence over the BPE merge result."""
        offsets = np.cumsum(
            np.append(0, pc.binary_length(unique_pre_tokens).to_numpy())
        )
        byte_values = np.frombuffer(
            unique_pre_tokens.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        merged_ids = pa.ListArray.from_arrays(
            *BpeMerger(self._rules, byte_values, offsets).run()
        )
        exact_match_ids = pc.index_in(unique_pre_tokens, self._tokens)
        single_token_lists = pa.ListArray.from_arrays(
            np.arange(len(exact_match_ids) + 1, dtype=np.int32),
            exact_match_ids.fill_null(0),
        )
        return pc.if_else(exact_match_ids.is_valid(), single_token_lists, merged_ids)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for the full text and, if ``verify`` is set, ``decoded`` with the round-tripped bytes.

    Null text is treated as empty and produces no ids. Special-token strings are encoded as ordinary text. Rows are
    encoded independently without a shuffle, and an empty input returns no rows.
    """
    spark = docs_df.sparkSession
    if verify:
        round_trip_udf = make_text_udf(
            spark,
            tokenizer.round_trip,
            "token_ids array<int>, decoded binary",
            _TEXT_BYTES,
        )
        return with_struct_fields(docs_df, round_trip_udf(text_col))
    encode_udf = make_text_udf(spark, tokenizer.encode, "array<int>", _TEXT_BYTES)
    return with_struct_fields(
        docs_df, F.struct(encode_udf(text_col).alias("token_ids"))
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded`` with the bytes for each id list, or null if the list is null or has a null or unknown id."""
    ship_library(df.sparkSession)
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_tokenizer.value.decode, batches)

    return with_struct_fields(df, F.struct(decode_udf(ids_col).alias("decoded")))
