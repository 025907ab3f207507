"""Byte-level BPE encoding and decoding with a given rank table.

Texts are split into pretokens by `pretokens`. Each distinct pretoken in a batch is looked up once
in the task's cache, and BPE merges run only on a cache miss. Encoding requires no shuffle.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermart.llm.arrays import (
    binary_array,
    unpack_binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from ordermart.llm.documents import valid_utf8_text, expand_struct
from ordermart.llm.pretokens import find_pretoken_offsets
from ordermart.llm.workers import sliced_udf
from ordermart.sources.files import Folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Available output columns: the token ids; each token's byte offset in the text; the ids packed as
# little-endian unsigned 32-bit integers; and the decoded bytes, for round-trip checks.
OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}
_SLICE_BYTES = 1 << 19
_CACHED_PIECES = 1 << 18
# Pretokens up to this length are cached, and a linear scan of their pairs is faster than a heap.
_SHORT_PIECE_BYTES = 48
_NO_RANK = 1 << 62


class Vocabulary:
    """Tokens and their ranks. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        self.ranks = ranks

    @classmethod
    def load(
        cls, spark: SparkSession, filename: str, folder: str | None = None
    ) -> Vocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line.

        ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable and is treated as a local
        path unless it is a URL. Executors do not need access to it.
        """
        folder = folder or os.environ[TOKENIZER_DIR_ENV_VAR]
        location = (
            folder if urlparse(folder).scheme else f"file:{Path(folder).resolve()}"
        )
        lines = map(str.split, Folder(spark, location).read_text(filename).splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def merge(self, pretoken: bytes) -> list[int]:
        """Return a pretoken's ids by repeatedly merging the lowest-ranked pair, leftmost first."""
        if pretoken in self.ranks:
            return [self.ranks[pretoken]]
        tokens = (
            self._merge_short(pretoken)
            if len(pretoken) <= _SHORT_PIECE_BYTES
            else self._merge_long(pretoken)
        )
        return [self.ranks[token] for token in tokens]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        sizes = self.token_sizes.take(flat_ids, mode="clip")
        if len(unknown := flat_ids[(flat_ids < 0) | (sizes == 0)]):
            raise ValueError(f"The vocabulary has no token {unknown[0]}")
        data, offsets = self._tokens
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        return binary_array(
            data[concat_ranges(offsets[flat_ids], sizes)],
            lengths_to_offsets(sizes)[lengths_to_offsets(counts)],
        )

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """Token length in bytes by id. Unused ids, including a trailing sentinel, have length 0."""
        return np.diff(self._tokens[1])

    @cached_property
    def _tokens(self) -> tuple[np.ndarray, np.ndarray]:
        tokens = [b""] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return unpack_binary_array(pa.array(tokens))

    def _merge_short(self, pretoken: bytes) -> list[bytes]:
        get_rank = self.ranks.get
        tokens = [pretoken[i : i + 1] for i in range(len(pretoken))]
        pair_ranks = [
            get_rank(pretoken[i : i + 2], _NO_RANK) for i in range(len(pretoken) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_RANK:
            i = pair_ranks.index(min_rank)
            merged = tokens[i] = tokens[i] + tokens.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(tokens[i - 1] + merged, _NO_RANK)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(merged + tokens[i + 1], _NO_RANK)
        return tokens

    def _merge_long(self, pretoken: bytes) -> list[bytes]:
        """Merge using a heap and a linked list of byte offsets, skipping stale heap entries."""
        size = len(pretoken)
        next_start = array("q", range(1, size + 2))
        prev_start = array("q", range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and next_start[start] < size:
                end = next_start[next_start[start]]
                if (rank := self.ranks.get(pretoken[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                push_pair(prev_start[start])
                push_pair(start)
        return [
            pretoken[start : next_start[start]]
            for start in range(size)
            if next_start[start]
        ]


class Encoder:
    """Encodes batches of texts, keeping a bounded cache of token ids for recent pretokens."""

    def __init__(
        self, vocabulary: Vocabulary, outputs: Sequence[str] = tuple(OUTPUT_TYPES)
    ):
        self.vocabulary = vocabulary
        self.outputs = outputs
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a struct of the requested `OUTPUT_TYPES` fields for each text."""
        data, text_offsets = unpack_binary_array(texts)
        pretoken_offsets = find_pretoken_offsets(data, text_offsets)
        pretokens = binary_array(data, pretoken_offsets).dictionary_encode()
        get_cached = self._cache.get
        packed = [
            get_cached(pretoken) or self._learn(pretoken)
            for pretoken in _as_list(pretokens.dictionary)
        ]
        dictionary_token_ids = np.frombuffer(b"".join(packed), np.int32)
        counts = (
            np.fromiter(map(len, packed), np.int64, len(packed))
            // dictionary_token_ids.itemsize
        )
        indices = pretokens.indices.to_numpy()
        ids = dictionary_token_ids[
            concat_ranges(lengths_to_offsets(counts)[indices], counts[indices])
        ]
        n_tokens = np.diff(
            lengths_to_offsets(counts[indices])[
                np.searchsorted(pretoken_offsets, text_offsets)
            ]
        )
        return struct_array(
            **{name: self._output(name, ids, n_tokens) for name in self.outputs}
        )

    def _output(self, name: str, ids: np.ndarray, n_tokens: np.ndarray) -> pa.Array:
        if name == "token_offsets":
            token_starts = lengths_to_offsets(self.vocabulary.token_sizes[ids])
            text_starts = np.repeat(
                token_starts[lengths_to_offsets(n_tokens)[:-1]], n_tokens
            )
            return list_array(n_tokens, token_starts[:-1] - text_starts)
        if name == "packed_ids":
            return binary_array(ids.astype("<u4"), 4 * lengths_to_offsets(n_tokens))
        id_lists = list_array(n_tokens, ids)
        return self.vocabulary.decode(id_lists) if name == "decoded" else id_lists

    def _learn(self, pretoken: bytes) -> bytes:
        packed = array("i", self.vocabulary.merge(pretoken)).tobytes()
        if len(pretoken) <= _SHORT_PIECE_BYTES:
            if len(self._cache) >= _CACHED_PIECES:
                self._cache.clear()
            self._cache[pretoken] = packed
        return packed


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("token_ids", "token_offsets"),
) -> DataFrame:
    """Add the requested `OUTPUT_TYPES` columns, all computed in one pass by one Python worker.

    Special tokens are encoded as ordinary text. Null or empty text produces no tokens.
    """
    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    encoder = Encoder(vocabulary, outputs)
    encode_udf = sliced_udf(docs.sparkSession, encoder.encode, schema, _SLICE_BYTES)
    return expand_struct(docs, encode_udf(valid_utf8_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null gives empty bytes; an unknown id is an error.

    The output is binary because a truncated id list may end in the middle of a character.
    """
    decode_udf = sliced_udf(df.sparkSession, vocabulary.decode, "binary")
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def _as_list(pretokens: pa.Array) -> list[bytes]:
    """Convert to a list, several times faster than ``to_pylist``, which wraps every value first."""
    return pretokens.to_numpy(zero_copy_only=False).tolist()
