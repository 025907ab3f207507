"""Test pre-tokenization against the reference regex and token IDs against tiktoken."""

import hashlib
import random
import struct
from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from ordermart.llm import bpe, jobs
from ordermart.llm.arrays import (
    binary_array,
    unpack_binary_array,
    all_unicode_characters,
)
from ordermart.llm.pretokens import find_pretoken_offsets
from ordermart.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_supplied_table,
)
from tests.support import assert_rows_equal, column, require_supplied_data_dir

# The pre-tokenization regex that the BPE rank file was built for.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.load(spark, jobs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pretokenize_texts(texts):
    data, offsets = unpack_binary_array(pa.array(texts, pa.string()))
    return (
        binary_array(data, find_pretoken_offsets(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )


def test_pretokenization_matches_regex_for_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nslre1!", repeat=length)
    ]
    assert pretokenize_texts(texts) == [
        pretoken
        for text in texts
        for pretoken in regex.findall(PRETOKENIZE_PATTERN, text)
    ]
    assert pretokenize_texts([]) == pretokenize_texts(["", ""]) == []


def test_token_ids_match_tiktoken_for_arbitrary_unicode(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 50)
    rng = random.Random(14)
    edge_cases = [
        *"'''   \t\n\r\x1c\x85\u00a0\u2028\u3000stmdSé٣²Ⅷ_😀\u0301",
        "re",
        "ve",
        "ll",
        "the",
    ]
    characters = all_unicode_characters()[:0x20000].to_pylist()
    texts = ["".join(rng.choices(edge_cases, k=30)) for _ in range(1500)]
    texts += [
        "".join(rng.choices(characters, k=8)) + "'s <|endoftext|>" for _ in range(1500)
    ]
    texts += ["a" * 5001, " " * 777, "0" * 333, "-=" * 200]
    texts.append("".join(rng.choices("eht", k=4000)))
    token_ids = bpe.Encoder(vocabulary).encode(pa.array(texts)).field("token_ids")
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_round_trip_and_offsets_on_edge_cases(spark, vocabulary, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")]
    rows.append((99, generate_text(random.Random(15), 250_000)))
    actual = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), vocabulary), vocabulary
    ).collect()
    assert_rows_equal([row[:2] for row in actual], rows)
    for row in actual:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        token_lengths = map(len, library.decode_tokens_bytes(row.token_ids))
        assert row.token_offsets == list(accumulate(token_lengths, initial=0))[:-1]


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, vocabulary):
    def decode_ids(*token_id_lists):
        df = create_small_dataframe(spark, zip(token_id_lists), "token_ids array<int>")
        return column(bpe.decode(df, vocabulary), "decoded")

    assert decode_ids(None, []) == [b"", b""]
    with pytest.raises(PythonException, match="no token 50256"):
        decode_ids([1, 50256])


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_token_digests_job_matches_tiktoken(spark, library):
    def compute_digests(doc_id, text):
        token_ids = library.encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    documents = (
        read_supplied_table(spark, "documents", "sf0.01")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        jobs.token_digests(spark, require_supplied_data_dir("sf0.01")),
        [compute_digests(*row) for row in documents],
    )
