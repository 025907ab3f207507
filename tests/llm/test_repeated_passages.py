"""Two-stage suffix sorting and the removal of repeated passages, against brute force."""

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import jobs, repeated_passages
from ordermart.llm.arrays import lengths_to_offsets, concat_ranges
from ordermart.llm.repeated_passages import remove_repeated_passages
from ordermart.llm.shards import ShardingConfig, ShardPartitioner
from ordermart.llm.suffix_sort import SEPARATOR, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_supplied_table,
)
from tests.support import assert_rows_equal, require_supplied_data_dir

byte_strings = st.lists(st.sampled_from(b"\x00aab\xff"), min_size=1, max_size=60).map(
    bytes
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(byte_strings, min_size=1, max_size=6), st.integers(1, 30))
def test_suffix_array_is_sorted_with_correct_lcp_lengths(parts, depth):
    parts = parts + parts[:2]
    text = b"".join(part + SEPARATOR for part in parts)
    starts = lengths_to_offsets([len(part) + len(SEPARATOR) for part in parts])[:-1]
    counts = np.array([(len(part) + 1) // 2 for part in parts])
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), starts, counts, depth
    )

    prefixes = [(text + bytes(depth))[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    assert len(set(suffix_array)) == len(suffix_array) and set(
        concat_ranges(starts, counts)
    ) <= set(suffix_array)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def remove_repeats_reference(rows, length):
    """Yield each row's ID, size in bytes, removed ranges and remaining bytes."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], rank)
    for rank, doc_id, data in ranked:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], remaining


def get_passage_removals(docs, *args):
    result_rows = remove_repeated_passages(docs, *args).drop("text").collect()
    return [
        (doc_id, size, list(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in result_rows
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    source = generate_text(rng, 3000)
    boilerplate = generate_text(rng, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        "ba" * 30,
        source[:49],
        source[49:98],
        source,
    ]
    texts += [
        "q" * 49,
        "q" * 49,
        "z" * 50,
        "z" * 50,
        "z" * 51,
        generate_text(rng, 30) * 3,
    ]
    for _ in range(150):
        start = rng.randrange(len(source))
        size = rng.choice([30, 45, 50, 55, 400])
        texts.append(
            generate_text(rng, 9)
            + rng.choice([boilerplate, source[start : start + size]])
        )
        texts[-1] += generate_text(rng, rng.choice([0, 20]))
    base_rows = list(zip(rng.sample(range(-100, 10**12), len(texts)), texts))
    extra_text = generate_text(rng, 40)
    return [
        *base_rows,
        *base_rows[-3:],
        (-200, extra_text),
        (-200, f"{extra_text}!"),
        (None, extra_text),
        (None, boilerplate * 2),
    ]


@pytest.mark.parametrize("length", [50, 1, 9, 130])
def test_removals_match_brute_force(spark, rows, length):
    assert_rows_equal(
        get_passage_removals(create_documents_df(spark, rows), length),
        remove_repeats_reference(rows, length),
    )


def test_results_unchanged_by_small_shards_multistage_fan_out_and_hot_anchors(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "_SAMPLED_SHARE", 1.0)
    docs = create_documents_df(spark, rows)
    sharding = ShardingConfig(1500, 2000, crowded_bytes=60, max_fan_out=4)
    texts = docs.dropna().selectExpr("doc_id", "0L AS variant", "binary(text) AS text")
    partitioner = ShardPartitioner.for_corpus(
        sum(len(text or "") for _, text in rows), 1, 50, sharding
    )
    assert (
        len(partitioner.spreads()) == 3
        and len(repeated_passages._find_hot_anchors(texts, partitioner)) > 5
    )
    assert_rows_equal(
        get_passage_removals(docs, 50, sharding), remove_repeats_reference(rows, 50)
    )


def test_text_shared_by_all_documents_is_deduplicated_within_its_shard(spark):
    rows = [
        (doc_id, "the same fifty-odd bytes, in each and every document")
        for doc_id in range(900)
    ]
    assert_rows_equal(
        get_passage_removals(
            create_documents_df(spark, rows), 50, ShardingConfig(60, 3000)
        ),
        remove_repeats_reference(rows, 50),
    )


def test_job_matches_brute_force(spark):
    doc_rows = (
        read_supplied_table(spark, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in remove_repeats_reference(doc_rows, 50)
    ]
    assert_rows_equal(
        jobs.repeated_passage_cuts(spark, require_supplied_data_dir("sf0.001")),
        expected,
    )
