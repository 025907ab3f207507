"""Test SimHash fingerprints, bit-sliced distances and connected components against brute force."""

import random
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pytest
import regex
from xxhash import xxh64_intdigest

from ordermart.llm import jobs, simhash
from ordermart.llm.bit_slices import find_hamming_pairs
from ordermart.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    build_fingerprint_edges,
    mark_near_duplicates,
)
from ordermart.operators.joins import union_all
from ordermart.session import session_settings, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_supplied_table,
)
from tests.support import assert_rows_equal, collect_rows, require_supplied_data_dir

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    lowercased = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = regex.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_components(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return label_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(rng, count, centres, max_bit_flips):
    centres = [rng.getrandbits(64) for _ in range(centres)]
    bit_flips = (
        rng.sample(range(64), rng.randint(0, max_bit_flips)) for _ in range(count)
    )
    fingerprints = {
        reduce(xor, (1 << bit for bit in bits), rng.choice(centres))
        for bits in bit_flips
    }
    return np.array(list(fingerprints), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12, 63])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    rng = random.Random(radius)
    fingerprints = np.tile(
        generate_clustered_fingerprints(rng, 200, 3, radius // 2 + 2), 2
    )
    buckets = np.sort(
        rng.choices([1, 2, 3, 3, 3, 3, 3, 3, 3, *range(4, 9)], k=len(fingerprints))
    )
    actual = [
        pair
        for batch in find_hamming_pairs(buckets, fingerprints, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if buckets[a] == buckets[b]
        and int(fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "settings", [SimHash(), SimHash(bucket_size=30), SimHash(3, 1, 42, 30)]
)
def test_splitting_oversized_buckets_bounds_size_and_preserves_connectivity(
    spark, settings
):
    fingerprints = (
        generate_clustered_fingerprints(random.Random(3), 700, 2, 5)
        .view(np.int64)
        .tolist()
    )
    df = create_small_dataframe(spark, zip(fingerprints * 2), "fingerprint long")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges = collect_rows(build_fingerprint_edges(df, settings))
    pairs = combinations(fingerprints, 2)
    expected_edges = [
        (a, b)
        for a, b in pairs
        if ((a ^ b) & UINT64_MASK).bit_count() <= settings.max_distance
    ]
    assert label_connected_components(
        fingerprints, edges
    ) == label_connected_components(fingerprints, expected_edges)
    bucket_sizes = (
        union_all(simhash._build_bounded_buckets(df, settings))
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes.where(f"count > {settings.bucket_size}").isEmpty()


def test_components_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\x0btwo",
        "ÉA b c",
        "éa b c",
        "a b c a b c a b c",
    ]
    for _ in range(4):
        words = generate_text(rng, 400).split(" ")
        for _ in range(15):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts.append("long text " * 40_000)
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_components(fingerprints)
    assert len(set(components.values())) < len(set(fingerprints.values())) - 10

    marked = mark_near_duplicates(create_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.fingerprint & UINT64_MASK for row in marked} == fingerprints
    assert {row.doc_id: row.component_id for row in marked} == components
    assert {row.doc_id for row in marked if row.kept} == set(components.values())


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (5, "A b c"),
        (5, "a  b c"),
        (6, "d e f"),
        (6, "d e f"),
        (None, "g h"),
    ]
    deduplicated = drop_near_duplicates(create_documents_df(spark, rows))
    assert_rows_equal(deduplicated.select("doc_id"), [(None,), (5,), (6,)])


def test_job_matches_brute_force(spark):
    doc_rows = (
        read_supplied_table(spark, "documents").select("doc_id", "text").collect()
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in doc_rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    ]
    assert_rows_equal(
        jobs.near_copy_components(spark, require_supplied_data_dir("sf0.001")).drop(
            "kept"
        ),
        expected,
    )
