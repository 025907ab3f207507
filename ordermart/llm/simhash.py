"""Near-duplicate detection using SimHash (Charikar 2002) with exact Hamming distance search.

Two fingerprints that differ in at most ``d`` bits match in at least one of any ``d + 1`` disjoint
bands of bits, so fingerprints are bucketed by each band. Oversized buckets are split recursively on
their remaining bits until all buckets are small, regardless of corpus size or skew. Within a
bucket, distances are computed on bit planes, and only a spanning forest is emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from ordermart.llm.bit_slices import to_bit_matrix, find_component_roots
from ordermart.llm.documents import (
    join_document_results,
    document_key,
    deduplicate_selected,
    text_bytes,
)
from ordermart.llm.workers import ship_library, sliced_udf
from ordermart.operators.graphs import find_connected_components
from ordermart.operators.joins import join_groups, union_all
from ordermart.session import scratch_table

_VOTE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching parameters. ``bucket_size`` does not affect results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_size: int = 2048

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bucket_size) < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError("Sizes must be positive, and the distance from 0 to 63")

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the XXH64 shingle hashes, as a signed long.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with too few words
        forms a single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        shifted = (words[i:] for i in range(min(self.shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        votes = np.zeros(64, np.int64)
        for i in range(0, len(hashes), _VOTE_BATCH_SIZE):
            votes += to_bit_matrix(hashes[i : i + _VOTE_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint16
            )
        return int(
            np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0]
        )

    def fingerprints(self, texts: pa.Array) -> list[int]:
        return list(map(self.fingerprint, texts.to_pylist()))


def mark_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``kept`` columns.

    Documents are grouped into connected components of matching fingerprints. The component id is
    the smallest ``doc_id`` in the component (null only if all are null), and that document is kept.
    Texts with no words are matched like any others.
    """
    return join_document_results(docs, _resolve_duplicates(docs, simhash))


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id. Columns are unchanged."""
    return deduplicate_selected(docs, _resolve_duplicates(docs, simhash).where("kept"))


def _resolve_duplicates(docs: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprint = sliced_udf(docs.sparkSession, simhash.fingerprints, "long")(
        text_bytes()
    )
    rows = docs.select(
        document_key().alias("document"), fingerprint.alias("fingerprint")
    )
    fingerprints = scratch_table(rows.distinct(), "prints")
    roots = find_connected_components(
        build_fingerprint_edges(fingerprints.select("fingerprint"), simhash)
    )
    members = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    ).selectExpr("document", "fingerprint", "coalesce(root, fingerprint) AS root")
    canonical_doc = expr(
        "min(struct(document.doc_id IS NULL, document)).document"
    ).alias("first")
    return join_groups(
        members, members.groupBy("root").agg(canonical_doc), ["root"]
    ).selectExpr(
        "document",
        "fingerprint",
        "first.doc_id AS component_id",
        "document = first AS kept",
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``."""
    ship_library(fingerprints.sparkSession)
    members = union_all(_build_bounded_buckets(fingerprints, simhash))
    find_edges = partial(_find_spanning_edges, radius=simhash.max_distance)
    by_bucket = members.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(find_edges, "fingerprint long, linked_to long")


def _build_bounded_buckets(
    fingerprints: DataFrame, simhash: SimHash
) -> Iterator[DataFrame]:
    """Yield ``bucket`` and ``fingerprint`` rows so each matching pair shares a size-bounded bucket.

    ``rest`` holds the ``remaining_bits`` bits not yet used in the bucket key. Members are distinct,
    so a bucket has at most ``2 ** remaining_bits`` of them and splitting terminates.
    """
    n_bands = max(simhash.max_distance + 1, 2)
    members = fingerprints.distinct().selectExpr(
        "*", "0L AS bucket", "fingerprint AS rest"
    )
    remaining_bits = 64
    while band_bits := remaining_bits // n_bands:
        members = scratch_table(_split_buckets(members, n_bands, band_bits), "buckets")
        remaining_bits -= band_bits
        sizes = members.groupBy("bucket").count()
        oversized = scratch_table(
            sizes.where(col("count") > simhash.bucket_size), "crowded"
        )
        if oversized.isEmpty():
            break
        yield members.join(oversized, "bucket", "left_anti").drop("rest")
        members = members.join(oversized, "bucket", "left_semi")
    yield members.drop("rest")


def _split_buckets(members: DataFrame, n_bands: int, band_bits: int) -> DataFrame:
    """Assign each member to one sub-bucket per band, removing that band's bits from ``rest``."""
    children = []
    for shift in range(0, n_bands * band_bits, band_bits):
        low_mask = (1 << shift) - 1
        band = f"shiftrightunsigned(rest, {shift}) & {(1 << band_bits) - 1}L"
        rest = f"(rest & {low_mask}L) | (shiftrightunsigned(rest, {band_bits}) & ~{low_mask}L)"
        children.append(
            f"struct(xxhash64(bucket, {shift}, {band}) AS bucket, {rest} AS rest)"
        )
    return members.selectExpr("fingerprint", f"inline(array({', '.join(children)}))")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_bucket(batches):
        fingerprints = rows["fingerprint"].to_numpy()
        roots = fingerprints[
            find_component_roots(
                rows["bucket"].to_numpy(), fingerprints.view(np.uint64), radius
            )
        ]
        non_root = roots != fingerprints
        yield pa.record_batch(
            {"fingerprint": fingerprints[non_root], "linked_to": roots[non_root]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no bucket is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield rows[:last_bucket_start]
        pending = [rows[last_bucket_start:]]
    yield from pending
