"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

No machine holds a suffix array of the full corpus. Suffixes are partitioned by their leading bytes
(see `segments`), so potential matches are co-located in the same shard. Each shard sorts its
suffixes in small blocks and reports the duplicates. The number of shards scales with the corpus
size (see `shards`).

Two sources of skew are handled before the shuffle: identical segments are deduplicated, and distinct
segments that share a very common phrase are split into windows that are partitioned individually.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.arrays import (
    binary_array,
    unpack_binary_array,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from ordermart.llm.documents import (
    document_key,
    temp_column_name,
    text_bytes,
    expand_struct,
)
from ordermart.llm.segments import MAX_DOC_ID, DOC_KEY_COLUMNS, merge_ranges
from ordermart.llm.shards import (
    PACKED_SEGMENTS_SCHEMA,
    ShardingConfig,
    ShardPartitioner,
)
from ordermart.llm.workers import ship_library, sliced_udf
from ordermart.session import scratch_table, session_settings

_PACKED_SEGMENTS_SPARK_SCHEMA = from_arrow_schema(PACKED_SEGMENTS_SCHEMA)
_SPAN_SCHEMA = "doc_id long, variant long, start long, end long"
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLED_SHARE = 0.02
# Caps the broadcast at 8 MB. Omitting an anchor affects load balancing but never loses a match.
_MAX_HOT_ANCHORS = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a smaller id.

    Adds ``n_bytes``, the maximal ``removed`` byte ranges, and the remaining ``kept_bytes``, which
    are binary because a removal may split a multi-byte character. Matches are computed on the
    original input and never cross document boundaries; repeats within a document are kept. Rows that
    share an id are not deduplicated against each other, and null ids sort last.
    """
    if length < 1:
        raise ValueError("A passage has at least one byte")
    key_col = temp_column_name()
    spans_col = temp_column_name()
    docs = _with_doc_key(docs, key_col)
    repeated_spans = _find_spans(
        docs.select(f"{key_col}.*", text_bytes().alias("text")), length, sharding
    )
    spans_by_doc = repeated_spans.groupBy(struct(*DOC_KEY_COLUMNS).alias(key_col)).agg(
        collect_set(struct("start", "end")).alias(spans_col)
    )
    remove_spans_udf = sliced_udf(
        docs.sparkSession, _remove_spans, _RESULT_SCHEMA, sharding.batch_bytes
    )
    joined = docs.join(spans_by_doc, key_col, "left")
    return expand_struct(joined, remove_spans_udf(text_bytes(), spans_col)).drop(
        key_col, spans_col
    )


def _with_doc_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Add a struct key of ``doc_id`` and a ``variant`` that distinguishes texts sharing an id.

    The variant is 0 for ids with a single distinct text, so it compresses to almost nothing.
    """
    key = document_key()
    conflict_col = temp_column_name()
    docs = docs.withColumn(key_col, coalesce(key["doc_id"], lit(MAX_DOC_ID)))
    has_multiple_texts = F.min(key["text_hash"]) != F.max(key["text_hash"])
    conflicting_ids = (
        docs.groupBy(key_col)
        .agg(has_multiple_texts.alias(conflict_col))
        .where(col(conflict_col))
    )
    variant = when(col(conflict_col), key["text_hash"]).otherwise(0)
    return (
        docs.join(scratch_table(conflicting_ids, "shared-ids"), key_col, "left")
        .withColumn(
            key_col, struct(col(key_col).alias("doc_id"), variant.alias("variant"))
        )
        .drop(conflict_col)
    )


def _find_spans(texts: DataFrame, length: int, sharding: ShardingConfig) -> DataFrame:
    spark = texts.sparkSession
    ship_library(spark)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitioner = ShardPartitioner.for_corpus(
        total_bytes, spark.sparkContext.defaultParallelism, length, sharding
    )
    hot_anchors = spark.sparkContext.broadcast(_find_hot_anchors(texts, partitioner))
    first_spread, *later_spreads = partitioner.spreads()
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    packed_segments = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
        lambda batches: partitioner.deal(batches, hot_anchors.value, first_spread),
        _PACKED_SEGMENTS_SPARK_SCHEMA,
    )
    for spread in later_spreads:
        shuffled = packed_segments.repartitionById(partitioner.count, "shard")
        packed_segments = shuffled.mapInArrow(
            partial(partitioner.relay, spread=spread), _PACKED_SEGMENTS_SPARK_SCHEMA
        )
    spans = packed_segments.repartitionById(partitioner.count, "shard").mapInArrow(
        partitioner.search, _SPAN_SCHEMA
    )
    # Once the spans are materialised, delete the segment shuffle files to free disk for the text shuffle.
    with session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        return scratch_table(spans, "spans")


def _find_hot_anchors(texts: DataFrame, partitioner: ShardPartitioner) -> np.ndarray:
    """Find anchors that would overload a shard. Sampling suffices, as this only affects partitioning."""
    hot_anchors = (
        texts.sample(_SAMPLED_SHARE, seed=0)
        .mapInArrow(partitioner.weigh_anchors, "anchor long, windows long")
        .groupBy("anchor")
        .agg(F.sum("windows").alias("windows"))
        .where(col("windows") > partitioner.sizes.crowded_bytes * _SAMPLED_SHARE)
        .orderBy(desc("windows"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.array([row.anchor for row in hot_anchors.collect()], np.int64)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = unpack_binary_array(texts)
    row_indices = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    first_indices, ends = merge_ranges([row_indices], starts, ends)
    row_indices = row_indices[first_indices]
    starts = starts[first_indices]
    boundaries = np.column_stack([starts, ends]) + offsets[row_indices, None]
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    n_spans = np.bincount(row_indices, minlength=len(texts))
    return struct_array(
        n_bytes=np.diff(offsets),
        removed=list_array(n_spans, struct_array(start=starts, end=ends)),
        kept_bytes=binary_array(
            data[keep_mask], offsets - lengths_to_offsets(n_removed)
        ),
    )
