"""Executor tasks that shuffle segments to shards and search each shard for repeated spans.

Segments overlap and total over three times the size of the text, so they are shuffled as compressed
payloads, one per batch and destination. To keep payloads large, a task writes to at most
``max_fan_out`` destinations. With more shards than that, payloads are first routed to a group of
shards and repartitioned from there, as in a radix sort.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from ordermart.llm.arrays import (
    binary_array,
    unpack_binary_array,
    mark_run_starts,
    lengths_to_offsets,
    find_runs,
)
from ordermart.llm.segments import (
    DOC_KEY_COLUMNS,
    split_into_segments,
    deduplicate_segments,
    find_repeated_spans,
    split_hot_segments,
)
from ordermart.llm.workers import slice_by_size

Batches = Iterator[pa.RecordBatch]

# A payload with null text holds spans already resolved by segment deduplication.
PACKED_SEGMENTS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "count": pa.int32(),
        "numbers": pa.binary(),
        "text": pa.binary(),
    }
)
_BLOCKS_PER_SHARD = 64
_SEGMENTATION_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits, mostly in bytes of text, that bound task memory without affecting results.

    Text is segmented, deduplicated and compressed ``batch_bytes`` at a time. Each shard sorts the
    suffixes of about ``shard_bytes``, using six times as much memory. An anchor is a hot key if its
    windows would exceed ``crowded_bytes``.
    """

    batch_bytes: int = 4 << 20
    shard_bytes: int = 16 << 20
    crowded_bytes: int = 1 << 18
    max_fan_out: int = 4096


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions a corpus into shards and each shard into blocks, one suffix array per block."""

    count: int
    length: int
    anchor_bytes: int
    sizes: ShardingConfig

    @classmethod
    def for_corpus(
        cls, total_bytes: int, cores: int, length: int, config: ShardingConfig
    ) -> ShardPartitioner:
        # Shorter anchors give longer segments and a smaller shuffle. Larger corpora need longer
        # anchors, or most become hot keys: 12 bytes suffice for 1 GB, and 24 for 100 TB.
        target_bytes = 12 + int(0.75 * math.log2(max(total_bytes / 1e9, 1)))
        anchor_bytes = min(target_bytes, max(length // 2, min(length, 8)))
        n_shards = max(math.ceil(total_bytes / config.shard_bytes), cores)
        return cls(n_shards, length, anchor_bytes, config)

    def spreads(self) -> list[int]:
        """Return the number of shards per destination group for each shuffle; the last is 1."""
        n_shuffles = max(math.ceil(math.log(self.count, self.sizes.max_fan_out)), 1)
        fan_out = math.ceil(self.count ** (1 / n_shuffles))
        return [fan_out**remaining for remaining in reversed(range(n_shuffles))]

    def weigh_anchors(self, docs: Batches) -> Batches:
        """Yield the ``anchor`` and number of ``windows`` for each distinct segment in a batch."""
        for segments in self._segments(docs):
            distinct = segments.group_by(
                ["anchor", "text"], use_threads=False
            ).aggregate([])
            n_windows = pc.subtract(pc.binary_length(distinct["text"]), self.length - 1)
            yield from pa.table(
                {"anchor": distinct["anchor"], "windows": n_windows}
            ).to_batches()

    def deal(self, docs: Batches, hot_anchors: np.ndarray, spread: int) -> Batches:
        """Segment documents and pack them for the shuffle. Resolved spans can go to any shard."""
        for segments in filter(len, self._segments(docs)):
            salt = hash((segments["doc_id"][0].as_py(), segments["start"][0].as_py()))
            segments, segment_spans = deduplicate_segments(segments)
            segments, windows = split_hot_segments(segments, hot_anchors, self.length)
            windows, window_spans = deduplicate_segments(windows)
            segments = pa.concat_tables([segments, windows])
            block_ids = segments["anchor"].to_numpy() % (self.count * _BLOCKS_PER_SHARD)
            yield self._send(
                segments.drop("anchor").append_column("block", [block_ids]),
                spread,
                salt,
            )
            if len(spans := pa.concat_tables([segment_spans, window_spans])):
                yield pa.RecordBatch.from_pylist(
                    [_pack_segments(salt % self.count, spans)], PACKED_SEGMENTS_SCHEMA
                )

    def relay(self, payloads: Batches, spread: int) -> Batches:
        """Repartition the segments received for a group of shards into smaller groups."""
        current_shard = TaskContext.get().partitionId()
        for rows in self._arrivals(payloads):
            if "text" in rows.column_names:
                yield self._send(rows, spread, current_shard)
            else:
                yield pa.RecordBatch.from_pylist(
                    [_pack_segments(current_shard, rows)], PACKED_SEGMENTS_SCHEMA
                )

    def search(self, payloads: Batches) -> Batches:
        """Group a shard's incoming segments by block, then yield each block's repeated spans."""
        blocks: defaultdict[int, list[pa.Table]] = defaultdict(list)
        byte_limits = defaultdict(lambda: self.sizes.shard_bytes)
        for rows in self._arrivals(payloads):
            if "text" not in rows.column_names:
                yield from rows.to_batches()
                continue
            for block_id, segments in _group_by_key(
                rows.drop("block"), rows["block"].to_numpy()
            ):
                blocks[block_id].append(segments)
                # A very common segment arrives from every batch, so deduplicate again here.
                if (
                    sum(table.nbytes for table in blocks[block_id])
                    > byte_limits[block_id]
                ):
                    segments, resolved_spans = deduplicate_segments(
                        pa.concat_tables(blocks[block_id])
                    )
                    yield from resolved_spans.to_batches()
                    blocks[block_id] = [segments]
                    byte_limits[block_id] = max(
                        byte_limits[block_id], 2 * segments.nbytes
                    )
        while blocks:
            segments = pa.concat_tables(blocks.popitem()[1])
            yield from find_repeated_spans(segments, self.length).to_batches()

    def _segments(self, docs: Batches) -> Iterator[pa.Table]:
        """Yield segments for about ``batch_bytes`` of text at a time, even for longer documents."""
        step = min(_SEGMENTATION_BATCH_BYTES, self.sizes.batch_bytes)
        chunk_bytes = step + self.length - 1
        chunks_per_batch = self.sizes.batch_bytes // step
        for batch in docs:
            for row_slice in slice_by_size(batch["text"], self.sizes.batch_bytes):
                rows = batch[row_slice]
                data, offsets = unpack_binary_array(rows["text"])
                chunk_starts = range(0, len(data), step)
                for i in range(0, len(chunk_starts), chunks_per_batch):
                    yield pa.concat_tables(
                        split_into_segments(
                            data[start:][:chunk_bytes],
                            offsets - start,
                            rows,
                            self.length,
                            self.anchor_bytes,
                        )
                        for start in chunk_starts[i : i + chunks_per_batch]
                    )

    def _send(self, segments: pa.Table, spread: int, salt: int) -> pa.RecordBatch:
        """Pack one payload per group of ``spread`` shards; ``salt`` selects the target shard."""
        group_ids = segments["block"].to_numpy() // (_BLOCKS_PER_SHARD * spread)
        payloads = [
            _pack_segments(
                first_shard + salt % min(spread, self.count - first_shard), rows
            )
            for first_shard, rows in _group_by_key(segments, group_ids * spread)
        ]
        return pa.RecordBatch.from_pylist(payloads, PACKED_SEGMENTS_SCHEMA)

    def _arrivals(self, payloads: Batches) -> Iterator[pa.Table]:
        """Unpack payloads, yielding spans immediately and segments in tables of bounded size."""
        buffer, buffered_bytes = [], 0
        for batch in payloads:
            for i in range(len(batch)):
                rows = _unpack_segments(batch[i : i + 1].to_pylist()[0])
                if "text" not in rows.column_names:
                    yield rows
                    continue
                buffer.append(rows)
                buffered_bytes += rows.nbytes
                if buffered_bytes > 4 * self.sizes.batch_bytes:
                    yield pa.concat_tables(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_tables(buffer)


def _group_by_key(rows: pa.Table, keys: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
    rows = rows.combine_chunks()
    order = np.argsort(keys, kind="stable")
    for start, size in zip(*find_runs(mark_run_starts(keys[order]))):
        yield int(keys[order[start]]), rows.take(order[start : start + size])


def _pack_segments(shard: int, rows: pa.Table) -> dict:
    text = None
    if "text" in rows.column_names:
        data, offsets = unpack_binary_array(rows["text"].combine_chunks())
        rows = rows.drop("text").append_column("size", [np.diff(offsets)])
        text = pa.compress(data, "zstd", asbytes=True)
    numbers = np.stack(
        [column.to_numpy() for column in rows.columns], axis=1, dtype=np.int64
    )
    # Transposing the bytes turns small or slowly increasing values into long, compressible runs.
    packed = pa.compress(numbers.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
    return {"shard": shard, "count": len(rows), "numbers": packed, "text": text}


def _unpack_segments(payload: dict) -> pa.Table:
    names = [
        *DOC_KEY_COLUMNS,
        "start",
        *(["end"] if payload["text"] is None else ["block", "size"]),
    ]
    raw = pa.decompress(payload["numbers"], payload["count"] * len(names) * 8, "zstd")
    numbers = (
        np.frombuffer(raw, np.uint8)
        .reshape(-1, payload["count"])
        .T.copy()
        .view(np.int64)
    )
    columns = dict(zip(names, numbers.T, strict=True))
    if payload["text"] is not None:
        offsets = lengths_to_offsets(columns.pop("size"))
        columns["text"] = binary_array(
            pa.decompress(payload["text"], offsets[-1], "zstd"), offsets
        )
    return pa.table(columns)
