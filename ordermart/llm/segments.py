"""Split a corpus into segments so that independent suffix arrays can find all repeated passages.

A *window* is a ``length``-byte substring of a document. Its *anchor* (minimizer) is the smallest
hash among its short substrings and depends only on its content, so identical windows have the same
anchor regardless of position. Adjacent windows usually share an anchor and are shuffled together as
one *segment*. Every window in the corpus belongs to exactly one segment.

Segments are Arrow tables with a document key (``doc_id`` and ``variant``), ``start``, ``anchor`` and
``text``. Spans are the duplicate byte ranges, with a document key, ``start`` and ``end``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ordermart.llm.arrays import (
    binary_array,
    unpack_binary_array,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    rolling_hashes,
)
from ordermart.llm.suffix_sort import SEPARATOR, build_suffix_array

DOC_KEY_COLUMNS = ["doc_id", "variant"]
MAX_DOC_ID = (1 << 63) - 1


def split_into_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    docs: pa.RecordBatch,
    length: int,
    anchor_bytes: int,
) -> pa.Table:
    """Build segments from all windows that lie within both ``data`` and a single document.

    Row ``i`` of ``docs`` covers the byte range ``offsets[i:i + 2]``, which may extend past either end
    of ``data``. A segment has at most ``length`` windows, so any two of its windows overlap.
    """
    hashes = rolling_hashes(data, anchor_bytes, np.uint64)
    anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)
    is_start = mark_run_starts(anchors)
    boundaries = np.concatenate([offsets[:-1], offsets[1:] - length + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts, counts = find_runs(is_start)
    if (is_oversized := counts > length).any():
        positions = concat_ranges(starts[is_oversized], counts[is_oversized])
        is_start[
            positions[
                (positions - np.repeat(starts[is_oversized], counts[is_oversized]))
                % length
                == 0
            ]
        ] = True
        starts, counts = find_runs(is_start)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    fits_in_doc = starts + length <= offsets[doc_indices + 1]
    starts, counts, doc_indices = (
        starts[fits_in_doc],
        counts[fits_in_doc],
        doc_indices[fits_in_doc],
    )
    return pa.table(
        {
            **{name: docs[name].take(doc_indices) for name in DOC_KEY_COLUMNS},
            "start": starts - offsets[doc_indices],
            "anchor": anchors[starts].view(np.int64),
            "text": _gather_byte_ranges(data, starts, counts + length - 1),
        }
    )


def split_hot_segments(
    segments: pa.Table, hot_anchors: np.ndarray, length: int
) -> tuple[pa.Table, pa.Table]:
    """Split segments with hot anchors into windows, returning the other segments and the windows.

    Each window is re-keyed by a hash of all its bytes, so only identical windows stay co-located.
    """
    is_hot = np.isin(segments["anchor"].to_numpy(), hot_anchors)
    hot_segments = segments.filter(is_hot)
    data, offsets = unpack_binary_array(hot_segments["text"].combine_chunks())
    counts = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], counts)
    windows = {
        **{
            name: np.repeat(hot_segments[name].to_numpy(), counts)
            for name in DOC_KEY_COLUMNS
        },
        "start": concat_ranges(hot_segments["start"].to_numpy(), counts),
        "anchor": rolling_hashes(data, length, np.uint64)[starts].view(np.int64),
        "text": _gather_byte_ranges(data, starts, np.full(len(starts), length)),
    }
    return segments.filter(~is_hot), pa.table(windows)


def deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Drop segments that occur in an earlier document, returning the rest and the dropped spans.

    This is the job's partial aggregation step. It loses no matches, because any later document that
    matches a dropped segment also matches its earlier copy.
    """
    _, text_indices, min_doc_ids = _distinct_texts(segments)
    is_duplicate = segments["doc_id"].to_numpy() > min_doc_ids[text_indices]
    sizes = pc.binary_length(segments["text"]).to_numpy()
    return segments.filter(~is_duplicate), _build_spans(
        segments, np.zeros_like(sizes), sizes * is_duplicate
    )


def find_repeated_spans(segments: pa.Table, length: int) -> pa.Table:
    """Return the spans of windows that also occur in an earlier document within these segments.

    Identical windows are adjacent in the suffix array, with a common prefix of ``length`` bytes.
    """
    texts, text_indices, min_doc_ids = _distinct_texts(segments)
    terminator, empty = (pa.scalar(value, texts.type) for value in (SEPARATOR, b""))
    text, offsets = unpack_binary_array(
        pc.binary_join_element_wise(texts, terminator, empty)
    )
    n_windows = np.diff(offsets) - len(SEPARATOR) - length + 1
    suffix_array, lcp = build_suffix_array(text, offsets[:-1], n_windows, length)

    is_group_start = lcp < length
    has_match = ~(is_group_start & np.roll(is_group_start, -1))
    positions, (group_starts, group_sizes) = suffix_array[has_match], find_runs(
        is_group_start[has_match]
    )
    parent_indices = np.searchsorted(offsets, positions, "right") - 1
    window_starts = positions - offsets[parent_indices]
    is_window = window_starts < n_windows[parent_indices]
    group_min_ids = np.minimum.reduceat(
        np.where(is_window, min_doc_ids[parent_indices], MAX_DOC_ID), group_starts
    )
    is_repeat = is_window & (
        min_doc_ids[parent_indices] > np.repeat(group_min_ids, group_sizes)
    )
    starts = n_windows.copy()
    ends = np.zeros_like(n_windows)
    np.minimum.at(starts, parent_indices[is_repeat], window_starts[is_repeat])
    np.maximum.at(ends, parent_indices[is_repeat], window_starts[is_repeat] + length)

    is_duplicate = segments["doc_id"].to_numpy() > min_doc_ids[text_indices]
    sizes = n_windows[text_indices] + length - 1
    return _build_spans(
        segments,
        np.where(is_duplicate, 0, starts[text_indices]),
        np.where(is_duplicate, sizes, ends[text_indices]),
    )


def merge_ranges(
    group_keys: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each group.

    Returns the index of the first input range and the end offset for each merged range, ordered by
    group and start.
    """
    order = np.lexsort((starts, *group_keys))
    is_group_start = np.any([mark_run_starts(key[order]) for key in group_keys], axis=0)
    # Offset each group past the previous ones so that one running maximum handles all groups.
    group_offsets = np.cumsum(is_group_start) << 32
    max_ends = np.maximum.accumulate(ends[order] + group_offsets)
    run_starts, run_lengths = find_runs(
        starts[order] + group_offsets > np.append(0, max_ends)[:-1]
    )
    return (
        order[run_starts],
        max_ends[run_starts + run_lengths - 1] - group_offsets[run_starts],
    )


def _build_spans(
    segments: pa.Table, relative_starts: np.ndarray, relative_ends: np.ndarray
) -> pa.Table:
    """Convert segment-relative ranges to merged document spans, skipping empty ranges."""
    is_nonempty = relative_starts < relative_ends
    locations = segments.select([*DOC_KEY_COLUMNS, "start"]).filter(is_nonempty)
    *doc_keys, segment_starts = (column.to_numpy() for column in locations.columns)
    starts = segment_starts + relative_starts[is_nonempty]
    first_indices, merged_ends = merge_ranges(
        doc_keys, starts, segment_starts + relative_ends[is_nonempty]
    )
    columns = [
        *(key[first_indices] for key in doc_keys),
        starts[first_indices],
        merged_ends,
    ]
    return pa.table(columns, [*DOC_KEY_COLUMNS, "start", "end"])


def _distinct_texts(segments: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each segment's index into them, and each text's minimum doc id."""
    encoded = segments["text"].combine_chunks().dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, text_indices, segments["doc_id"].to_numpy())
    return encoded.dictionary, text_indices, min_doc_ids


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Copy short, possibly overlapping byte ranges into a binary array."""
    max_size = int(sizes.max(initial=1))
    rows = sliding_window_view(np.pad(data, (0, max_size)), max_size)[starts]
    in_range = np.arange(max_size, dtype=np.int32) < sizes.astype(np.int32)[:, None]
    return binary_array(rows[in_range], lengths_to_offsets(sizes))
