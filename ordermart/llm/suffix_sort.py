"""Suffix array construction by two-stage sorting (Itoh and Tanaka 1999).

A suffix is *S-type* if it sorts before its successor (the suffix one byte later), and *L-type*
otherwise. Only the S-type suffixes, about half, are comparison-sorted. L-type suffixes with the
same first byte sort like their successors, so one scan over the first-byte buckets induces them all.
"""

from __future__ import annotations

import numpy as np

from ordermart.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

_WORD_BYTES = 8
# Two ascending bytes. A suffix starting with them is S-type, so no L-type chain crosses them.
SEPARATOR = b"\x00\xff"


def build_suffix_array(
    text: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``counts`` suffixes from each of ``starts`` by their first ``depth`` bytes.

    ``text`` holds strings that each end with `SEPARATOR`, and each range of suffixes lies within
    one string. The result may include a few extra suffixes needed for induced sorting. Returns the
    sorted suffix positions and the longest common prefix (LCP) of each with its predecessor, in
    bytes and capped at ``depth``.
    """
    s_type_mask = _mark_s_type_suffixes(text)
    last = starts + counts - 1
    while (ends_in_l_type := ~s_type_mask[last]).any():
        last += ends_in_l_type
    suffixes = concat_ranges(starts, last - starts + 1)
    is_s_type = s_type_mask[suffixes]
    padded = np.pad(text, (0, depth + _WORD_BYTES))
    words = np.ndarray(len(text) + depth, ">u8", padded, strides=(1,))
    order = _induced_sort(
        text,
        _sort_suffixes_by_word(words, suffixes[is_s_type], depth),
        suffixes[~is_s_type],
    )
    return order, _compute_lcp(words, order, depth)


def _mark_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    is_s_type = np.append(text[:-1] < text[1:], False)
    # Within a run of identical bytes, every suffix has the same type as the last.
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_starts, run_lengths = find_runs(mark_run_starts(ties - np.arange(len(ties))))
    is_s_type[ties] = np.repeat(is_s_type[ties[run_starts] + run_lengths], run_lengths)
    return is_s_type


def _sort_suffixes_by_word(
    words: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Stage one: sort eight bytes at a time, continuing only with suffixes that are still tied."""
    order = suffixes.copy()
    tied = np.arange(len(suffixes))
    groups = None
    for offset in range(0, depth, _WORD_BYTES):
        keys = words[order[tied] + offset].astype(np.uint64)
        by_key = np.argsort(keys)
        if groups is not None:
            by_key = by_key[
                np.sort(groups[by_key] << 32 | np.arange(len(tied))) & 0xFFFFFFFF
            ]
        order[tied] = order[tied[by_key]]
        is_group_start = (
            mark_run_starts(keys[by_key])
            if groups is None
            else mark_run_starts(keys[by_key]) | mark_run_starts(groups)
        )
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        groups = np.cumsum(is_group_start[still_tied])
    return order


def _induced_sort(
    text: np.ndarray, sorted_s_suffixes: np.ndarray, l_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: scan the buckets in ascending order, placing each suffix's L-type predecessor.

    L-type suffixes come first within a bucket. All are placed before the scan reaches the bucket,
    except those induced from the bucket itself, which are handled in additional passes.
    """
    n_s_type = np.bincount(text[sorted_s_suffixes], minlength=256)
    n_l_type = np.bincount(text[l_suffixes], minlength=256)
    bucket_offsets = lengths_to_offsets(n_s_type + n_l_type)
    order = np.empty(bucket_offsets[-1], np.int64)
    order[concat_ranges(bucket_offsets[:-1] + n_l_type, n_s_type)] = sorted_s_suffixes
    follows_l_type = np.zeros(len(text), bool)
    follows_l_type[l_suffixes + 1] = True
    bucket_heads = bucket_offsets[:-1].copy()

    def induce_from_range(start: int, stop: int) -> None:
        suffixes = order[start:stop]
        induced = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = text[induced]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(bucket_heads, counts)] = induced[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    for byte in np.flatnonzero(n_s_type + n_l_type):
        cursor = bucket_offsets[byte]
        while cursor < (head := bucket_heads[byte]):
            induce_from_range(cursor, head)
            cursor = head
        induce_from_range(cursor, bucket_offsets[byte + 1])
    return order


def _compute_lcp(words: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    words = words.view("<u8")
    lcp = np.zeros(len(order), np.int32)
    tied = np.arange(1, len(order))
    for offset in range(0, depth, _WORD_BYTES):
        if offset:
            diff_bits = words[order[tied] + offset] ^ words[order[tied - 1] + offset]
        else:
            first_words = words[order]
            diff_bits = first_words[1:] ^ first_words[:-1]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[tied] += trailing_zeros >> 3
        tied = tied[diff_bits == 0]
    return np.minimum(lcp, depth)
