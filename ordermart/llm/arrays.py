"""Vectorized NumPy and Arrow helpers for processing batches of text."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The golden ratio as a 64-bit fraction: an odd multiplier with well-mixed bits, as is its top half.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class ConcatenatedTexts(NamedTuple):
    """Code points of newline-terminated texts. Text ``i`` spans the offsets ``bounds[i:i + 2]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> ConcatenatedTexts:
        code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        return cls(code_points, lengths_to_offsets([len(text) + 1 for text in texts]))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``; an oversized item gets its own."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of `unpack_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def all_unicode_characters() -> pa.Array:
    """Return one string per code point, for building lookup tables. Surrogates become U+FFFD."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return binary_array(data, character_offsets(data)).cast(pa.string())


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the final end offset."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


@cache
def lower_case() -> np.ndarray:
    """Return a table mapping each code point to lowercase, or to 0 if it is not alphanumeric."""
    characters = all_unicode_characters()
    lowercased = (
        unpack_binary_array(pc.utf8_lower(pc.utf8_upper(characters)))[0]
        .tobytes()
        .decode()
    )
    is_alnum = pc.utf8_is_alnum(characters).to_numpy(zero_copy_only=False)
    return np.frombuffer(lowercased.encode("utf-32-le"), "<u4") * is_alnum


def rolling_hashes(
    values: np.ndarray, width: int, dtype: type = np.uint32
) -> np.ndarray:
    """Compute an unsigned hash of each sliding window of ``width`` values by repeated doubling."""
    hashes = values.astype(dtype)
    current_width = 1
    bits = np.iinfo(dtype).bits
    multiplier = dtype(_GOLDEN_RATIO_64 >> (64 - bits))
    while True:
        hashes *= multiplier
        hashes ^= hashes >> (bits // 2)
        if current_width == width:
            return hashes
        step = min(current_width, width - current_width)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        current_width += step


def mix_hashes(hashes: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply a salted bit-mixing function to 64-bit values."""
    mixed = (hashes + np.uint64(salt)) * np.uint64(_GOLDEN_RATIO_64)
    return (mixed ^ (mixed >> 32)) * np.uint64(_GOLDEN_RATIO_64)


class SliceHasher:
    """Computes the 64-bit polynomial hash of any slice of an array in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        powers = np.full(size, _GOLDEN_RATIO_64, np.uint64).cumprod()
        self._inverse_powers = np.full(
            size, pow(_GOLDEN_RATIO_64, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(powers * values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
