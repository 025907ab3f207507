"""Approximate passage search by q-gram filtering (Rasmussen, Stoye and Myers 2006).

By the q-gram lemma, a passage of ``m`` characters that aligns with at most ``k`` edits preserves at
least ``m + 1 - q (k + 1)`` of its q-grams, and they lie on ``k + 1`` adjacent diagonals. Diagonal
bands overlap by ``k``, so a single band contains them all. Only bands that reach this threshold are
aligned, and the filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ordermart.llm.arrays import (
    ConcatenatedTexts,
    split_by_weight,
    mark_run_starts,
    list_array,
    lower_case,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    rolling_hashes,
)

_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1 << 12
_UNREACHABLE = 1 << 29


@dataclass(frozen=True)
class MatchingConfig:
    """Matching thresholds for detecting benchmark contamination.

    Items are split into passages of ``passage_chars``, one every ``stride`` characters and one at the
    end. A passage matches if a document substring is within edit distance ``max_edits``. A shorter
    item forms a single passage, and its edit budget drops by one for every ``gram_chars`` it falls
    short. Items with a negative budget (by default, under 16 characters) are too short to indicate
    contamination and are skipped.
    """

    passage_chars: int = 64
    stride: int = 16
    max_edits: int = 6
    gram_chars: int = 8

    def __post_init__(self):
        if (
            min(self.stride, self.gram_chars, self.shared_grams) < 1
            or self.max_edits < 0
        ):
            raise ValueError("A passage must hold max_edits + 1 q-grams side by side")

    @property
    def shared_grams(self) -> int:
        """Minimum number of q-grams that a passage shares with any match, by the q-gram lemma."""
        return self.passage_chars + 1 - self.gram_chars * (self.max_edits + 1)

    def edit_budget(self, n_chars):
        return (n_chars + 1 - self.shared_grams) // self.gram_chars - 1


def normalize(texts: list[str]) -> tuple[ConcatenatedTexts, np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of separators between words to a single zero.

    Returns the normalized texts, their end offsets, and each character's offset in its source text.
    """
    source = ConcatenatedTexts.of(texts)
    code_points = lower_case()[source.codes]
    is_word_char = code_points != 0
    positions = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
    offsets = np.searchsorted(positions, source.bounds)
    ends = np.maximum(offsets[1:] - 1, offsets[:-1])
    source_starts = np.repeat(source.bounds[:-1], np.diff(offsets))
    return (
        ConcatenatedTexts(code_points[positions], offsets),
        ends,
        positions - source_starts,
    )


class PassageIndex:
    """Benchmark passages with an inverted index from q-grams to their positions."""

    def __init__(
        self, item_ids: list[int | None], texts: list[str], config: MatchingConfig
    ):
        self.matching = config
        self.item_ids = pa.array(item_ids, pa.int64())
        items, item_ends, _ = normalize(texts)
        self.codes = items.codes
        item_lengths = item_ends - items.bounds[:-1]
        passage_lengths = np.minimum(item_lengths, config.passage_chars)
        budgets = config.edit_budget(passage_lengths)
        self.n_passages = np.where(
            budgets < 0, 0, 1 - (passage_lengths - item_lengths) // config.stride
        )
        self.items = np.repeat(np.arange(len(texts)), self.n_passages)
        offsets = (
            concat_ranges(np.zeros_like(item_lengths), self.n_passages) * config.stride
        )
        self.starts = items.bounds[self.items] + np.minimum(
            offsets, (item_lengths - passage_lengths)[self.items]
        )
        self.ends = self.starts + passage_lengths[self.items]
        self.budgets = budgets[self.items]

        # Hash collisions are rare and only add false-positive hits.
        self.slot_shift = 32 - min(len(self.codes).bit_length() + 4, 24)
        buckets = rolling_hashes(self.codes, config.gram_chars) >> self.slot_shift
        self.positions = np.argsort(buckets, kind="stable")
        bucket_sizes = np.bincount(buckets, minlength=1 << (32 - self.slot_shift))
        self.slot_bounds = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self.filled = bucket_sizes > 0
        self.band_bits = (2 * config.max_edits).bit_length()
        self.band_width = (1 << self.band_bits) + config.max_edits

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list per text, with one entry for each item that has a matching passage."""
        docs, doc_ends, source_offsets = normalize(texts.to_pylist())
        match_batches = [np.empty((5, 0), np.int64)]
        for candidates in self._candidates(docs):
            for offset in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                doc_indices, passages, diagonals = candidates[
                    :, offset : offset + _ALIGNMENT_BATCH_SIZE
                ]
                doc_bounds = docs.bounds[doc_indices], doc_ends[doc_indices]
                edits, starts, ends = self._align(
                    docs.codes, *doc_bounds, passages, diagonals
                )
                is_match = edits <= self.budgets[passages]
                match_batches.append(
                    np.stack([doc_indices, passages, edits, starts, ends])[:, is_match]
                )
        matches = np.concatenate(match_batches, axis=1)
        doc_indices, passages, edits, starts, ends = matches[
            :, np.lexsort(matches[1::-1])
        ]
        items = self.items[passages]
        group_starts = np.flatnonzero(
            mark_run_starts(doc_indices) | mark_run_starts(items)
        )
        item_matches = struct_array(
            item_id=self.item_ids.take(items[group_starts]),
            passages_found=np.add.reduceat(
                mark_run_starts(doc_indices) | mark_run_starts(passages),
                group_starts,
                dtype=int,
            ),
            passages=self.n_passages[items[group_starts]],
            fewest_edits=np.minimum.reduceat(edits, group_starts),
            start=source_offsets[np.minimum.reduceat(starts, group_starts)],
            end=source_offsets[np.maximum.reduceat(ends, group_starts) - 1] + 1,
        )
        return list_array(
            np.bincount(doc_indices[group_starts], minlength=len(texts)), item_matches
        )

    def _candidates(self, docs: ConcatenatedTexts) -> Iterator[np.ndarray]:
        """Yield arrays of (document, passage, lowest diagonal) columns for bands passing the filter."""
        buckets = (
            rolling_hashes(docs.codes, self.matching.gram_chars) >> self.slot_shift
        )
        doc_positions = np.flatnonzero(self.filled[buckets])
        bucket_starts = self.slot_bounds[buckets[doc_positions]]
        counts = self.slot_bounds[buckets[doc_positions] + 1] - bucket_starts
        max_match_length = self.matching.passage_chars + self.matching.max_edits
        for batch in split_by_weight(counts, _HITS_AT_ONCE):
            batch = slice(batch.start, batch.stop + max_match_length)
            item_positions = self.positions[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            yield self._dense_bands(
                docs, np.repeat(doc_positions[batch], counts[batch]), item_positions
            )

    def _dense_bands(
        self,
        docs: ConcatenatedTexts,
        doc_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        config = self.matching
        diagonal_bias = len(self.codes) + self.band_width
        # Pack each hit into an integer that sorts by band, item position, then offset within the band.
        offset_bits = self.band_width.bit_length()
        band_shift = offset_bits + (len(self.codes) + config.passage_chars).bit_length()
        diagonals = doc_positions - item_positions + diagonal_bias
        band_offsets = diagonals & ((1 << self.band_bits) - 1)
        hits = (
            (diagonals >> self.band_bits << band_shift)
            | (item_positions << offset_bits)
            | band_offsets
        )
        prev_band_hits = (
            hits[band_offsets < config.max_edits]
            - (1 << band_shift)
            + (1 << self.band_bits)
        )
        hits = np.sort(np.concatenate([hits, prev_band_hits]))

        last_hits = hits[config.shared_grams - 1 :]
        distances = (last_hits >> offset_bits) - (hits[: len(last_hits)] >> offset_bits)
        dense_indices = np.flatnonzero(
            distances <= config.passage_chars - config.gram_chars
        )
        hits = hits[dense_indices]
        distances = distances[dense_indices]
        min_diagonals = (hits >> band_shift << self.band_bits) - diagonal_bias
        first_gram = (hits & ((1 << band_shift) - 1)) >> offset_bits
        doc_indices = docs.owners(
            min_diagonals + (hits & ((1 << offset_bits) - 1)) + first_gram
        )
        first_passage = np.searchsorted(
            self.ends, first_gram + distances + config.gram_chars
        )
        counts = np.maximum(
            np.searchsorted(self.starts, first_gram, "right") - first_passage, 0
        )
        counts *= (
            mark_run_starts(min_diagonals)
            | mark_run_starts(doc_indices)
            | mark_run_starts(first_passage)
            | mark_run_starts(counts)
        )
        candidates = np.stack(
            [
                doc_indices.repeat(counts),
                concat_ranges(first_passage, counts),
                min_diagonals.repeat(counts),
            ]
        )
        candidates = candidates[:, np.lexsort(candidates)]
        return candidates[
            :, np.any([mark_run_starts(row) for row in candidates], axis=0)
        ]

    def _align(
        self,
        code_points: np.ndarray,
        doc_starts: np.ndarray,
        doc_ends: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edit distance, start and end of each full passage's best banded alignment.

        Each DP cell stores ``edits * width`` plus the band offset at which its alignment started.
        """
        width = self.band_width
        max_length = self.matching.passage_chars
        starts = self.starts[passages]
        lengths = (self.ends - self.starts)[passages]
        band_starts = starts + diagonals
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        doc_positions = band_starts + np.arange(max_length + width)[:, None]
        boundary_penalty = (
            (doc_positions < doc_starts) | (doc_positions > doc_ends)
        ) * np.int32(_UNREACHABLE)
        text = code_points.take(doc_positions, mode="clip")
        patterns = sliding_window_view(np.pad(self.codes, (0, max_length)), max_length)[
            starts
        ].T
        costs = np.maximum(band_offsets, boundary_penalty[:width])
        final_costs = costs.copy()
        for row in range(1, int(lengths.max()) + 1):
            prev_costs = costs
            costs = prev_costs + (
                text[row - 1 : row - 1 + width] != patterns[row - 1]
            ) * np.int32(width)
            np.minimum(costs[:-1], prev_costs[1:] + width, out=costs[:-1])
            costs = (
                np.minimum.accumulate(costs - band_offsets * width)
                + band_offsets * width
            )
            np.maximum(costs, boundary_penalty[row : row + width], out=costs)
            np.copyto(final_costs, costs, where=lengths == row)
        edits, start_offsets = np.divmod(final_costs.min(axis=0), width)
        return (
            edits,
            band_starts + start_offsets,
            band_starts + lengths + final_costs.argmin(axis=0),
        )
