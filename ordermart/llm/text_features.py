"""Vectorized, case-insensitive feature hashing for text. No vocabulary is required."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from ordermart.llm.arrays import (
    ConcatenatedTexts,
    SliceHasher,
    mark_run_starts,
    all_unicode_characters,
    lower_case,
    find_runs,
    mix_hashes,
)

SENTENCE_ENDS = ".!?\n。！？"
# Word prefixes of these lengths approximate stems in any language that inflects with suffixes.
STEM_LENGTHS = (4, 5, 6, 7)

_SPACE, _WORD, _MARK = range(3)


class Sentences(NamedTuple):
    """Each sentence's text index and code-point range, plus features and their sentence indices."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    feature_sentences: np.ndarray


class _Tokens:
    """Texts tokenized into maximal runs of either alphanumeric or other visible characters."""

    def __init__(self, texts: list[str]):
        self.joined = ConcatenatedTexts.of(texts)
        class_table, lowercase_table = _tables()
        char_classes = class_table.take(self.joined.codes)
        starts, lengths = find_runs(mark_run_starts(char_classes))
        is_token = char_classes[starts] != _SPACE
        self.starts = starts[is_token]
        self.ends = (starts + lengths)[is_token]
        self.is_word = char_classes[self.starts] == _WORD
        self.hash = SliceHasher(lowercase_table.take(self.joined.codes))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    lower = lower_case()
    is_space = pc.utf8_is_space(all_unicode_characters()).to_numpy(zero_copy_only=False)
    char_classes = np.select([is_space, lower > 0], [_SPACE, _WORD], _MARK).astype(
        np.uint8
    )
    return char_classes, np.where(
        lower > 0, lower, np.arange(len(lower), dtype=np.uint32)
    )


def hash_ngrams(texts: list[str], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every token unigram and bigram."""
    tokens = _Tokens(texts)
    text_ids = tokens.joined.owners(tokens.starts)
    unigrams = mix_hashes(tokens.hash(tokens.starts, tokens.ends))
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = mix_hashes(unigrams[:-1] * np.uint64(3) + unigrams[1:])[same_text]
    buckets = (np.concatenate([unigrams, bigrams]) >> 32) * np.uint64(n_buckets) >> 32
    return np.concatenate([text_ids, text_ids[1:][same_text]]), buckets.view(np.int64)


def extract_sentence_features(texts: list[str]) -> Sentences:
    """Extract hashed word and stem features for each sentence that contains a word."""
    tokens = _Tokens(texts)
    starts = tokens.starts[tokens.is_word]
    ends = tokens.ends[tokens.is_word]
    terminators = np.flatnonzero(
        np.isin(tokens.joined.codes, list(map(ord, SENTENCE_ENDS)), kind="sort")
    )
    is_first_word = mark_run_starts(np.searchsorted(terminators, starts))
    sentence_ids, (first_words, n_words) = np.cumsum(is_first_word) - 1, find_runs(
        is_first_word
    )
    features = [mix_hashes(tokens.hash(starts, ends))]
    feature_sentences = [sentence_ids]
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(ends - starts >= length)
        stem_starts = starts[long_enough]
        features.append(
            mix_hashes(tokens.hash(stem_starts, stem_starts + length), salt=length)
        )
        feature_sentences.append(sentence_ids[long_enough])
    text_ids = tokens.joined.owners(starts[first_words])
    text_offsets = tokens.joined.bounds[text_ids]
    return Sentences(
        text_ids,
        starts[first_words] - text_offsets,
        ends[first_words + n_words - 1] - text_offsets,
        np.concatenate(features).view(np.int64),
        np.concatenate(feature_sentences),
    )
