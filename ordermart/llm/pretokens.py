r"""Byte-level BPE pre-tokenisation without a regular expression.

The pre-tokens are exactly the matches of the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class that also encodes the pattern's lookahead. A small finite automaton
over these classes finds the pre-token boundaries. Its transitions are functions from state to state,
and function composition is associative, so a parallel prefix scan computes all states at once.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from ordermart.llm.arrays import character_offsets, all_unicode_characters

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats the four ASCII information separators as whitespace. Unicode and the pattern don't.
_SEPARATORS = slice(0x1C, 0x20)


class CharClass(IntEnum):
    """Character class. ``LAST_*`` marks whitespace followed by non-whitespace in the same text."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    LAST_WHITE = 4
    LAST_BLANK = 5
    APOSTROPHE_OF_ONE = 6
    APOSTROPHE_OF_TWO = 7


class State(IntEnum):
    """Automaton state, indicating which characters can extend the current pre-token."""

    NOTHING = 0
    ANY_RUN = 1
    LETTERS = 2
    NUMBERS = 3
    OTHERS = 4
    WHITES = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


def _transition(state: State, char_class: CharClass) -> tuple[bool, State]:
    """Return whether the character starts a new pre-token, and the next state."""
    if char_class == CharClass.LETTER and state in (
        State.ONE_LETTER,
        State.TWO_LETTERS,
    ):
        return False, State.NOTHING if state == State.ONE_LETTER else State.ONE_LETTER
    if char_class in (CharClass.APOSTROPHE_OF_ONE, CharClass.APOSTROPHE_OF_TWO):
        if state in (State.ANY_RUN, State.OTHERS):
            return False, State.OTHERS
        return True, (
            State.ONE_LETTER
            if char_class == CharClass.APOSTROPHE_OF_ONE
            else State.TWO_LETTERS
        )
    if char_class == CharClass.WHITE:
        return state != State.WHITES, State.WHITES
    if char_class in (CharClass.LAST_WHITE, CharClass.LAST_BLANK):
        return True, (
            State.NOTHING if char_class == CharClass.LAST_WHITE else State.ANY_RUN
        )
    run_state = {
        CharClass.LETTER: State.LETTERS,
        CharClass.NUMBER: State.NUMBERS,
        CharClass.OTHER: State.OTHERS,
    }[char_class]
    return state not in (run_state, State.ANY_RUN), run_state


class _Automaton(NamedTuple):
    """Lookup tables for the transition functions and all their compositions.

    Function ``k`` is the transition for character class ``k``. Function ``len(CharClass)`` resets
    the state between texts.
    """

    then: np.ndarray
    from_start: np.ndarray
    begins: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    generators = [
        tuple(_transition(state, char_class)[1] for state in State)
        for char_class in CharClass
    ]
    generators.append((State.NOTHING,) * len(State))

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(generators)
    for current in functions:
        functions.extend(
            {compose(current, generator) for generator in generators}.difference(
                functions
            )
        )
    table = np.zeros((256, 256), np.uint8)
    for row, first in enumerate(functions):
        table[row, : len(functions)] = [
            functions.index(compose(first, second)) for second in functions
        ]
    return _Automaton(
        table.ravel(),
        np.array([function[State.NOTHING] for function in functions], np.uint8),
        np.array(
            [
                _transition(state, char_class)[0]
                for state in State
                for char_class in CharClass
            ]
        ),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_unicode_characters()
    char_classes = np.zeros(len(characters), np.uint8)
    predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
    for char_class, predicate in zip(
        (CharClass.LETTER, CharClass.NUMBER, CharClass.WHITE), predicates
    ):
        char_classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    char_classes[_SEPARATORS] = CharClass.OTHER
    return char_classes


def find_pretoken_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each pre-token in concatenated UTF-8 texts, plus the end offset."""
    byte_offsets = character_offsets(data)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    text_ends = np.searchsorted(byte_offsets, text_offsets[text_offsets > 0])
    char_classes = _classify_characters(code_points, text_ends)
    automaton = _build_automaton()
    transitions = char_classes.copy()
    transitions[text_ends - 1] = len(CharClass)
    prev_states = np.roll(
        automaton.from_start.take(_scan(transitions, automaton.then)), 1
    )
    is_start = automaton.begins.take(
        prev_states * np.uint8(len(CharClass)) + char_classes
    )
    return byte_offsets[np.flatnonzero(np.append(is_start, True))]


def _classify_characters(code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    char_classes = _build_char_class_table().take(code_points)
    is_whitespace = char_classes == CharClass.WHITE
    is_run_end = is_whitespace & ~np.roll(is_whitespace, -1)
    is_run_end[text_ends - 1] = False
    run_ends = np.flatnonzero(is_run_end)
    char_classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), CharClass.LAST_BLANK, CharClass.LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        text_ends[np.searchsorted(text_ends, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        char_classes[matches] = (
            CharClass.APOSTROPHE_OF_ONE
            if len(suffix) == 1
            else CharClass.APOSTROPHE_OF_TWO
        )
    return char_classes


def _scan(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan under function composition, in linear work.

    Recursively scans adjacent pairs, then fills in the remaining positions.
    """

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return table.take(first[: len(second)].astype(np.uint16) << 8 | second)

    if len(functions) < 2:
        return functions
    prefixes = functions.copy()
    prefixes[1::2] = _scan(compose(functions[::2], functions[1::2]), table)
    prefixes[2::2] = compose(prefixes[1::2], functions[2::2])
    return prefixes
