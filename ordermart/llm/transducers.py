"""Text deobfuscation with offset mapping back to the source text."""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import cache
from itertools import groupby
from typing import NamedTuple

# Non-Latin letters that resemble Latin ones, and symbols that resemble ASCII punctuation.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁһ", "abekmhopctyxsijdh", strict=True)),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ", strict=True)),
    **dict(zip("αεικνορτυχ", "aeikvoptux", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("。｡", "."),
}
# The digits from 0 to 9 in English, German, Spanish and French.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
# Top-level domains that make a domain plausible even when "at" and "dot" appear as plain words.
COMMON_TLDS = "com org net edu gov info biz io co eu uk de fr es nl br ru"

_DIGITS = {
    name: str(digit) for row in DIGIT_NAMES for digit, name in enumerate(row.split())
}


class Edit(NamedTuple):
    """A range in the rewritten text and the source range it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with ``output(match)``, leaving other text unchanged."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def run(self, source: str) -> tuple[str, list[Edit]]:
        edits, length_delta = [], 0

        def rewrite(match: re.Match) -> str:
            nonlocal length_delta
            replacement = self.output(match)
            if replacement != match[0]:
                start = match.start() + length_delta
                edits.append(Edit(start, start + len(replacement), *match.span()))
                length_delta += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(rewrite, source), edits


class DeobfuscatedText:
    """Deobfuscated text whose ranges can be mapped back to the source."""

    def __init__(self, source: str):
        self.text, self._passes = source, []
        for transducer in _build_transducers():
            self.text, edits = transducer.run(self.text)
            if edits:
                self._passes.append(edits)

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty range to source offsets, including partially covered edits in full."""
        for edits in reversed(self._passes):
            start = _map_to_source_range(edits, start)[0]
            end = _map_to_source_range(edits, end - 1)[1]
        return start, end


def _map_to_source_range(edits: list[Edit], offset: int) -> tuple[int, int]:
    if index := bisect_right(edits, offset, key=lambda edit: edit.start):
        edit = edits[index - 1]
        if offset < edit.end:
            return edit.source_start, edit.source_end
        offset += edit.source_end - edit.end
    return offset, offset + 1


@cache
def _build_transducers() -> tuple[Transducer, ...]:
    return (
        _homoglyph_transducer(),
        _bracketed_symbol_transducer(),
        _spelled_number_transducer(),
        _spelled_email_transducer(),
    )


def _homoglyph_transducer() -> Transducer:
    """Map homoglyphs, styled forms and Unicode digits to ASCII, and strip invisible characters."""
    replacements = dict(HOMOGLYPHS)
    for character in map(chr, range(0x80, sys.maxunicode + 1)):
        category = unicodedata.category(character)
        if category == "Cf":
            replacements[character] = ""
        elif category == "Nd":
            replacements[character] = str(unicodedata.digit(character))
        elif (
            category != "Cn"
            and (normalized := unicodedata.normalize("NFKC", character)).isascii()
        ):
            replacements[character] = normalized
    # Skip accented Latin letters: by far the most common non-ASCII characters, never obfuscation.
    return Transducer(
        re.compile("[^\x00-\x7fÀ-ÿ]"),
        lambda match: replacements.get(match[0], match[0]),
    )


def _bracketed_symbol_transducer() -> Transducer:
    """Replace ``[at]``, ``(dot)``, ``{.}`` etc. and their surrounding spaces with the symbol."""
    pattern = re.compile(
        r"(?=[ (\[{<]) {0,3}[(\[{<] ?(?i:(at|@)|dot|\.) ?[)\]}>] {0,3}"
    )
    return Transducer(pattern, lambda match: "@" if match[1] else ".")


def _spelled_number_transducer() -> Transducer:
    """Normalize runs of three or more digits or digit names, with any leading "plus" or inner "dot"."""
    # Grouping the names by first letter rejects non-matches three times as fast.
    name_patterns = (
        f"[{initial}{initial.upper()}](?i:{'|'.join(name[1:] for name in group)})"
        for initial, group in groupby(sorted(_DIGITS), key=lambda name: name[0])
    )
    digit = rf"(?:{'|'.join(name_patterns)}|[0-9]++)(?!\w)"
    separator = r"(?i: dot | point |[ ,.()-]{1,3})"
    pattern = re.compile(rf"(?<!\w)(?i:plus )?{digit}(?:{separator}{digit}){{2,}}")
    replacements = {**_DIGITS, "plus": "+", "dot": ".", "point": "."}
    word_pattern = re.compile(r"(?:,? )?([^\W\d]+),? ?")
    return Transducer(
        pattern,
        lambda match: word_pattern.sub(
            lambda word: replacements.get(word[1].lower(), word[0]), match[0]
        ),
    )


def _spelled_email_transducer() -> Transducer:
    """Normalize an email's ``@domain`` part written with "at", "dot" or space-padded symbols.

    "At" is also an ordinary word, so it is rewritten only before a plausible domain, and only if a
    dot is also spelled out or the local part is not a plain word: "us at example.com" is unchanged.
    """
    label = "[A-Za-z0-9-]++"
    dot = r"(?:\.|[ _](?i:dot)[ _]| \. )"
    pattern = re.compile(
        rf"(?=[ _@])(@| @ |[ _](?i:at)[ _])({label}(?:{dot}{label})++)(?!@)"
    )
    dot_pattern = re.compile(dot)
    username_pattern = re.compile(r"(?:[A-Za-z][0-9]+|[A-Za-z][._+][A-Za-z0-9]+)\Z")
    tlds = set(COMMON_TLDS.split())

    def rewrite_domain(match: re.Match) -> str:
        labels = dot_pattern.split(match[2])
        domain = ".".join(labels)
        if "@" not in match[1]:
            username_match = username_pattern.search(
                match.string, max(match.start() - 64, 0), match.start()
            )
            is_obfuscated = domain != match[2] or "_" in match[1]
            if labels[-1].lower() not in tlds or not (is_obfuscated or username_match):
                return match[0]
        return f"@{domain}" if labels[-1].isalpha() else match[0]

    return Transducer(pattern, rewrite_domain)
