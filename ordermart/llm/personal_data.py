"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on a deobfuscated copy that normalises homoglyphs,
spelled-out digits, "at" and "dot" (see `transducers`). Matches in the copy are mapped back to source
offsets. Running time is linear in the length of the text.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.documents import valid_utf8_text
from ordermart.llm.transducers import DeobfuscatedText
from ordermart.llm.workers import sliced_udf

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@(?:[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

Range = tuple[int, int]


class Span(NamedTuple):
    """A PII match in source code point offsets; ``disguised`` if found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[Range]:
    """Yield the ranges of email addresses.

    Scanning backwards from each ``@`` is linear, whereas searching for the local part is quadratic.
    """
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        at_index, end = match.span()
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARS))
        min_start = at_index + 1
        if start < at_index and end > min_start:
            yield start, end
            min_start = end


def _find_ip_addresses(text: str) -> Iterator[Range]:
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Range]:
    for match in _CARD_PATTERN.finditer(text):
        digits = [
            int(character) for character in reversed(match[0]) if character.isdigit()
        ]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if 16 <= len(digits) <= 19 and luhn_sum % 10 == 0:
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Range]:
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.span()


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in the text, ordered by kind (as in `DETECTORS`), then by start."""
    deobfuscated, spans = DeobfuscatedText(text), []
    for kind, detect in DETECTORS.items():
        raw_ranges = list(detect(text))
        matches = [Span(kind, start, end, False) for start, end in raw_ranges]
        for deobfuscated_range in (
            detect(deobfuscated.text) if deobfuscated.text != text else ()
        ):
            start, end = deobfuscated.source_range(*deobfuscated_range)
            index = bisect_left(raw_ranges, end, key=lambda raw_range: raw_range[1])
            if index == len(raw_ranges) or raw_ranges[index][0] > start:
                matches.append(Span(kind, start, end, True))
        spans += sorted(matches)
    return spans


def mask(text: str) -> str:
    """Replace PII with placeholders such as ``<EMAIL>`` and ``<IP>``, merging overlapping spans."""
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mark_pii(docs: DataFrame) -> DataFrame:
    """Add an ``identifiers`` array of `Span` structs, which is empty for null or empty text."""
    find_spans_udf = sliced_udf(docs.sparkSession, _find_spans_batch, _SPANS_SCHEMA)
    return docs.withColumn("identifiers", find_spans_udf(valid_utf8_text()))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Mask all detected PII in the ``text`` column. Null text becomes an empty string."""
    mask_udf = sliced_udf(docs.sparkSession, _mask_batch, "string")
    return docs.withColumn("text", mask_udf(valid_utf8_text()))


def _find_spans_batch(texts: pa.Array) -> list[list[Span]]:
    return list(map(find_spans, texts.to_pylist()))


def _mask_batch(texts: pa.Array) -> list[str]:
    return list(map(mask, texts.to_pylist()))
