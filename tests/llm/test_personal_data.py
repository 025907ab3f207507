"""Test detection of plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest

from ordermart.llm import jobs
from ordermart.llm.personal_data import find_spans, mark_pii, mask, mask_pii
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_supplied_table
from tests.support import assert_rows_equal, require_supplied_data_dir

TEST_CARD_NUMBER = "4111 1111 1111 1111"


def passes_luhn(digits):
    weighted_digits = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(weighted_digits))) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def find_pii_spans_reference(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_plain_pii_spans_equal_leftmost_regex_matches():
    rng = random.Random(16)
    fragments = [
        *"@@....+-( )_aé٣",
        "b.c",
        "1",
        "007",
        "255",
        "256",
        "1.2.",
        "+1 55",
        "4111",
        TEST_CARD_NUMBER,
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        assert [
            span[:3] for span in find_spans(text) if not span.disguised
        ] == find_pii_spans_reference(text)
        seen_kinds.update(span[0] for span in find_pii_spans_reference(text))
    assert seen_kinds == REFERENCE_PII_RULES.keys()


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo(dot)doe(AT)mail{.}example.org"),
        ("email", "jo at example dot com"),
        ("email", "JO AT MAIL DOT EXAMPLE DOT COM"),
        ("email", "jo.doe at example.com"),
        ("email", "jo @ example . com"),
        ("email", "jo_at_example_dot_net"),
        ("email", "j\u043e＠ex\u0430mple。c\u200bom"),
        ("ip", "１９２．０．２．１"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot 2 dot one"),
        ("card", "four one one one " + "1111-" * 2 + "One ONE one one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("card", "4111\u200b1111\u00a01111–𝟏𝟏𝟏𝟏"),
        ("phone", "plus one five five five, five five five, zero one nine nine"),
        ("phone", "+49 drei null 555 fünf eins zwei"),
        ("phone", "＋1 (555) 555‑0199"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "ﬁrst\u200b 😀 [at] one two three; "
    text = f"{prefix}{disguise}; the end"
    assert find_spans(text) == [(kind, len(prefix), len(prefix) + len(disguise), True)]
    assert mask(text) == f"{prefix}<{kind.upper()}>; the end"


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at home. Come at nine, or at one.",
        "Visit us at example.com today",
        "Look at the dot on the map",
        "one two three four, someone at sixteen.thirty",
        "Version 1.2.3 costs 4111 1111 1111 1112",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_spans(text) == []


def test_plain_pii_next_to_obfuscated_pii_is_reported_once():
    text = "\u200bWrite at jo.7@example.com or jo[at]example.org, at 192.0.2.1"
    actual = [
        (text[span.start : span.end], span.disguised) for span in find_spans(text)
    ]
    assert actual == [
        ("jo.7@example.com", False),
        ("jo[at]example.org", True),
        ("192.0.2.1", False),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@", "a@", "+1", " ", "one ", "_at_a", "a.", "１"]
)
def test_runs_in_linear_time_on_repetitive_text(unit):
    find_spans("")
    start_time = time.process_time()
    find_spans(" at " + unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_marks_and_masks_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (None, long_text + TEST_CARD_NUMBER),
        (7, "a@b.c"),
        (7, "a@b.c"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = create_documents_df(spark, rows)
    counts = mark_pii(docs).selectExpr("doc_id", "size(identifiers)")
    assert_rows_equal(
        counts,
        [
            (doc_id, len(find_pii_spans_reference((text or "")[-99:])))
            for doc_id, text in rows
        ],
    )
    expected = [
        (None, f"{long_text}<CARD>"),
        *[(7, "<EMAIL>")] * 2,
        *((doc_id, text or "") for doc_id, text in rows[3:]),
    ]
    assert_rows_equal(mask_pii(docs), expected)


def test_job_matches_regex_reference(spark):
    def build_expected_row(doc_id, text):
        spans = find_pii_spans_reference(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    doc_rows = (
        read_supplied_table(spark, "documents", "sf0.01")
        .select("doc_id", "text")
        .collect()
    )
    result = jobs.personal_data_counts(spark, require_supplied_data_dir("sf0.01"))
    assert_rows_equal(result, [build_expected_row(*row) for row in doc_rows])
