"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelfold.llm import queries
from pixelfold.llm.personal_data import find_spans, redact_personal_data
from tests.llm.support import collect_by_id, documents


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    luhn_terms = (
        digit * 2 - 9 * (digit > 4) if i % 2 else digit
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@.-+ ()01:é٣😀\n",
    "255",
    "256",
    "0001",
    "1.2.",
    "4111 1111 1111 1111",
    "x.org",
    "+49 30 ",
    "555-0100",
]


def find_matches(text):
    candidates = (
        (kind, is_valid, m)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, is_valid, match in candidates
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_span_expansion_matches_full_text_regex_scan(text):
    assert [span for span in find_spans(text) if span.kind in PATTERNS] == find_matches(
        text
    )


def test_query_matches_full_text_regex_scan(spark, data_dir, texts):
    rows = collect_by_id(queries.personal_data_spans(spark, data_dir))
    assert rows.keys() == texts.keys() and any(row.spans for row in rows.values())
    for doc_id, row in rows.items():
        expected = find_matches(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "IBAN: DE89 3704 0044 0532 0130 00.",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("IBAN: DE88 3704 0044 0532 0130 00.", []),
        ("IBAN: BE68 5390 0754 7034 BIC: MADEUPXX", [("iban", "BE68 5390 0754 7034")]),
        (
            "GB82WEST12345698765432, not XGB82WEST12345698765432",
            [("iban", "GB82WEST12345698765432")],
        ),
        ("to josé@example.org.", [("international_email", "josé@example.org")]),
        (
            "müller@example.org",
            [
                ("email", "ller@example.org"),
                ("international_email", "müller@example.org"),
            ],
        ),
        ("请联系ann@example.org获取", [("email", "ann@example.org")]),
        (
            "ask ann.lee [at] example [DOT] org.",
            [("spelled_email", "ann.lee [at] example [DOT] org")],
        ),
        (
            "ann(AT)example.org, or meet (at) 10.30",
            [("spelled_email", "ann(AT)example.org")],
        ),
        ("redis://:p#w@localhost", [("url_login", ":p#w")]),
        ("https://localhost?to=ann@example.org", [("email", "ann@example.org")]),
        ("my SSN is private, ssn 123-45-6789", [("ssn", "123-45-6789")]),
        ("ssn 000-45-6789", []),
        (
            "Account no. 12345678, not discountaccount 87654321",
            [("account", "12345678")],
        ),
        ("tel:030 555 0100", [("local_phone", "030 555 0100")]),
        (
            "ftp://ann:pw@localhost/a and https://localhost/@ann",
            [("url_login", "ann:pw")],
        ),
        ("from 2001:db8::7 at 12:30:45 by face::add", [("ipv6", "2001:db8::7")]),
        (
            "at 12 Old Quince Street, near the street",
            [("street", "12 Old Quince Street")],
        ),
    ],
)
def test_detects_pii_by_format_and_context_keywords(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == expected


@pytest.mark.parametrize(
    "unit",
    ["9", "a", "@", "a@", "+1", ":", "http://", "iban ", "DE00 ", "é@", "a [at] "],
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_spans(unit * 100_000 + "@") == []


def test_redaction_merges_overlaps_and_preserves_nulls(spark):
    rows = collect_by_id(
        redact_personal_data(
            documents(spark, ["😀 to ann@10.0.0.1 or 10.0.0.2.", None, ""])
        )
    )
    assert [rows[doc_id].text for doc_id in range(3)] == [
        "😀 to <EMAIL> or <IP>.",
        None,
        "",
    ]
