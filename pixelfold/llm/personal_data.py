"""Find personal data by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, URL schemes and cue words. At each anchor a small
parser expands to the boundaries of a value and validates it. A parser never reads again what it has consumed, so the
time is linear in the text, and text without anchors costs no Python at all.
"""

from __future__ import annotations

import functools
import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.llm import corpus
from pixelfold.llm.spans import Span, replace_spans

# The order in which kinds are reported.
PII_KINDS = tuple(
    "email ip card phone ipv6 url_login local_phone iban ssn account street international_email spelled_email".split()
)
SPANS_FIELD = "spans array<struct<kind: string, start: bigint, end: bigint>>"

# Anchors. Each also matches in upper case, title case and capitalised form.
URL_SCHEMES = tuple(
    "amqp ftp http https imap ldap mongodb mongodb+srv mysql postgres postgresql redis smtp ssh".split()
)
OBFUSCATED_AT_SIGNS = ("[at]", "(at)", "{at}")
PHONE_KEYWORDS = ("tel:", "tel.", "phone", "telephone", "telefon", "mobile", "fax")
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "konto",
    "compte",
    "cuenta",
    "passport",
    "customer id",
)
SSN_KEYWORDS = ("ssn", "social security")
STREET_SUFFIXES = (" street", " avenue", " road", " boulevard", " lane", " drive")

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Non-ASCII Latin, Greek and Cyrillic letters. Scripts without spaces are excluded: an address has no clear start there.
_NON_ASCII_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x530))))
_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_INTERNATIONAL_LOCAL_PART = _LOCAL_PART | frozenset(_NON_ASCII_LETTERS)
_HEX_AND_COLON = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_INTERNATIONAL_DOMAIN = re.compile(
    rf"[A-Za-z0-9{_NON_ASCII_LETTERS}-]+(?:\.[A-Za-z0-9{_NON_ASCII_LETTERS}-]+)+"
)
_OBFUSCATED_DOMAIN = re.compile(
    r" ?(?:[A-Za-z0-9-]+(?:\.| ?[\[({](?i:dot)[\])}] ?))+[A-Za-z]{2,}"
)
_IBANS = {
    country: re.compile(
        rf"(?<!\w)[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?!\w)"
    )
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}
_IPV4_CANDIDATE = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE_DIGITS = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f:]{6,39}(?![\w:])")
_LOGIN = re.compile(r"(?!@)([^\s/@:?#]{0,256}(?::[^\s/@]{0,256})?)@")
_STREET_NUMBER_AND_NAME = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'.-]*){1,3}$")
_KEYWORD_SUFFIX = r"(?i:\s?(?:number|nummer|no\.?|nr\.?|id))?[\s:=#]{0,4}"


class ParseResult(NamedTuple):
    """The span a parser consumed, and whether it passed validation."""

    start: int
    end: int
    valid: bool


# A parser takes the text, the anchor's start and end offsets, and the end offset of its own previous match.
Parser = Callable[[str, int, int, int], ParseResult | None]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row, in one scan without a shuffle.

    Spans are in code points, end exclusive, ordered by kind as in ``PII_KINDS`` and then by start. Spans of one kind
    never overlap; spans of different kinds may. A null or empty text has no spans. Duplicate rows and rows with a null
    id are reported like any other. Other columns are dropped.
    """
    spans_udf = corpus.text_udf(
        lambda texts: {"spans": [find_spans(text) for text in texts.to_pylist()]},
        SPANS_FIELD,
    )
    return docs.select(
        "doc_id", spans_udf(corpus.sanitize_text())["spans"].alias("spans")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, preserving all rows, columns and nulls."""

    def redact(texts: pa.Array) -> dict:
        return {
            "text": [
                replace_spans(text, find_spans(text)) for text in texts.to_pylist()
            ]
        }

    redacted = corpus.text_udf(redact, "text string")(corpus.sanitize_text())["text"]
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def find_spans(text: str) -> list[Span]:
    """Return the leftmost-longest matches of each kind. Invalid matches are skipped without retrying substrings."""
    spans, consumed = [], dict.fromkeys(PII_KINDS, 0)
    for last_index, (length, parsers) in _build_anchor_automaton().iter(text):
        start = last_index + 1 - length
        for kind, parse in parsers:
            if start >= consumed[kind] and (
                result := parse(text, start, last_index + 1, consumed[kind])
            ):
                consumed[kind] = result.end
                if result.valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _expand_left(
    text: str, start: int, limit: int, allowed_chars: frozenset[str]
) -> int:
    while start > limit and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _parse_email(text: str, start: int, end: int, limit: int) -> ParseResult | None:
    local_start = _expand_left(text, start, limit, _LOCAL_PART)
    domain = _DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end(), True)
        if domain and local_start < start
        else None
    )


def _parse_international_email(
    text: str, start: int, end: int, limit: int
) -> ParseResult | None:
    local_start = _expand_left(text, start, limit, _INTERNATIONAL_LOCAL_PART)
    domain = _INTERNATIONAL_DOMAIN.match(text, end)
    return (
        ParseResult(
            local_start, domain.end(), not text[local_start : domain.end()].isascii()
        )
        if domain and local_start < start
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, limit: int
) -> ParseResult | None:
    """Parse an email address obfuscated to evade scrapers, such as "ann [at] example [dot] org"."""
    local_end = start - text.endswith(" ", limit, start)
    local_start = _expand_left(text, local_end, limit, _INTERNATIONAL_LOCAL_PART)
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end(), True)
        if domain and local_start < local_end
        else None
    )


def _parse_ipv4(text: str, start: int, _end: int, _limit: int) -> ParseResult:
    match = _IPV4_CANDIDATE.match(text, start)
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return ParseResult(
        start,
        match.end(),
        bool(match[1])
        and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, _end: int, _limit: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(match[0])
    return ParseResult(
        start, match.end(), 13 <= len(digits) <= 19 and passes_luhn(digits)
    )


def _parse_phone(text: str, start: int, end: int, _limit: int) -> ParseResult | None:
    match = _PHONE_DIGITS.match(text, end)
    return match and ParseResult(
        start, match.end(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_ipv6(text: str, start: int, _end: int, limit: int) -> ParseResult | None:
    match = _IPV6.match(
        text, _expand_left(text, start, max(limit, start - 4), _HEX_AND_COLON)
    )
    if not match:
        return None
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return ParseResult(*match.span(), False)
    # A match without digits is more likely a scoped name in source code, such as "face::add".
    return ParseResult(*match.span(), bool(_extract_digits(match[0])))


def _parse_url_login(
    text: str, _start: int, end: int, _limit: int
) -> ParseResult | None:
    match = _LOGIN.match(text, end)
    return match and ParseResult(*match.span(1), True)


def _parse_iban(text: str, start: int, _end: int, limit: int) -> ParseResult | None:
    """Parse an IBAN, using the country code before the check digits to determine its length."""
    pattern = _IBANS.get(text[max(limit, start - 2) : start])
    match = pattern and pattern.match(text, start - 2)
    return match and ParseResult(*match.span(), _is_iban(match[0]))


def _parse_street(text: str, start: int, end: int, limit: int) -> ParseResult | None:
    match = _STREET_NUMBER_AND_NAME.search(text, max(limit, start - 80), start)
    return (
        ParseResult(match.start(), end, True)
        if match and not text[end : end + 1].isalnum()
        else None
    )


def _make_keyword_parser(pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for a value that follows a keyword, as in "account no. 12345678"."""
    value_regex = re.compile(rf"{_KEYWORD_SUFFIX}({pattern})(?!\w)")

    def parse(text: str, start: int, end: int, _limit: int) -> ParseResult | None:
        match = (
            None
            if start and text[start - 1].isalnum()
            else value_regex.match(text, end)
        )
        return match and ParseResult(*match.span(1), is_valid(match[1]))

    return parse


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    digits = _extract_digits(value)
    return (
        digits[:3] not in ("000", "666")
        and digits[0] != "9"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


@functools.cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    detectors = {
        "email": ("@", _parse_email),
        "ip": (string.digits, _parse_ipv4),
        "card": (string.digits, _parse_card),
        "phone": ("+", _parse_phone),
        "ipv6": (":", _parse_ipv6),
        "url_login": ([f"{scheme}://" for scheme in URL_SCHEMES], _parse_url_login),
        "local_phone": (
            PHONE_KEYWORDS,
            _make_keyword_parser(
                r"\(?[0-9][ ()./0-9-]{5,20}[0-9]",
                lambda v: 7 <= len(_extract_digits(v)) <= 15,
            ),
        ),
        "iban": (string.digits, _parse_iban),
        "ssn": (
            SSN_KEYWORDS,
            _make_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_ssn),
        ),
        "account": (
            ACCOUNT_KEYWORDS,
            _make_keyword_parser(
                r"[A-Z]{0,3}[0-9][0-9-]{4,22}[0-9]",
                lambda v: len(_extract_digits(v)) >= 6,
            ),
        ),
        "street": (STREET_SUFFIXES, _parse_street),
        "international_email": ("@", _parse_international_email),
        "spelled_email": (OBFUSCATED_AT_SIGNS, _parse_obfuscated_email),
    }
    parsers_by_anchor = defaultdict(list)
    for kind, (anchors, parser) in detectors.items():
        for anchor in anchors:
            for variant in {
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            }:
                parsers_by_anchor[variant].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton
