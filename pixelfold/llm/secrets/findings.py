"""Secret candidate detection and feature extraction."""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

from pixelfold.llm.spans import Span

CONTEXT_CHARS = 48
NEIGHBOURS = 3
MIN_WORD, MAX_WORD = 4, 16

# Prefixes of publicly documented credential formats.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "gho_",
    "ghp_",
    "glpat-",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Keywords that indicate a credential, a likely false positive, or a placeholder.
SECRET_KEYWORDS = tuple(
    "apikey auth bearer credential key passphrase passwd password pwd secret token".split()
)
BENIGN_KEYWORDS = tuple(
    "build checksum commit digest etag hash id integrity md sha uuid version".split()
)
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "placeholder",
    "redacted",
    "sample",
    "your",
)
# Path keywords typical of real config files, and of files containing examples or digests.
SETTINGS_PATHS = (
    "config",
    "credentials",
    "deploy",
    "env",
    "prod",
    "secrets",
    "settings",
)
EXAMPLE_PATHS = (
    "docs",
    "example",
    "examples",
    "fixtures",
    "lock",
    "readme",
    "test",
    "tests",
)

# Line separator in a private key block: whitespace, or an escaped newline in a string literal.
_KEY_BLOCK_SEPARATOR = r"(?:\s|\\[rn])"
_KEY_BLOCK = rf"""
    -----BEGIN[ ][A-Z ]{{0,20}}PRIVATE[ ]KEY(?:[ ]BLOCK)?-----{_KEY_BLOCK_SEPARATOR}*
    (?:[A-Za-z-]{{1,20}}:[ ][^\r\n\\]{{0,80}}?[^\s\\]{_KEY_BLOCK_SEPARATOR}+){{0,4}}  # headers such as "Proc-Type: 4,ENCRYPTED"
    (
        [A-Za-z0-9+/=]{{32,}}(?:{_KEY_BLOCK_SEPARATOR}+[A-Za-z0-9+/=]{{16,}})*
        (?:(?:{_KEY_BLOCK_SEPARATOR}+[A-Za-z0-9+/=]{{1,15}}){{1,2}}(?={_KEY_BLOCK_SEPARATOR}*-----END))?  # short last lines
    )
"""

# Ordered by precedence: a match that overlaps an earlier candidate is skipped.
_PATTERNS = {
    "private_key": re.compile(_KEY_BLOCK, re.VERBOSE),
    "url_password": re.compile(r"://[^\s/:@]{1,64}:([^\s/@]{4,128})@"),
    "quoted_value": re.compile(r"""[=:][ \t]{0,8}["']([^\s"']{6,})["']"""),
    "assigned_value": re.compile(
        r"""[=:](?!//)[ \t]{0,8}(?!-----)([\w$<{/+-][^\s"',;&()\[\]=:]{4,}[\w>}]={0,2})"""
    ),
    "token": re.compile(r"([A-Za-z0-9_+/-]{16,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})"),
}
_PLAIN_WORDS = re.compile(r"[A-Za-z][a-z_/-]*|[A-Z_/-]*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHAR_CLASSES = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)


class Finding(NamedTuple):
    """A candidate secret with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str

    @classmethod
    def at(cls, text: str, span: Span, path: str) -> Finding:
        before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
        return cls(
            text[span.start : span.end],
            before,
            text[span.end : span.end + CONTEXT_CHARS],
            path,
        )


def find_candidates(text: str) -> list[Span]:
    """Return non-overlapping candidate spans sorted by start offset, skipping bare tokens that are just plain words."""
    spans, matched_mask = [], bytearray(len(text))
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if (
                not (kind == "token" and _PLAIN_WORDS.fullmatch(match[1]))
                and matched_mask.find(1, start, end) < 0
            ):
                matched_mask[start:end] = b"\x01" * (end - start)
                spans.append(Span(kind, start, end))
    return sorted(spans, key=lambda span: span.start)


def extract_features(finding: Finding, dictionary: Container[str]) -> dict[str, float]:
    value, before, after, path = finding
    classes = value.translate(_CHAR_CLASSES)
    length = max(len(value), 1)
    bigrams = list(itertools.pairwise(classes))
    preceding = _words(before)[-NEIGHBOURS:]
    following = _words(after)[:NEIGHBOURS]
    return {
        "length": len(value),
        "entropy": -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        "digit_share": classes.count("0") / length,
        "upper_share": classes.count("A") / length,
        "symbol_share": 1 - sum(map(classes.count, "aA0")) / length,
        "class_changes": sum(left != right for left, right in bigrams) / length,
        "letter_digit_changes": sum(
            left + right in ("a0", "0a", "A0", "0A") for left, right in bigrams
        )
        / length,
        "runs": sum(
            0 <= ord(right) - ord(left) <= 1
            for left, right in itertools.pairwise(value)
        )
        / length,
        "dictionary_coverage": dictionary_coverage(value, dictionary),
        "known_prefix": value.startswith(KEY_PREFIXES),
        "placeholder": value.startswith(("$", "<", "{"))
        or any(word in value.lower() for word in PLACEHOLDER_WORDS),
        "settings_path": _contains_any(_words(path), SETTINGS_PATHS),
        "example_path": _contains_any(_words(path), EXAMPLE_PATHS),
        "assigned": before.rstrip("\"' \t").endswith(("=", ":")),
        "in_login": before.endswith(":") and after.startswith("@"),
        "secret_cue_adjacent": _contains_any(preceding[-1:], SECRET_KEYWORDS),
        "secret_cue_near": _contains_any(preceding + following, SECRET_KEYWORDS),
        "harmless_cue_adjacent": _contains_any(preceding[-1:], BENIGN_KEYWORDS),
        "harmless_cue_near": _contains_any(preceding + following, BENIGN_KEYWORDS),
    }


def dictionary_coverage(value: str, dictionary: Container[str]) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy longest match."""
    n_covered = 0
    for letters in re.findall(f"[a-z]{{{MIN_WORD},}}", value.lower()):
        start = 0
        while start <= len(letters) - MIN_WORD:
            lengths = range(min(MAX_WORD, len(letters) - start), MIN_WORD - 1, -1)
            match_length = next(
                (
                    length
                    for length in lengths
                    if letters[start : start + length] in dictionary
                ),
                0,
            )
            n_covered, start = n_covered + match_length, start + (match_length or 1)
    return n_covered / max(len(value), 1)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _contains_any(words: list[str], keywords: tuple[str, ...]) -> bool:
    return any(word in keywords for word in words)
