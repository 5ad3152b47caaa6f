"""Text spans as half-open ranges of code point offsets."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a tag such as ``<EMAIL>``. Overlapping spans are merged and use the first span's tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
