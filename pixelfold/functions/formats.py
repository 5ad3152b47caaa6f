"""Expressions that detect a file's image format from its bytes and check for truncation.

Decoders do not reliably detect truncation: given a partial JPEG, they fill the missing pixels with grey.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signatures, markers and 1-based header positions from the JPEG, PNG and BMP specifications, as SQL literals.
JPEG_SIGNATURE = "X'FFD8FF'"
JPEG_START_OF_SCAN = "X'FFDA'"
JPEG_FILL = "X'FFFF'"
JPEG_END = "X'FFD9'"
JPEG_FIRST_SEGMENT_POS = 3
JPEG_MIN_SEGMENT_BYTES = 4
PNG_SIGNATURE = "X'89504E470D0A1A0A'"
PNG_END = "X'49454E44AE426082'"
PNG_COLOUR_TYPE_POS = 26
PNG_GREY = 0
PNG_COLOUR = 2
PNG_GREY_WITH_ALPHA = 4
BMP_SIGNATURE = "X'424D'"
BMP_FILE_SIZE_POS = 3


def _read_uint_be(content: str, position: str | int, n_bytes: int = 1) -> str:
    """Build SQL that reads an unsigned big-endian integer at ``position``, or null past the end of the file."""
    return f"try_cast(conv(hex(substring({content}, {position}, {n_bytes})), 16, 10) AS bigint)"


def _is_complete_jpeg(content: str) -> str:
    """Build SQL that checks for an end marker after the header. One in the header only ends an embedded thumbnail."""
    end_of_header = f"""
        aggregate(
            array_repeat(true, int(length({content}) / {JPEG_MIN_SEGMENT_BYTES})),
            {JPEG_FIRST_SEGMENT_POS},
            (here, step) -> CASE substring({content}, here, 2)
                WHEN {JPEG_START_OF_SCAN} THEN here
                WHEN {JPEG_FILL} THEN here + 1
                ELSE here + 2 + int({_read_uint_be(content, "here + 2", 2)})
            END
        )"""
    # The first two checks short-circuit for nearly every file, which avoids parsing the header.
    return f"""
        endswith({content}, {JPEG_END})
        OR contains({content}, {JPEG_END}) AND contains(substring({content}, {end_of_header}), {JPEG_END})"""


def _is_complete_png(content: str) -> str:
    return f"contains({content}, {PNG_END})"


def _is_complete_bmp(content: str) -> str:
    declared_size = " + ".join(
        f"{256**i} * {_read_uint_be(content, BMP_FILE_SIZE_POS + i)}" for i in range(4)
    )
    return f"{declared_size} <= length({content})"


def detect_format_error(content: str) -> Column:
    """Return ``not_image`` if there is no JPEG, PNG or BMP signature, ``damaged`` if truncated, otherwise null."""
    checks = {
        JPEG_SIGNATURE: _is_complete_jpeg,
        PNG_SIGNATURE: _is_complete_png,
        BMP_SIGNATURE: _is_complete_bmp,
    }
    cases = (
        f"WHEN startswith(`{content}`, {signature}) THEN if({is_complete(f'`{content}`')}, NULL, 'damaged')"
        for signature, is_complete in checks.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 'not_image' END")


def declared_channels(content: str) -> Column:
    """Return a PNG's channel count, which decoding can obscure: 1 (grey), 3 (RGB), 4 (grey with alpha), else null."""
    quoted_col = f"`{content}`"
    colour_type = f"if(startswith({quoted_col}, {PNG_SIGNATURE}), {_read_uint_be(quoted_col, PNG_COLOUR_TYPE_POS)}, NULL)"
    cases = f"WHEN {PNG_GREY} THEN 1 WHEN {PNG_COLOUR} THEN 3 WHEN {PNG_GREY_WITH_ALPHA} THEN 4"
    return F.expr(f"CASE {colour_type} {cases} END")
