"""Expressions over slash-separated paths. All comparisons are byte for byte."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_SUFFIX = ".jpg"
SPECIAL_SEGMENTS = ("", ".", "..")
MAX_SEGMENT_BYTES = 255
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def get_segment(path: Column | str, position: int) -> Column:
    """Return the segment at a 1-based position (negative counts from the end), or null if out of range."""
    return F.try_element_at(F.split(path, "/"), F.lit(position))


def parent_name(path: Column | str) -> Column:
    """Return the parent directory name, which is the file's class label, or null for a top-level file."""
    return F.when(
        F.contains(path, F.lit("/")),
        F.substring_index(F.substring_index(path, "/", -2), "/", 1),
    )


def is_under(path: Column | str, *folders: str) -> Column:
    """Check whether a path is under any of ``folders``, at any depth."""
    condition = F.lit(False)
    for folder in folders:
        condition |= F.startswith(
            path, F.lit(folder.rstrip("/") + "/" if folder else "")
        )
    return condition


def is_training(path: Column | str) -> Column:
    return F.contains(path, F.lit("/Training/"))


def is_hidden(path: Column | str) -> Column:
    """Check whether any segment starts with an underscore or a dot."""
    prefixed_path = F.concat(F.lit("/"), path)
    return prefixed_path.contains("/_") | prefixed_path.contains("/.")


def escapes_root(path: Column | str) -> Column:
    """Check for path traversal: an absolute path or ``..`` segment could resolve outside the root directory."""
    return F.startswith(path, F.lit("/")) | F.array_contains(F.split(path, "/"), "..")


def is_canonical(path: Column | str) -> Column:
    """Check whether a path is in its unique canonical form: relative, with no NUL or empty, ``.`` or ``..`` segment."""
    return ~F.arrays_overlap(
        F.split(path, "/"), F.lit(list(SPECIAL_SEGMENTS))
    ) & ~F.contains(path, F.lit("\0"))


def normalize_path(path: Column | str) -> Column:
    """Remove empty and ``.`` segments from a path."""
    return F.array_join(
        F.array_remove(F.array_remove(F.split(path, "/"), ""), "."), "/"
    )


def has_valid_segments(path: Column | str) -> Column:
    """Check whether every segment is within the file name length limit and free of NUL characters."""
    within_limit = F.forall(
        F.split(path, "/"), lambda segment: F.octet_length(segment) <= MAX_SEGMENT_BYTES
    )
    return within_limit & ~F.contains(path, F.lit("\0"))


def _glob_to_regex(glob: str) -> str:
    def translate(match: re.Match) -> str:
        if match["choices"] is not None:
            return (
                "(?:" + "|".join(map(_glob_to_regex, match["choices"].split(","))) + ")"
            )
        if match["members"] is not None:
            return "[" + re.sub("^!", "^", match["members"]) + "]"
        return {"*": ".*", "?": "."}.get(match[0], re.escape(match[0][-1]))

    return re.sub(
        r"(?s)\{(?P<choices>[^{}]*)\}|\[(?P<members>[^\]]+)\]|\\?.", translate, glob
    )


def name_matches(path: Column | str, glob: str) -> Column:
    """Match the file name against a glob such as ``*.{jpg,png}``, using Spark's ``pathGlobFilter`` semantics."""
    return F.regexp_like(
        F.substring_index(path, "/", -1), F.lit(rf"(?s)\A{_glob_to_regex(glob)}\z")
    )


def has_image_suffix(path: Column | str) -> Column:
    return F.endswith(path, F.lit(IMAGE_SUFFIX))


def is_image_name(path: Column | str) -> Column:
    return has_image_suffix(path) & ~is_hidden(path)


def skip_reason(path: Column | str, length: Column | str) -> Column:
    """Return why the image scan skips a file (``hidden``, ``extension`` or ``empty``), or null if it is read."""
    return (
        F.when(is_hidden(path), "hidden")
        .when(~has_image_suffix(path), "extension")
        .when(F.equal_null(length, F.lit(0)), "empty")
    )


def decode_uri(text: Column | str) -> Column:
    """Decode percent-encoded text. Unlike in a query string, ``+`` is treated as a literal."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def decode_uri_strictly(text: Column | str) -> Column:
    """Decode like :func:`decode_uri`, but return null for a malformed escape or invalid UTF-8."""
    is_malformed = F.regexp_like(text, F.lit("%(?![0-9A-Fa-f]{2})"))
    # Invalid bytes decode to the replacement character, so mask any already in the input before checking for it.
    masked = F.regexp_replace(text, f"(?i)%EF%BF%BD|{REPLACEMENT_CHARACTER}", "_")
    return F.when(
        ~is_malformed & ~decode_uri(masked).contains(REPLACEMENT_CHARACTER),
        decode_uri(text),
    )


def parent_folder(path: Column | str) -> Column:
    """Return the path up to and including its last slash, or an empty string for a top-level file."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def ancestor_folders(folder: Column | str) -> Column:
    """Return all directory prefixes, including the root: ``a/b/`` gives ``["", "a/", "a/b/"]``."""
    depth = F.regexp_count(folder, F.lit("/"))
    segments = F.split(folder, "/")
    return F.transform(
        F.sequence(F.lit(0), depth),
        lambda level: F.array_join(
            F.array_append(F.slice(segments, 1, level), ""), "/"
        ),
    )
