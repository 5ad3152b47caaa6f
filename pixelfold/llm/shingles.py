"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelfold.llm.text import run_offsets, split_words

SHINGLE_WORDS = 5


def shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted, unique 64-bit hashes of each text's shingles of ``shingle_size`` words.

    ASCII letters are lowercased. A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short one still fills a single shingle.
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.bounds[1:], shingle_size), 0
    )
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 29
    starts = words.bounds[:-1] + shingle_size * np.arange(len(texts))
    stops = starts + np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    sorted_hashes = (
        np.sort(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [doc_hashes[run_offsets(doc_hashes)[:-1]] for doc_hashes in sorted_hashes]
