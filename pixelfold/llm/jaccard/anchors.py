"""Build the join's initial regions by prefix filtering on each document's rarest shingles.

With shingles ordered by document frequency, two documents with similarity t share a shingle in the first 1 - t fraction
of both sets (Chaudhuri et al., 2006). The first document containing that shingle is its anchor, and both documents are
assigned to the anchor's region. A document with enough unique shingles gets no region, however much boilerplate it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelfold import runtime
from pixelfold.batches import arrow_schema, to_lists
from pixelfold.llm import blocks
from pixelfold.llm.shingles import shingle_sets
from pixelfold.llm.text import iter_keyed_slices, run_offsets, segment_sums

TEXT_BYTES_PER_TASK = 16 * 2**20
# Shingles are counted by signature: a hash prefix this many bits longer than the bit length of the corpus size in
# bytes. Signature collisions make regions slightly larger but never cause false negatives.
SPARE_BITS = 8

# The index has three row types: documents, signatures shared by multiple documents, and their additional postings.
_INDEX_FIELDS = (
    "owner bigint, n_shingles bigint, digest binary, "
    "signature bigint, holders array<bigint>, frequency bigint, anchor bigint"
)


def index_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Build an inverted index with shingle frequencies from ``owner`` and ``text``, in one scan and one shuffle.

    Tasks pre-aggregate each batch of texts, emitting every signature once with its count and first document. The
    remaining postings are hash-partitioned with a per-batch salt to avoid skew on common shingles.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_partitions = max(
        math.ceil(n_bytes / TEXT_BYTES_PER_TASK),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_bits = min(n_bytes.bit_length() + SPARE_BITS, 62)
    shuffle_schema = arrow_schema(f"{blocks.BLOCK_FIELDS}, {_INDEX_FIELDS}")
    index_schema = arrow_schema(_INDEX_FIELDS)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = (
            pair
            for keys, chunk in iter_keyed_slices(batches)
            for pair in zip(keys, shingle_sets(chunk, width))
        )
        for doc_batch in blocks.batch_by_size(docs, lambda doc: len(doc[1]) + 32):
            for columns in _summarize_batch(*zip(*doc_batch), n_bits, n_partitions):
                yield _to_record_batch(columns, shuffle_schema)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_blocks = []
        for batch in batches:
            packed_blocks += batch["block"].drop_null().to_pylist()
            yield batch.select(index_schema.names).filter(batch["block"].is_null())
        if packed_blocks:
            yield _to_record_batch(
                _shared_signatures(*blocks.unpack_blocks(packed_blocks)), index_schema
            )

    # Sort within partitions so that a retried task produces the same batches.
    mapped = runtime.map_batches(
        texts.sortWithinPartitions("owner"),
        combine,
        f"{blocks.BLOCK_FIELDS}, {_INDEX_FIELDS}",
    )
    return runtime.map_batches(
        mapped.repartitionById(n_partitions, "destination"), merge_counts, _INDEX_FIELDS
    )


def documents(index: DataFrame) -> DataFrame:
    """Return ``owner``, ``n_shingles`` and ``digest`` per document. Identical non-empty shingle sets share a digest."""
    return index.where(F.col("owner").isNotNull()).select(
        "owner", "n_shingles", "digest"
    )


def assign_initial_regions(
    index: DataFrame, representatives: DataFrame, percent: int
) -> DataFrame:
    """Return region assignments as ``region``, ``owner``, ``n_shingles``, ``typicality`` and ``most_shared``.

    ``typicality`` is the mean log frequency of the document's shingles. ``most_shared`` counts its shingles from the
    first one with this anchor onward, which is an upper bound on the overlap of any pair this region must find.
    """
    shared = index.where(F.col("anchor").isNotNull())
    additional = index.where(
        F.col("signature").isNotNull() & F.col("anchor").isNull()
    ).select("signature", "holders")
    incomplete = shared.where(F.size("holders") < F.col("frequency")).select(
        "signature", "frequency", "anchor"
    )
    posting_cols = F.explode("holders").alias("owner"), "frequency", "anchor"
    postings = shared.select(*posting_cols).union(
        additional.join(incomplete, "signature").select(*posting_cols)
    )
    shingle_counts = postings.groupBy("owner", "frequency", "anchor").count()
    shingle_counts = shingle_counts.join(
        representatives.select("owner", "n_shingles"), "owner"
    )

    doc_window = Window.partitionBy("owner").orderBy(
        F.desc("frequency"), F.desc("anchor")
    )
    unbounded_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_frequency_sum = F.sum(F.col("count") * F.floor(16 * F.log2("frequency"))).over(
        unbounded_window
    )
    ranked = shingle_counts.select(
        F.col("anchor").alias("region"),
        "owner",
        "n_shingles",
        (log_frequency_sum / F.col("n_shingles")).alias("typicality"),
        F.sum("count")
        .over(doc_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("n_from_here"),
    )
    prefix = ranked.where(100 * F.col("n_from_here") >= percent * F.col("n_shingles"))
    return prefix.groupBy("region", "owner", "n_shingles", "typicality").agg(
        F.max("n_from_here").alias("most_shared")
    )


def _summarize_batch(
    keys: tuple[int, ...], sets: tuple[np.ndarray, ...], n_bits: int, n_tasks: int
) -> Iterator[dict]:
    keys, sizes = np.array(keys), np.array([len(shingles) for shingles in sets])
    digests = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else key.tobytes()
        for key, shingles in zip(keys, sets)
    ]
    yield {
        "destination": blocks.hash_partition(keys, n_tasks),
        "owner": keys,
        "n_shingles": sizes,
        "digest": digests,
    }

    # Deduplicate identical sets, keeping the first. The first occurrence in the corpus is also first in its batch.
    unique_indices = sorted(
        {digest: i for i, digest in reversed(list(enumerate(digests)))}.values()
    )
    signatures, doc_keys = _build_postings(
        keys[unique_indices], [sets[i] for i in unique_indices], n_bits
    )
    offsets = run_offsets(signatures)
    starts, counts = offsets[:-1], np.diff(offsets)
    extra_keys = to_lists(np.delete(doc_keys, starts), counts[counts > 1] - 1)
    signatures = signatures[starts]
    doc_keys = doc_keys[starts]
    packed_blocks = blocks.pack_by_destination(
        signatures // (2**n_bits // n_tasks + 1), signatures, counts, doc_keys
    )
    yield dict(zip(packed_blocks.schema.names, packed_blocks.columns))

    shared = signatures[counts > 1]
    yield {
        "destination": blocks.hash_partition(shared ^ keys[0], n_tasks),
        "signature": shared,
        "holders": extra_keys,
    }


def _build_postings(
    keys: np.ndarray, sets: list[np.ndarray], n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all signatures in ascending order with their document keys, preserving input order for ties.

    Two passes of NumPy's vectorised sort are much faster than a single stable sort.
    """
    signatures = (np.concatenate(sets) >> 64 - n_bits).view(np.int64)
    order = np.argsort(signatures)
    signatures = signatures[order]
    order[1:] |= np.cumsum(signatures[1:] != signatures[:-1]) << 32
    order.sort()
    order &= 0xFFFFFFFF
    return signatures, np.repeat(keys, list(map(len, sets)))[order]


def _shared_signatures(
    signatures: np.ndarray, counts: np.ndarray, doc_keys: np.ndarray
) -> dict:
    order = np.argsort(signatures)
    is_shared = counts > 1
    duplicate_indices = np.flatnonzero(np.diff(signatures[order]) == 0)
    is_shared[order[duplicate_indices]] = is_shared[order[duplicate_indices + 1]] = True
    order = order[is_shared[order]]
    signatures = signatures[order]
    counts = counts[order]
    doc_keys = doc_keys[order]
    offsets = run_offsets(signatures)
    return {
        "signature": signatures[offsets[:-1]],
        "holders": to_lists(doc_keys, np.diff(offsets)),
        "frequency": segment_sums(counts, offsets),
        "anchor": np.minimum.reduceat(doc_keys, offsets[:-1]),
    }


def _to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_pydict(
        {field.name: pa.nulls(n_rows, field.type) for field in schema} | columns, schema
    )
