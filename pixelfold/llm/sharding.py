"""Two-pass shuffle of a larger-than-memory corpus into shards with equal row counts.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket and writes it. The concatenated buckets form a uniform random permutation, which is split into
shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelfold import runtime
from pixelfold.llm import corpus
from pixelfold.llm.text import lengths_to_offsets
from pixelfold.sources.tables import read_parquet

RECORD_OVERHEAD = 16
BUCKET_BYTES = 32 * 2**20
# Ensures parallelism on a small corpus without making the output order depend on cluster size.
MIN_BUCKETS = 32
MAX_TASKS = 100_000


def record_size() -> Column:
    """Estimate record size as the UTF-8 byte length of ``text`` (0 if null) plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def write_shards(
    docs: DataFrame,
    output_path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle` to a new path as Parquet partitioned by shard, then read it back."""
    shuffled_df = shuffle(docs, n_shards, seed, bucket_bytes)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_path, compression="zstd")
    return read_parquet(docs.sparkSession, output_path, shuffled_df.schema)


def shuffle(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous index within it, ``slot``.

    Shard sizes differ by at most one row. The order depends on the rows, the seed and ``bucket_bytes``. Rows with null
    or duplicate ids are all kept and placed independently; only in that case can input partitioning affect the order.
    Null text stays null. Existing ``shard`` and ``slot`` columns are overwritten, so the output can be reshuffled.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError("n_shards must be positive and the seed must not be negative")
    keyed_df, key_col = corpus.with_row_keys(docs.drop("shard", "slot"))
    n_buckets = max(MIN_BUCKETS, math.ceil(_total_bytes(keyed_df) / bucket_bytes))
    runtime.check_broadcast_size(8 * n_buckets, "the table of buckets")
    # Pack the input columns into a struct to avoid column name collisions.
    bucketed_df = keyed_df.select(
        F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(n_buckets))
        .cast("int")
        .alias("bucket"),
        F.col(key_col).alias("key"),
        F.struct("*").dropFields(key_col).alias("record"),
    )
    bucket_counts = bucketed_df.groupBy("bucket").count().toArrow()
    bucket_sizes = np.zeros(n_buckets, np.int64)
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    broadcast_offsets = runtime.broadcast(lengths_to_offsets(bucket_sizes))

    def shuffle_bucket(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        offsets = broadcast_offsets.value
        # Input order is nondeterministic, so sort by key first to get the same result on task retries.
        order = np.argsort(rows["key"].to_numpy())[
            fisher_yates(len(rows), np.random.default_rng([seed, bucket]))
        ]
        shards, slots = _assign_shard_slots(
            np.arange(offsets[bucket], offsets[bucket + 1]), int(offsets[-1]), n_shards
        )
        return pa.table(
            {
                "record": rows["record"].take(order),
                "shard": shards.astype(np.int32),
                "slot": slots,
            }
        )

    runtime.ship_package(docs.sparkSession)
    schema = (
        StructType()
        .add("record", bucketed_df.schema["record"].dataType)
        .add("shard", "integer")
        .add("slot", "long")
    )
    buckets = bucketed_df.repartitionById(min(n_buckets, MAX_TASKS), "bucket").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(shuffle_bucket, schema).select(
        "record.*", "slot", "shard"
    )


def fisher_yates(length: int, rng: np.random.Generator) -> list[int]:
    """Return a uniform random permutation by swapping each position with itself or a later one."""
    order = list(range(length))
    for i, j in enumerate(rng.integers(np.arange(length), length).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _assign_shard_slots(
    positions: np.ndarray, n_rows: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = np.arange(n_shards)
    shard_offsets = shard_ids * (n_rows // n_shards) + np.minimum(
        shard_ids, n_rows % n_shards
    )
    shards = np.searchsorted(shard_offsets, positions, "right") - 1
    return shards, positions - shard_offsets[shards]


def _total_bytes(docs: DataFrame) -> int:
    metadata_bytes = F.octet_length(F.to_json(F.struct("*").dropFields("text")))
    return (
        docs.select((record_size() + metadata_bytes).alias("size"))
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )
