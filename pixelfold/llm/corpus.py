"""Shared helpers for document tables: text sanitization, unique row keys, and Bloom-filtered joins."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import runtime, storage
from pixelfold.batches import arrow_schema
from pixelfold.llm.text import slices
from pixelfold.sources.tables import materialize

# Maximum number of 64-bit slots in a Bloom filter. This caps the broadcast size regardless of the key count.
BLOOM_FILTER_SLOTS = 2**21
BLOOM_FILTER_BITS_PER_KEY = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(
        storage.escape_glob(storage.join(data_dir, f"{name}.parquet"))
    )


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_udf(kernel: Callable[..., dict], fields: str) -> Callable[..., Column]:
    """Wrap ``kernel`` in a UDF that returns a struct of ``fields``. The UDF's first argument must be non-null text.

    ``kernel`` receives Arrow arrays with a bounded amount of text and returns a dict of field names to values.
    """
    schema = arrow_schema(fields)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(schema))]
        for row_slice in slices(columns[0]):
            values = kernel(*(column[row_slice] for column in columns))
            results.append(pa.RecordBatch.from_pydict(values, schema).to_struct_array())
        runtime.release_memory()
        return pa.concat_arrays(results)

    return runtime.batch_udf(apply_kernel, fields, evaluate_once=True)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique integer key that increases with ``doc_id``. Return the DataFrame and the key column name.

    ``doc_id`` is used directly unless it has nulls or duplicates. In that case, surrogate keys are assigned in order of
    id (nulls last) and text, and the result is materialized to keep the keys stable across task retries.
    """
    key = unique_column_name(docs, "row_key")
    id_counts = docs.groupBy("doc_id").count()
    if id_counts.where(F.col("doc_id").isNull() | (F.col("count") > 1)).count() == 0:
        return docs.withColumn(key, F.col("doc_id").cast("long")), key
    # Break ties with temporary ids so that the sort can spread many identical rows across partitions.
    sorted_df = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(
        F.asc_nulls_last("doc_id"), "text", key
    )
    return (
        materialize(
            sorted_df.withColumn(key, F.monotonically_increasing_id()),
            "numbered-documents",
        ),
        key,
    )


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every row whose ``key`` is in ``lookup_df`` and false for most other rows.

    Uses a blocked Bloom filter made of built-in functions, so ``df`` is not shuffled. With hundreds of millions of
    keys the filter saturates and flags every row, which affects performance but not correctness.
    """
    slot_col = unique_column_name(df, "filter_slot")
    bits_col = unique_column_name(df, "filter_bits")
    key_hash = F.xxhash64(key)
    key_slot = F.pmod(F.shiftrightunsigned(key_hash, 32), F.lit(BLOOM_FILTER_SLOTS))
    key_mask = F.lit(0).cast("long")
    for i in range(BLOOM_FILTER_BITS_PER_KEY):
        bit_position = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        key_mask = key_mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    bloom_filter = lookup_df.groupBy(key_slot.alias(slot_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    probed = df.join(F.broadcast(bloom_filter), key_slot == F.col(slot_col), "left")
    might_contain = F.col(bits_col).isNotNull() & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return probed.withColumn(flag_col, might_contain).drop(slot_col, bits_col)


def left_join_sparse(docs: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a materialized table that matches a minority of documents. Most unmatched rows skip the shuffle."""
    flag_col = unique_column_name(docs, "may_match")
    flagged = flag_possible_matches(docs, lookup_df, key, flag_col)
    joined = flagged.where(F.col(flag_col)).drop(flag_col).join(lookup_df, key, "left")
    return (
        flagged.where(~F.col(flag_col))
        .drop(flag_col)
        .unionByName(joined, allowMissingColumns=True)
    )


def anti_join_sparse(docs: DataFrame, rejected_keys: DataFrame, key: str) -> DataFrame:
    """Remove documents whose key is in the single-column table ``rejected_keys``, then drop the key column."""
    flag_col = unique_column_name(docs, "is_rejected")
    flagged_keys = materialize(
        rejected_keys.toDF(key).withColumn(flag_col, F.lit(True)), "rejected-documents"
    )
    return (
        left_join_sparse(docs, flagged_keys, key)
        .where(F.col(flag_col).isNull())
        .drop(flag_col, key)
    )
