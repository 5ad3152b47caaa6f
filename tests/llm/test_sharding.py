import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from pixelfold.llm import queries, sharding
from tests.llm.support import collect_by_id, documents, make_documents_df


def collect_shard_assignments(df):
    return {row.doc_id: (row.shard, row.slot) for row in df.collect()}


def assert_balanced_and_contiguous(rows, n_shards):
    sizes = [
        len(rows) // n_shards + (shard < len(rows) % n_shards)
        for shard in range(n_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_written_shards_contain_each_document_exactly_once(spark, data_dir, texts):
    rows = queries.shuffled_shards(spark, data_dir).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_balanced_and_contiguous(rows, 40)


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, ["some text"] * 2000)
    first = collect_shard_assignments(
        sharding.shuffle(docs, 1, seed=1, bucket_bytes=2000)
    )
    assert first == collect_shard_assignments(
        sharding.shuffle(docs.repartition(5), 1, seed=1, bucket_bytes=2000)
    )
    second = collect_shard_assignments(
        sharding.shuffle(docs, 1, seed=2, bucket_bytes=2000)
    )
    correlations = np.corrcoef(
        [[doc_id, first[doc_id][1], second[doc_id][1]] for doc_id in first],
        rowvar=False,
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.08


def test_fisher_yates_is_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(sharding.fisher_yates(3, rng)) for _ in range(6000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    rows = sharding.shuffle(
        make_documents_df(
            spark, [(7, "again")] * 200 + [(i, "x") for i in range(100, 500)]
        ),
        4,
    ).collect()
    assert_balanced_and_contiguous(rows, 4)
    assert all(
        25 < count < 75
        for count in Counter(row.shard for row in rows if row.doc_id == 7).values()
    )


def test_files_are_sorted_by_slot_and_preserve_all_columns(spark, tmp_path):
    docs = documents(spark, [None, "", *"abcdefgh"] * 30).selectExpr(
        "*", "map('k', doc_id) AS extra", "-1 AS shard"
    )
    written = sharding.write_shards(docs, str(tmp_path / "shards"), 3)
    assert collect_by_id(written.drop("shard", "slot")) == collect_by_id(
        docs.drop("shard")
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"]) == 1).all()
