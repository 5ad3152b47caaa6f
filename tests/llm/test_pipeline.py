import hashlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from pixelfold import runtime
from tests.llm.support import collect_by_id, documents, make_prose


def test_pipeline_applies_all_stages_and_leaves_no_text_in_intermediate_files(
    spark, tmp_path, monkeypatch, vocabulary
):
    # Fake credential used only for testing.
    secret = hashlib.sha1(b"made up").hexdigest()
    benchmark_text = make_prose(1, 3)
    texts = [
        make_prose(2, 30).upper(),
        make_prose(2, 30),
        make_prose(2, 30) + " One more.",
        f"{make_prose(3)} {benchmark_text}",
        f'{make_prose(4)} token = "{secret}"',
        make_prose(5),
        None,
    ]
    docs = documents(spark, texts).selectExpr(
        "*", "'en' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, [benchmark_text]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(tmp_path / "shared"))
    pieces = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    intermediate_files = list((tmp_path / "shared").rglob("part-*.parquet"))
    assert intermediate_files and not any(
        "text" in pq.read_schema(file).names for file in intermediate_files
    )
    # The all-caps copy is filtered out before deduplication, so it does not displace the clean copy.
    assert sorted(pieces) == [1, 4, 5]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, piece in pieces.items():
        expected = tokenizer.encode(texts[doc_id].replace(secret, "<SECRET>")).ids
        assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 2]
