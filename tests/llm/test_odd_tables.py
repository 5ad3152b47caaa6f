"""Edge-case tests for all operators: nulls, very long texts, duplicate rows, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pixelfold import runtime
from pixelfold.llm import (
    decontamination,
    packing,
    personal_data,
    quality,
    sentence_dedup,
    sharding,
)
from pixelfold.llm.jaccard.join import similarity_groups
from pixelfold.llm.language_model import scoring, training
from pixelfold.llm.secrets.scan import find_secrets
from pixelfold.llm.toxicity import training as toxicity_training
from pixelfold.llm.toxicity.scoring import score_toxicity
from pixelfold.sources.tables import materialize
from tests.llm.support import make_prose, make_documents_df

LONG_ID, JUNK_ID = 2**63 - 1, 8
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, make_prose(1)),
    (None, None),
    (4, make_prose(2)),
    (4, make_prose(2)),
    (4, make_prose(3)),
]
ROWS += [(-(2**63), "\x00 😀"), (LONG_ID, make_prose(4, 50_000)), (5, "x" * 100_000)]
CONFLICTING_COLUMNS = "row_key ROW_KEY_ owner bucket cuts result may_match filter_slot is_rejected count words a.b".split()
CONFLICTING_COLUMNS += ["ids", "score", "n_words", "record", "measured"]

OPERATORS = {
    "quality": lambda docs, get_fixture: quality.build_ledger(docs),
    "secrets": lambda docs, get_fixture: find_secrets(
        docs, get_fixture("secret_filter"), "source"
    ),
    "toxicity": lambda docs, get_fixture: score_toxicity(
        docs,
        toxicity_training.train(
            docs, docs.selectExpr("doc_id", "abs(doc_id % 2) AS toxic")
        ),
    ),
    "benchmark": lambda docs, get_fixture: decontamination.contamination_report(
        docs,
        docs.where("doc_id IS NULL").selectExpr("doc_id AS item_id", "text", "words"),
    ),
    "language model": lambda docs, get_fixture: scoring.score(
        docs,
        training.train(docs, runtime.new_temp_location(docs.sparkSession, "model")),
    ),
    "shards": lambda docs, get_fixture: sharding.write_shards(
        docs, runtime.new_temp_location(docs.sparkSession, "shards"), 40
    ),
    "personal data": lambda docs, get_fixture: personal_data.find_personal_data(docs),
    "packing": lambda docs, get_fixture: packing.pack_documents(
        docs, get_fixture("vocabulary")
    ).where("start = 0"),
    "sentences": lambda docs, get_fixture: sentence_dedup.remove_repeated_spans(docs),
    "near copies": lambda docs, get_fixture: similarity_groups(docs),
}


@pytest.fixture(scope="module")
def odd(spark):
    # Intentionally invalid UTF-8 bytes.
    invalid_utf8_df = spark.sql(f"SELECT {JUNK_ID}L, CAST(X'61FF20C3' AS string)")
    null_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")) | null_columns
    return materialize(
        make_documents_df(spark, ROWS)
        .union(invalid_utf8_df)
        .withColumns(extra_columns),
        "odd",
    )


def ids(rows):
    return Counter(row.doc_id for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(odd, request, name):
    result_df = OPERATORS[name](odd, request.getfixturevalue)
    assert ids(result_df.collect()) == ids(odd.select("doc_id").collect())
    empty_result_df = OPERATORS[name](odd.limit(0), request.getfixturevalue)
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([5, 11, 12, 12, 12])))
def test_pipeline_stages(spark, data_dir, odd, number, n_rows):
    name, stage = corpus_pipeline.STAGES[number]
    result_df = stage(spark, odd, data_dir)
    if name == "packing":
        assert result_df.where("start = 0").count() == n_rows
    else:
        assert result_df.dtypes == odd.dtypes
        assert [row[2:] for row in result_df.collect()] == [
            ("mine",) * len(CONFLICTING_COLUMNS) + (None, None)
        ] * n_rows
    assert stage(spark, odd.limit(0), data_dir).collect() == []
