"""The abusive sentences in these tests are synthetic."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pixelfold.llm import queries
from pixelfold.llm.toxicity import grammar, training
from pixelfold.llm.toxicity.lexicon import Lexicon
from pixelfold.llm.toxicity.scoring import Evidence, ToxicityModel, score_toxicity
from tests.llm.support import collect_by_id, documents, get_executed_plan, make_prose

CLAUSE_STATE_MACHINE = grammar.clause_machine()


def strength(text):
    return Evidence.gather(pa.array([text]), Lexicon()).total_strength[0]


@given(st.lists(st.sampled_from(grammar.Symbol)))
def test_composed_transducer_matches_sequential_application(symbols):
    def transduce(machine, inputs):
        state = machine.start
        for symbol, weight in inputs:
            state, output, arc_weight = machine.arcs[state][symbol]
            yield output, weight * arc_weight

    expected = inputs = [(symbol, 1.0) for symbol in symbols]
    for machine in (
        grammar.NEGATION,
        grammar.THREAT,
        grammar.INSULT,
        grammar.REPORTED_SPEECH,
        grammar.TARGET,
    ):
        expected = list(transduce(machine, expected))
    assert list(transduce(CLAUSE_STATE_MACHINE, inputs)) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What an idiot", 1),
        ("You are an IDIOT!!", 2),
        ("You utter moron", 3),
        ("You are not an idiot", 0),
        ("No, you idiot", 2),
        ("It is not raining. Idiot", 1),
        ("Thank you\nidiot", 1),
        ("I’m an idiot", 0.2),
        ("They called the plan stupid", 0.15),
        ("The word “idiot” is rude", 0.15),
        ("I will kill you", 4),
        ("kill yourself", 2),
        ("I will never hurt you", 0),
        ("You should kill the process", 0),
        ("", 0),
    ],
)
def test_scoring_uses_clause_context(text, expected):
    assert strength(text) == pytest.approx(expected)


def test_default_model_works_without_toxic_labels(spark):
    docs = documents(spark, ["You are an idiot.", "You are not an idiot.", None])
    no_toxic_labels = spark.createDataFrame(
        [(0, None), (1, 0)], "doc_id bigint, toxic int"
    )
    assert training.train(docs, no_toxic_labels) == ToxicityModel()
    scored = score_toxicity(docs, ToxicityModel())
    assert [row[2:] for row in scored.collect()] == [
        (1, 1, "you are an idiot"),
        (0, 0, None),
        (0, 0, None),
    ]
    assert "Exchange" not in get_executed_plan(scored)


def test_learned_stem_generalizes_to_unseen_forms_and_respects_negation(spark):
    texts = [
        make_prose(n, 4)
        + (f" Zarg{'xyzw'[n % 4]}{n} and zarg{n}." if n % 5 == 0 else "")
        for n in range(150)
    ]
    model = training.train(
        documents(spark, texts),
        spark.range(150).selectExpr("id AS doc_id", "id % 5 = 0 AS toxic"),
    )
    unseen = [
        f"{make_prose(900, 4)} {ending}"
        for ending in ("Zargish zargling.", "Never zargish, no zargling.", "Zebra.")
    ]
    assert [
        row.predicted
        for row in score_toxicity(documents(spark, unseen), model).collect()
    ] == [1, 0, 0]


def test_held_out_f1_without_label_leakage(spark, data_dir, texts, labels, tmp_path):
    rows = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert {i: row.held_out for i, row in rows.items()} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    outcomes = [
        (rows[label["doc_id"]].predicted, label["toxic"])
        for label in labels
        if rows[label["doc_id"]].held_out
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.8

    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    corrupted_labels = [
        label | {"toxic": 1} if rows[label["doc_id"]].held_out else label
        for label in labels
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_labels), tmp_path / "labels.parquet")
    assert collect_by_id(queries.toxicity_scores(spark, str(tmp_path))) == rows
