"""All credentials in these tests are fake and grant no access."""

import base64
import hashlib
import re
import textwrap

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from pixelfold.llm import queries
from pixelfold.llm.secrets import scan
from pixelfold.llm.secrets.findings import Finding, dictionary_coverage, find_candidates
from pixelfold.llm.secrets.forest import Forest, fit_forest
from pixelfold.llm.secrets.starter import LABELLED_FIELDS, generate_synthetic_findings
from tests.llm.support import collect_by_id, documents, get_executed_plan, random_words

HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()


def test_flattened_forest_matches_mllib_predictions(spark):
    features = np.random.default_rng(0).normal(size=(300, 4))
    rows = [(row.tolist(), float(row[0] * row[1] > 0)) for row in features]
    examples = (
        spark.createDataFrame(rows, "features array<double>, label double")
        .coalesce(1)
        .cache()
    )
    model = fit_forest(examples)
    expected = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    ).collect()
    assert Forest.of(spark, model).probabilities(features) == pytest.approx(
        [row.probability[1] for row in expected]
    )


def test_held_out_accuracy(spark, secret_filter):
    held_out = generate_synthetic_findings(
        spark, random_words(0, 500), n_texts=1500, seed=1
    ).collect()
    scores = secret_filter.probabilities([Finding(*row[:4]) for row in held_out])
    assert (
        np.mean(
            [(score >= 0.5) == row.is_secret for score, row in zip(scores, held_out)]
        )
        > 0.95
    )


def test_identical_values_are_classified_by_context(spark, secret_filter):
    benign = [
        f"commit {HEX_DIGEST}",
        f"sha1={HEX_DIGEST}",
        "password=${DB_PASSWORD}",
        'token = "your_token_here"',
    ]
    benign += ["Note: nothing", None]
    secrets = [
        f'api_token = "{HEX_DIGEST}" here',
        "mysql://ann:q7Rk2xV9pLw4@host",
        "password=Tq8#vB2mZ.",
    ]
    redacted = scan.redact_secrets(documents(spark, benign + secrets), secret_filter)
    masked = [
        'api_token = "<SECRET>" here',
        "mysql://ann:<SECRET>@host",
        "password=<SECRET>.",
    ]
    assert [
        row.text for row in redacted.collect()
    ] == benign + masked and "Exchange" not in get_executed_plan(redacted)


def test_pem_key_body_is_fully_redacted_in_any_layout(spark, secret_filter):
    body = textwrap.wrap(
        base64.b64encode(hashlib.shake_128(b"made up").digest(245)).decode(), 64
    )
    begin = ["Our key:", "-----BEGIN RSA PRIVATE KEY-----"]
    end = ["-----END RSA PRIVATE KEY-----", "Thanks"]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0000000000000000", ""]
    blocks = [
        (sep, lines)
        for sep in ("\n", "\r\n", "\n  ", "\\n", " ")
        for lines in (begin, begin + headers)
    ]
    docs = documents(spark, [sep.join(lines + body + end) for sep, lines in blocks])
    for row, (sep, _) in zip(
        scan.redact_secrets(docs, secret_filter).collect(), blocks, strict=True
    ):
        assert row.text.endswith(sep.join(["<SECRET>", *end])) and not any(
            line in row.text for line in body
        )


def test_filter_learns_benign_paths_from_labelled_findings(spark):
    values = [hashlib.sha1(bytes([i])).hexdigest() for i in range(40)]
    rows = [
        (value, "key=", None, path, path == "deploy/a")
        for value in values
        for path in ("deploy/a", "tests/a")
    ]
    labelled = spark.createDataFrame(
        [*rows, (None, None, None, None, True), (HEX_DIGEST, "", "", "", None)],
        LABELLED_FIELDS,
    )
    docs = documents(spark, [f"key={HEX_DIGEST}"] * 2).selectExpr(
        "*", "if(doc_id = 0, 'deploy/b', 'tests/b') AS path"
    )
    findings = scan.find_secrets(docs, scan.train_filter(labelled, []), "path")
    assert [row[1:3] for row in findings.collect()] == [(1, 1), (1, 0)]
    with pytest.raises(ValueError, match="no labelled findings"):
        scan.train_filter(labelled.limit(0), [])


def test_frequent_words_and_dictionary_coverage(spark):
    docs = documents(spark, ["Pear, pear plum figs a a a x1y2", None, "plum. pear"])
    assert scan.frequent_words(docs, 2) == ["pear", "plum"]
    assert dictionary_coverage("xPearPlum1", {"pear", "plum"}) == 0.8


@pytest.mark.parametrize(
    "unit",
    ["=", "a=", "a", ':"', "://a", "-----BEGIN ", "-----BEGIN PRIVATE KEY----- a: b "],
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_candidates(unit * 100_000) == []


def test_query_detects_credentials_without_false_positives(spark, data_dir, texts):
    pattern = re.compile(
        r'(?i:(?<=token = ")|(?<=password=))[0-9a-fA-F]{12,}|AKIA[A-Z0-9]{16}'
    )
    expected = {
        (doc_id, *match.span())
        for doc_id, text in texts.items()
        for match in pattern.finditer(text or "")
    }
    rows = collect_by_id(queries.secret_findings(spark, data_dir))
    assert rows.keys() == texts.keys() and expected
    assert {
        (doc_id, span.start, span.end)
        for doc_id, row in rows.items()
        for span in row.secrets
    } == expected
