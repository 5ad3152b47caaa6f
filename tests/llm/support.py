"""Test helpers for building small synthetic corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join("aeiobdklmn"[int(digit)] for digit in f"{rng.randrange(vocab_size):04}")
        for _ in range(length)
    ]


def make_prose(seed: int, n_sentences: int = 10) -> str:
    """Generate text made of random nine-word sentences."""
    words = random_words(seed, 9 * n_sentences)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, len(words), 9)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
