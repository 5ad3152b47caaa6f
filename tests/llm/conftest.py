import pyarrow.parquet as pq
import pytest

from pixelfold.llm.secrets.scan import train_filter
from pixelfold.llm.secrets.starter import generate_synthetic_findings
from pixelfold.llm.tokenization import Vocabulary
from tests.llm.support import random_words


@pytest.fixture(scope="session")
def texts(data_dir) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def labels(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/labels.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def secret_filter(spark):
    dictionary = random_words(0, 500)
    return train_filter(generate_synthetic_findings(spark, dictionary), dictionary)
