import random

import pytest
from tokenizers import Tokenizer

from lakekit.llm.tokens import get_tokenizer_path
from lakekit.session import using_settings


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large inputs."""
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """Return a mapping from document ID to text for the test corpus."""
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps text to token IDs using the `tokenizers` library directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
