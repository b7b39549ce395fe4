import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """A byte-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def table(spark):
    """Make a DataFrame of a few partitions from rows and a schema."""
    return lambda rows, schema, parts=3: spark.createDataFrame(rows, schema).repartition(parts)
