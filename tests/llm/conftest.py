import os

import pytest

from pyspark.sql import functions as F

# Made-up texts with the oddities that every operator must bear.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (2, "the quick brown fox jumps over the lazy dog near the old river bank today"),
    (3, None),
    (4, ""),
    (5, "   \n\t "),
    (6, "word"),
    (7, "Ünïcödé ßtraße 😀 text with odd spaces and <|endoftext|> inside"),
    (8, "long " * 30000),
    (None, "a row without an id"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents, with further columns whose names the operators use themselves."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    return docs.withColumns({"n": F.lit("x"), "bucket": F.lit(None).cast("int"), "score": F.lit("y"), "start": F.lit(1)})


@pytest.fixture(scope="session")
def none(odd):
    return odd.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
