import os
import random

import pyarrow.parquet as pq
import pytest

from hearthlake.llm.vocabulary import read_ranks
from tests.llm.support import CLASHING_NAMES


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer vocabularies."
        )
    return read_ranks()


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the rows of the `documents` table, keyed by `doc_id`."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return {doc_id: row["text"] for doc_id, row in corpus.items()}


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that adds the operators' internal column names, to expose name collisions."""

    def create_df(rows, schema="doc_id long, text string"):
        df = spark.createDataFrame(list(rows), schema).coalesce(2)
        return df.selectExpr(
            "*",
            *(
                f"'mine' AS `{name}`"
                for name in CLASHING_NAMES
                if name not in df.columns
            ),
        )

    return create_df
