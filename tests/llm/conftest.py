import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from weekwave.llm.tokenizing import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that calls the tokenizer directly, treating null as an empty string."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def stored_documents(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()
    }


@pytest.fixture(scope="session")
def is_good(data_dir):
    """Map the id of each labelled sample document to its boolean quality label."""
    return {
        row["doc_id"]: row["quality"] == 1
        for row in pq.read_table(Path(data_dir, "labels.parquet")).to_pylist()
    }
