import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import DOCUMENT_SCHEMA, edge_case_rows


@pytest.fixture(scope="package", autouse=True)
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(table):
    return table(DOCUMENT_SCHEMA, edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_docs(sample_data):
    """Return the sample documents as dictionaries."""
    return pq.read_table(f"{sample_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="package")
def plain_ids(tokenizer_folder):
    """Return a reference encoder that gets token IDs directly from the ``tokenizers`` library."""
    files = tokenizer_folder.glob("*.json")
    tokenizers = {path.name: Tokenizer.from_file(str(path)) for path in files}
    return (
        lambda name, text: tokenizers[name]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
