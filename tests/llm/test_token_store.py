import zlib

import numpy as np
import pytest

from driftloom.llm.jobs import WORD_TOKENIZER, token_store_round_trip
from driftloom.llm.token_store import read_token_store, write_token_store
from driftloom.llm.tokenizing import Vocabulary
from tests.helpers import assert_rows
from tests.llm.corpora import edge_case_rows, generate_text


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, WORD_TOKENIZER)


def expected_documents(plain_ids, rows):
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array([*plain_ids(WORD_TOKENIZER, text), 2], "<u4")
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


def test_edge_case_documents_round_trip(
    spark, odd_docs, vocabulary, plain_ids, tmp_path
):
    write_token_store(odd_docs, str(tmp_path), vocabulary, 2)
    expected = expected_documents(plain_ids, [row[:2] for row in edge_case_rows()])
    assert_rows(read_token_store(spark, str(tmp_path)), expected)


def test_job_reports_expected_checksums_for_sample(
    spark, sample_data, sample_docs, plain_ids
):
    expected = expected_documents(
        plain_ids, [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    )
    checksums = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert_rows(token_store_round_trip(spark, sample_data), checksums)


def test_empty_table_writes_empty_store_that_cannot_be_overwritten(
    spark, no_docs, vocabulary, tmp_path
):
    write_token_store(no_docs, str(tmp_path), vocabulary, 2)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(no_docs, str(tmp_path), vocabulary, 2)


def test_dictionary_improves_compression_of_short_documents(
    spark, sample_data, vocabulary, tmp_path
):
    docs = spark.read.parquet(f"{sample_data}/documents.parquet").filter(
        "length(text) < 1000"
    )

    def measure_compressed_size(name, sample_docs):
        write_token_store(
            docs, str(tmp_path / name), vocabulary, 2, sample_docs=sample_docs
        )
        return sum(
            path.stat().st_size for path in (tmp_path / name).glob("shards/*.bin")
        )

    assert measure_compressed_size("trained", 2000) < 0.9 * measure_compressed_size(
        "plain", 0
    )


def test_dictionary_training_covers_suffixes_of_long_texts(
    table, vocabulary, plain_ids, tmp_path
):
    suffix = generate_text(100, 100)
    docs = table(
        "doc_id long, text string",
        [(n, f"{generate_text(n, 2000)} {suffix}") for n in range(40)],
    )
    write_token_store(docs, str(tmp_path), vocabulary, 2)
    ids = np.array(plain_ids(WORD_TOKENIZER, suffix), vocabulary.id_type)
    dictionary = (tmp_path / "dictionary.zdict").read_bytes()
    assert (
        np.mean([ids[n : n + 8].tobytes() in dictionary for n in range(len(ids) - 8)])
        > 0.5
    )


def test_read_ignores_orphaned_shards_and_validates_dictionary(
    spark, table, vocabulary, tmp_path
):
    docs = table("doc_id long, text string", [(2, "b c"), (1, "a")])
    write_token_store(docs, str(tmp_path), vocabulary, 2)
    # Simulate a partial shard left by a failed task, then a corrupted dictionary.
    (tmp_path / "shards" / "00000000-lost.bin").write_bytes(b"half a frame")
    assert_rows(
        read_token_store(spark, str(tmp_path), "doc_id = 2").drop("ids"), [(2, 2, 3)]
    )
    (tmp_path / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="does not match"):
        read_token_store(spark, str(tmp_path))
