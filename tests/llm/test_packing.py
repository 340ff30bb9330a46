import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from driftloom.llm.jobs import BYTE_TOKENIZER, packed_pieces
from driftloom.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from driftloom.llm.tokenizing import Vocabulary
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import edge_case_rows


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, BYTE_TOKENIZER)


def validate_and_sort_pieces(pieces, sequence_length):
    """Assert that the pieces fill the sequences contiguously and return them sorted by position."""
    pieces = sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_documents_can_be_reassembled(odd_docs, vocabulary, plain_ids):
    documents = []
    for piece in validate_and_sort_pieces(
        pack_documents(odd_docs, vocabulary, 1, length=100), 100
    ):
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [
        (row[0], (*plain_ids(BYTE_TOKENIZER, row[1]), 1)) for row in edge_case_rows()
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in documents) == Counter(
        expected
    )
    assert all(n_tokens == len(ids) for _, n_tokens, ids in documents)


def test_packing_is_independent_of_partitioning(odd_docs, vocabulary):
    expected = collect_rows(pack_documents(odd_docs.coalesce(1), vocabulary, 1))
    assert_rows(pack_documents(odd_docs.repartition(5), vocabulary, 1), expected)


def test_empty_table_returns_no_pieces(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary, 1).isEmpty()


@pytest.mark.parametrize(("n_words", "last_size"), [(10, 8), (11, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    table, vocabulary, n_words, last_size
):
    docs = table("doc_id long, text string", [(1, " the" * n_words)])
    sequences = assemble_sequences(
        pack_documents(docs, vocabulary, 1, length=8), 9, length=8
    )
    actual = [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(sequences.collect())
    ]
    token_id = actual[0][0]
    assert actual == [
        [token_id] * 8,
        ([token_id] * (n_words - 8) + [1] + [9] * 8)[:last_size],
    ]


def test_sample_packing_is_lossless_and_groups_similar_documents(
    spark, sample_data, sample_docs, plain_ids
):
    pieces = validate_and_sort_pieces(packed_pieces(spark, sample_data), 2048)
    ids = {
        doc["doc_id"]: [*plain_ids(BYTE_TOKENIZER, doc["text"]), 1]
        for doc in sample_docs
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)

    language_by_id = {doc["doc_id"]: doc["lang"] for doc in sample_docs}
    languages = [language_by_id[piece.doc_id] for piece in pieces if piece.start == 0]
    random_match_rate = sum(
        (count / len(languages)) ** 2 for count in Counter(languages).values()
    )
    assert (
        np.mean([left == right for left, right in pairwise(languages)])
        > random_match_rate + 0.3
    )
