import string
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from driftloom.llm import texts
from driftloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from driftloom.llm.tokenizing import MIN_CACHE_ADMISSIONS, Vocabulary, _PieceEncoder
from tests.llm.corpora import words_of

FRAGMENTS = [
    *"  \n\n\t\r.,'aZs1éÉßµª<Σ字  \u0085́\x1c\U0001f600",
    "'ll",
    "<|endoftext|>",
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join), min_size=1
)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_piecewise_encoding_matches_full_text_encoding(spark, plain_ids, name):
    vocabulary = Vocabulary.load(spark, name)

    @settings(max_examples=500, deadline=None, database=None)
    @given(TEXT_LISTS)
    def check(batch):
        ids, offsets = vocabulary.encode(
            pa.array(["skipped", *batch]).slice(1), end_id=7
        )
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [[*plain_ids(name, text), 7] for text in batch]

    check()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_word_is_cached_once_regardless_of_trailing_punctuation(spark, plain_ids, name):
    vocabulary = Vocabulary.load(spark, name)
    encoder = _PieceEncoder(vocabulary.definition.value, vocabulary.id_type)
    encoder.encode(pa.array([" zinc! zinc? zinc%% zinc; zébré. zébré) zébré: end"]))
    cached_pieces = {
        piece.decode() for piece in encoder._known if piece.startswith(b" z")
    }
    assert cached_pieces == {" zinc", " zébré"}

    batch = [
        f"{prefix}{punctuation}{suffix}"
        for prefix in ("", "a", "it's", "É", "ÿ", "×", "÷", "—", "1", "<|endoftext")
        for punctuation in string.punctuation
        for suffix in ("", "s", "'s", ">", "\u0338", "\nx", punctuation + " b")
    ]
    ids, offsets = encoder.encode(pa.array(batch))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [plain_ids(name, text) for text in batch]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_common_pieces_use_vectorized_cache_lookup(spark, plain_ids, name):
    vocabulary = Vocabulary.load(spark, name)
    encoder = _PieceEncoder(vocabulary.definition.value, vocabulary.id_type)
    text = " ".join(
        ["Zinc, élan, incomprehensibilities", *map(str, range(MIN_CACHE_ADMISSIONS))]
    )
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(name, text)
        encoder._model = SimpleNamespace(tokenize=pytest.fail)
    assert b" incomprehensibilities" in encoder._known
    assert len(encoder._known) < MIN_CACHE_ADMISSIONS / 4


def test_falls_back_to_full_text_encoding_when_tokens_span_spaces(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "a b": 1, "end": 2}, "?")).save(
        str(tmp_path / "t.json")
    )
    ids, _ = Vocabulary.load(spark, str(tmp_path / "t.json")).encode(
        pa.array(["a b"]), 2
    )
    assert ids.tolist() == [1, 2]


@settings(max_examples=200, deadline=None, database=None)
@given(TEXT_LISTS)
def test_words_are_split_on_ascii_whitespace_only(batch):
    words, codes, offsets = texts.dictionary_encode_words(
        pa.array(["skipped", *batch]).slice(1)
    )
    actual = [
        words.take(codes[start:end]).to_pylist() for start, end in pairwise(offsets)
    ]
    assert actual == [words_of(text, lower=True) for text in batch]


def test_iter_blocks_splits_by_size_and_preserves_all_rows():
    batch = pa.record_batch({"text": ["ab", "cde", "", "too long", "f"]})
    actual = [
        block["text"].to_pylist()
        for block in texts.iter_blocks([batch, batch[:0]], "text", 5)
    ]
    assert actual == [["ab", "cde", ""], ["too long"], ["f"]]
