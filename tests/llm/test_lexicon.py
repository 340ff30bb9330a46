import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from driftloom.llm.lexicon import CHUNK_WORDS, KEY_BYTES, Lexicon

WORD_LISTS = st.lists(
    st.lists(st.sampled_from([b"a", b"\0", b"\xff", b"seven b"]), max_size=5).map(
        b"".join
    )
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 9), st.lists(WORD_LISTS, max_size=3), WORD_LISTS)
def test_lookup_finds_exactly_the_inserted_words(capacity, batches, extra_words):
    lexicon, inserted = Lexicon(capacity), []
    for words in batches:
        inserted += [
            words[index] for index in lexicon.admit(pa.array(words, pa.binary()))
        ]
    assert len(set(inserted)) == len(inserted) <= capacity

    queries = sum(batches, extra_words)
    word_ids = lexicon.find(pa.array([b"skipped", *queries]).slice(1))
    assert word_ids.tolist() == [
        inserted.index(word) if word in inserted else -1 for word in queries
    ]


def test_inserts_most_short_words_and_rejects_long_words():
    words = pa.array(
        ["x" * KEY_BYTES, *(f"w{number}" for number in range(3 * CHUNK_WORDS))]
    )
    lexicon = Lexicon(len(words))
    inserted_indices = lexicon.admit(words)
    assert 0 not in inserted_indices and len(inserted_indices) > 0.8 * len(words)
    word_ids = lexicon.find(words)
    assert word_ids[inserted_indices].tolist() == list(range(len(inserted_indices)))
    assert (word_ids >= 0).sum() == len(inserted_indices)
