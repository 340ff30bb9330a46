"""A hash table for vectorized lookup of a task's frequent words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from driftloom.llm.texts import flatten_bytes

# A key stores a word's bytes, with the length in the last byte.
KEY_BYTES = 16
SLOTS_PER_WORD = 4
# Sized so that the keys for one chunk fit in the CPU cache.
CHUNK_WORDS = 16_384

_MASKS = 0xFF * np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Lexicon:
    """Maps up to ``capacity`` words to sequential ids, starting from 0 in insertion order.

    Arrow would rebuild its hash set for every batch lookup; this table is reused across batches.
    Lookups compare full keys, so there are no false positives. However, words that are too long or
    hash to an occupied slot are not inserted, and the caller needs a fallback for them.
    """

    def __init__(self, capacity: int) -> None:
        self._bits = max(SLOTS_PER_WORD * capacity - 1, 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        self._keys = np.zeros((capacity + 1, 2), np.uint64)
        self._capacity, self._size = capacity, 0

    def admit(self, words: pa.Array) -> np.ndarray:
        """Insert the words that fit, in input order, and return their indices in ``words``."""
        is_inserted = np.zeros(len(words), bool)
        for chunk, keys in _iter_word_keys(words):
            slots = self._slots_of(keys)
            is_short = keys.view(np.uint8)[:, -1] < KEY_BYTES
            candidates = np.flatnonzero(is_short & (self._slots.take(slots) < 0))
            first_per_slot = np.sort(np.unique(slots[candidates], return_index=True)[1])
            insert_indices = candidates[first_per_slot[: self._capacity - self._size]]
            word_ids = self._size + np.arange(len(insert_indices))
            self._slots[slots[insert_indices]], self._keys[word_ids] = (
                word_ids,
                keys[insert_indices],
            )
            self._size += len(insert_indices)
            is_inserted[chunk][insert_indices] = True
        return np.flatnonzero(is_inserted)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the id of each word, or -1 if it is not in the lexicon."""
        word_ids = np.empty(len(words), np.int32)
        for chunk, keys in _iter_word_keys(words):
            candidate_ids = self._slots.take(
                self._slots_of(keys), out=word_ids[chunk], mode="clip"
            )
            is_mismatch = (self._keys.take(candidate_ids, axis=0) != keys).view(
                np.uint16
            ) != 0
            candidate_ids[np.flatnonzero(is_mismatch)] = -1
        return word_ids

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * _HASH_MULTIPLIERS[0] + keys[:, 1] * _HASH_MULTIPLIERS[1]
        return (hashes >> (64 - self._bits)).view(np.int64)


def _iter_word_keys(words: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(words), CHUNK_WORDS):
        data, offsets = flatten_bytes(
            pa.concat_arrays([words.slice(start, CHUNK_WORDS)])
        )
        padded = np.concatenate([data, _MASKS[0]])
        sliding_windows = np.ndarray(
            len(data) + 1, f"V{KEY_BYTES}", padded, strides=(1,)
        )
        keys = sliding_windows[offsets[:-1]].view(np.uint8).reshape(-1, KEY_BYTES)
        lengths = np.minimum(np.diff(offsets), KEY_BYTES)
        keys &= _MASKS.take(lengths, axis=0)
        keys[:, -1] = lengths
        yield slice(start, start + CHUNK_WORDS), keys.view(np.uint64)
