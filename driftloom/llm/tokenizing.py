"""Subword tokenization of full texts, using a tokenizer file from the ``tokenizers`` library.

A tokenizer spends nearly all of its time on repeated words. Texts are therefore split at boundaries
that no token can span, and only the pieces missing from a worker's cache are tokenized.
"""

import hashlib
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from driftloom.llm.lexicon import Lexicon
from driftloom.llm.texts import to_byte_strings, to_binary_array, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_PIECE_LENGTH = 40
# Inserting into the lexicon copies all of its ids, so smaller batches are cached in a dict instead.
MIN_CACHE_ADMISSIONS = 1_000

# UTF-8 lead bytes that can start a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
# Excludes apostrophes, hyphens and underscores, which can be part of a word.
_PUNCTUATION = '!"#$%&()*+,./:;<=>?@[]{|}'
_PROBE_TEXT = "".join(f"a{char}b é{char * 3} " for char in _PUNCTUATION)
_PROBE_TEXT += f"{_LETTERS} It's one, two.  Three 3.14 élan,\nNew.\nx\n\nEnd \t of 字 it.. ok:\n (so) "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, read once and broadcast so executors do not need the file."""

    sha256: str
    size: int
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``."""
        content = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
        size = max(Tokenizer.from_buffer(content).get_vocab().values()) + 1
        return cls(
            hashlib.sha256(content).hexdigest(),
            size,
            spark.sparkContext.broadcast(content),
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, offsets = _get_encoder(self).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def unpack(self, serialized: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a binary column into concatenated token ids and per-row offsets."""
        data, offsets = flatten_bytes(serialized)
        return data.view(self.id_type), offsets // self.id_type.itemsize


class _PieceEncoder:
    """Encodes texts as cached pieces, or unsplit if a probe shows that splitting alters the ids."""

    def __init__(self, definition: bytes, id_type: np.dtype) -> None:
        # Each Spark task has one core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._id_type = id_type
        self._forget()

        byte = np.arange(256)
        self._is_visible = (byte > 0x20) & (byte < 0x7F)
        self._is_letter = ((byte | 0x20) >= ord("a")) & ((byte | 0x20) <= ord("z"))
        self._opens_word = self._is_visible | (
            (byte >= 0xC0) & ~np.isin(byte, _WHITESPACE_LEAD_BYTES)
        )
        is_delimiter = np.isin(byte, list(_PUNCTUATION.encode()))
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            self._opens_word[added_token.content.encode()[0]] = False
            is_delimiter[list(added_token.content.encode())] = False
        self._stop_table = is_delimiter.tobytes()

        self._may_cut = True
        self._spelling = self._letter_spelling()
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            self._may_cut, self._spelling = False, {}
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, text_offsets)
        ids, piece_offsets = flatten_bytes(
            self._ids_of(to_binary_array(data, split_offsets))
        )
        offsets = piece_offsets[np.searchsorted(split_offsets, text_offsets)]
        return ids.view(self._id_type), offsets // self._id_type.itemsize

    def _forget(self) -> None:
        self._known: dict[bytes, bytes] = {}
        self._common, self._common_ids = Lexicon(MAX_CACHED_PIECES), pa.array(
            [], pa.large_binary()
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Split before a word's leading space or trailing punctuation, and around lone newlines."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_split = is_boundary.copy()
        is_interior = ~(is_boundary[:-1] | is_boundary[1:])

        def find_interior_positions(matches: np.ndarray) -> np.ndarray:
            return np.flatnonzero(matches & is_interior)

        if self._may_cut:
            spaces = find_interior_positions(data == ord(" "))
            is_split[spaces[self._opens_word[data[spaces + 1]]]] = True
            delimiters = find_interior_positions(
                np.frombuffer(data.tobytes().translate(self._stop_table), bool)
            )
            prev_byte = data[delimiters - 1]
            lead_byte = data[np.maximum(delimiters - 2, 0)]
            # Lead byte 0xC3 covers the accented Latin-1 letters; exclude the multiplication and
            # division signs (U+00D7 and U+00F7), which share it.
            is_accented = (lead_byte == 0xC3) & ((prev_byte | 0x20) != 0xB7)
            is_split[delimiters[self._is_letter[prev_byte] | is_accented]] = True
            newlines = find_interior_positions(data == ord("\n"))
            newlines = newlines[
                self._is_visible[data[newlines - 1]]
                & self._opens_word[data[newlines + 1]]
            ]
            is_split[newlines] = is_split[newlines + 1] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Look up token ids in bulk, then deduplicate the cache misses and resolve each one."""
        indices = self._common.find(pieces)
        miss_positions = np.flatnonzero(indices < 0)
        misses = pieces.take(miss_positions).dictionary_encode()
        indices[miss_positions] = len(self._common_ids) + misses.indices.to_numpy()
        miss_ids = self._ids_of_distinct(misses.dictionary)
        piece_ids = pa.concat_arrays([self._common_ids, miss_ids]).take(indices)
        self._remember(misses.dictionary, miss_ids)
        return piece_ids

    def _ids_of_distinct(self, pieces: pa.Array) -> pa.Array:
        cached_ids = pa.array(
            list(map(self._known.get, to_byte_strings(pieces))), pa.large_binary()
        )
        is_miss = cached_ids.is_null()
        return pc.replace_with_mask(
            cached_ids, is_miss, self._tokenize(pieces.filter(is_miss))
        )

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache pieces in the lexicon, falling back to the dict for those not admitted."""
        is_pending = pc.binary_length(pieces).to_numpy() <= MAX_CACHED_PIECE_LENGTH
        if len(pieces) >= MIN_CACHE_ADMISSIONS:
            admitted = self._common.admit(pieces)
            self._common_ids = pa.concat_arrays([self._common_ids, ids.take(admitted)])
            is_pending[admitted] = False
        free_slots = max(
            MAX_CACHED_PIECES - len(self._common_ids) - len(self._known), 0
        )
        pending = np.flatnonzero(is_pending)[:free_slots]
        entries = zip(
            to_byte_strings(pieces.take(pending)),
            to_byte_strings(ids.take(pending)),
            strict=True,
        )
        self._known.update(entries)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces; plain words go directly to the model at a third of the pipeline cost."""
        texts = pieces.view(pa.large_string())
        is_word = pc.match_substring_regex(texts, f"^{_PLAIN_WORD.pattern}$")
        is_plain = pc.and_(is_word, bool(self._spelling))
        lines = b"\n".join([*to_byte_strings(pieces.filter(is_plain)), b""]).decode()
        words = lines.translate(self._spelling).split("\n")[:-1]
        plain_ids = (
            [token.id for token in tokens]
            for tokens in map(self._model.tokenize, words)
        )

        def encode_with_pipeline(piece: bytes) -> list[int]:
            text = piece.decode("utf-8", "replace")
            return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

        pipeline_ids = map(
            encode_with_pipeline, to_byte_strings(pieces.filter(pc.invert(is_plain)))
        )
        ids = pc.replace_with_mask(pieces, is_plain, self._packed(plain_ids))
        return pc.replace_with_mask(
            ids, pc.invert(is_plain), self._packed(pipeline_ids)
        )

    def _packed(self, id_lists: Iterable[list[int]]) -> pa.Array:
        ids, offsets = [], [0]
        for piece_ids in id_lists:
            ids += piece_ids
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, self._id_type), np.array(offsets))

    def _letter_spelling(self) -> dict[int, str]:
        """Map a leading space and each letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        preserves_words = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str(_LETTERS * 2)) == 1
        )
        if not preserves_words or any(
            _PLAIN_WORD.fullmatch(token.content) for token in added_tokens
        ):
            return {}

        def preprocess(text: str) -> str:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

        space_prefix = preprocess(" a").removesuffix(preprocess("a"))
        letter_map = {letter: preprocess(letter) for letter in _LETTERS}
        # Words are translated in newline-separated batches; map the newline too, because
        # characters missing from the table are slow to translate.
        return str.maketrans({" ": space_prefix, "\n": "\n"} | letter_map)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _PieceEncoder:
    return _PieceEncoder(vocabulary.definition.value, vocabulary.id_type)
