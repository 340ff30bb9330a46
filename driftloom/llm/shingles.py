"""Per-task steps of the Jaccard similarity join: shingling, prefix filtering and tile comparison.

Each shingle is identified by a 64-bit hash. Document frequencies are aggregated on a shorter key,
whose high bits select a bucket and whose low 32 bits are sent through the shuffle. A key collision
only overestimates frequencies, and does so equally in every document, so the shingle ordering stays
globally consistent.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from driftloom.llm.texts import (
    to_byte_strings,
    to_binary_array,
    flatten_bytes,
    dictionary_encode_words,
)
from driftloom.operators.components import find_local_roots

COUNT_SCHEMA = pa.schema(
    {"block": "int32", "bucket": "int32", "keys": "binary", "counts": "binary"}
)
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "n_shingles": "int64",
        "content": "binary",
        "shared": "binary",
        "marks": "binary",
        "prefix": pa.list_(pa.int64()),
    }
)
LINK_SCHEMA = pa.schema({"doc_a": "int64", "doc_b": "int64", "jaccard": "double"})

_KEY_SPAN = 1 << 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking similar documents and pruning candidate pairs.

    Attributes:
        threshold: The minimum Jaccard similarity between shingle sets; compared exactly.
        width: The number of words per shingle.
        orders: The number of global orderings in which a candidate pair must share a prefix token.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = 5
    orders: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.width >= 1 and 1 <= self.orders <= 8):
            raise ValueError(
                "expected a threshold in (0, 1], a positive width and 1 to 8 orders"
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees overlap with any set meeting the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator + 1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes; a short text forms a single shingle."""
    words, word_indices, offsets = dictionary_encode_words(texts)
    word_bytes = to_byte_strings(words)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )
    # Zero-pad each text so shingles never span texts and a short text still fills one shingle.
    padded = np.insert(word_hashes[word_indices], np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = _mix_hash(hashes + padded[shift : shift + len(hashes)])

    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(n_words))
    ends = starts + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts, ends, strict=True)
    )
    return [
        doc_hashes[_first_occurrence_mask(doc_hashes)] for doc_hashes in sorted_hashes
    ]


def count_block(block: pa.Table, config: SimilarityConfig, n_buckets: int) -> pa.Table:
    """Compute each key's document frequency within a block; return one row per bucket."""
    doc_shingles = shingle_sets(block["text"].combine_chunks(), config.width)
    keys, counts = np.unique(
        _keys(np.concatenate(doc_shingles), n_buckets), return_counts=True
    )
    starts = np.flatnonzero(_first_occurrence_mask(keys >> 32))
    offsets = np.append(starts, len(keys))
    columns = [
        np.full(len(starts), block["block"][0].as_py()),
        (keys[starts] >> 32).astype(np.int64),
        to_binary_array(keys.astype(np.uint32), offsets),
        to_binary_array(counts.astype(np.uint32), offsets),
    ]
    return pa.table(columns, schema=COUNT_SCHEMA)


def total_bucket(rows: pa.Table) -> pa.Table:
    """Aggregate a bucket's counts and return each block's keys that occur in multiple documents.

    Each count is replaced by a frequency tier: the bit length of the key's document frequency.
    """
    keys, offsets = _unpack_binary(rows["keys"], np.uint32)
    counts, _ = _unpack_binary(rows["counts"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    doc_freqs = np.bincount(key_indices, counts)[key_indices]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    tiers = np.frexp(doc_freqs[shared_indices])[1].astype(np.uint8)
    tier_columns = [
        to_binary_array(keys[shared_indices], offsets),
        to_binary_array(tiers, offsets),
    ]
    return pa.table([rows["block"], rows["bucket"], *tier_columns], schema=COUNT_SCHEMA)


def profile_block(
    block: pa.Table, key_tiers: pa.Table, config: SimilarityConfig, n_buckets: int
) -> pa.Table:
    """Return each document's shingle count and, if it could have a match, its shared shingles.

    Each global ordering sorts by frequency tier, rarest first, and breaks ties with a different
    hash. Shingles unique to one document sort first in every ordering; a document whose prefix
    contains only those cannot match any other. Bit ``k`` of ``marks`` is set if a shared shingle
    is in the prefix for ordering ``k``, and ``prefix`` lists the shared shingles in the prefix for
    the first ordering.
    """
    key_tiers = key_tiers.sort_by("bucket")
    low_bits, offsets = _unpack_binary(key_tiers["keys"], np.uint32)
    high_bits = np.repeat(
        key_tiers["bucket"].to_numpy().astype(np.uint64) << 32, np.diff(offsets)
    )
    # Append a tier-0 sentinel so that searches past the last key stay in bounds.
    shared_keys = np.append(high_bits | low_bits, ~np.uint64(0))
    shared_tiers = np.append(
        _unpack_binary(key_tiers["counts"], np.uint8)[0], np.uint8(0)
    )

    profiles = []
    doc_shingles = shingle_sets(block["text"].combine_chunks(), config.width)
    for doc_id, hashes in zip(block["doc_id"].to_pylist(), doc_shingles, strict=True):
        profile = {"doc_id": doc_id, "n_shingles": len(hashes)}
        keys = _keys(hashes, n_buckets)
        key_indices = np.searchsorted(shared_keys, keys)
        tiers = shared_tiers[key_indices] * (shared_keys[key_indices] == keys)
        shared, tiers = hashes[tiers > 0], tiers[tiers > 0]
        n_prefix_slots = config.prefix_length(len(hashes)) - (len(hashes) - len(shared))
        if n_prefix_slots > 0 and len(shared) and doc_id is not None:
            prefixes = [
                np.lexsort((_mix_hash(shared ^ _mix_hash(np.uint64([order]))), tiers))[
                    :n_prefix_slots
                ]
                for order in range(config.orders)
            ]
            prefix_flags = np.zeros(len(shared), np.uint8)
            for order, prefix in enumerate(prefixes):
                prefix_flags[prefix] |= 1 << order
            profile |= {
                "content": xxhash.xxh3_128_digest(hashes),
                "shared": shared.tobytes(),
                "marks": prefix_flags.tobytes(),
                "prefix": shared[prefixes[0]].view(np.int64),
            }
        profiles.append(profile)
    return pa.Table.from_pylist(profiles, PROFILE_SCHEMA)


def find_tile_links(
    tile: pa.Table, config: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Find the pairs of left and right documents in a tile that meet the similarity threshold.

    A pair is a candidate if it passes the size filter and shares a prefix token in every ordering.
    Intersections are computed only for documents in a candidate pair. With ``spanning``, return a
    spanning forest instead: one link from each connected component's root to each of its other
    members, with a null similarity.
    """
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    hashes, offsets = _unpack_binary(tile["shared"], np.uint64)
    prefix_flags, _ = _unpack_binary(tile["marks"], np.uint8)
    sort_indices = np.argsort(hashes, kind="stable")
    hashes = hashes[sort_indices]
    prefix_flags = prefix_flags[sort_indices]
    doc_indices = np.repeat(np.arange(len(ids)), np.diff(offsets))[sort_indices]

    numerator, denominator = config.threshold.as_integer_ratio()
    side_mask = np.outer(tile["is_left"].to_numpy(), tile["is_right"].to_numpy())
    size_mask = denominator * np.minimum.outer(
        sizes, sizes
    ) >= numerator * np.maximum.outer(sizes, sizes)
    pairs = np.stack(
        np.nonzero((side_mask | side_mask.T) & size_mask & np.less.outer(ids, ids))
    )
    for order in range(config.orders):
        in_prefix = (prefix_flags & (1 << order)) > 0
        pairs = pairs[
            :,
            _count_shared_tokens(
                pairs, hashes[in_prefix], doc_indices[in_prefix], len(ids)
            )
            > 0,
        ]

    intersection = _count_shared_tokens(pairs, hashes, doc_indices, len(ids))
    union = sizes[pairs].sum(axis=0) - intersection
    is_link = denominator * intersection >= numerator * union
    pairs = pairs[:, is_link]
    jaccard = (intersection / union)[is_link]
    if spanning:
        roots = find_local_roots(len(ids), pairs)
        members = np.flatnonzero(roots != np.arange(len(ids)))
        pairs = np.stack([roots[members], members])
        jaccard = pa.nulls(len(members), pa.float64())
    return pa.table([*ids[pairs], jaccard], schema=LINK_SCHEMA)


def _count_shared_tokens(
    pairs: np.ndarray, tokens: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> np.ndarray:
    """Count the tokens shared by each pair of documents; ``tokens`` must be sorted."""
    is_candidate = np.zeros(n_docs, bool)
    is_candidate[pairs] = True
    tokens = tokens[is_candidate[doc_indices]]
    doc_indices = doc_indices[is_candidate[doc_indices]]
    is_first = _first_occurrence_mask(tokens)
    is_repeated = ~(is_first & np.roll(is_first, -1))
    columns = np.cumsum(is_first[is_repeated]) - 1
    doc_indices = doc_indices[is_repeated]

    shared_counts = np.zeros(pairs.shape[1], np.int64)
    batch_starts = np.flatnonzero(_first_occurrence_mask(columns // _COLUMNS_PER_BATCH))
    for start, end in pairwise([*batch_starts, len(columns)]):
        batch_columns = columns[start:end] % _COLUMNS_PER_BATCH
        incidence = np.zeros((n_docs, batch_columns[-1] + 1), np.float32)
        incidence[doc_indices[start:end], batch_columns] = 1
        shared_counts += (incidence @ incidence.T)[*pairs].astype(np.int64)
    return shared_counts


def _keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return hashes // np.uint64(-(-_KEY_SPAN // n_buckets))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 32)) * _HASH_MULTIPLIER


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
