"""Pack documents into training sequences so that similar documents share a context window.

Each document's token counts are feature-hashed and projected to a few dimensions. Sorting along a
Hilbert curve through that space places similar documents next to each other. The documents are
concatenated in that order and split every ``length`` tokens, so only the final sequence needs
padding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloom.llm.texts import (
    Columns,
    lengths_to_offsets,
    to_binary_array,
    select_id_and_text,
    map_blocks,
    concat_ranges,
)
from driftloom.llm.tokenizing import Vocabulary
from driftloom.operators.prefix_sums import with_prefix_sums
from driftloom.scratch import materialize

HASHED_FEATURES = 512
KEY_BITS = 60

_ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    length: int = 2048,
    *,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and assign each a position in a sequence of ``length`` tokens.

    Each output row covers ``length`` tokens of its document from ``start``, stored in ``ids`` as
    little-endian unsigned 32-bit integers, and begins at ``offset`` in ``sequence_id``.
    ``doc_tokens`` is the document's token count, including the trailing ``eos_id``.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, including those with
    null or duplicate ids. Documents with the same Hilbert key are ordered by id, then by content
    hash; both are part of the range partitioning key, so a large group of duplicates is distributed
    across many tasks. Empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = vocabulary.encode(batch["text"], eos_id)
        bits = KEY_BITS // dimensions
        cells = _project_to_grid(
            token_ids, offsets, vocabulary.size, dimensions, bits, seed
        )
        return {
            "doc_id": batch["doc_id"],
            "curve_key": hilbert_keys(cells, bits),
            "doc_tokens": np.diff(offsets),
            "ids": to_binary_array(token_ids, offsets),
        }

    def split_documents(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = vocabulary.unpack(batch["ids"])
        doc_starts = batch["position"].to_numpy()
        doc_lengths = np.diff(offsets)
        piece_counts = (
            (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
        )
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        sequence_ids = concat_ranges(doc_starts // length, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
        piece_lengths = (
            np.minimum(
                (doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * length
            )
            - piece_starts
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % length,
            "ids": to_binary_array(
                token_ids.astype("<u4"), lengths_to_offsets(piece_lengths)
            ),
        }

    # Sort only keys and sizes, then join the token ids back so they are shuffled just once.
    key_columns = {"row": F.monotonically_increasing_id(), "content": F.xxhash64("ids")}
    encoded = materialize(
        map_blocks(select_id_and_text(docs), encode_batch, _ENCODED_SCHEMA).withColumns(
            key_columns
        )
    )
    sort_keys = ["curve_key", "doc_id", "content"]
    prefix_sums = with_prefix_sums(
        encoded.drop("ids"), sort_keys, {"position": F.col("doc_tokens")}
    )
    positions = prefix_sums.select("row", "position").hint("shuffle_hash")
    positioned_docs = encoded.select("row", "doc_id", "ids").join(positions, "row")
    return map_blocks(positioned_docs, split_documents, _PIECE_SCHEMA, column="ids")


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Concatenate pieces into one row per training sequence.

    ``ids`` is padded to ``length`` unless ``n_tokens`` is a power of two. ``boundaries`` lists
    the start offset of each piece, for masking attention between documents.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.concat(token_ids, padding).alias("ids"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of ``bits``-bit coordinates.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections
    from the coarsest level down, interleave the bits, and decode the result as a Gray code.
    """
    axes = cells.T.astype(np.int64, order="C")
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            bit = (axis >> level) & 1
            keys = (keys << 1) | (bit ^ (keys & 1))
            swap_mask = np.where(bit, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(bit, low_bits_mask, swap_mask)
            axis ^= swap_mask
    return keys


def _project_to_grid(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    vocab_size: int,
    dimensions: int,
    bits: int,
    seed: int,
) -> np.ndarray:
    """Map each document to a grid cell using a random projection of its hashed token counts."""
    rng = np.random.default_rng(seed)
    token_to_feature = rng.integers(HASHED_FEATURES, size=vocab_size)
    directions = rng.standard_normal((HASHED_FEATURES, dimensions))
    n_docs = len(offsets) - 1
    flat_indices = (
        np.repeat(np.arange(n_docs) * HASHED_FEATURES, np.diff(offsets))
        + token_to_feature[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=n_docs * HASHED_FEATURES).reshape(
        n_docs, -1
    )
    # Square roots of relative frequencies have unit norm, so coordinates are about standard normal.
    points = np.sqrt(counts / np.diff(offsets)[:, None]) @ (
        directions - directions.mean(axis=0)
    )
    return ((1 + np.tanh(points)) / 2 * ((1 << bits) - 1)).astype(np.int64)
