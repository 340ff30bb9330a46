"""Helpers for passing documents to Python tasks in size-limited blocks and splitting out words."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftloom.session import distribute_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 8 << 20

Columns = Mapping[str, Any]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_columns)


def fingerprint(*names: str) -> Column:
    """Return a 128-bit hash of the named columns; null and the empty string hash differently."""
    column_hashes = (
        F.coalesce(F.md5(F.col(name).cast("string")), F.lit("")) for name in names
    )
    return F.unhex(F.md5(F.concat_ws(",", *column_hashes)))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by row hash."""
    sample_key = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 52)) / (1 << 52)
    return (
        df.where(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def parse_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema for building task output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with at most ``max_bytes`` in ``column``; a larger value gets its own block."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            end_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            end = max(start + 1, int(end_within_limit))
            yield batch.slice(start, end - start)
            start = end


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows without a shuffle; ``ddl`` is the output schema."""
    schema = parse_arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, column, max_bytes):
            yield pa.record_batch(dict(func(block)), schema=schema)

    distribute_package(df.sparkSession)
    return df.mapInArrow(map_partition, ddl)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(values: pa.Array) -> list[bytes]:
    """Convert texts to a list of UTF-8 byte strings via NumPy, which is several times faster."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``values``, split at the given element offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words, and the offsets of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into ASCII-lowercased words and dictionary-encode them.

    Returns:
        The distinct words, the dictionary index of every word, and the offsets of each text.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, from 0 through the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
