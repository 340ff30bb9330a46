"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

A store is a directory::

    dictionary.zdict   the dictionary, trained on serialized id arrays
    shards/*.bin       one zstandard frame per document, in ascending doc_id order
    index/             Parquet: doc_id, start, n_tokens, shard, byte_offset, n_bytes
    manifest.json      id type, end id, and the hashes of the dictionary and the tokenizer

Reading a document takes one seek and one frame. The dictionary improves compression of short
documents, which have little context of their own. Each task attempt writes uniquely named shards,
and the index references only those from attempts that Spark committed. The manifest is written
last.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.llm.texts import (
    BLOCK_BYTES,
    parse_arrow_schema,
    iter_blocks,
    bounded_sample,
    lengths_to_offsets,
    to_binary_array,
    select_id_and_text,
    map_blocks,
)
from driftloom.llm.tokenizing import Vocabulary
from driftloom.operators.prefix_sums import with_prefix_sums
from driftloom.scratch import resolve_hadoop_path, materialize
from driftloom.session import distribute_package

# Sampled documents' token ids are split into slices of this size, each equally likely to be used
# for dictionary training.
SLICE_BYTES = 4096

_INDEX_SCHEMA = (
    "doc_id long, n_tokens long, shard string, byte_offset long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to decode a store and detect a mismatched dictionary."""

    id_type: str
    end_id: int
    dictionary_sha256: str
    tokenizer_sha256: str


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    sample_docs: int = 2000,
    sample_bytes: int = 16 << 20,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
) -> Manifest:
    """Tokenize each text in full, append ``end_id`` and write a new store at ``path``.

    A null or empty text is stored as just the end id. Rows are not deduplicated: rows with the
    same ``doc_id`` are stored consecutively, sorted by text, and null ids sort first. Empty input
    produces an empty store. The dictionary is trained on at most ``sample_bytes`` of token ids,
    sampled from any position in at most ``sample_docs`` distinct documents, and is left empty if
    there is too little training data; it affects only file size.

    Raises:
        FileExistsError: If ``path`` is not empty; existing data is never overwritten.
    """
    spark = docs.sparkSession
    uri = _qualify_path(spark, path)
    file_system, root = _resolve_file_system(uri)
    if file_system.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{path} is not empty")
    file_system.create_dir(f"{root}/shards")

    texts_df = select_id_and_text(docs)
    slices = _sample_slices(texts_df, vocabulary, end_id, sample_docs, sample_bytes)
    dictionary = _train_dictionary(slices, dictionary_bytes)
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    index_df = materialize(
        _write_shards(sorted_df, uri, vocabulary, end_id, dictionary, level)
    )
    sort_keys = ["doc_id", "shard", "byte_offset"]
    with_prefix_sums(index_df, sort_keys, {"start": F.col("n_tokens")}).write.parquet(
        f"{uri}/index"
    )

    digest = hashlib.sha256(dictionary).hexdigest()
    manifest = Manifest(vocabulary.id_type.str, end_id, digest, vocabulary.sha256)
    with file_system.open_output_stream(f"{root}/dictionary.zdict") as out:
        out.write(dictionary)
    with file_system.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(asdict(manifest), indent=2).encode())
    return manifest


def read_token_store(
    spark: SparkSession, path: str, predicate: str = "true"
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for the documents in a store.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the document's global
    token offset. ``predicate`` is a SQL filter on the index; only matching frames are read.

    Raises:
        ValueError: If the dictionary does not match the checksum in the manifest.
    """
    uri = _qualify_path(spark, path)
    manifest = Manifest(**json.loads(_read_file(f"{uri}/manifest.json")))
    dictionary = _read_file(f"{uri}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(f"the dictionary of {path} does not match its manifest")
    schema = parse_arrow_schema(_DOCUMENT_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        rows, buffered_bytes = [], 0
        for entry, frame in _read_frames(uri, batches):
            ids = np.frombuffer(codec.decompress(frame), manifest.id_type).astype("<u4")
            rows.append({**entry, "n_tokens": len(ids), "ids": ids.tobytes()})
            buffered_bytes += ids.nbytes + 512
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    distribute_package(spark)
    return (
        spark.read.parquet(f"{uri}/index")
        .filter(predicate)
        .mapInArrow(decode_partition, _DOCUMENT_SCHEMA)
    )


def _sample_slices(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sample_docs: int,
    sample_bytes: int,
) -> list[bytes]:
    def encode_and_slice(block: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, offsets = vocabulary.encode(block["text"], end_id)
        starts = [
            np.arange(0, length, SLICE_BYTES // ids.itemsize)
            for length in np.diff(offsets)
        ]
        slice_offsets = np.concatenate([*map(np.add, offsets, starts), offsets[-1:]])
        return {
            "ids": to_binary_array(ids, slice_offsets),
            "place": pa.array(np.concatenate(starts)),
        }

    # Sample only the hashes to avoid collecting the full texts in a single task.
    hashed_df = texts_df.select("text", F.xxhash64("doc_id", "text").alias("hash"))
    sampled_hashes_df = bounded_sample(hashed_df.select("hash"), sample_docs)
    sample_df = hashed_df.join(F.broadcast(sampled_hashes_df), "hash", "left_semi")
    slices_df = map_blocks(sample_df, encode_and_slice, "ids binary, place long")
    training_df = slices_df.orderBy(F.xxhash64("ids", "place")).limit(
        sample_bytes // SLICE_BYTES
    )
    return sorted(bytes(row.ids) for row in training_df.collect())


def _train_dictionary(slices: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, slices, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shards(
    sorted_df: DataFrame,
    uri: str,
    vocabulary: Vocabulary,
    end_id: int,
    dictionary: bytes,
    level: int,
) -> DataFrame:
    """Write each partition as one shard, and return the index entries of its documents."""
    schema = parse_arrow_schema(_INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, root = _resolve_file_system(uri)
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        codec = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        with file_system.open_output_stream(f"{root}/shards/{shard}") as out:
            for block in iter_blocks(chain([first_batch], batches), "text"):
                ids, token_offsets = vocabulary.encode(block["text"], end_id)
                frames = [
                    codec.compress(ids[start:end])
                    for start, end in pairwise(token_offsets)
                ]
                byte_offsets = out.tell() + lengths_to_offsets(
                    np.array([len(frame) for frame in frames])
                )
                out.write(b"".join(frames))
                location_columns = [
                    [shard] * len(frames),
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                ]
                yield pa.record_batch(
                    [block["doc_id"], np.diff(token_offsets), *location_columns],
                    schema=schema,
                )

    distribute_package(sorted_df.sparkSession)
    return sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA)


def _read_frames(
    uri: str, index_batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, bytes]]:
    file_system, root = _resolve_file_system(uri)
    entries = chain.from_iterable(batch.to_pylist() for batch in index_batches)
    for shard, group in groupby(entries, lambda entry: entry["shard"]):
        with file_system.open_input_file(f"{root}/shards/{shard}") as source:
            for entry in group:
                yield entry, source.read_at(entry["n_bytes"], entry["byte_offset"])


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _read_file(uri: str) -> bytes:
    file_system, path = _resolve_file_system(uri)
    with file_system.open_input_file(path) as source:
        return source.read()
