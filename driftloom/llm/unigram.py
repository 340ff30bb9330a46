"""Unigram model with add-one smoothing, used as the baseline for language models.

Counts for the full training vocabulary stay in a DataFrame. Frequent words are broadcast to avoid
join skew, so only a document's rare words are joined to the counts.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from driftloom.llm.lexicon import Lexicon
from driftloom.llm.texts import (
    Columns,
    iter_blocks,
    fingerprint,
    select_id_and_text,
    map_blocks,
    split_words,
)
from driftloom.scratch import materialize

MAX_FREQUENT_WORDS = 2_000_000
MAX_FREQUENT_WORD_BYTES = 32
# Size limit for the broadcast words, including 12 bytes per word for its count and offset.
FREQUENT_BYTES = 16 << 20
# Larger blocks leave fewer partial counts for Spark to aggregate.
COUNTING_BLOCK_BYTES = 32 << 20

_PARTIAL_SCORE_SCHEMA = (
    "row_key binary, n_tokens long, n_known long, logs double, rare array<string>"
)


@dataclass(frozen=True)
class _FrequentWords:
    """Broadcast table of ``word`` and ``n``, indexed once per worker and reused across blocks."""

    counts: pa.Table

    def logs(self, words: pa.Array) -> np.ndarray:
        """Return ``log10(n + 1)`` for each word, or 0 if the word is not frequent."""
        lexicon, overflow_words, log_counts = self._index
        indices = lexicon.find(words)
        missing = np.flatnonzero(indices < 0)
        overflow_indices = (
            pc.index_in(words.take(missing), overflow_words)
            .fill_null(len(overflow_words))
            .to_numpy()
        )
        indices[missing] = len(log_counts) - 1 - len(overflow_words) + overflow_indices
        return log_counts.take(indices)

    @cached_property
    def _index(self) -> tuple[Lexicon, pa.Array, np.ndarray]:
        """The lexicon, the words it rejected, and the log counts of both with a trailing 0."""
        sorted_counts = self.counts.sort_by([("n", "descending")])
        words = sorted_counts["word"].combine_chunks()
        lexicon = Lexicon(len(sorted_counts))
        inserted_indices = lexicon.admit(words)
        overflow_indices = np.delete(np.arange(len(words)), inserted_indices)
        counts = sorted_counts["n"].to_numpy()[
            np.append(inserted_indices, overflow_indices)
        ]
        return lexicon, words.take(overflow_indices), np.log10(np.append(counts, 0) + 1)


def compute_unigram_scores(
    docs: DataFrame, is_training: Column, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Score each distinct row, keyed by ``row_key``, the fingerprint of its id and text.

    A text's tokens are its ASCII-lowercased words plus one end token. ``base_score`` is the sum of
    ``log10((c + 1) / (N + V + 1))``, where ``c`` is the token's training count, ``N`` the number of
    training tokens and ``V`` the vocabulary size. Also returns ``n_tokens``, ``n_known`` (tokens
    with ``c > 0``) and ``train_tokens``. Training rows are not deduplicated.

    The most frequent words are broadcast, up to ``max_frequent_words`` and ``FREQUENT_BYTES``.
    """
    training_df = select_id_and_text(docs.filter(is_training))
    partial_counts = map_blocks(
        training_df, _count_words, "word string, n long", max_bytes=COUNTING_BLOCK_BYTES
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_end_tokens = training_df.count()
    is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    histogram = _build_frequency_histogram(counts, is_short)
    train_tokens = sum(bucket.tokens for bucket in histogram) + n_end_tokens
    denominator = (
        train_tokens
        + sum(bucket.words for bucket in histogram)
        + (n_end_tokens > 0)
        + 1
    )

    frequent_df = counts.filter(
        is_short & (F.col("n") >= _min_broadcast_count(histogram, max_frequent_words))
    )
    lookup = _FrequentWords(frequent_df.toArrow().combine_chunks())
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def score_frequent_words(block: pa.RecordBatch) -> Columns:
        words, offsets = split_words(block["text"])
        log_counts = broadcast_lookup.value.logs(words)
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        lengths = np.diff(offsets)
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        return {
            "row_key": block["row_key"],
            "n_tokens": lengths + 1,
            "n_known": lengths - np.diff(rare_offsets) + (n_end_tokens > 0),
            "logs": np.bincount(doc_indices, log_counts, len(lengths))
            + np.log10(n_end_tokens + 1),
            "rare": pa.ListArray.from_arrays(rare_offsets, words.take(rare_indices)),
        }

    texts = select_id_and_text(docs, fingerprint("doc_id", "text").alias("row_key"))
    frequent_scores = map_blocks(texts, score_frequent_words, _PARTIAL_SCORE_SCHEMA)
    partial_scores = materialize(
        frequent_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
    )
    log_count_sum = F.col("logs") + F.zeroifnull("rare_logs")
    scores = partial_scores.join(rare_scores, "row", "left").select(
        "row_key",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * F.log10(F.lit(denominator))).alias(
            "base_score"
        ),
    )
    return scores.dropDuplicates(["row_key"])


def _build_frequency_histogram(counts: DataFrame, is_short: Column) -> list[Row]:
    """Aggregate words into log-scale count buckets (eight per doubling), most frequent first."""
    histogram = counts.groupBy(F.floor(8 * F.log2("n"))).agg(
        F.min("n").alias("least"),
        F.sum("n").alias("tokens"),
        F.count("*").alias("words"),
        F.sum(F.when(is_short, F.octet_length("word") + 12).otherwise(0)).alias(
            "bytes"
        ),
    )
    return sorted(histogram.collect(), reverse=True)


def _min_broadcast_count(histogram: list[Row], max_frequent_words: int) -> float:
    """Return the lowest count threshold that keeps the broadcast within its limits."""
    min_count, n_words, n_bytes = math.inf, 0, 0
    for bucket in histogram:
        n_words = n_words + bucket.words
        n_bytes = n_bytes + bucket.bytes
        if n_words > max_frequent_words or n_bytes > FREQUENT_BYTES:
            break
        min_count = bucket.least
    return min_count


def _count_words(block: pa.RecordBatch) -> Columns:
    chunks = [
        split_words(sub_block["text"])[0] for sub_block in iter_blocks([block], "text")
    ]
    words = pa.table({"word": pa.chunked_array(chunks)})
    counts = words.group_by("word", use_threads=False).aggregate([([], "count_all")])
    return {
        "word": counts["word"].combine_chunks(),
        "n": counts["count_all"].combine_chunks(),
    }
