"""Train a causal self-attention model on a corpus and score every document with it.

Training runs one epoch of local gradient descent with parameter averaging (McDonald, Hall and
Mann, 2010). Documents are hash-partitioned into steps, and each step into shards of bounded size.
Every shard trains its own model replica, and Spark averages the weight deltas. Only the model,
whose size depends on the vocabulary alone, is broadcast or collected.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.llm.attention import AttentionModel
from driftloom.llm.texts import (
    Columns,
    lengths_to_offsets,
    to_binary_array,
    fingerprint,
    select_id_and_text,
    map_blocks,
)
from driftloom.llm.tokenizing import Vocabulary
from driftloom.scratch import materialize

CONTEXT_BUCKETS = 61
CLUSTERING_PASSES = 15
SCORING_BLOCK_BYTES = 1 << 20
COUNTING_BLOCK_BYTES = 32 << 20
# Sized so that the count indices for one chunk fit in the CPU cache.
CHUNK_TOKENS = 1 << 15
# Weight deltas are summed as integers, so the average does not depend on task order.
FIXED_POINT_SCALE = 1 << 20

_DOCUMENT_SCHEMA = "doc_id long, row_key binary, is_training boolean, n_subwords long"
_CELL_SCHEMA = "cell long, amount long"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the model size and training schedule.

    Attributes:
        width: Embedding dimension.
        classes: Number of token clusters in the output layer.
        steps: Number of parameter averaging rounds.
        shard_tokens: Approximate number of tokens each replica trains on per step.
        rate: Initial Adagrad learning rate, which decays with each step.
        seed: Seed for weight initialization and document sharding.
    """

    width: int = 16
    classes: int = 64
    steps: int = 4
    shard_tokens: int = 2_000_000
    rate: float = 0.15
    seed: int = 0


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, is_training: Column
) -> DataFrame:
    """Tokenize each full text into subword ``ids`` ending in ``end_id``, and materialize for reuse.

    A null text encodes to just the end id. Rows where ``is_training`` is null are excluded from
    training. ``row_key`` is a fingerprint of the row's id and text.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "row_key", "is_training")
        }
        return {
            **passthrough_cols,
            "n_subwords": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }

    row_key = fingerprint("doc_id", "text").alias("row_key")
    texts_df = select_id_and_text(docs, row_key, is_training.alias("is_training"))
    # Skip compression: token ids compress poorly and are reread in every training step.
    return materialize(
        map_blocks(texts_df, encode_batch, f"{_DOCUMENT_SCHEMA}, ids binary"),
        compression="none",
    )


def train_model(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train on every token of the training rows. With no such rows, the model is nearly uniform."""
    tokens_df = encoded_df.filter("is_training").select("row_key", "ids")
    context_counts = _count_contexts(tokens_df, vocabulary)
    token_counts = context_counts.sum(axis=1)
    classes = _cluster_tokens(context_counts, config.classes)
    model = AttentionModel.initial(classes, token_counts, config.width, config.seed)

    n_shards = max(
        1, math.ceil(token_counts.sum() / config.steps / config.shard_tokens)
    )
    shard_id = F.pmod(
        F.xxhash64("row_key", F.lit(config.seed)), F.lit(config.steps * n_shards)
    )
    for step in range(config.steps):
        shards_df = tokens_df.withColumn("shard", shard_id).filter(
            F.col("shard") % config.steps == step
        )
        model = _train_and_average(
            model, shards_df, vocabulary, config.rate / (1 + step)
        )
    return model


def score_documents(
    encoded_df: DataFrame, vocabulary: Vocabulary, model: AttentionModel
) -> DataFrame:
    """Return each row's ``score``, the log10 probability of its full text including the end id.

    ``doc_id``, ``row_key``, ``is_training`` and ``n_subwords`` are passed through.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.unpack(batch["ids"])
        doc_log_probs = np.add.reduceat(
            broadcast_model.value.log_probabilities(ids, offsets), offsets[:-1]
        )
        passthrough_cols = {
            name: batch[name] for name in batch.schema.names if name != "ids"
        }
        return {**passthrough_cols, "score": doc_log_probs / math.log(10)}

    return map_blocks(
        encoded_df,
        score_batch,
        f"{_DOCUMENT_SCHEMA}, score double",
        "ids",
        SCORING_BLOCK_BYTES,
    )


def _train_and_average(
    model: AttentionModel,
    shards_df: DataFrame,
    vocabulary: Vocabulary,
    learning_rate: float,
) -> AttentionModel:
    """Train one replica per shard and return a model with the averaged weights."""
    broadcast_model = shards_df.sparkSession.sparkContext.broadcast(model)

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, offsets = vocabulary.unpack(
            shard.sort_by("row_key")["ids"].combine_chunks()
        )
        before = broadcast_model.value.weights
        after = broadcast_model.value.trained(ids, offsets, learning_rate).weights
        deltas = [
            FIXED_POINT_SCALE * (after[name] - before[name]).ravel() for name in before
        ]
        # The trailing 1 sums to the number of replicas.
        return pa.table(
            _cells(np.rint(np.concatenate([*deltas, [1]])).astype(np.int64))
        )

    offsets = lengths_to_offsets(
        np.array([weight.size for weight in model.weights.values()])
    )
    totals = _sum_sparse_arrays(
        shards_df.groupBy("shard").applyInArrow(train_shard, _CELL_SCHEMA),
        offsets[-1] + 1,
    )
    broadcast_model.unpersist()
    deltas = np.split(
        totals[:-1] / (FIXED_POINT_SCALE * max(totals[-1], 1)), offsets[1:-1]
    )
    weights = {
        name: weight + delta.reshape(weight.shape).astype(weight.dtype)
        for (name, weight), delta in zip(model.weights.items(), deltas, strict=True)
    }
    return replace(model, weights=weights)


def _count_contexts(tokens_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the occurrences of each token, grouped by the bucket of the preceding token."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        ids, _ = vocabulary.unpack(batch["ids"])
        # Wrapping around is safe: a batch ends with an end id, which also precedes its first token.
        prev_ids = np.roll(ids, 1)
        counts = np.zeros(vocabulary.size * CONTEXT_BUCKETS, np.int64)
        for start in range(0, len(ids), CHUNK_TOKENS):
            chunk = slice(start, start + CHUNK_TOKENS)
            indices = (
                ids[chunk].astype(np.int64) * CONTEXT_BUCKETS
                + prev_ids[chunk] % CONTEXT_BUCKETS
            )
            np.add.at(counts, indices, 1)
        return _cells(counts)

    counts_df = map_blocks(
        tokens_df, count_batch, _CELL_SCHEMA, "ids", COUNTING_BLOCK_BYTES
    )
    return _sum_sparse_arrays(counts_df, vocabulary.size * CONTEXT_BUCKETS).reshape(
        vocabulary.size, -1
    )


def _cluster_tokens(context_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster tokens by their preceding-token distribution, using hard expectation-maximisation.

    Centroids are initialized from the most frequent tokens. Unseen tokens go in the first class.
    """
    token_counts = context_counts.sum(axis=1)
    seen_ids = np.flatnonzero(token_counts)
    profiles = context_counts[seen_ids].astype(float)
    centroids = (
        context_counts[np.argsort(-token_counts, kind="stable")[:n_classes]] + 0.1
    )
    classes = np.zeros(len(context_counts), np.int64)
    for _ in range(CLUSTERING_PASSES):
        log_likelihoods = (
            profiles @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        )
        classes[seen_ids] = log_likelihoods.argmax(axis=1)
        centroids = np.eye(len(centroids))[classes[seen_ids]].T @ profiles + 0.1
    return np.unique(classes, return_inverse=True)[1]


def _cells(dense: np.ndarray) -> Columns:
    indices = np.flatnonzero(dense)
    return {"cell": indices, "amount": dense[indices]}


def _sum_sparse_arrays(sparse_df: DataFrame, size: int) -> np.ndarray:
    """Sum per-task sparse arrays in Spark into a dense array, collecting at most ``size`` rows."""
    sums = sparse_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    dense = np.zeros(size, np.int64)
    dense[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return dense
