"""A small causal self-attention model: forward pass, backward pass and optimiser.

A single head attends over a sliding window of two strides, with a learned relative position bias.
Windows advance by one stride and only their second half is predicted, so every token is scored
exactly once with at least one stride of context. The output is a class-factored softmax,
``P(class | context) * P(token | class)``, which is exactly normalised at a fraction of the cost
of a softmax over the vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from numpy.lib.stride_tricks import as_strided, sliding_window_view

from driftloom.llm.texts import lengths_to_offsets, concat_ranges

STRIDE = 16
WINDOW = 2 * STRIDE
# A sequence consists of consecutive windows that share embeddings; a batch holds several sequences.
SEQUENCE_TOKENS = 16 * STRIDE
SEQUENCES_PER_BATCH = 16
# Each embedding is updated far less often than the shared weights, so its learning rate is higher.
EMBEDDING_LR_MULTIPLIER = 4

_DISTANCE = STRIDE + np.arange(STRIDE)[:, None] - np.arange(WINDOW)
_CAUSAL_MASK = _DISTANCE >= 0
_MASKED_DISTANCE = np.where(_CAUSAL_MASK, _DISTANCE, WINDOW).ravel()
# Attention scores are clipped before exponentiation instead of shifted by their maximum.
_SCORE_LIMIT = 25.0
# exp2 is faster than exp.
_LOG2_E = math.log2(math.e)
_CACHE_LINE_BYTES = 64
# Number of values repeated by each row of the matrix product in _broadcast_rows.
_BROADCAST_GROUP_SIZE = 4
# Each pass evicts the CPU cache, so batches are prepared in groups rather than one at a time.
_PREPARED_BATCHES = 16

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Runs:
    """Documents packed into fixed-length sequences, separated by a stride of start tokens.

    Attributes:
        inputs: For each sequence, a stride of context followed by the token before each target.
        targets: The tokens to predict; the start token marks padding.
    """

    inputs: np.ndarray
    targets: np.ndarray

    @classmethod
    def lay_out(cls, ids: np.ndarray, offsets: np.ndarray, start_id: int) -> "Runs":
        """Pack documents on stride boundaries, padded to prevent cross-document attention."""
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(STRIDE * (1 + -(-lengths // STRIDE)))
        size = SEQUENCE_TOKENS * -(-padded_offsets[-1] // SEQUENCE_TOKENS)
        targets = np.full(STRIDE + size, start_id, np.int32)
        targets[concat_ranges(padded_offsets[:-1] + STRIDE, lengths)] = ids
        inputs = np.roll(targets, 1)
        inputs[targets == start_id] = start_id
        windows = sliding_window_view(inputs, STRIDE + SEQUENCE_TOKENS)[
            ::SEQUENCE_TOKENS
        ]
        return cls(windows, targets[STRIDE:].reshape(-1, SEQUENCE_TOKENS))


@dataclass(frozen=True)
class _Batch:
    """The inputs to one training step that do not depend on the weights.

    Attributes:
        rows: The distinct input token ids, in ascending order.
        places: The index of each input token in ``rows``.
        classes: The class of each target.
        is_target: The loss mask, which is false at padding positions.
    """

    rows: np.ndarray
    places: np.ndarray
    classes: np.ndarray
    is_target: np.ndarray


class _Pass:
    """Forward and backward passes over a fixed number of sequences, using the current weights.

    Buffers and their views are allocated once and reused for every batch. The two wide buffers
    stay unnormalised, as scaling the adjacent narrow ones is cheaper: ``_attention`` omits its
    softmax denominator, and ``_odds`` omits both its denominator and the class bias.
    """

    def __init__(self, weights: Weights, n_sequences: int) -> None:
        (width, n_classes), dtype = weights["output"].shape, weights["output"].dtype
        alloc = partial(_allocate_aligned, dtype, n_sequences)
        n_strides = SEQUENCE_TOKENS // STRIDE
        self._weights = weights
        self._by_stride = n_sequences, n_strides, STRIDE, width
        self._embedded = alloc(STRIDE + SEQUENCE_TOKENS, width)
        self._by_feature = alloc(width, STRIDE + SEQUENCE_TOKENS).mT
        self._tokens = self._embedded[:, STRIDE:]
        # Keys and values are the embeddings themselves: with a single head, their projections
        # can be absorbed into the query and attention output projections.
        self._keys, self._values = _sliding_windows(
            self._by_feature
        ).mT, _sliding_windows(self._embedded)
        self._queries, self._context, self._hidden = (
            alloc(SEQUENCE_TOKENS, width) for _ in range(3)
        )
        self._d_sum, self._spare = (alloc(SEQUENCE_TOKENS, width) for _ in range(2))
        self._attention, self._d_scores, self._wide_spare = (
            alloc(n_strides, STRIDE, WINDOW) for _ in range(3)
        )
        self._odds = alloc(SEQUENCE_TOKENS, n_classes)
        self._first_cells = np.arange(0, self._odds.size, n_classes)
        self._nearness = np.zeros(WINDOW + 1, dtype)

    def chances(self, inputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the probability of each target's class, without its ``exp(bias)`` factor."""
        _, normalizer = self._forward(self._weights["embedding"], inputs)
        return self._odds.take(self._first_cells + classes) / normalizer

    def gradients(self, batch_embedding: np.ndarray, batch: _Batch) -> Weights:
        """Return the gradients of the summed log-loss, given the batch's embedding rows."""
        attention_scale, normalizer = self._forward(batch_embedding, batch.places)
        gradients = self._output_gradients(batch, normalizer)
        gradients |= self._attention_gradients(attention_scale)
        return {
            "embedding": _scatter_add(
                batch.places, self._embedded, len(batch_embedding)
            ),
            **gradients,
        }

    def _forward(
        self, embedding: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fill the buffers; return each token's attention scale and output softmax denominator."""
        weights = self._weights
        attention = self._attention
        context = self._context
        self._by_feature[:] = embedding.take(
            inputs, axis=0, out=self._embedded, mode="clip"
        )
        np.matmul(self._tokens, weights["query"], out=self._queries)

        np.matmul(self._queries.reshape(self._by_stride), self._keys, out=attention)
        np.exp(
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention
        )
        np.exp(weights["distance"], out=self._nearness[:WINDOW])
        attention *= self._nearness.take(_MASKED_DISTANCE).reshape(STRIDE, WINDOW)
        scale = 1 / _row_sums(attention)
        np.matmul(attention, self._values, out=context.reshape(self._by_stride))
        context *= _broadcast_rows(scale, self._hidden)

        hidden = np.matmul(context, weights["value"], out=self._hidden)
        np.tanh(np.add(hidden, self._tokens, out=hidden), out=hidden)
        logits = np.matmul(hidden, weights["output"] * _LOG2_E, out=self._odds)
        return scale, np.exp2(logits, out=logits).reshape(len(scale), -1) @ np.exp(
            weights["bias"]
        )

    def _output_gradients(self, batch: _Batch, normalizer: np.ndarray) -> Weights:
        """Backpropagate from the loss to the residual sum, storing its gradient in ``_d_sum``."""
        errors = self._odds
        hidden = self._hidden
        d_sum = self._d_sum
        prior = np.exp(self._weights["bias"])
        scale = batch.is_target / normalizer
        scaled_targets = normalizer / prior.take(batch.classes)
        np.subtract.at(
            errors.reshape(-1), self._first_cells + batch.classes, scaled_targets
        )

        d_bias = scale @ errors.reshape(len(scale), -1)
        np.matmul(errors, (self._weights["output"] * prior).T.copy(), out=d_sum)
        scales = _broadcast_rows(scale, self._spare)
        d_sum *= scales
        d_output = _sum_outer_products(np.multiply(scales, hidden, out=scales), errors)
        d_sum *= np.subtract(1, np.multiply(hidden, hidden, out=hidden), out=hidden)
        return {"output": d_output * prior, "bias": d_bias * prior}

    def _attention_gradients(self, scale: np.ndarray) -> Weights:
        """Backpropagate through attention, overwriting ``_embedded`` with its gradient."""
        weights, d_sum, d_scores, scratch = (
            self._weights,
            self._d_sum,
            self._d_scores,
            self._spare,
        )
        d_value = _sum_outer_products(self._context, d_sum)
        # Each gradient reuses a buffer that is no longer needed.
        d_context = np.matmul(d_sum, weights["value"].T.copy(), out=self._hidden)
        d_context *= _broadcast_rows(scale, scratch)
        mean_d_attention = _row_sums(np.multiply(self._context, d_context, out=scratch))

        d_context, queries, d_values, d_keys = (
            buffer.reshape(self._by_stride)
            for buffer in (d_context, self._queries, self._context, scratch)
        )
        np.matmul(d_context, self._keys, out=d_scores)
        d_scores -= _broadcast_rows(mean_d_attention, self._wide_spare)
        d_scores *= self._attention
        d_position_bias = _row_sums(d_scores.reshape(-1, STRIDE * WINDOW).T)
        d_queries = self._context
        np.matmul(d_scores, self._values, out=d_queries.reshape(self._by_stride))
        d_query = _sum_outer_products(self._tokens, d_queries)
        d_sum += np.matmul(d_queries, weights["query"].T.copy(), out=scratch)

        def compute_kv_gradient(half: slice) -> np.ndarray:
            np.matmul(self._attention[..., half].mT, d_context, out=d_values)
            np.matmul(d_scores[..., half].mT, queries, out=d_keys)
            return np.add(d_values, d_keys, out=d_values).reshape(d_sum.shape)

        self._embedded[:, :-STRIDE], self._embedded[:, -STRIDE:] = (
            compute_kv_gradient(np.s_[:STRIDE]),
            0,
        )
        self._tokens += compute_kv_gradient(np.s_[STRIDE:])
        self._tokens += d_sum
        d_distance = np.bincount(_MASKED_DISTANCE, d_position_bias)[:WINDOW].astype(
            d_sum.dtype
        )
        return {"query": d_query, "distance": d_distance, "value": d_value}


@dataclass(frozen=True)
class AttentionModel:
    """The model weights, plus each token's class and its log-probability within that class.

    The start token comes after the vocabulary, in the last row of each table.
    """

    weights: Weights
    token_class: np.ndarray
    log_share: np.ndarray

    @classmethod
    def initial(
        cls, token_class: np.ndarray, counts: np.ndarray, width: int, seed: int
    ) -> "AttentionModel":
        """Initialise a model from smoothed token frequencies, with small random weights."""
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(token_class, counts + 0.1)
        weights = {
            "embedding": rng.normal(0, 0.1, (len(counts) + 1, width)),
            "query": rng.normal(0, 0.05, (width, width)),
            "distance": -np.log1p(np.arange(WINDOW)),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "output": rng.normal(0, 0.1, (width, len(class_counts))),
            "bias": np.log(class_counts / class_counts.mean()),
        }
        log_share = np.log((counts + 0.1) / class_counts[token_class])
        weights = {name: weight.astype(np.float32) for name, weight in weights.items()}
        return cls(weights, np.append(token_class, 0), np.append(log_share, 0))

    @property
    def start_id(self) -> int:
        """The id of the start token that precedes every document."""
        return len(self.token_class) - 1

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability given the preceding tokens in its text."""
        sequences = Runs.lay_out(ids, offsets, self.start_id)
        probs = np.empty(sequences.targets.shape, self.weights["bias"].dtype)
        get_pass = cache(partial(_Pass, self.weights))
        for start in range(0, len(probs), SEQUENCES_PER_BATCH):
            batch = slice(start, start + SEQUENCES_PER_BATCH)
            inputs = sequences.inputs[batch]
            classes = self.token_class.take(sequences.targets[batch].ravel())
            probs[batch] = (
                get_pass(len(inputs))
                .chances(inputs, classes)
                .reshape(-1, SEQUENCE_TOKENS)
            )
        token_bias = self.weights["bias"][self.token_class] + self.log_share
        return np.log(probs[sequences.targets != self.start_id]) + token_bias.take(ids)

    def trained(
        self, ids: np.ndarray, offsets: np.ndarray, rate: float
    ) -> "AttentionModel":
        """Return a copy trained for one Adagrad epoch on the documents, in shuffled sequences."""
        weights = {name: weight.copy() for name, weight in self.weights.items()}
        accumulators = {name: np.ones_like(weight) for name, weight in weights.items()}
        tables = weights["embedding"], accumulators["embedding"]
        sequences = Runs.lay_out(ids, offsets, self.start_id)
        order = np.random.default_rng(len(ids)).permutation(len(sequences.targets))
        get_pass = cache(partial(_Pass, weights))
        for batch in self._batches(sequences, order):
            embedding, accumulator = (
                table.take(batch.rows, axis=0) for table in tables
            )
            gradients = get_pass(len(batch.places)).gradients(embedding, batch)
            _adagrad_update(
                embedding,
                accumulator,
                gradients.pop("embedding"),
                EMBEDDING_LR_MULTIPLIER * rate,
            )
            for table, updated_rows in zip(
                tables, (embedding, accumulator), strict=True
            ):
                _view_rows_as_items(table).put(
                    batch.rows, _view_rows_as_items(updated_rows)
                )
            for name, gradient in gradients.items():
                _adagrad_update(weights[name], accumulators[name], gradient, rate)
        return AttentionModel(weights, self.token_class, self.log_share)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, Weights]:
        """Return a batch's embedding row indices and the gradients of its summed log-loss."""
        batch = self._batch(inputs, targets)
        batch_embedding = self.weights["embedding"].take(batch.rows, axis=0)
        return batch.rows, _Pass(self.weights, len(inputs)).gradients(
            batch_embedding, batch
        )

    def _batches(self, runs: Runs, order: np.ndarray) -> Iterator[_Batch]:
        batch_indices = [
            order[start : start + SEQUENCES_PER_BATCH]
            for start in range(0, len(order), SEQUENCES_PER_BATCH)
        ]
        for start in range(0, len(batch_indices), _PREPARED_BATCHES):
            group = batch_indices[start : start + _PREPARED_BATCHES]
            yield from [
                self._batch(runs.inputs[idx], runs.targets[idx]) for idx in group
            ]

    def _batch(self, inputs: np.ndarray, targets: np.ndarray) -> _Batch:
        sorted_ids = np.sort(inputs, axis=None)
        targets = targets.ravel()
        unique_ids = sorted_ids.compress(
            np.append(True, sorted_ids[1:] != sorted_ids[:-1])
        ).astype(np.intp)
        index_by_id = np.empty(len(self.token_class), np.intp)
        index_by_id[unique_ids] = np.arange(len(unique_ids))
        classes = self.token_class.take(targets)
        return _Batch(
            unique_ids, index_by_id.take(inputs), classes, targets != self.start_id
        )


def _allocate_aligned(kind: np.dtype, *shape: int) -> np.ndarray:
    """Allocate a cache-line-aligned array, so that vector loads do not cross cache lines."""
    buffer = np.empty(math.prod(shape) * kind.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, kind, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _sliding_windows(runs: np.ndarray) -> np.ndarray:
    """View each sequence's embeddings as overlapping windows, one per stride."""
    seq_step, token_step, feature_step = runs.strides
    shape = len(runs), SEQUENCE_TOKENS // STRIDE, WINDOW, runs.shape[2]
    return as_strided(
        runs,
        shape,
        (seq_step, STRIDE * token_step, token_step, feature_step),
        writeable=False,
    )


def _broadcast_rows(numbers: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Repeat each value along its row using matmul, as broadcasting is slow on short rows."""
    repeater = _repeat_matrix(_BROADCAST_GROUP_SIZE, out.shape[-1], out.dtype)
    np.matmul(
        numbers.reshape(-1, _BROADCAST_GROUP_SIZE),
        repeater,
        out=out.reshape(-1, repeater.shape[1]),
    )
    return out


@cache
def _repeat_matrix(numbers: int, times: int, kind: np.dtype) -> np.ndarray:
    return np.eye(numbers, dtype=kind).repeat(times, axis=1)


def _adagrad_update(
    weights: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray, rate: float
) -> None:
    accumulator += gradient * gradient
    weights -= rate * gradient / np.sqrt(accumulator)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the per-token outer products, one sequence at a time to stay within the CPU cache."""
    return (left.mT @ right).sum(axis=0)


def _view_rows_as_items(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single void item, so that it is copied in one operation."""
    return matrix.view(f"V{matrix.strides[0]}")


def _scatter_add(
    indices: np.ndarray, rows: np.ndarray, n_output_rows: int
) -> np.ndarray:
    """Sum the rows by their destination index."""
    # Viewing feature pairs as complex numbers adds two features at a time.
    pairs = (
        rows if rows.shape[-1] % 2 else rows.view(np.result_type(rows, np.complex64))
    )
    sums = np.zeros((n_output_rows, pairs.shape[-1]), pairs.dtype)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(indices, axis=0)
    np.add.at(sums.ravel(), flat_indices.ravel(), pairs.ravel())
    return sums.view(rows.dtype)


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum short rows using matmul, which is several times faster than a reduction."""
    [ones] = _repeat_matrix(1, rows.shape[-1], rows.dtype)
    return rows.reshape(-1, len(ones)) @ ones
