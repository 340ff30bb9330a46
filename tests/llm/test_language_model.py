import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftloom.llm import attention, unigram
from driftloom.llm.attention import (
    SEQUENCES_PER_BATCH,
    EMBEDDING_LR_MULTIPLIER,
    STRIDE,
    AttentionModel,
    Runs,
)
from driftloom.llm.jobs import WORD_TOKENIZER, language_model_scores
from driftloom.llm.language_model import (
    TrainingConfig,
    encode_documents,
    score_documents,
    train_model,
)
from driftloom.llm.tokenizing import Vocabulary
from driftloom.llm.unigram import compute_unigram_scores
from tests.helpers import assert_rows
from tests.llm.corpora import edge_case_rows, words_of

VOCAB_SIZE = 11


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, WORD_TOKENIZER)


@pytest.fixture
def model():
    """Return a small model with large random weights in double precision."""
    base_model = AttentionModel.initial(
        np.arange(VOCAB_SIZE) % 4, np.arange(VOCAB_SIZE), width=6, seed=0
    )
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.6, param.shape)
        for name, param in base_model.weights.items()
    }
    return replace(base_model, weights=weights)


def score_token_by_token(model, ids):
    """Score one document without batches, windows or masks."""
    weights = model.weights
    inputs = [model.start_id] * (STRIDE + 1) + list(ids)
    for position, target in enumerate(ids):
        context = weights["embedding"][
            inputs[position - position % STRIDE : position + STRIDE + 1]
        ]
        exp_logits = np.exp(
            context @ (context[-1] @ weights["query"])
            + weights["distance"][: len(context)][::-1]
        )
        hidden = np.tanh(
            context[-1] + exp_logits @ context / exp_logits.sum() @ weights["value"]
        )
        exp_logits = np.exp(hidden @ weights["output"] + weights["bias"])
        yield math.log(
            exp_logits[model.token_class[target]] / exp_logits.sum()
        ) + model.log_share[target]


def reference_unigram_scores(rows, is_training):
    tokenized = [(doc_id, [*words_of(text, lower=True), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_training(doc_id) for token in tokens
    )
    total = counts.total()
    for _, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def test_batched_windows_score_each_token_once(model):
    offsets = np.cumsum([0, 1, 15, 16, 17, 5000, 32, 3])
    ids = np.random.default_rng(0).integers(VOCAB_SIZE, size=offsets[-1])
    expected = [
        score
        for doc in np.split(ids, offsets[1:-1])
        for score in score_token_by_token(model, doc)
    ]
    assert model.log_probabilities(ids, offsets) == pytest.approx(expected)


def test_next_token_distribution_is_normalized_and_causal(model):
    sequences = np.array(
        [[3, 1, 4, 1, 5] * 7 + [last_id] for last_id in range(VOCAB_SIZE)]
    )
    log_probs = model.log_probabilities(
        sequences.ravel(), np.arange(VOCAB_SIZE + 1) * 36
    ).reshape(sequences.shape)
    assert np.exp(log_probs[:, -1]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, :-1], log_probs[0, :-1])


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(2)
    ids = rng.integers(VOCAB_SIZE, size=300)
    offsets = np.array([0, 20, 300])
    sequences = Runs.lay_out(ids, offsets, model.start_id)
    _, gradients = model.gradients(sequences.inputs, sequences.targets)
    for name, weights in model.weights.items():
        delta = 1e-6 * rng.normal(size=weights.shape)
        log_probs_plus, log_probs_minus = (
            replace(
                model, weights={**model.weights, name: perturbed}
            ).log_probabilities(ids, offsets)
            for perturbed in (weights + delta, weights - delta)
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            (log_probs_minus - log_probs_plus).sum() / 2, rel=1e-4
        )


def test_training_reuses_buffers_and_matches_reference_adagrad(model, monkeypatch):
    offsets = np.array([0, 700, 13_000])
    ids = np.random.default_rng(3).integers(VOCAB_SIZE, size=offsets[-1])
    reference = replace(
        model, weights={name: param.copy() for name, param in model.weights.items()}
    )
    accumulators = {name: np.ones_like(param) for name, param in model.weights.items()}
    sequences = Runs.lay_out(ids, offsets, model.start_id)
    order = np.random.default_rng(len(ids)).permutation(len(sequences.targets))
    for batch in np.split(
        order, range(SEQUENCES_PER_BATCH, len(order), SEQUENCES_PER_BATCH)
    ):
        rows, gradients = reference.gradients(
            sequences.inputs[batch], sequences.targets[batch]
        )
        for name, gradient in gradients.items():
            index, lr_multiplier = (
                (rows, EMBEDDING_LR_MULTIPLIER) if name == "embedding" else (..., 1)
            )
            accumulators[name][index] += gradient**2
            reference.weights[name][index] -= (
                lr_multiplier * 0.1 * gradient / np.sqrt(accumulators[name][index])
            )

    allocated_sizes, pass_cls = [], attention._Pass
    monkeypatch.setattr(
        attention,
        "_Pass",
        lambda weights, n: allocated_sizes.append(n) or pass_cls(weights, n),
    )
    for name, weights in model.trained(ids, offsets, 0.1).weights.items():
        assert weights == pytest.approx(reference.weights[name], rel=1e-9)
    assert allocated_sizes == [SEQUENCES_PER_BATCH, len(order) % SEQUENCES_PER_BATCH]


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(shard_tokens=50_000)]
)
def test_model_generalizes_to_held_out_text(table, sample_docs, vocabulary, training):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    held_out = [text for doc_id, text in rows if doc_id % 10 == 0]
    # Synthetic test data: the held-out texts with their characters shuffled.
    rows += [
        (-10, "".join(random.Random(0).sample(text, len(text)))) for text in held_out
    ]
    docs = table("doc_id long, text string", rows)
    encoded = encode_documents(docs, vocabulary, 2, F.col("doc_id") % 10 != 0)

    def compute_mean_token_scores(model):
        scores = score_documents(encoded.filter("NOT is_training"), vocabulary, model)
        groups = scores.groupBy(F.expr("IF(doc_id < 0, 'shuffled', 'real')"))
        return dict(groups.agg(F.sum("score") / F.sum("n_subwords")).collect())

    trained = compute_mean_token_scores(train_model(encoded, vocabulary, training))
    baseline = compute_mean_token_scores(
        train_model(encoded, vocabulary, TrainingConfig(steps=1, rate=0))
    )
    assert trained["real"] > baseline["real"] + 0.15
    assert trained["real"] > trained["shuffled"] + 1


def test_job_matches_unigram_reference_and_is_reproducible(
    spark, sample_data, sample_docs
):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    baseline = zip(rows, reference_unigram_scores(rows, is_training), strict=True)
    scores = language_model_scores(spark, sample_data)
    expected = [
        (doc_id, not is_training(doc_id), *metrics) for (doc_id, _), metrics in baseline
    ]
    assert_rows(scores.drop("score", "n_subwords"), expected)
    rerun_scores = dict(
        language_model_scores(spark, sample_data).select("doc_id", "score").collect()
    )
    assert dict(scores.select("doc_id", "score").collect()) == pytest.approx(
        rerun_scores
    )


@pytest.mark.parametrize("frequent_words", [1, 5000])
def test_unigram_scores_match_reference_on_edge_cases(odd_docs, frequent_words):
    rows = [row[:2] for row in edge_case_rows()]
    metrics = reference_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id < 9
    )
    actual = compute_unigram_scores(odd_docs, F.col("doc_id") < 9, frequent_words)
    assert_rows(actual.drop("row_key"), dict(zip(rows, metrics, strict=True)).values())


@pytest.mark.parametrize(
    ("room", "frequent"), [(0, ""), (30, "ab"), (45, "ab"), (52, "abcd")]
)
def test_broadcasts_most_frequent_words_within_size_limit(
    table, monkeypatch, room, frequent
):
    monkeypatch.setattr(unigram, "FREQUENT_BYTES", room)
    rows = [(1, "a b a c A " + "long" * 9), (2, "b d " + "long" * 9), (3, "d e a")]
    docs = table("doc_id long, text string", rows)
    sc = docs.sparkSession.sparkContext
    payloads, original_broadcast = [], sc.broadcast
    monkeypatch.setattr(
        sc,
        "broadcast",
        lambda payload: payloads.append(payload) or original_broadcast(payload),
    )
    actual = compute_unigram_scores(docs, F.col("doc_id") < 3)
    assert_rows(
        actual.drop("row_key"),
        reference_unigram_scores(rows, lambda doc_id: doc_id < 3),
    )
    assert [sorted(payload.counts["word"].to_pylist()) for payload in payloads] == [
        [*frequent]
    ]


@pytest.mark.parametrize("trains", [True, False])
def test_edge_case_documents_get_finite_scores(odd_docs, vocabulary, trains):
    encoded = encode_documents(odd_docs, vocabulary, 2, F.lit(trains))
    scores = score_documents(
        encoded, vocabulary, train_model(encoded, vocabulary)
    ).collect()
    assert len(scores) == len(edge_case_rows())
    assert all(-math.inf < row.score < 0 for row in scores)


def test_empty_table_returns_no_scores(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert language_model_scores(spark, str(tmp_path)).isEmpty()
