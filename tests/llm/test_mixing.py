from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from driftloom.llm.jobs import TRAINING_MIX, source_mix
from driftloom.llm.mixing import MixConfig, allocate_words, mix_sources
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, edge_case_rows, words_of

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        rate = remaining_budget / sum(weights.values())
        capped_sources = [
            source for source in weights if rate * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_exact_allocation(allocation, documents):
    sizes, allocated = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += len(words_of(text))
    targets = reference_source_targets(sizes)
    rows = allocation.collect()
    expected = Counter((doc_id, len(words_of(text))) for doc_id, text, _ in documents)
    assert Counter((row.doc_id, row.size) for row in rows) == expected
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert 0 <= row.taken <= 2 * row.size
        allocated[row.source] += row.taken
    assert all(
        abs(allocated[source] - target) <= 0.5 for source, target in targets.items()
    )
    truncated_counts = Counter(
        row.source for row in rows if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values(), default=0) <= 1


def test_sample_allocation_meets_source_targets(
    spark, sample_data, sample_docs, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents = [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample_docs]
    assert_exact_allocation(source_mix(spark, sample_data), documents)


def test_edge_case_allocation_meets_targets_regardless_of_partitioning(odd_docs):
    allocation = allocate_words(odd_docs, TRAINING_MIX)
    assert_exact_allocation(allocation, [row[:3] for row in edge_case_rows()])
    assert_rows(
        allocate_words(odd_docs.repartition(3), TRAINING_MIX), collect_rows(allocation)
    )


def test_mix_word_counts_match_allocation(odd_docs):
    mixed = mix_sources(odd_docs, TRAINING_MIX)
    actual = Counter()
    allocated = Counter()
    assert mixed.columns == odd_docs.columns
    for row in mixed.collect():
        actual[row.doc_id] += len(words_of(row.text))
        assert any(
            doc[0] == row.doc_id and doc[1].startswith(row.text)
            for doc in edge_case_rows()
        )
        assert list(row[3:]) == CONFLICTING_COLUMNS
    for row in allocate_words(odd_docs, TRAINING_MIX).collect():
        allocated[row.doc_id] += row.taken
    assert actual == allocated


@pytest.mark.parametrize(
    ("words", "whole", "rest"), [(60, 20, None), (82, 27, "a"), (9, 3, None)]
)
def test_word_budget_is_exact_with_duplicate_rows(table, words, whole, rest):
    docs = table(
        DOCUMENT_SCHEMA, [(1, "a b c", "x")] * 20 + [(2, " ", "x"), (3, None, "x")]
    )
    text_counts = Counter(
        row.text for row in mix_sources(docs, MixConfig({"x": 1}, words / 60)).collect()
    )
    assert text_counts == Counter({"a b c": whole, rest: rest is not None})


def test_explicit_weights_exclude_unlisted_sources_and_respect_max_epochs(table):
    docs = table(
        DOCUMENT_SCHEMA,
        [(1, "a b", "x"), (2, "c d e", None), (3, "f g h i j", "other")],
    )
    allocation = allocate_words(
        docs, MixConfig({"x": 1, None: 1}, scale=10, max_epochs=3)
    )
    assert_rows(allocation.select("doc_id", "taken"), [(1, 6), (2, 9), (3, 0)])


def test_tables_without_words_return_empty_mix(table, no_docs):
    assert mix_sources(no_docs, TRAINING_MIX).isEmpty()
    allocation = allocate_words(table(DOCUMENT_SCHEMA, [(1, None, "x")]), TRAINING_MIX)
    assert_rows(allocation.select("size", "target", "taken"), [(0, 0.0, 0)])
