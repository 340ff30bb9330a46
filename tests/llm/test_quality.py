import time
from collections import Counter

import pyarrow.parquet as pq

from driftloom.llm.jobs import document_quality
from driftloom.llm.quality import (
    DEFAULT_RULES,
    Rule,
    CascadeStep,
    filter_quality,
    evaluate_quality,
    plan_cascade,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import edge_case_rows, generate_text, words_of

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(8)}
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_steps(rules):
    return [CascadeStep(rule, 0.0, 0.0) for rule in rules]


def test_computes_counts_and_filters_edge_case_documents(odd_docs):
    cascade = plan_cascade(odd_docs)
    evaluated = evaluate_quality(odd_docs, cascade, COUNT_COLUMNS).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        evaluated,
        [(row[0], *reference_quality_counts(row[1])) for row in edge_case_rows()],
    )
    expected = [row for row in edge_case_rows() if len(words_of(row[1])) >= 20]
    assert_rows(filter_quality(odd_docs, cascade), expected)


def test_sample_quality_matches_reference_counts_and_labels(
    spark, sample_data, sample_docs
):
    rows_by_id = {
        row.doc_id: row for row in document_quality(spark, sample_data).collect()
    }
    for doc in sample_docs:
        counts, row = reference_quality_counts(doc["text"]), rows_by_id[doc["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.kept and row.base_failed)
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    eligible_labels = [
        label for label in labels if not rows_by_id[label["doc_id"]].base_failed
    ]
    n_correct = sum(
        rows_by_id[label["doc_id"]].kept == label["quality"]
        for label in eligible_labels
    )
    assert n_correct >= 0.98 * len(eligible_labels)


def test_each_rule_rejects_its_example_regardless_of_order(table):
    # Synthetic low-quality texts, one per rule.
    words = generate_text(0, 40).split()
    text_by_rule = {
        "too_short": generate_text(1, 19),
        "repeated_passages": " ".join(words * 2),
        "repeated_lines": "\n".join(f"{word}\nclick here to read on" for word in words),
        "one_word_dominates": " buy ".join(words),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "symbols": "### ".join(words),
        "word_length": " ".join(word * 6 for word in words),
        "capitals": " ".join(words).upper(),
        "few_letters": " ".join(str(7919 * n) for n in range(40)),
        None: " ".join(words),
    }
    docs = table("doc_id long, text string", enumerate(text_by_rule.values()))
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        evaluated = evaluate_quality(docs, make_steps(rules))
        assert_rows(evaluated.select("doc_id", "rejected_by"), enumerate(text_by_rule))


def test_rules_are_ordered_by_new_rejections_per_second(table):
    rules = [
        Rule("slow", lambda m: time.sleep(0.02) or m.n_words > 5),
        Rule("idle", lambda m: time.sleep(0.002)),
        Rule("covered", lambda m: time.sleep(0.006) or m.n_words > 18),
        Rule("quick", lambda m: m.n_words > 10),
    ]
    docs = table(
        "doc_id long, text string", [(n, generate_text(n, n)) for n in range(1, 21)]
    )
    steps = plan_cascade(docs, rules)
    first_steps = [(step.rule.name, step.rejected_share) for step in steps[:2]]
    assert first_steps == [("quick", 0.5), ("slow", 0.5)]
    assert {step.rejected_share for step in steps[2:]} == {0}


def test_cascade_short_circuits_on_rejection(odd_docs):
    rules = [
        Rule("empty", lambda m: m.n_words == 0),
        Rule("ratio", lambda m: 1 / m.n_words > 0.5),
    ]
    assert len(collect_rows(filter_quality(odd_docs, make_steps(rules)))) == 8


def test_empty_table_preserves_rule_order(no_docs):
    cascade = plan_cascade(no_docs)
    assert tuple(step.rule for step in cascade) == DEFAULT_RULES
    assert evaluate_quality(no_docs, cascade).isEmpty()
