"""Text quality filters, run as a cascade that short-circuits on a document's first failed rule.

A document is kept if no rule rejects it, so rule order affects only the cost of filtering, not the
result. :func:`plan_cascade` profiles the rules on a sample and orders them by documents rejected
per second, highest first.
"""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.llm.texts import (
    Columns,
    parse_arrow_schema,
    bounded_sample,
    select_id_and_text,
    map_blocks,
    text_or_empty,
)
from driftloom.session import distribute_package

WHITESPACE_BYTES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))
NON_ALPHA_BYTES = bytes(byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha())
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 8


class TextMetrics:
    """Lazily computed metrics for one text, used by the quality rules."""

    def __init__(self, utf8: bytes) -> None:
        self.utf8 = utf8

    def count(self, characters: bytes) -> int:
        """Count occurrences of the given ASCII characters in the text."""
        return len(self.utf8) - len(self.utf8.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The whitespace-separated words, in order."""
        return self.utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points across all words."""
        return len(self.utf8.translate(None, WHITESPACE_BYTES + CONTINUATION_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbol characters typical of markup, tables and spam."""
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of duplicate lines, excluding first occurrences."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        """The total size in bytes of duplicate lines, excluding first occurrences."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def top_word_count(self) -> int:
        """The number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_echoes(self) -> int:
        """The number of words that repeat the immediately preceding word."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a repeated n-gram of ``REPEAT_WINDOW`` words."""
        ngrams = list(
            zip(*(self.words[shift:] for shift in range(REPEAT_WINDOW)), strict=False)
        )
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = np.flatnonzero([counts[ngram] > 1 for ngram in ngrams])
        return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns true if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost and rejection rate on the sampled documents that reach this step."""

    rule: Rule
    seconds_per_doc: float
    rejected_share: float


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

DEFAULT_RULES = (
    Rule("too_short", lambda m: m.n_words < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    ),
    Rule("repeated_lines", lambda m: m.dup_line_bytes > 0.3 * len(m.utf8)),
    Rule("one_word_dominates", lambda m: m.top_word_count > 0.4 * m.n_words),
    Rule("stutter", lambda m: m.n_echoes > 0.3 * m.n_words),
    Rule("symbols", lambda m: m.n_symbols > 0.2 * m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("capitals", lambda m: m.count(UPPERCASE_BYTES) > 0.4 * m.word_chars),
    Rule("few_letters", lambda m: m.count(NON_ALPHA_BYTES) > 0.5 * m.word_chars),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_docs: int = 1000
) -> list[CascadeStep]:
    """Order the rules by rejections per second, as measured on at most ``sample_docs`` documents.

    Selection is greedy: each rule is scored only on the documents that passed all earlier rules.
    Ties, such as rules that reject nothing, are broken by lowest cost. Empty input preserves the
    given rule order.
    """

    def profile_rules(block: pa.RecordBatch) -> Columns:
        results = [
            [_time_rule(rule, utf8) for rule in rules]
            for utf8 in _to_utf8(block["text"])
        ]
        return {
            "rejected": [[is_rejected for is_rejected, _ in row] for row in results],
            "seconds": [[elapsed for _, elapsed in row] for row in results],
        }

    sample_df = bounded_sample(select_id_and_text(docs), sample_docs)
    result_schema = "rejected array<boolean>, seconds array<double>"
    results = map_blocks(sample_df, profile_rules, result_schema).collect()
    shape = len(results), len(rules)
    rejected = np.array([row.rejected for row in results], bool).reshape(shape)
    seconds = np.array([row.seconds for row in results], float).reshape(shape)

    steps, remaining = [], list(range(len(rules)))
    while remaining:
        cost, rejection_rate = (
            arr.sum(axis=0) / max(len(arr), 1) for arr in (seconds, rejected)
        )
        score = rejection_rate / np.maximum(cost, 1e-9)
        best = remaining.pop(np.lexsort((cost[remaining], -score[remaining]))[0])
        steps.append(
            CascadeStep(rules[best], float(cost[best]), float(rejection_rate[best]))
        )
        passed = ~rejected[:, best]
        rejected, seconds = rejected[passed], seconds[passed]
    return steps


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, a ``kept`` flag and the ``rejected_by`` rule name for each row.

    ``metric_names`` lists the :class:`TextMetrics` counts to include for every row, rejected or
    not. Null text is treated as empty, so its counts are 0. Rows are evaluated independently,
    regardless of id. If a text fails several rules, the first one in the cascade is reported.
    """
    distribute_package(docs.sparkSession)
    evaluated_df = docs.select(
        F.col("doc_id").cast("long"),
        _evaluate_cascade(cascade, metric_names).alias("verdict"),
    )
    return evaluated_df.select("doc_id", "verdict.*").withColumn(
        "kept", F.isnull("rejected_by")
    )


def filter_quality(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return the rows that pass every rule, unchanged and without a shuffle."""
    distribute_package(docs.sparkSession)
    return docs.filter(_evaluate_cascade(cascade, ())["rejected_by"].isNull())


def _evaluate_cascade(
    cascade: Sequence[CascadeStep], metric_names: Sequence[str]
) -> Column:
    ddl = ", ".join([*(f"{name} long" for name in metric_names), "rejected_by string"])
    result_type = pa.struct(parse_arrow_schema(ddl))
    rules = [step.rule for step in cascade]

    def evaluate_text(metrics: TextMetrics) -> tuple:
        first_failure = next(
            (rule.name for rule in rules if rule.rejects(metrics)), None
        )
        return *(getattr(metrics, name) for name in metric_names), first_failure

    @F.arrow_udf(ddl)
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextMetrics(utf8)) for utf8 in _to_utf8(texts)], result_type
        )

    return evaluate_batch(text_or_empty())


def _time_rule(rule: Rule, utf8: bytes) -> tuple[bool, float]:
    start_time = time.perf_counter()
    return bool(rule.rejects(TextMetrics(utf8))), time.perf_counter() - start_time


def _to_utf8(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
