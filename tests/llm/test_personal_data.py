"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from driftloom.llm.jobs import personal_data_report
from driftloom.llm.personal_data import RedactionPolicy, find_personal_data, sanitize
from tests.helpers import assert_rows, get_physical_plan, shuffle_sizes
from tests.llm.corpora import edge_case_rows

DOCUMENT_SCHEMA = "doc_id long, text string"


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    weighted = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        13 <= len(weighted) <= 19
        and sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans_by_id(docs):
    rows = find_personal_data(docs).collect()
    return {
        row.doc_id: sorted((s.kind, s.start, s.end) for s in row.spans) for row in rows
    }


def test_pattern_spans_match_reference_regexes(table):
    fragments = [
        *" .-_@+()\né\U0001f600",
        "a@b.c",
        "x",
        "0",
        "255",
        "256",
        "001.",
        "1.2.3.4",
    ]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-0199", "4111111111111112"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.999.4.5.6.7", "+4111 1111 1111 1111"]
    spans_by_id = collect_spans_by_id(table(DOCUMENT_SCHEMA, enumerate(texts)))
    for doc_id, text in enumerate(texts):
        assert [span for span in spans_by_id[doc_id] if span[0] != "term"] == sorted(
            reference_pii_spans(text)
        )


def test_sample_report_matches_reference_without_python_udfs(
    spark, sample_data, sample_docs
):
    report = personal_data_report(spark, sample_data)
    rows_by_id = {row.doc_id: row for row in report.collect()}
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))
    for doc in sample_docs:
        spans, row = reference_pii_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized) and bool(row.spans) == bool(serialized)


def test_identifying_terms_are_generalized_or_redacted(table):
    filler = " and so on" * 40
    texts = [
        "Ask Zyxel of Marlowe at z@example.org today.",
        "\U0001f600 ZYXEL, Marlowe: Z@example.org, or ask",
        f"marlowe zyxel z@example.org{filler} Zyxel and zyxels",
        f"z@example.org{filler} Marlowe",
        *["Ask Quibble at q@example.org."] * 4,
        *(f"ask the market of today at noon or so on and off {n}" for n in range(60)),
    ]
    expected = [
        "Ask [REDACTED] of ma* at [EMAIL] today.",
        "\U0001f600 [REDACTED], ma*: [EMAIL], or ask",
        f"ma* [REDACTED] [EMAIL]{filler} [REDACTED] and zyxels",
        f"[EMAIL]{filler} ma*",
        *["Ask [REDACTED] at [EMAIL]."] * 4,
        *texts[8:],
    ]
    docs = table(DOCUMENT_SCHEMA, enumerate(texts))
    assert_rows(sanitize(docs), enumerate(expected))
    assert collect_spans_by_id(docs)[0] == [
        ("email", 24, 37),
        ("term", 4, 9),
        ("term", 13, 20),
    ]


def test_redacts_terms_for_entities_in_only_one_or_two_documents(table):
    texts = [
        "Ask Zyxel at z@example.org",
        "Ask Quibble at q@example.org",
        "Quibble: q@example.org",
    ]
    expected = [
        "Ask [REDACTED] at [EMAIL]",
        "Ask [REDACTED] at [EMAIL]",
        "[REDACTED]: [EMAIL]",
    ]
    non_pii = ["ask at noon"] * 60
    assert_rows(
        sanitize(table(DOCUMENT_SCHEMA, enumerate(texts + non_pii))),
        enumerate(expected + non_pii),
    )


def test_redacts_terms_regardless_of_distance_from_entity(table):
    filler = " and so on" * 40
    texts = [f"Dear Zyxel{filler * n} z@example.org" for n in (1, 2, 3)]
    expected = [f"Dear [REDACTED]{filler * n} [EMAIL]" for n in (1, 2, 3)]
    texts += ["Dear Quibble 12 and 4111 1111 1111 1111", "and x10.0.0.1"]
    expected += ["Dear [REDACTED] 12 and [CARD]", "and [REDACTED]"]
    non_pii = ["dear 12 and so on x1"] * 60
    assert_rows(
        sanitize(table(DOCUMENT_SCHEMA, enumerate(texts + non_pii))),
        enumerate(expected + non_pii),
    )


def test_term_spans_match_brute_force_cooccurrence_counts(table):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(600)]
    addresses = [f"u{n}@example.org" for n in range(200)]
    weights = [1 / (n + 1) for n in range(600)]
    texts = [
        " ".join(
            rng.choices(words, weights, k=12) + rng.sample(addresses, rng.randrange(4))
        )
        for _ in range(300)
    ]
    rows = list(enumerate([*texts, " ".join(addresses + words[::3])]))
    rows += rows[:20]
    entities = [
        {text[start:end] for _, start, end in reference_pii_spans(text)}
        for _, text in rows
    ]
    postings = defaultdict(set)
    for index, (_, text) in enumerate(rows):
        for item in {*re.findall(r"\w+", text), *entities[index]}:
            postings[item].add(index)

    def is_identifying(term, entity):
        prior = len(postings[entity]) / len(rows)
        posterior = (len(postings[term] & postings[entity]) + prior) / (
            len(postings[term]) + 1
        )
        return math.log(posterior / prior) / -math.log(prior) >= 0.8

    spans_by_id = collect_spans_by_id(table(DOCUMENT_SCHEMA, rows))
    for (doc_id, text), doc_entities in zip(rows, entities):
        matches = re.finditer(r"w[0-9]+", text)
        terms = [
            ("term", *m.span())
            for m in matches
            if any(is_identifying(m[0], entity) for entity in doc_entities)
        ]
        assert spans_by_id[doc_id] == sorted(reference_pii_spans(text) + terms)


def test_common_words_and_texts_without_an_entity_are_not_shuffled(table):
    filler = " ".join("w" * n for n in range(1, 50))
    non_pii = [f"{filler} 7"] * 500
    texts = [f"{filler} Zyxel{n} 10.0.0.{n}" for n in range(10)]
    with shuffle_sizes() as sizes:
        sanitized = sanitize(table(DOCUMENT_SCHEMA, enumerate(texts + non_pii)))
    assert_rows(sanitized, enumerate([f"{filler} zy* [IP]"] * 10 + non_pii))
    assert 0 < max(sizes) < 200


@pytest.mark.parametrize("common_bytes", [0, 1000, 1 << 20])
def test_edge_case_redaction_is_independent_of_common_term_limit(
    table, monkeypatch, common_bytes
):
    monkeypatch.setattr("driftloom.llm.personal_data._COMMON_BYTES", common_bytes)
    cases = [
        *[(1, "Zyxel\n\nz@example.org zyxel", "[REDACTED]\n\n[EMAIL] [REDACTED]")] * 2,
        (
            1,
            "a \U0001d49c\U0001d4b7c\0İzmir, 10.0.0.1",
            "a [REDACTED]\0[REDACTED], [IP]",
        ),
        (None, "\U0001f600Marle\u0301ne q@example.org ", "\U0001f600ma* [EMAIL] "),
        (None, "q@example.org_MARLE\u0301NE", "[EMAIL]_ma*"),
        (None, None, None),
        (2, "", ""),
        *[(3, "a market at noon", "a market at noon")] * 90,
    ]
    docs = table(DOCUMENT_SCHEMA, [case[:2] for case in cases])
    assert_rows(sanitize(docs), [(doc_id, expected) for doc_id, _, expected in cases])


@pytest.mark.parametrize(
    "policy", [RedactionPolicy(), RedactionPolicy(0.5, 0), RedactionPolicy(0.3, 4)]
)
def test_detects_terms_at_disclosure_threshold(table, policy):
    n_docs, n_entity = 150, 3
    prior = n_entity / n_docs

    def is_identifying(n_term):
        n_both = min(n_entity, n_term)
        posterior = (n_both + policy.prior_docs * prior) / (n_term + policy.prior_docs)
        return math.log(posterior / prior) / -math.log(prior) >= policy.max_disclosure

    # The word "w7" appears in the first seven documents, and so on.
    texts = [
        " ".join(f"w{n}" for n in range(index + 1, 100)) for index in range(n_docs)
    ]
    texts[:n_entity] = [f"{text} z@example.org" for text in texts[:n_entity]]
    row = (
        find_personal_data(table(DOCUMENT_SCHEMA, enumerate(texts)), policy)
        .where("doc_id = 0")
        .first()
    )
    terms = [
        texts[0][span.start : span.end] for span in row.spans if span.kind == "term"
    ]
    assert terms == [f"w{n}" for n in range(1, 100) if is_identifying(n)]
    assert n_entity < len(terms) < 90


def test_handles_overlapping_spans_duplicate_rows_and_long_inputs(table):
    cases = [
        (1, "at 10.0.0.1@example.org!", "at [EMAIL]!"),
        (1, "at 10.0.0.1@example.org!", "at [EMAIL]!"),
        (1, "10.0.0.2", "[IP]"),
        (None, "é +44 20 7946 0000,4111111111111111", "é [PHONE],[CARD]"),
        (2, "7" * 200_000, "7" * 200_000),
        (3, "a" * 200_000 + " @", "a" * 200_000 + " @"),
        (4, "a@b" + ".c" * 50_000, "[EMAIL]"),
        (
            5,
            "".join(f"é u{n}@example.org " for n in range(20_000)),
            "é [EMAIL] " * 20_000,
        ),
    ]
    docs = table(DOCUMENT_SCHEMA, [case[:2] for case in cases])
    assert_rows(sanitize(docs), [(doc_id, expected) for doc_id, _, expected in cases])


def test_pii_free_edge_cases_and_empty_tables_are_unchanged(odd_docs, no_docs):
    assert_rows(sanitize(odd_docs), edge_case_rows())
    assert find_personal_data(no_docs).isEmpty()
