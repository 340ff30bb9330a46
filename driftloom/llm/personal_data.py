"""Detect and redact personal data (PII) and the terms that could be used to infer it.

Regular expressions detect the protected entities: email addresses, IP addresses, card and phone
numbers. Redacting those is not enough if, say, a surname only ever co-occurs with one address.
Following Sanchez and Batet ("C-sanitized: a privacy model for document redaction and sanitization",
2016), the *disclosure* of a term ``t`` is the fraction of an entity ``c``'s information content
that it reveals::

    PMI(c; t) / IC(c) = log(P(c | t) / P(c)) / -log P(c)

Probabilities are estimated from document frequencies over the whole corpus: a term and an entity
co-occur if they appear in the same document, at any distance. Every entity is scored, however rare.
To give low counts less weight, ``P(c | t)`` is smoothed towards ``P(c)``::

    P(c | t) = (n_both + prior_docs * P(c)) / (n_term + prior_docs)

In documents that contain an entity, a term that reaches the disclosure threshold is generalised to
a short prefix (its stem), or redacted if the stem also reaches the threshold. Documents without an
entity are never changed.

Implemented entirely in Spark SQL. Offsets are zero-based code point positions with exclusive ends.
Null texts have no spans and stay null. Each input row produces one output row, regardless of id.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloom.functions.conditions import any_of
from driftloom.llm.texts import fingerprint, text_or_empty
from driftloom.scratch import materialize
from driftloom.session import SHUFFLE_PARTITIONS

TERM_KIND = "term"
REDACTION_MARKER = "[REDACTED]"

_LETTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_LETTER_PATTERN}+"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Tile size for joining a document's entities to its terms; does not affect results.
_ENTITIES_PER_TILE = 64
# Size limit for broadcasting the most frequent terms; does not affect results.
_COMMON_BYTES = 4 << 20
# Approximate size of a broadcast row, excluding the term itself.
_ROW_BYTES = 100


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and generalising revealing terms.

    Attributes:
        max_disclosure: Terms at or above this disclosure are generalised or redacted. At 0 a term
            reveals nothing about the entity; at 1 it identifies the entity with certainty.
        prior_docs: The number of pseudo-documents added per term for smoothing, in which the entity
            occurs at its corpus-wide rate. This keeps a single co-occurrence from being conclusive;
            0 disables smoothing.
        stem_chars: The number of leading characters kept when a term is generalised.
    """

    max_disclosure: float = 0.8
    prior_docs: float = 1.0
    stem_chars: int = 2


@dataclass(frozen=True)
class _PiiDetector:
    """A PII regex with a cheap prefilter, a match validator and a value normaliser."""

    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), weight_digit
    )
    checksum = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
PII_DETECTORS = {
    "email": _PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
        F.lower,
    ),
    "ip": _PiiDetector(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        F.lower,
    ),
    "card": _PiiDetector(
        r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _passes_luhn, _extract_digits
    ),
    "phone": _PiiDetector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
}
_PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, each with ``start``, ``end``, ``kind`` and ``replacement``.

    Spans are sorted by position. Spans of the same kind never overlap, but matches of different
    patterns may.
    """
    return _with_spans(docs, F.col("doc_id"), policy).toDF("doc_id", "spans")


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace every detected span in ``text``; overlapping spans share the first replacement."""
    annotated = _with_spans(docs, F.struct("*"), policy)
    has_spans = F.size("spans") > 0
    # Indexing a character array is cheap; substring would rescan the text from the start.
    with_chars = annotated.withColumn(
        "chars", F.when(has_spans, F.split("row.text", ""))
    )

    def slice_text(start: Column, end: Column) -> Column:
        chars = F.transform(
            F.sequence(start, end - 1), lambda index: F.get("chars", index)
        )
        return F.when(start < end, F.array_join(chars, "")).otherwise("")

    def render_span(span: Column) -> Column:
        preceding_text = slice_text(span["covered"], span["start"])
        return F.when(
            span["start"] >= span["covered"],
            F.concat(preceding_text, span["replacement"]),
        )

    body = F.array_join(F.transform("spans", render_span), "")
    tail = slice_text(F.array_max("spans.end"), F.size("chars"))
    text = F.when(has_spans, F.concat(body, tail)).otherwise(F.col("row.text"))
    return with_chars.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, payload: Column, policy: RedactionPolicy) -> DataFrame:
    """Return ``payload`` as ``row``, with ``spans``. Rows failing the prefilter skip the join."""
    key = fingerprint("doc_id", "text").alias("key")
    may_contain_pii = text_or_empty().rlike(_PREFILTER_PATTERN)
    candidates = docs.filter(may_contain_pii).select(key, text_or_empty())
    pii_texts = materialize(candidates.filter(_contains_entity()))
    mentions = materialize(_find_mentions(pii_texts))

    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement")
    spans = mentions.select("key", "kind", "start", "end", placeholder)
    if not mentions.isEmpty():
        texts = docs.select(text_or_empty())
        entity_index = _build_entity_index(mentions)
        n_docs = texts.count()
        rare_terms = _find_rare_terms(
            texts, pii_texts, _max_doc_frequencies(entity_index, n_docs, policy), policy
        )
        revealing_terms = _find_revealing_terms(
            rare_terms, entity_index, n_docs, policy
        )
        spans = spans.union(_find_term_spans(rare_terms, materialize(revealing_terms)))
    spans_by_doc = materialize(_collect_spans(spans))
    empty_spans = F.array().cast(spans_by_doc.schema["spans"].dataType)
    joined = (
        docs.filter(may_contain_pii)
        .select(key, payload.alias("row"))
        .join(spans_by_doc, "key", "left")
    )
    return joined.select("row", F.coalesce("spans", empty_spans).alias("spans")).union(
        docs.filter(~may_contain_pii).select(payload.alias("row"), empty_spans)
    )


def _contains_entity() -> Column:
    """Return whether ``text`` contains a valid match for any detector."""
    return any_of(
        F.col("text").rlike(detector.hint)
        & F.exists(
            F.regexp_extract_all("text", F.lit(detector.pattern), 0), detector.is_valid
        )
        for detector in PII_DETECTORS.values()
    )


def _matches(extractions: DataFrame) -> DataFrame:
    """Explode ``values`` into numbered rows, each with the length of the preceding ``gap``."""
    zipped = F.arrays_zip(
        F.col("values").alias("value"),
        F.transform("gaps", lambda gap: F.length(gap)).alias("gap"),
    )
    return (
        extractions.select("key", "kind", F.posexplode(zipped).alias("number", "match"))
        .select("key", "kind", "number", "match.*")
        .filter("value IS NOT NULL")
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Add each match's ``start`` and ``end`` offsets.

    Spark's regex functions return matches without offsets, so these are computed as a running sum
    of gap and match lengths.
    """
    window = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(window).cast("int")
    return matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )


def _extract_matches(kind: str, pattern: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.regexp_extract_all("text", pattern, 0).alias("values"),
        F.split("text", pattern, -1).alias("gaps"),
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return each valid match with its offsets, entity and count of identical rows (``copies``)."""
    extractions = [
        F.when(
            F.col("text").rlike(detector.hint),
            _extract_matches(kind, F.lit(detector.pattern)),
        )
        for kind, detector in PII_DETECTORS.items()
    ]
    matches = _matches(texts.select("key", F.inline(F.array(*extractions))))
    with_offsets = _with_match_offsets(
        matches.groupBy(*matches.columns).agg(F.count("*").alias("copies"))
    )

    def dispatch_by_kind(build_expr: Callable[[_PiiDetector], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("kind") == kind, build_expr(PII_DETECTORS[kind]))
                for kind in PII_DETECTORS
            )
        )

    entity = F.concat_ws(
        ":",
        "kind",
        dispatch_by_kind(lambda detector: detector.identity(F.col("value"))),
    )
    return with_offsets.filter(
        dispatch_by_kind(lambda detector: detector.is_valid(F.col("value")))
    ).select("key", "kind", "start", "end", "copies", entity.alias("entity"))


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition explicitly, since Spark would size partitions from the pre-explode data."""
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return F.concat(F.left(term, F.lit(policy.stem_chars)), F.lit("*"))


def _explode_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Explode each ``text`` into one ``term`` row per distinct term or stem."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0))
    tokenized = texts.withColumn(
        "terms", F.transform(words, lambda word: F.lower(word))
    )
    terms_and_stems = F.array_union(
        "terms", F.transform("terms", lambda term: _stem(term, policy))
    )
    return tokenized.withColumn("term", F.explode(terms_and_stems)).drop(
        "text", "terms"
    )


def _explode_terms_with_offsets(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Explode each ``text`` into every word's ``term`` and stem, with its ``start`` and ``length``.

    Word starts are detected as transitions from non-word to word characters, avoiding a shuffle.
    """
    masked = texts.withColumn(
        "mask", F.split(F.regexp_replace("text", _LETTER_PATTERN, "a"), "")
    )

    def is_word_start(index: Column) -> Column:
        return (F.get("mask", index) == "a") & ~F.get("mask", index - 1).eqNullSafe("a")

    starts = F.filter(F.sequence(F.lit(0), F.size("mask") - 1), is_word_start).alias(
        "start"
    )
    words = F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0).alias("word")
    return (
        masked.select(
            *texts.drop("text").columns, F.inline(F.arrays_zip(words, starts))
        )
        .withColumns({"length": F.length("word"), "term": F.lower("word")})
        .withColumn("term", F.explode(F.array("term", _stem(F.col("term"), policy))))
        .drop("word")
    )


def _max_doc_frequencies(
    entity_index: DataFrame, n_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return each text's ``ceiling``, the maximum document frequency of a revealing term.

    ``n_both`` is at most ``n_entity``. Substituting that into the disclosure formula and solving
    for ``n_term`` gives this bound, which is rounded up to avoid false negatives.
    """
    p_entity = F.col("n_entity") / n_docs
    prior = policy.prior_docs
    max_frequency = (n_docs + prior) * F.pow(p_entity, policy.max_disclosure) - prior
    return materialize(
        entity_index.groupBy("key").agg(F.ceil(F.max(max_frequency)).alias("ceiling"))
    )


def _most_frequent_terms(term_counts: DataFrame) -> DataFrame:
    """Return the most frequent terms that fit in ``_COMMON_BYTES``, regardless of corpus size."""
    frequency_bucket = F.floor(F.log2("n_term"))
    bucket_sizes = term_counts.groupBy(frequency_bucket).agg(
        F.sum(F.octet_length("term") + _ROW_BYTES)
    )
    total_bytes = 0
    for bucket, bucket_bytes in sorted(bucket_sizes.collect(), reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > _COMMON_BYTES:
            return term_counts.filter(frequency_bucket > bucket)
    return term_counts


def _find_rare_terms(
    texts: DataFrame,
    pii_texts: DataFrame,
    max_frequencies: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return term and stem occurrences whose ``n_term`` across ``texts`` is at most ``ceiling``.

    Frequent terms make up most of any text and would be hot keys in a shuffle join, so they are
    filtered with a broadcast join. Only the remaining terms are shuffled to look up their counts.
    """
    deduplicated = materialize(
        pii_texts.join(max_frequencies, "key").dropDuplicates(["key"])
    )
    is_rare = F.col("n_term") <= F.col("ceiling")
    term_counts = (
        _explode_terms(texts, policy).groupBy("term").agg(F.count("*").alias("n_term"))
    )
    # Unlike materializing, persisting keeps the partitioning by term and saves a shuffle on join.
    term_counts.persist(StorageLevel.DISK_ONLY)
    try:
        frequent_terms = F.broadcast(_most_frequent_terms(term_counts))
        occurrences = _explode_terms_with_offsets(deduplicated, policy).join(
            frequent_terms, "term", "left"
        )
        candidates = materialize(occurrences.filter(is_rare | F.isnull("n_term")))
        infrequent_terms = (
            candidates.filter(F.isnull("n_term"))
            .drop("n_term")
            .join(term_counts, "term")
        )
        return materialize(
            candidates.unionByName(infrequent_terms).filter(is_rare).drop("ceiling")
        )
    finally:
        term_counts.unpersist()


def _find_revealing_terms(
    rare_terms: DataFrame, entity_index: DataFrame, n_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return each ``term`` that reveals an entity in document ``key``, with its ``replacement``."""
    prior = policy.prior_docs

    def is_revealing(n_both: Column, n_term: Column) -> Column:
        p_entity = F.col("n_entity") / n_docs
        p_entity_given_term = (n_both + prior * p_entity) / (n_term + prior)
        return (
            1 - F.try_divide(F.log(p_entity_given_term), F.log(p_entity))
            >= policy.max_disclosure
        )

    def may_reveal(term: Column) -> Column:
        """Prefilter with the bound ``n_both <= min(n_entity, n_term)``, with no false negatives."""
        return is_revealing(F.least("n_entity", term["n_term"]), term["n_term"])

    terms_by_doc = rare_terms.groupBy("key").agg(
        F.collect_set(F.struct("term", "n_term")).alias("terms")
    )
    tiles = _repartition_for_explode(
        _build_entity_tiles(entity_index).join(terms_by_doc, "key"), "key", "tile"
    )
    entities = tiles.select("key", "terms", F.inline("entities"))
    candidates = F.inline(F.filter("terms", may_reveal))
    cooccurrences = materialize(
        entities.select("key", "entity", "n_entity", "copies", candidates)
    )
    # If the entity or the term occurs in no other text, the upper bound on n_both is exact.
    is_bound_exact = F.least("n_entity", "n_term") == F.col("copies")
    unverified = cooccurrences.filter(~is_bound_exact)
    revealing_pairs = (
        unverified.groupBy("entity", "n_entity", "term", "n_term")
        .agg(F.sum("copies").alias("n_both"))
        .filter(is_revealing(F.col("n_both"), F.col("n_term")))
    )
    verified = unverified.join(revealing_pairs, ["entity", "term"], "left_semi")
    revealing_terms = materialize(
        cooccurrences.filter(is_bound_exact)
        .unionByName(verified)
        .select("key", "term")
        .distinct()
    )
    is_stem = F.col("term").endswith("*")
    stems = revealing_terms.filter(is_stem).selectExpr(
        "key", "term AS stem", "true AS must_go"
    )
    full_terms = revealing_terms.filter(~is_stem).withColumn(
        "stem", _stem(F.col("term"), policy)
    )
    must_redact = F.isnotnull("must_go") | (F.length("term") <= policy.stem_chars)
    replacement = (
        F.when(must_redact, REDACTION_MARKER)
        .otherwise(F.col("stem"))
        .alias("replacement")
    )
    return full_terms.join(stems, ["key", "stem"], "left").select(
        "key", "term", replacement
    )


def _build_entity_index(mentions: DataFrame) -> DataFrame:
    """Map each ``entity`` and its frequency ``n_entity`` to its documents' ``key`` and ``copies``.

    Entities that occur in exactly the same documents are revealed by the same terms, so only one
    representative is kept. A list of addresses that appear nowhere else thus costs as much as one.
    """
    postings = mentions.select("entity", "key", "copies").distinct()
    # Keys are 128-bit hashes, so summing each 32-bit chunk gives an order-independent set hash.
    key_chunks = (
        F.conv(F.hex(F.substring("key", start, 4)), 16, 10) for start in (1, 5, 9, 13)
    )
    doc_set_hash = F.array(
        *(F.sum(chunk.cast("decimal(10, 0)")) for chunk in key_chunks)
    )
    entities = postings.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), doc_set_hash.alias("documents")
    )
    representatives = entities.groupBy("documents", "n_entity").agg(
        F.min("entity").alias("entity")
    )
    return materialize(
        postings.join(materialize(representatives.drop("documents")), "entity")
    )


def _build_entity_tiles(entity_index: DataFrame) -> DataFrame:
    """Group each document's ``entities`` into tiles to avoid skew from entity-heavy documents."""
    position = F.row_number().over(Window.partitionBy("key").orderBy("entity")) - 1
    return (
        entity_index.withColumn("tile", F.floor(position / _ENTITIES_PER_TILE))
        .groupBy("key", "tile")
        .agg(F.collect_list(F.struct("entity", "n_entity", "copies")).alias("entities"))
    )


def _find_term_spans(rare_terms: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return a span for every occurrence of each text's revealing terms."""
    occurrences = rare_terms.join(revealing_terms, ["key", "term"]).withColumn(
        "end", F.expr("start + length")
    )
    return occurrences.select(
        "key", F.lit(TERM_KIND).alias("kind"), "start", "end", "replacement"
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans in order; ``covered`` is the maximum end of preceding spans."""
    window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_term = F.col("kind") == TERM_KIND
    # Fully redact a term that overlaps an entity, since its stem could leak part of the entity.
    overlaps_next = is_term & (F.lead("start").over(window) < F.col("end"))
    replacement = F.when(overlaps_next, REDACTION_MARKER).otherwise(
        F.col("replacement")
    )
    span = F.struct("start", "covered", "end", "kind", "replacement")
    return (
        spans.withColumns(
            {
                "covered": F.coalesce(max_previous_end, F.lit(0)),
                "replacement": replacement,
            }
        )
        .filter(~is_term | (F.col("end") > F.col("covered")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
