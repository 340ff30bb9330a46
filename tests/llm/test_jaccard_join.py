import random
from fractions import Fraction
from itertools import combinations

import pytest

from driftloom.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from driftloom.llm.jobs import near_duplicate_groups
from driftloom.llm.shingles import SimilarityConfig
from tests.helpers import assert_rows
from tests.llm.corpora import edge_case_rows, generate_text, words_of

DOCUMENT_SCHEMA = "doc_id long, text string"


def get_shingles(text, width=5):
    words = words_of(text, lower=True)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(3, 4)):
    for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (
            union := len(left) + len(right) - overlap
        ):
            yield a, b, overlap / union


def brute_force_clusters(rows, similarity=SimilarityConfig()):
    shingle_sets = {
        doc_id: get_shingles(text, similarity.width) for doc_id, text in rows
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, similarity.threshold):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def make_near_duplicates(seed):
    """Generate chained and star-shaped clusters of near-duplicates, many close to the threshold."""
    rng, texts = random.Random(seed), []
    for cluster in range(5):
        variants = [
            generate_text(f"{seed}:{cluster}", rng.choice([12, 60, 150])).split()
        ]
        for _ in range(40):
            words = list(rng.choice(variants if cluster % 2 else variants[:1]))
            for _ in range(rng.randrange(4)):
                index = rng.randrange(len(words))
                words[index : index + rng.randrange(3)] = [f"w{rng.randrange(5)}"]
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("seed", "similarity", "docs_per_chunk"),
    [
        (0, SimilarityConfig(), 512),
        (1, SimilarityConfig(), 3),
        (2, SimilarityConfig(Fraction(1, 2), 3, 5), 8),
    ],
)
def test_groups_and_links_match_brute_force(table, seed, similarity, docs_per_chunk):
    rows = make_near_duplicates(seed)
    join = JaccardJoin.build(table(DOCUMENT_SCHEMA, rows), similarity, docs_per_chunk)
    assert_rows(join.groups(), brute_force_clusters(rows, similarity))

    shingle_sets = {
        doc_id: get_shingles(text, similarity.width) for doc_id, text in rows
    }
    min_ids = {shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())}
    distinct = {doc_id: shingles for shingles, doc_id in min_ids.items()}
    assert_rows(join.links(), brute_force_similar_pairs(distinct, similarity.threshold))
    assert_rows(
        join.copies,
        [
            (doc_id, min_ids[shingle_sets[doc_id]])
            for doc_id in shingle_sets
            if doc_id not in distinct
        ],
    )


def test_similarity_threshold_is_inclusive(table):
    words = generate_text(0, 44).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:34])), (3, " ".join(words[-33:]))]
    groups = JaccardJoin.build(table(DOCUMENT_SCHEMA, rows)).groups()
    assert_rows(groups, [(1, 40, 1), (2, 30, 1), (3, 29, 3)])


def test_sample_groups_match_brute_force(spark, sample_data, sample_docs):
    expected = brute_force_clusters(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    )
    assert_rows(near_duplicate_groups(spark, sample_data), expected)


def test_shared_boilerplate_alone_produces_no_candidates(table):
    rows = [
        (n, f"{generate_text('shared', 80)} {generate_text(n, 20)}") for n in range(300)
    ]
    assert JaccardJoin.build(table(DOCUMENT_SCHEMA, rows)).members.isEmpty()


def test_groups_and_deduplicates_edge_case_documents(odd_docs):
    duplicate_of = {2: 1, 7: 6}
    expected = [
        (n, len(get_shingles(text)), duplicate_of.get(n, n))
        for n, text, *_ in edge_case_rows()
    ]
    assert_rows(JaccardJoin.build(odd_docs).groups(), expected)

    sorted_rows = sorted(edge_case_rows(), key=lambda row: row[1] or "", reverse=True)
    deduplicated = {row[0]: row for row in sorted_rows if row[0] not in duplicate_of}
    assert_rows(drop_near_duplicates(odd_docs), deduplicated.values())


def test_tables_without_shingles(table, no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
    blank_docs = table(DOCUMENT_SCHEMA, [(1, None), (2, "")])
    assert_rows(JaccardJoin.build(blank_docs).groups(), [(1, 0, 1), (2, 0, 2)])
