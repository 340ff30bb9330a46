import numpy as np
import pyarrow.parquet as pq
import pytest

from driftloom.llm import neighbours
from driftloom.llm.jobs import nearest_embeddings
from driftloom.llm.neighbours import (
    LshConfig,
    exact_search,
    perturbations,
    search,
    tune_bucket_width,
    filter_valid_vectors,
)
from tests.helpers import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_knn(points, query_ids, k=5):
    for query_id in query_ids:
        scores = l2_normalize(points) @ l2_normalize(points)[query_id]
        top_k = [
            vec_id for vec_id in np.argsort(-scores).tolist() if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def compute_recall(results, points, query_ids):
    for row in results:
        assert row.score == pytest.approx(
            np.dot(*l2_normalize(points[[row.query_id, row.vec_id]]))
        )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(points, query_ids)
    }
    assert len(results) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def make_clustered_points(n_points):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(n_points // 20, 32))
    return np.repeat(centres, 20, axis=0) + rng.normal(0, 0.3, (n_points, 32))


def test_search_has_high_recall_on_sample(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    points = np.array(embeddings["embedding"].to_pylist())
    results = nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert compute_recall(results, points, range(0, len(points), 50)) >= 0.9


def test_tuning_on_query_sample_gives_high_recall_across_shards(table, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_NUMBERS", 10_000)
    points = make_clustered_points(2000)
    vectors = filter_valid_vectors(table(VECTOR_SCHEMA, enumerate(points.tolist())))
    queries = vectors.filter("vec_id % 5 = 0")
    assert_rows(
        exact_search(vectors, queries, 5), brute_force_knn(points, range(0, 2000, 5))
    )
    lsh_config, _ = tune_bucket_width(vectors, queries, 5, sample_queries=60)
    results = search(vectors, queries, 5, lsh_config).collect()
    assert compute_recall(results, points, range(0, 2000, 5)) >= 0.9


def test_multi_probe_improves_recall_with_few_candidates():
    points = l2_normalize(make_clustered_points(4000))
    true_pairs = np.array(
        [
            (query_id, vec_id)
            for query_id, _, vec_id, _ in brute_force_knn(points, range(100))
        ]
    )
    single_probe_mask, multi_probe_mask = (
        LshConfig(width=1.0, probes=probes).selector(points)(points[:100])
        for probes in (1, 128)
    )
    assert (
        single_probe_mask[*true_pairs.T].mean()
        < 0.6
        < 0.9
        < multi_probe_mask[*true_pairs.T].mean()
    )
    assert multi_probe_mask.mean() < 0.02


def test_perturbations_are_distinct_valid_and_sorted_by_cost():
    masks = perturbations(4, 1000)
    assert len(np.unique(masks, axis=0)) == len(masks) == 3**4
    assert not (masks & masks[:, ::-1]).any()
    assert (np.diff(masks @ np.arange(1, 9) ** 2) >= 0).all()


def test_search_handles_edge_case_vectors_and_ties(table):
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (9, [2.0, 0.0]),
        (8, [1e300, 0.0]),
        (7, [-1.0, 0.0]),
    ]
    rows += [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [1.0, float("nan")]),
    ]
    rows += [
        (6, [float("-inf"), 1.0]),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0, 0.0]),
        (11, [1.0]),
    ]
    vectors = filter_valid_vectors(
        table(VECTOR_SCHEMA, rows).selectExpr("*", "1 AS shard", "2 AS score")
    )
    results = search(vectors, vectors.filter("vec_id % 10 = 0"), 5, LshConfig())
    assert_rows(results, [(0, 1, 8, 1.0), (0, 2, 9, 1.0), (0, 3, 7, -1.0)])
    assert search(
        vectors.filter("vec_id = 11"), vectors.filter("vec_id = 0"), 5, LshConfig()
    ).isEmpty()


def test_large_duplicate_group_breaks_ties_by_lowest_id(table):
    vectors = filter_valid_vectors(
        table(VECTOR_SCHEMA, [(n, [0.3, 0.7, 0.1]) for n in range(3000)])
    )
    queries = vectors.filter("vec_id = 1")
    results = search(vectors, queries, 3, tune_bucket_width(vectors, queries, 3)[0])
    assert_rows(results.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_empty_table_returns_no_neighbours(table):
    vectors = filter_valid_vectors(table(VECTOR_SCHEMA, []))
    assert search(
        vectors, vectors, 5, tune_bucket_width(vectors, vectors, 5)[0]
    ).isEmpty()
