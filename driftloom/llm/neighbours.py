"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

For unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance. Each
hash table quantises several Gaussian projections into equal-width slots (Datar et al., 2004). A
query probes its own bucket and then adjacent buckets, nearest boundaries first (Lv et al.,
"Multi-probe LSH", 2007). Candidates from all tables are merged and ranked by exact similarity.

The index is sharded by row: each shard holds all hash tables for its own rows and processes queries
in blocks. Each vector is therefore stored once rather than once per table, and skewed buckets are
distributed across all shards and never capped.
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftloom.llm.texts import bounded_sample, concat_ranges
from driftloom.scratch import materialize
from driftloom.session import distribute_package

# Maximum number of vector components per shard and per query block.
SHARD_NUMBERS = 1 << 22
QUERIES_PER_BATCH = 64
WIDTH_GROWTH_FACTOR = 1.12
MIN_BUCKET_WIDTH = 0.05

_RESULT_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})

# Takes a shard's unit vectors and returns a function from unit query vectors to a candidate mask.
CandidateSelector = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class LshConfig:
    """Hash table and probing parameters for multi-probe LSH.

    Attributes:
        width: The slot width; wider slots increase both recall and cost.
        tables: The number of hash tables.
        projections: The number of projections in each table's hash key.
        probes: The number of buckets a query probes in each table.
        seed: The random seed for the projections.
    """

    width: float = 2.5
    tables: int = 16
    projections: int = 14
    probes: int = 128
    seed: int = 0

    def selector(self, units: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Index unit vectors and return a function that flags those in a query's probed buckets."""
        rng = np.random.default_rng([self.seed, units.shape[1]])
        shape = self.tables, self.projections
        directions = rng.standard_normal(
            (self.tables, units.shape[1], self.projections)
        )
        offsets = rng.random(shape)
        # Keys are linear in the slot indices, so moving to an adjacent slot adds a constant.
        multipliers = rng.integers(1 << 62, size=shape)

        def project(vectors: np.ndarray, table: int) -> np.ndarray:
            return vectors @ directions[table] / self.width + offsets[table]

        def compute_keys(coords: np.ndarray, table: int) -> np.ndarray:
            return np.floor(coords).astype(np.int64) @ multipliers[table]

        keys = np.array(
            [compute_keys(project(units, table), table) for table in range(self.tables)]
        )
        row_indices = keys.argsort(axis=1)
        keys.sort(axis=1)

        def select_candidates(queries: np.ndarray) -> np.ndarray:
            mask = np.zeros((len(queries), len(units)), bool)
            for table in range(self.tables):
                coords = project(queries, table)
                probe_keys = compute_keys(coords, table)[:, None] + self._steps(
                    coords % 1, multipliers[table]
                )
                starts = keys[table].searchsorted(probe_keys)
                sizes = keys[table].searchsorted(probe_keys, side="right") - starts
                query_indices = np.repeat(np.arange(len(queries)), sizes.sum(axis=1))
                mask[
                    query_indices,
                    row_indices[table, concat_ranges(starts.ravel(), sizes.ravel())],
                ] = True
            return mask

        return select_candidates

    def _steps(self, slot_offsets: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the key deltas of the buckets each query probes, lowest cost first."""
        boundary_distances = np.hstack([slot_offsets, 1 - slot_offsets])
        boundary_order = boundary_distances.argsort(axis=1)
        perturbation_sets = perturbations(self.projections, 2 * self.probes)
        costs = (
            np.take_along_axis(boundary_distances, boundary_order, axis=1) ** 2
            @ perturbation_sets.T
        )
        key_deltas = (
            np.hstack([-multipliers, multipliers])[boundary_order] @ perturbation_sets.T
        )
        return np.take_along_axis(
            key_deltas, costs.argsort(axis=1)[:, : self.probes], axis=1
        )


@cache
def perturbations(projections: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets with the lowest expected cost, as 0/1 rows.

    Each row flags the slot boundaries to cross, numbered from nearest to farthest. The first and
    last belong to the same projection and are mutually exclusive, as is each pair further inwards.
    The cost is the squared distance.
    """
    n_boundaries = 2 * projections
    selected, heap = [()], [(1, (0,))]
    while heap and len(selected) < count:
        _, perturbation = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            selected.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < n_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (sum((boundary + 1) ** 2 for boundary in successor), successor),
                )
    return np.array(
        [np.isin(np.arange(n_boundaries), perturbation) for perturbation in selected],
        np.int64,
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Materialize ``vec_id`` and ``embedding`` for the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or
    non-finite value. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.min("embedding").alias("embedding")))


def search(
    vectors: DataFrame, queries: DataFrame, k: int, config: LshConfig
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` of the approximate top ``k``.

    Both inputs must come from :func:`filter_valid_vectors`. Each query is compared with vectors of
    the same dimension, excluding its own id. Ties are broken by lowest id. If a shard's probed
    buckets contain fewer than ``k`` rows, the whole shard is ranked so that sparse buckets never
    reduce the number of results.
    """
    return _nearest(vectors, queries, k, config.selector)


def exact_search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force version of :func:`search`, with every row as a candidate."""
    return _nearest(vectors, queries, k, _select_all_candidates)


def tune_bucket_width(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    config: LshConfig = LshConfig(),
    sample_queries: int = 200,
) -> tuple[LshConfig, float]:
    """Increase the bucket width until a query sample reaches ``recall`` against exact search.

    Evaluates at most ``sample_queries`` queries against all vectors. The initial width is derived
    from the distance to their ``k``-th neighbours. Returns the config and its measured recall.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall lies between 0 and 1")
    sample = materialize(bounded_sample(queries, sample_queries))
    ground_truth = exact_search(vectors, sample, k).collect()
    if not ground_truth:
        return config, 1.0
    expected_pairs = {(row.query_id, row.vec_id) for row in ground_truth}
    distance = math.sqrt(
        max(2 - 2 * np.quantile([row.score for row in ground_truth], 0.1), 0)
    )
    config = replace(config, width=max(2.6 * distance, MIN_BUCKET_WIDTH))
    while True:
        results = search(vectors, sample, k, config).collect()
        measured_recall = len(
            expected_pairs & {(row.query_id, row.vec_id) for row in results}
        ) / len(expected_pairs)
        if measured_recall >= recall:
            return config, measured_recall
        # Grow small widths faster: outlier queries with no close neighbour need much wider slots.
        config = replace(
            config,
            width=max(config.width * WIDTH_GROWTH_FACTOR, min(2 * config.width, 2)),
        )


def _select_all_candidates(units: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    return lambda queries: np.ones((len(queries), len(units)), bool)


def _nearest(
    vectors: DataFrame, queries: DataFrame, k: int, selector: CandidateSelector
) -> DataFrame:
    """Search every shard with every query block and merge the per-shard top ``k`` results."""

    def compute_partition_count(df: DataFrame) -> int:
        n_components = df.agg(F.sum(F.size("embedding"))).first()[0] or 1
        return math.ceil(n_components / SHARD_NUMBERS)

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    partition_counts = {
        "shard": max(compute_partition_count(vectors), parallelism),
        "block": compute_partition_count(queries),
    }

    def assign_tiles(df: DataFrame, partition_col: str, replica_col: str) -> DataFrame:
        return df.select(
            "vec_id",
            "embedding",
            F.lit(partition_col == "block").alias("is_query"),
            F.size("embedding").alias("length"),
            F.pmod(F.hash("vec_id"), F.lit(partition_counts[partition_col])).alias(
                partition_col
            ),
            F.explode(
                F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
            ).alias(replica_col),
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, selector)

    distribute_package(vectors.sparkSession)
    tiles = assign_tiles(vectors, "shard", "block").unionByName(
        assign_tiles(queries, "block", "shard")
    )
    grouped = tiles.groupBy("length", "shard", "block")
    results = grouped.applyInArrow(process_tile, from_arrow_schema(_RESULT_SCHEMA))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_tile(tile: pa.Table, k: int, selector: CandidateSelector) -> pa.Table:
    tile = tile.sort_by([("is_query", "ascending"), ("vec_id", "ascending")])
    ids = tile["vec_id"].to_numpy()
    n_indexed = len(ids) - int(tile["is_query"].to_numpy().sum())
    vectors = tile["embedding"].combine_chunks().flatten().to_numpy().astype(float)
    vectors = vectors.reshape(len(ids), -1)
    # Scaling by a power of two preserves cosines and avoids overflow or underflow in the norms.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    select_candidates = selector(unit_vectors[:n_indexed])

    results = {"query_id": [], "vec_id": [], "score": []}
    for batch_start in range(n_indexed, len(ids), QUERIES_PER_BATCH):
        candidate_masks = select_candidates(
            unit_vectors[batch_start : batch_start + QUERIES_PER_BATCH]
        )
        for query_index, is_candidate in enumerate(candidate_masks, batch_start):
            is_not_self = ids[:n_indexed] != ids[query_index]
            rows = np.flatnonzero(is_candidate & is_not_self)
            rows = rows if len(rows) >= k else np.flatnonzero(is_not_self)
            # Unlike a matrix product, this gives identical vectors exactly equal scores.
            scores = (vectors[rows] * vectors[query_index]).sum(axis=1) / (
                norms[rows] * norms[query_index]
            )
            top_indices = _top_k_indices(scores, k)
            results["query_id"] += [ids[query_index]] * len(top_indices)
            results["vec_id"] += ids[rows[top_indices]].tolist()
            results["score"] += scores[top_indices].tolist()
    return pa.table(results, schema=_RESULT_SCHEMA)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
