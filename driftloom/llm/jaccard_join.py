"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: if two sets are similar enough, their prefixes must overlap under
any global token ordering. Filtering under several orderings loses no matches and leaves few false
positives (Rong et al., "Efficient and scalable processing of string similarity join", 2013).

1. Compute document frequencies over the corpus, so that every ordering can put rare shingles
   first. Most documents then have only unique shingles in their prefix and are pruned.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Map each prefix token of the first ordering to a hub, the lowest document id with that token.
   Documents that share such a token are grouped under the same hub without enumerating pairs.
4. Compare the members of each hub in tiles of bounded size, intersecting the filters of all
   orderings and verifying the remaining candidates.

Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size
forms a single shingle. Null or blank texts have no shingles and never match; rows with a null id
never match either. Rows that share an id are treated as one document with several texts.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftloom.llm import shingles
from driftloom.llm.shingles import SimilarityConfig
from driftloom.llm.texts import BLOCK_BYTES, select_id_and_text
from driftloom.operators.components import connected_components
from driftloom.scratch import materialize
from driftloom.session import distribute_package

# A tile compares two chunks. A long document counts as several towards the chunk size.
DOCS_PER_CHUNK = 512
SHINGLES_PER_DOC = 2048
ROW_BYTES = 128
MAX_TASKS = 200_000

_SET_COLUMNS = ["doc_id", "content"]
_TILE_COLUMNS = [
    "hub",
    "tile",
    "is_left",
    "is_right",
    "doc_id",
    "n_shingles",
    "shared",
    "marks",
]


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized join tables, used to compute near-duplicate groups or all matching pairs.

    Attributes:
        sizes: ``doc_id`` and ``n_shingles`` of every row.
        copies: Maps each duplicate ``doc_id`` to its ``representative``, the lowest id with an
            identical shingle set.
        members: The representatives assigned to each ``hub``, with their shared shingles and the
            hub's number of ``chunks``.
    """

    similarity: SimilarityConfig
    docs_per_chunk: int
    sizes: DataFrame
    copies: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        docs_per_chunk: int = DOCS_PER_CHUNK,
    ) -> "JaccardJoin":
        """Index all documents. ``docs_per_chunk`` controls task size and never affects results."""
        distribute_package(docs.sparkSession)
        profiles_df = materialize(
            _build_shingle_profiles(select_id_and_text(docs), similarity)
        )
        candidates_df = profiles_df.where("content IS NOT NULL")
        distinct_df = candidates_df.groupBy("content", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.first(F.length("marks")).alias("n_shared"),
            F.first("prefix").alias("prefix"),
        )
        sets_df = materialize(
            distinct_df.withColumn("set_id", F.monotonically_increasing_id())
        )
        duplicates_df = materialize(
            candidates_df.join(
                sets_df.selectExpr("content", "doc_id AS representative"), "content"
            )
            .where("doc_id != representative")
            .select("doc_id", "representative")
        )
        # Join the shingles to their hubs up front, so each comparison needs only one shuffle.
        tokens_df = (
            candidates_df.drop("prefix")
            .repartition(*_SET_COLUMNS)
            .dropDuplicates(_SET_COLUMNS)
        )
        members_df = materialize(
            _assign_to_hubs(sets_df, similarity, docs_per_chunk).join(
                tokens_df, _SET_COLUMNS
            )
        )
        sizes_df = profiles_df.select("doc_id", "n_shingles")
        return cls(similarity, docs_per_chunk, sizes_df, duplicates_df, members_df)

    def links(self) -> DataFrame:
        """Return every matching pair of representatives, ``doc_a < doc_b``, with its ``jaccard``.

        Together with ``copies`` this is the full join result. The number of pairs is quadratic in
        the size of a near-duplicate group; use :meth:`groups` if only group membership is needed.
        """
        members_df = self.members.selectExpr(
            "*", "chunks AS open_chunks", "false AS is_core"
        )
        return self._compare(_build_tiles(members_df), spanning=False).distinct()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

        ``component_id`` is the lowest id in the connected component, or null if the id is null.
        """
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        labelled_df = self.sizes.join(self._components(), "doc_id", "left")
        return labelled_df.select("doc_id", "n_shingles", component_id)

    def _components(self) -> DataFrame:
        """Compute connected components without an all-pairs comparison of large groups.

        First, each hub is hash-partitioned into chunks with two different salts, and documents are
        compared only within a chunk. This fully resolves small hubs and connects large groups in
        linear time. Then, in large hubs, members outside the largest component are compared with
        all other members.
        """
        salt = F.explode(F.sequence(F.lit(0), (F.col("chunks") > 1).cast("int")))
        chunk_tiles_df = self.members.withColumn("deal", salt).select(
            "*",
            F.struct(
                "deal", F.pmod(F.xxhash64("doc_id", "hub", "deal"), "chunks")
            ).alias("tile"),
            F.lit(True).alias("is_left"),
            F.lit(True).alias("is_right"),
        )
        components_df = _merge_components(
            self.copies, self._compare(chunk_tiles_df, spanning=True)
        )
        large_hub_members_df = self.members.where("chunks > 1")
        if large_hub_members_df.isEmpty():
            return components_df
        outlier_tiles_df = _build_tiles(
            _mark_hub_cores(large_hub_members_df, components_df, self.docs_per_chunk)
        )
        extra_links_df = materialize(self._compare(outlier_tiles_df, spanning=True))
        return (
            components_df
            if extra_links_df.isEmpty()
            else _merge_components(components_df, extra_links_df)
        )

    def _compare(self, tiles_df: DataFrame, spanning: bool) -> DataFrame:
        similarity = self.similarity

        def find_links(tile: pa.Table) -> pa.Table:
            return shingles.find_tile_links(tile, similarity, spanning)

        grouped = tiles_df.select(*_TILE_COLUMNS).groupBy("hub", "tile")
        return grouped.applyInArrow(find_links, from_arrow_schema(shingles.LINK_SCHEMA))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate group.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    groups_df = JaccardJoin.build(docs, similarity).groups()
    canonical_ids_df = groups_df.where("doc_id = component_id").select("doc_id")
    rows_df = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    first_row = F.min_by("row", F.struct("row.text")).alias("row")
    deduplicated_df = (
        rows_df.groupBy("doc_id")
        .agg(first_row)
        .join(canonical_ids_df, "doc_id", "left_semi")
    )
    return deduplicated_df.select("row.*").union(docs.where("doc_id IS NULL"))


def _build_shingle_profiles(
    texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count shingles per block, sum the counts per bucket, and profile each block with the totals.

    Each block emits a key once, however many of its documents contain it, which avoids skew from
    common shingles. Keys are shuffled as packed arrays, at about four bytes each.
    """
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    )
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), parallelism)

    def count_shingles(block: pa.Table) -> pa.Table:
        return shingles.count_block(block, similarity, n_blocks)

    def build_profiles(block: pa.Table, totals: pa.Table) -> pa.Table:
        return shingles.profile_block(block, totals, similarity, n_blocks)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        # Hash partitioning on so few keys would give some partitions several and leave others empty.
        n_partitions = min(n_blocks, MAX_TASKS)
        return df.repartitionById(n_partitions, id_col).groupBy(id_col)

    def group_by_block() -> GroupedData:
        block_id = F.pmod(F.hash("doc_id", "text"), F.lit(n_blocks))
        return repartition_and_group(texts_df.withColumn("block", block_id), "block")

    count_schema = from_arrow_schema(shingles.COUNT_SCHEMA)
    counts_df = group_by_block().applyInArrow(count_shingles, count_schema)
    totals_df = repartition_and_group(counts_df, "bucket").applyInArrow(
        shingles.total_bucket, count_schema
    )
    cogrouped = group_by_block().cogroup(repartition_and_group(totals_df, "block"))
    return cogrouped.applyInArrow(
        build_profiles, from_arrow_schema(shingles.PROFILE_SCHEMA)
    )


def _assign_to_hubs(
    sets_df: DataFrame, similarity: SimilarityConfig, docs_per_chunk: int
) -> DataFrame:
    """Assign each set to the hubs of the prefix tokens that pass the positional filter.

    For a token to be a match's first common token, enough tokens must remain from that position to
    reach the threshold against the smallest set containing it. This prunes candidates that share
    only boilerplate.
    """
    numerator, denominator = similarity.threshold.as_integer_ratio()
    postings_df = sets_df.select("*", F.posexplode("prefix").alias("place", "token"))
    tokens_df = postings_df.groupBy("token").agg(
        F.min("doc_id").alias("hub"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("n"),
    )
    remaining_expr = "bigint(n_shared - place)"
    max_size_expr = f"{remaining_expr} * {numerator + denominator} div {numerator} - n_shingles AS largest_partner"
    members_df = materialize(
        postings_df.selectExpr("token", "set_id", max_size_expr)
        .join(materialize(tokens_df.where("n > 1")), "token")
        .where("smallest <= largest_partner")
        .select("hub", "set_id")
        .distinct()
        .join(sets_df, "set_id")
        .selectExpr(
            "hub", *_SET_COLUMNS, f"ceil(n_shared / {SHINGLES_PER_DOC}) AS load"
        )
    )
    hubs_df = members_df.groupBy("hub").agg(
        F.count("*").alias("n"),
        _chunk_count(F.sum("load"), docs_per_chunk).alias("chunks"),
    )
    return materialize(
        members_df.join(materialize(hubs_df.where("n > 1").drop("n")), "hub")
    )


def _chunk_count(load: Column, docs_per_chunk: int) -> Column:
    return F.ceil(load / docs_per_chunk)


def _mark_hub_cores(
    members_df: DataFrame, components_df: DataFrame, docs_per_chunk: int
) -> DataFrame:
    """Mark each hub's largest component as its core, and drop hubs with only one component."""
    joined_df = members_df.drop("chunks").join(components_df, "doc_id", "left")
    labelled_df = joined_df.withColumn("component", F.coalesce("component", "doc_id"))
    loads_df = labelled_df.groupBy("hub", "component").agg(F.sum("load").alias("load"))
    non_core_chunks = _chunk_count(F.sum("load") - F.max("load"), docs_per_chunk)
    hubs_df = loads_df.groupBy("hub").agg(
        F.max_by("component", "load").alias("core"),
        non_core_chunks.alias("open_chunks"),
        (non_core_chunks + _chunk_count(F.max("load"), docs_per_chunk)).alias("chunks"),
    )
    multi_component_df = labelled_df.join(
        materialize(hubs_df.where("open_chunks > 0")), "hub"
    )
    return multi_component_df.withColumn("is_core", F.expr("component = core"))


def _build_tiles(members_df: DataFrame) -> DataFrame:
    """Pair each non-core chunk with every chunk in its hub. Core chunks are numbered last."""
    hash_expr = "xxhash64(doc_id, hub)"
    core_chunk_expr = f"open_chunks + pmod({hash_expr}, chunks - open_chunks)"
    chunk_expr = f"IF(is_core, {core_chunk_expr}, pmod({hash_expr}, open_chunks))"
    other_chunk_expr = "explode(sequence(0, IF(is_core, open_chunks, chunks) - 1))"
    return members_df.selectExpr(
        "*", f"{chunk_expr} AS chunk", f"{other_chunk_expr} AS other"
    ).selectExpr(
        "*",
        "struct(least(chunk, other), greatest(chunk, other)) AS tile",
        "chunk <= other AS is_left",
        "chunk >= other AS is_right",
    )


def _merge_components(known_edges_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the connected components of the union of the known edges and the new links."""
    edges_df = links_df.select("doc_a", "doc_b").union(known_edges_df)
    return connected_components(edges_df, "doc_a", "doc_b").withColumnRenamed(
        "node", "doc_id"
    )
