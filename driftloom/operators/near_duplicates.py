"""Find records whose texts are within edit distance 1, without comparing all pairs.

Two texts differ by a substitution if deleting the same position from both makes them equal, and
by an insertion if one deletion turns the longer into the shorter. Indexing each text by all its
single-character deletion variants therefore reduces the search to an equi-join with no false
positives. Exact duplicates are collapsed first, so they add no search cost. The ``_spelling``
column identifies each distinct text within a block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloom.operators.components import connected_components
from driftloom.operators.joins import join_many_to_many, union_by_name
from driftloom.operators.selection import filter_not_null
from driftloom.scratch import checkpoint, materialize
from driftloom.session import spread

PIECE_LENGTH = 256


def near_duplicate_pairs(
    df: DataFrame, key: str, text: str, block: Sequence[str]
) -> DataFrame:
    """Return each matching pair as ``<key>_a`` < ``<key>_b`` with its edit ``distance`` (0 or 1).

    ``df`` must have one row per key. Only records with equal ``block`` columns can match, and
    nulls never match. A group of m identical records produces O(m^2) pairs; use
    :func:`near_duplicate_groups` if such groups can be large.
    """
    distinct_texts = _collapse_exact_duplicates(df, key, text, block)
    variants = _find_shared_deletion_variants(distinct_texts, text, block)
    left_variants, right_variants = (
        variants.withColumnsRenamed({"_spelling": f"_{side}", "_cut": f"_{side}_cut"})
        for side in ("first", "second")
    )
    is_substitution = "_first_cut = _second_cut AND _first < _second"
    is_insertion = "_first_cut = 0 AND _second_cut > 0"
    fuzzy_matches = (
        join_many_to_many(left_variants, right_variants, [*block, "_rest"])
        .filter(f"({is_substitution}) OR ({is_insertion})")
        .selectExpr("_first", "_second", "1 AS distance")
        .distinct()
    )
    exact_matches = distinct_texts.filter("_records > 1").selectExpr(
        "_spelling AS _first", "_spelling AS _second", "0 AS distance"
    )

    records = df.join(distinct_texts, [*block, text])
    left_keys, right_keys = (
        records.select(
            F.col("_spelling").alias(f"_{side}"), F.col(key).alias(f"_{side}_key")
        )
        for side in ("first", "second")
    )
    matches = checkpoint(
        left_keys.join(union_by_name([fuzzy_matches, exact_matches]), "_first")
    )
    pairs = join_many_to_many(matches, right_keys, ["_second"])
    return pairs.filter("distance = 1 OR _first_key < _second_key").select(
        F.least("_first_key", "_second_key").alias(f"{key}_a"),
        F.greatest("_first_key", "_second_key").alias(f"{key}_b"),
        "distance",
    )


def near_duplicate_groups(
    df: DataFrame, key: str, text: str, block: Sequence[str]
) -> DataFrame:
    """Return each key with its connected component's ``group_size`` and minimum key, ``kept_<key>``.

    Uses the matching rules of :func:`near_duplicate_pairs` without enumerating the pairs. Texts
    that all match each other are linked only to the one with the lowest key, keeping cost linear.
    """
    distinct_texts = _collapse_exact_duplicates(df, key, text, block)
    # A bucket holds distinct texts that differ by one character, so the alphabet bounds its size.
    bucket_keys = [*block, "_rest"]
    substitution_match = F.min("_spelling").over(
        Window.partitionBy(*bucket_keys, "_cut")
    )
    unmodified_id = F.when(F.col("_cut") == 0, F.col("_spelling"))
    deletion_match = F.min(unmodified_id).over(Window.partitionBy(*bucket_keys))
    edges = (
        _find_shared_deletion_variants(distinct_texts, text, block)
        .withColumn("_shorter", deletion_match)
        .withColumn("_replaced", substitution_match)
        .select(
            "_spelling", F.explode(F.array("_shorter", "_replaced")).alias("_other")
        )
    )
    components = connected_components(edges, "_spelling", "_other")

    canonical_key = f"kept_{key}"
    duplicates = checkpoint(
        distinct_texts.join(components, F.col("_spelling") == F.col("node"), "left")
        .filter("component IS NOT NULL OR _records > 1")
        .select(
            *block,
            text,
            "_records",
            F.coalesce("component", "_spelling").alias(canonical_key),
        )
    )
    sizes = checkpoint(
        duplicates.groupBy(canonical_key).agg(F.sum("_records").alias("group_size"))
    )
    group_lookup = duplicates.join(sizes, canonical_key)
    return df.join(group_lookup, [*block, text], "left").select(
        key,
        F.coalesce(canonical_key, key).alias(canonical_key),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _collapse_exact_duplicates(
    df: DataFrame, key: str, text: str, block: Sequence[str]
) -> DataFrame:
    """Deduplicate by block and text, returning the minimum key and record count of each group."""
    grouped = filter_not_null(df, [*block, text]).groupBy(*block, text)
    return materialize(
        grouped.agg(F.min(key).alias("_spelling"), F.count("*").alias("_records"))
    )


def _find_shared_deletion_variants(
    distinct_texts: DataFrame, text: str, block: Sequence[str]
) -> DataFrame:
    """Return the deletion variants whose hash occurs more than once.

    ``_cut`` is the deleted position, or 0 for the unmodified text. Nearly all variants are unique,
    so a 64-bit hash filters them out cheaply. The remainder are identified by their SHA-256
    (``_rest``), which avoids shuffling a long text once per character.
    """
    candidates = (
        _hash_deletion_variants(spread(distinct_texts, "_spelling"), text, block)
        .withColumn("_uses", F.count("*").over(Window.partitionBy("_hash")))
        .filter("_uses > 1")
    )
    variant_hash = F.sha2(_delete_char_at(text, "_cut", whole=F.col(text)), 256).alias(
        "_rest"
    )
    candidate_texts = candidates.join(distinct_texts, "_spelling")
    return checkpoint(candidate_texts.select(*block, variant_hash, "_cut", "_spelling"))


def _hash_deletion_variants(
    distinct_texts: DataFrame, text: str, block: Sequence[str]
) -> DataFrame:
    """Hash every deletion variant without rescanning the full text for each character.

    The text is split into chunks, and each chunk's context (prefix and suffix) is hashed once. A
    deletion shifts the next character into the chunk, so it needs a different context hash from
    the unmodified chunk.
    """
    start, offset = F.col("_start"), F.col("_offset")

    def hash_context(length: int) -> Column:
        return F.xxhash64(
            *block, start, F.left(text, start), F.substr(text, start + length + 1)
        )

    chunk_starts = F.sequence(F.lit(0), F.length(text), F.lit(PIECE_LENGTH))
    chunks = distinct_texts.withColumn("_start", F.explode(chunk_starts)).select(
        "_spelling",
        start,
        F.substring(text, start + 1, PIECE_LENGTH + 1).alias("_piece"),
        hash_context(PIECE_LENGTH).alias("_around_whole"),
        hash_context(PIECE_LENGTH + 1).alias("_around_cut"),
    )
    chunk = F.substring("_piece", 1, PIECE_LENGTH)
    context_hash = F.when(offset > 0, F.col("_around_cut")).otherwise(
        F.col("_around_whole")
    )
    return chunks.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.length(chunk)))
    ).select(
        "_spelling",
        F.when(offset > 0, start + offset).otherwise(0).alias("_cut"),
        F.xxhash64(context_hash, _delete_char_at("_piece", "_offset", chunk)).alias(
            "_hash"
        ),
    )


def _delete_char_at(text: str, position: str, whole: Column) -> Column:
    """Delete the character at a 1-based position, or return ``whole`` for position 0."""
    return F.when(
        F.col(position) > 0, F.overlay(text, F.lit(""), position, 1)
    ).otherwise(whole)
