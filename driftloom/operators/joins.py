"""Unions and skew-aware joins that spread hot keys across tasks."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloom.functions.conditions import first_match, holds
from driftloom.scratch import checkpoint, materialize
from driftloom.session import SHUFFLE_PARTITIONS, get_max_task_rows

MEMBERS_PER_LIST = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, returning each key column once."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "right", "full"] = "inner",
    *,
    right_on: Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: str | None = None,
    nulls_match: bool = True,
    skewed: Literal["left", "right"] | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, coalescing each pair of join keys into a single column.

    Args:
        right_on: Join key names on the right side, if different; these columns are also kept.
        suffixes: Appended to non-key column names that appear on both sides.
        indicator: Name of an added column containing ``both``, ``left_only`` or ``right_only``.
        nulls_match: Whether to compare join keys with null-safe equality.
        skewed: The side that may have skewed keys. Adaptive query execution (AQE) cannot handle
            skew in a full outer join, so it runs as a left join unioned with the unmatched rows.
    """
    keys = list(on)
    key_mapping = {
        key: right_key
        for key, right_key in zip(keys, right_on or keys, strict=True)
        if key != right_key
    }
    overlapping = set(left.columns) & set(right.columns) - (
        set(keys) - set(key_mapping)
    )
    right_renames = {name: name + suffixes[1] for name in overlapping}
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping - set(keys)}
    )
    right = right.withColumnsRenamed(right_renames).withColumns(
        {
            key: F.col(right_renames.get(right_key, right_key))
            for key, right_key in key_mapping.items()
        }
    )
    columns = [*left.columns, *(name for name in right.columns if name not in keys)]
    left, right = left.withColumn("_left", F.lit(True)), right.withColumn(
        "_right", F.lit(True)
    )

    join = join_null_safe if nulls_match else DataFrame.join
    if how == "full" and skewed:
        skewed_df, other_df = (left, right) if skewed == "left" else (right, left)
        unmatched = join(
            other_df, skewed_df.select(*keys).distinct(), keys, "left_anti"
        )
        joined = union_by_name([join(skewed_df, other_df, keys, "left"), unmatched])
    else:
        joined = join(left, right, keys, how)

    if indicator:
        cases = [(F.isnull("_right"), "left_only"), (F.isnull("_left"), "right_only")]
        columns.append(first_match(cases, "both").alias(indicator))
    return joined.select(*columns)


def join_lookup(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a derived lookup table that has one row per key.

    The lookup table is materialised first. If it is small, Spark broadcasts it and ``df`` is not
    shuffled; otherwise Spark uses a shuffle join, in which AQE splits skewed partitions.
    """
    return df.join(materialize(lookup_df), list(on), "left")


def with_scalar_columns(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame using a scalar subquery instead of a join."""
    return df.withColumn("_row", row.select(F.struct("*")).scalar()).select(
        *df.columns, "_row.*"
    )


def flag_matches(
    df: DataFrame, other: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other``."""
    matched_keys = key_counts(df, other, on).filter("left_rows > 0 AND right_rows > 0")
    flagged = join_lookup(
        df, matched_keys.select(*on, F.lit(True).alias(flag_column)), on
    )
    return flagged.withColumn(flag_column, holds(F.col(flag_column)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(sources: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in sources.items()
    )


def key_counts(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return ``left_rows`` and ``right_rows`` for every key on either side, including null keys."""
    unioned = union_with_source_label(
        {"left": left.select(*on), "right": right.select(*on)}, "_side"
    )
    is_left = F.col("_side") == "left"
    return unioned.groupBy(*on).agg(
        F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join DataFrames of distinct rows, salting the keys that would produce too many rows.

    AQE detects skew from join input sizes, so it misses keys with few input rows but high
    fan-out. The output of each such key is split into a grid of roughly square blocks, each sized
    for one task; an input row is replicated only to the blocks in its own grid row or column.
    """
    block_size = math.sqrt(get_max_task_rows(left.sparkSession))
    salt_counts = materialize(
        key_counts(left, right, on)
        .filter(
            F.col("left_rows").cast("double") * F.col("right_rows")
            > block_size * block_size
        )
        .select(
            *on,
            F.ceil(F.col("left_rows") / block_size).alias("_rows"),
            F.ceil(F.col("right_rows") / block_size).alias("_columns"),
        )
    )
    if salt_counts.isEmpty():
        return left.join(right, list(on))

    salted_keys = [*on, "_row", "_column"]
    # An explicit partition count stops AQE from coalescing the small inputs into a few tasks.
    n_partitions = int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS))

    def add_salt(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"{axis}s", F.lit(1)) for axis in (hash_axis, replica_axis)
        )
        return (
            df.join(salt_counts, list(on), "left")
            .withColumn(hash_axis, F.pmod(F.xxhash64(*df.columns), n_salts))
            .withColumn(replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .drop("_rows", "_columns")
            .repartition(n_partitions, *salted_keys)
        )

    joined = add_salt(left, "_row", "_column").join(
        add_salt(right, "_column", "_row"), salted_keys
    )
    return joined.drop("_row", "_column")


def cross_join_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``df`` and ``members``, whose rows must be distinct.

    A small ``members`` table is inlined through a scalar subquery, avoiding a join. A larger one is
    hash-bucketed into arrays of bounded size, so no task has to hold all of it.
    """
    members = checkpoint(members)
    member = F.struct(*members.columns)
    n_buckets = math.ceil(members.count() / MEMBERS_PER_LIST)
    if n_buckets <= 1:
        return df.select("*", F.inline(members.agg(F.collect_list(member)).scalar()))
    buckets = members.groupBy(
        F.pmod(F.xxhash64(member), F.lit(n_buckets)).alias("_list")
    ).agg(F.collect_list(member).alias("_members"))
    # Every row joins to every bucket, so replicate buckets across enough salts to use all tasks.
    n_salts = math.ceil(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)) / n_buckets)
    salted = df.withColumn(
        "_lane", F.pmod(F.hash(*df.columns), F.lit(n_salts))
    ).withColumn("_list", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))))
    replicated = buckets.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated, ["_list", "_lane"]).select(
        *df.columns, F.inline("_members")
    )
