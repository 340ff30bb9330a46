"""Operations across the rows of a dense matrix that is stored as one vector per row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloom.functions.aggregates import population_std
from driftloom.functions.numeric import ratio
from driftloom.functions.vectors import distance, dot
from driftloom.operators.aggregation import compute_statistics, summarize
from driftloom.operators.joins import MEMBERS_PER_LIST, cross_join_members
from driftloom.scratch import checkpoint


def scale_columns(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Add ``z_scores`` and ``minmax`` by scaling complete vectors of length ``size`` per dimension.

    Z-scores use the population standard deviation. Constant dimensions produce null elements.
    """
    elements_df = df.select(
        F.posexplode(F.slice(vector_col, 1, size)).alias("position", "x")
    )
    stats_df = elements_df.groupBy("position").agg(
        F.avg("x").alias("mean"),
        population_std("x").alias("std"),
        F.min("x").alias("low"),
        (F.max("x") - F.min("x")).alias("range"),
    )
    sorted_stats = F.sort_array(F.collect_list(F.struct(*stats_df.columns)))
    stats = compute_statistics(
        stats_df, {name: sorted_stats[name] for name in stats_df.columns}
    )

    def scale(center: str, spread: str) -> Column:
        centers, spreads = (
            F.lit(stats[name]).cast("array<double>") for name in (center, spread)
        )
        return F.transform(vector_col, lambda x, i: ratio(x - centers[i], spreads[i]))

    return df.withColumns(
        {"z_scores": scale("mean", "std"), "minmax": scale("low", "range")}
    )


def centroids(df: DataFrame, vector_col: str, size: int, label: str) -> DataFrame:
    """Return each ``class_label`` with its ``centroid``, the mean vector of length ``size``."""
    mean = F.array(*(F.avg(F.col(vector_col)[i]) for i in range(size)))
    return summarize(df, [label], {"centroid": mean}).withColumnRenamed(
        label, "class_label"
    )


def centroid_distances(
    df: DataFrame, key: str, vector_col: str, classes: DataFrame
) -> DataFrame:
    """Compute ``dot_product``, ``distance`` and ``is_nearest`` for every vector-centroid pair.

    With few classes, each row is compared against an array of all centroids to avoid a shuffle.
    Ties for the nearest centroid go to the lowest label.
    """

    def compare_to_centroid(label: Column, centroid: Column) -> Column:
        return F.struct(
            distance(vector_col, centroid).alias("distance"),
            label.alias("class_label"),
            dot(vector_col, centroid).alias("dot_product"),
        )

    classes = checkpoint(classes)
    samples = df.select(key, vector_col)
    if classes.count() <= MEMBERS_PER_LIST:
        centroid_array = classes.agg(
            F.collect_list(F.struct("class_label", "centroid"))
        ).scalar()
        matches = F.transform(
            "_classes", lambda c: compare_to_centroid(c.class_label, c.centroid)
        )
        pairs_df = (
            samples.withColumn("_classes", centroid_array)
            .select(key, matches.alias("_matches"))
            .withColumn("_nearest", F.array_min("_matches"))
            .withColumn("_match", F.explode_outer("_matches"))
            .filter(F.isnotnull("_match"))
        )
    else:
        pairs_df = (
            cross_join_members(samples, classes)
            .select(
                key,
                compare_to_centroid(F.col("class_label"), F.col("centroid")).alias(
                    "_match"
                ),
            )
            .withColumn("_nearest", F.min("_match").over(Window.partitionBy(key)))
        )
    return pairs_df.select(
        key,
        "_match.class_label",
        "_match.dot_product",
        "_match.distance",
        (F.col("_match.class_label") == F.col("_nearest.class_label")).alias(
            "is_nearest"
        ),
    )
