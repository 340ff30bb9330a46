"""Jobs for the dense feature vectors and images used by the five-class models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.conditions import first_match
from driftloom.functions.numeric import (
    clip,
    finite_or_null,
    relu,
    round_down,
    round_half_even,
    round_up,
)
from driftloom.functions.vectors import (
    argmax,
    has_shape,
    is_complete,
    linear_layer,
    norm,
    softmax,
    vector_sum,
)
from driftloom.operators.vectors import centroid_distances, centroids, scale_columns
from driftloom.sources.tables import read_table

N_FEATURES = 10
N_CLASSES = 5
IMAGE_SHAPE = (8, 8)


def _read_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_predictions").filter(
        is_complete("features", N_FEATURES)
    )


@job
def linear_softmax_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample with its model's linear layer, returning null if either is invalid."""
    is_valid_layer = has_shape("weights", N_FEATURES, N_CLASSES) & is_complete(
        "bias", N_CLASSES
    )
    registry = read_table(spark, data_dir, "model_registry")
    layers = registry.filter(is_valid_layer).selectExpr(
        "model_id AS model", "weights", "bias"
    )
    has_valid_features = is_complete("features", N_FEATURES)
    logits = linear_layer("features", "weights", "bias")
    return (
        read_table(spark, data_dir, "class_predictions")
        .join(layers, "model", "left")
        .select(
            "sample_id", "model", F.when(has_valid_features, logits).alias("logits")
        )
        .withColumns(
            {"probabilities": softmax("logits"), "best_class": argmax("logits")}
        )
    )


@job
def vector_column_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and min-max scale each dimension of the complete feature vectors."""
    scaled = scale_columns(
        _read_complete_samples(spark, data_dir), "features", N_FEATURES
    )
    return scaled.select("sample_id", "z_scores", "minmax")


@job
def vector_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and element-wise transforms for each complete feature vector."""
    samples = read_table(spark, data_dir, "class_predictions").filter(
        is_complete("features")
    )
    return samples.select(
        "sample_id",
        vector_sum("features").alias("row_sum"),
        (F.col("row_sum") / F.size("features")).alias("row_mean"),
        F.array_max("features").alias("row_max"),
        argmax("features").alias("argmax"),
        norm("features").alias("l2_norm"),
        F.transform("features", relu).alias("relu"),
        F.transform("features", lambda x: clip(x, -1, 1)).alias("clipped"),
        F.transform("features", lambda x: round_half_even(x)).alias("rounded"),
    )


@job
def class_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complete vector's distance to every class centroid, and flag the nearest."""
    samples = _read_complete_samples(spark, data_dir)
    class_centroids = centroids(samples, "features", N_FEATURES, "true_label")
    return centroid_distances(samples, "sample_id", "features", class_centroids)


@job
def image_feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each sample's image and append its features to form a model input vector."""
    validation_rules = [
        (~has_shape("pixels", *IMAGE_SHAPE), "bad_image"),
        (~is_complete("features", N_FEATURES), "bad_features"),
    ]
    samples = read_table(spark, data_dir, "class_predictions")
    input_vector = F.concat(F.flatten("pixels").cast("array<double>"), "features")
    return samples.withColumn("status", first_match(validation_rules, "ok")).select(
        "sample_id",
        "true_label",
        "status",
        F.when(F.col("status") == "ok", input_vector).alias("input_vector"),
    )


@job
def feature_element_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sqrt, exp, log1p, sin, ceil and floor to each feature value.

    Undefined or non-finite values and results are returned as null.
    """
    samples = read_table(spark, data_dir, "class_predictions")
    elements = samples.select(
        "sample_id", F.posexplode("features").alias("feature_no", "x")
    )
    transforms = {
        "sqrt_x": F.sqrt,
        "exp_x": F.exp,
        "log1p_x": F.log1p,
        "sin_x": F.sin,
        "ceil_x": round_up,
        "floor_x": round_down,
    }
    results = {
        name: finite_or_null(transform("x")) for name, transform in transforms.items()
    }
    return elements.withColumn("x", finite_or_null("x")).withColumns(results)
