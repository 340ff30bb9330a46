"""Column profiles and histograms for the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from driftloom.catalog import job
from driftloom.operators.binning import compute_histograms
from driftloom.operators.profiling import profile, sketch_profile
from driftloom.session import spread
from driftloom.sources.tables import read_table

CONTINUOUS_MEASURES = ("pred_score", "latency_ms", "feature_age", "feature_income")
MEASURES = (*CONTINUOUS_MEASURES, "pred_label", "true_label", "errors")


@job
def prediction_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column profiles: type, nulls, distinct counts, moments, quartiles and skew."""
    logs = read_table(spark, data_dir, "prediction_logs")
    return profile(spread(logs, "prediction_id"), MEASURES)


@job
def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log in a single scan, with approximate distinct counts and quartiles."""
    return sketch_profile(
        read_table(spark, data_dir, "prediction_logs"), CONTINUOUS_MEASURES
    )


@job
def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram for each continuous measure in the log."""
    return compute_histograms(
        read_table(spark, data_dir, "prediction_logs"), CONTINUOUS_MEASURES, bins
    )
