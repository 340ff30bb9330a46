"""Exploratory data analysis of the churn features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import sample_skew
from driftloom.functions.conditions import lookup
from driftloom.operators.aggregation import summarize
from driftloom.operators.binning import cut, quantile_edges, quantile_labels
from driftloom.operators.profiling import correlations, describe, summarize_columns
from driftloom.plans.churn.features import AGE_EDGES, AGE_LABELS, NUMERIC_FEATURES
from driftloom.sources.tables import read_table

QUANTILE_BINS = {"monthly_charge": 4, "tenure_months": 5}


@job
def subscriber_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every numeric subscriber column: moments, min, max and exact quartiles."""
    return describe(read_table(spark, data_dir, "subscribers").drop("customer_id"))


@job
def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of every pair of numeric features."""
    return correlations(read_table(spark, data_dir, "subscribers"), NUMERIC_FEATURES)


@job
def log_transform_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skewness of each numeric feature before and after a log1p transform."""
    value = F.when(F.col("value") > -1, F.col("value"))
    metrics = {
        "n": F.count(value),
        "skew_before": sample_skew(value),
        "skew_after": sample_skew(F.log1p(value)),
    }
    report = summarize_columns(
        read_table(spark, data_dir, "subscribers"), NUMERIC_FEATURES, metrics
    )
    return report.withColumnRenamed("column_name", "feature")


@job
def churn_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by age band, charge quartile and tenure quintile, and flag the highest."""
    subscribers = read_table(spark, data_dir, "subscribers")
    bin_cols = [cut("age", AGE_EDGES).alias("age")]
    labels = {"age": F.lit(list(AGE_LABELS))}
    for name, edges in quantile_edges(subscribers, QUANTILE_BINS).items():
        bin_cols.append(cut(name, edges, include_lowest=True).alias(name))
        labels[name] = F.lit(quantile_labels(QUANTILE_BINS[name]))

    binned = subscribers.select("churn", *bin_cols).unpivot(
        "churn", None, "binning", "bin_no"
    )
    bin_stats = summarize(
        binned, ["binning", "bin_no"], {"n": F.count("*"), "churn_rate": F.avg("churn")}
    )
    rank_window = Window.partitionBy("binning").orderBy(F.desc("churn_rate"), "bin_no")
    return bin_stats.select(
        "binning",
        lookup("binning", labels)[F.col("bin_no")].alias("bin_label"),
        "n",
        "churn_rate",
        ((F.row_number().over(rank_window) == 1) & F.isnotnull("churn_rate")).alias(
            "is_highest"
        ),
    )
