"""Schemas and readers for the built-in jobs' raw tables, at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from driftloom.functions.conditions import Condition
from driftloom.operators.missing import nan_to_null

# If a table has an ID, it is the first column.
SCHEMAS = {
    "prediction_logs": (
        "prediction_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, model string, "
        "user_id bigint, pred_score double, pred_label int, true_label int, latency_ms double, "
        "errors int, feature_age double, feature_income double"
    ),
    "label_feedback": (
        "feedback_id bigint, prediction_id bigint, true_label int, labeled_at timestamp_ntz"
    ),
    "model_registry": (
        "model_id string, version int, deployed boolean, accuracy double, latency_ms bigint, "
        "weights array<array<double>>, bias array<double>"
    ),
    "serving_stats": (
        "report_id bigint, replica_id bigint, ts timestamp_ntz, model string, env string, "
        "region string, latency_ms double, accuracy double, error_count bigint, requests bigint"
    ),
    "raw_loans": (
        "line_no bigint, loan_id string, applicant_age double, annual_income double, "
        "credit_score double, loan_amount double, term_months int, purpose string, "
        "employment string, approved int, application_ts string"
    ),
    "loan_records": (
        "record_id bigint, feed string, load_date date, user_id bigint, age double, "
        "income double, credit_score bigint, loan_amount double, approved bigint, category string"
    ),
    "loan_files": (
        "file_id bigint, file_name string, file_format string, delivered_at timestamp_ntz, "
        "content string"
    ),
    "subscribers": (
        "customer_id bigint, age int, tenure_months int, monthly_charge double, "
        "total_charges double, n_support_calls int, plan string, contract string, area string, "
        "last_login timestamp_ntz, churn int"
    ),
    "user_profiles": (
        "user_id bigint, name string, age double, income double, score double, city string, "
        "category string, joined_date string, salary_str string, tier string, active boolean, "
        "purchases bigint, notes string"
    ),
    "user_events": "event_id bigint, user_id bigint, ts timestamp_ntz, event string, amount double",
    "class_predictions": (
        "sample_id bigint, model string, true_label string, pred_label string, "
        "confidence double, features array<double>, pixels array<array<int>>"
    ),
    "matrix_cells": "matrix string, i bigint, j bigint, v double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: Condition | None = None
) -> DataFrame:
    """Read a table with its declared schema, replacing NaN with null.

    The replacement blocks predicate pushdown on double columns, so pass such filters as ``where``.
    The predicate is also applied to the raw values, so it must not select missing values.
    """
    raw_df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return (
        nan_to_null(raw_df)
        if where is None
        else nan_to_null(raw_df.filter(where)).filter(where)
    )


def read_distinct(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table's ID and the given columns, dropping duplicate rows."""
    df = read_table(spark, data_dir, name)
    return df.select(df.columns[0], *columns).distinct()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files as they arrive, using its declared schema."""
    # By default Spark would skip a file that arrives over a week after it was written.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source path must be a folder or a glob; use a glob to also match a single file.
    return nan_to_null(reader.parquet(table_path(data_dir, f"{{{name}}}")))
