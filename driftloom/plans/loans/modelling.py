"""Feature preprocessing and model training for loan data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.classification import is_binary
from driftloom.operators.logistic import fit_logistic
from driftloom.operators.missing import fit_fill_values
from driftloom.operators.positions import (
    POSITION,
    chunk_number,
    split_label,
    with_position,
)
from driftloom.operators.scaling import SCALER_SCHEMA, Scaler, fit_scalers
from driftloom.operators.selection import filter_not_null
from driftloom.plans.loans.rules import NUMERIC_FEATURES, TRAINING_FEED
from driftloom.sources.outputs import (
    output_folder,
    read_records,
    records_to_dataframe,
    write_output,
)
from driftloom.sources.tables import read_table

SCALERS_TABLE = "loan_scalers"


def fit_loan_scalers(training_df: DataFrame, folder: str) -> None:
    """Fit median imputation, then standard scaling, and save the parameters to ``folder``."""
    medians = fit_fill_values(training_df, dict.fromkeys(NUMERIC_FEATURES, "median"))
    scalers = fit_scalers(training_df, NUMERIC_FEATURES, ["standard"], fill=medians)
    write_output(
        folder,
        SCALERS_TABLE,
        records_to_dataframe(training_df.sparkSession, scalers, SCALER_SCHEMA),
    )


def apply_loan_scalers(loans: DataFrame, folder: str) -> DataFrame:
    """Add ``<feature>_scaled`` to a batch or streaming DataFrame using only saved parameters."""
    scalers = read_records(
        loans.sparkSession, f"{folder}/{SCALERS_TABLE}", Scaler, SCALER_SCHEMA
    )
    return loans.withColumns(
        {f"{scaler.column}_scaled": scaler.scaled() for scaler in scalers}
    )


@job
def fitted_transform_reuse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit imputation and scaling on training data and apply them unchanged to production data."""
    records = read_table(spark, data_dir, "loan_records")
    folder = output_folder(spark, out_dir)
    is_training = F.col("feed") == TRAINING_FEED
    fit_loan_scalers(records.filter(is_training), folder)
    scaled = apply_loan_scalers(records.filter(~is_training), folder)
    return scaled.select(
        "record_id", "feed", *(f"{name}_scaled" for name in NUMERIC_FEATURES)
    )


@job
def approval_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic approval model on all complete, labelled loans and return its coefficients."""
    labelled = read_table(spark, data_dir, "loan_records").filter(is_binary("approved"))
    loans = filter_not_null(labelled, NUMERIC_FEATURES)
    model = fit_logistic(loans, NUMERIC_FEATURES, "approved")
    coefficients = F.map_from_arrays(
        F.lit([*model.features, "bias"]), F.lit([*model.weights, model.bias])
    )
    metrics = loans.agg(
        F.avg(model.loss("approved")).alias("log_loss"), F.count("*").alias("n_rows")
    )
    return metrics.select(
        F.explode(coefficients).alias("term", "weight"), "log_loss", "n_rows"
    )


@job
def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows in line order to a 60/20/20 train/val/test split and three near-equal chunks."""
    loans = with_position(read_table(spark, data_dir, "raw_loans"), ["line_no"])
    split = split_label({"train": 60, "val": 20, "test": 20})
    return loans.select(
        "line_no", POSITION, split.alias("split"), chunk_number(3).alias("chunk_no")
    )
