"""Churn feature engineering: encoding, scaling and derived features."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.conditions import first_match, flag, lookup
from driftloom.functions.dates import timestamp_literal, is_weekend, whole_days_between
from driftloom.functions.numeric import ratio_with_min_divisor, ratio
from driftloom.operators.aggregation import summarize, with_group_statistics
from driftloom.operators.binning import cut, quantile_edges, quantile_labels
from driftloom.operators.encoding import (
    fit_levels,
    one_hot_columns,
    target_means,
    with_one_hot,
)
from driftloom.operators.profiling import training_set_reports
from driftloom.operators.quantiles import Quantile
from driftloom.operators.scaling import fit_scalers
from driftloom.sources.outputs import output_folder, write_output, write_outputs
from driftloom.sources.tables import read_table

NUMERIC_FEATURES = (
    "age",
    "tenure_months",
    "monthly_charge",
    "total_charges",
    "n_support_calls",
)
MATRIX_FEATURES = (
    "plan_label",
    "plan_target_enc",
    "contract_one_year",
    "contract_two_year",
    "age",
    "tenure_months",
    "monthly_charge",
    "charge_per_month",
    "support_per_month",
    "log_total_charges",
    "high_value",
    "veteran",
    "at_risk",
    "days_since_login",
    "login_is_weekend",
)

# The as-of date of the subscriber table.
SNAPSHOT = date(2024, 1, 1)
PLAN_RANKS = {"basic": 0, "standard": 1, "premium": 2}
# "month-to-month" is dropped as the reference level.
CONTRACT_LEVELS = ("one-year", "two-year")
AGE_EDGES = (18, 30, 45, 60, 75)
AGE_LABELS = ("18-30", "30-45", "45-60", "60-75")
HIGH_VALUE_QUANTILE = 0.75
LONG_TENURE_MONTHS = 24
AT_RISK_SUPPORT_CALLS = 5
# Maps the maximum days since last login (inclusive) to a recency score.
RECENCY_SCORES = {7: 3, 30: 2, 90: 1}


@dataclass(frozen=True)
class ChurnEncodings:
    """Fitted feature parameters: churn rate by plan and a single-row high-charge threshold."""

    plan_churn: DataFrame
    high_charge: DataFrame

    @classmethod
    def fit(cls, subscribers: DataFrame, folder: str) -> "ChurnEncodings":
        """Fit the encodings and save them to ``folder``."""
        threshold = {"monthly_charge": Quantile("monthly_charge", HIGH_VALUE_QUANTILE)}
        tables = {
            "plan_churn": target_means(subscribers, "plan", "churn", "plan_target_enc"),
            "high_charge": summarize(subscribers, [], threshold),
        }
        return cls(**write_outputs(folder, tables))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChurnEncodings":
        """Load the encodings saved by :meth:`fit`."""
        read = spark.read.parquet
        return cls(read(f"{folder}/plan_churn"), read(f"{folder}/high_charge"))

    def with_features(self, subscribers: DataFrame, as_of: date) -> DataFrame:
        """Add the derived columns in ``MATRIX_FEATURES``."""
        return subscribers.join(self.plan_churn, "plan", "left").withColumns(
            {
                "plan_label": lookup("plan", PLAN_RANKS),
                **one_hot_columns("contract", CONTRACT_LEVELS),
                "charge_per_month": ratio_with_min_divisor(
                    "total_charges", "tenure_months"
                ),
                "support_per_month": ratio_with_min_divisor(
                    "n_support_calls", "tenure_months"
                ),
                "log_total_charges": F.log1p("total_charges"),
                "high_value": flag(F.col("monthly_charge") > self.high_charge.scalar()),
                "veteran": flag(F.col("tenure_months") > LONG_TENURE_MONTHS),
                "at_risk": flag(F.col("n_support_calls") > AT_RISK_SUPPORT_CALLS),
                "days_since_login": whole_days_between(
                    "last_login", timestamp_literal(as_of)
                ),
                "login_is_weekend": flag(is_weekend("last_login")),
            }
        )


@job
def churn_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = SNAPSHOT,
) -> DataFrame:
    """Build and store the labelled training matrix, with reports on its shape and features."""
    subscribers = read_table(spark, data_dir, "subscribers")
    folder = output_folder(spark, out_dir)
    features = ChurnEncodings.fit(subscribers, folder).with_features(subscribers, as_of)
    matrix = features.select("customer_id", *MATRIX_FEATURES, "churn")
    stored = write_output(folder, "churn_features", matrix)
    _, reports = training_set_reports(stored, MATRIX_FEATURES, "churn")
    write_outputs(folder, reports)
    return stored


@job
def churn_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive additional candidate features: interaction and squared terms, bins and login time."""
    subscribers = read_table(spark, data_dir, "subscribers")
    quartiles = quantile_edges(subscribers, {"monthly_charge": 4})["monthly_charge"]
    candidates = {
        "age_x_tenure": F.col("age").cast("bigint") * F.col("tenure_months"),
        "monthly_charge_squared": F.pow("monthly_charge", 2),
        "age_band": cut("age", AGE_EDGES, AGE_LABELS),
        "charge_band": cut(
            "monthly_charge", quartiles, quantile_labels(4), include_lowest=True
        ),
        "login_hour": F.hour("last_login"),
        "login_weekday": F.weekday("last_login"),
        "login_hour_sin": F.sin(F.hour("last_login") * F.pi() / 12),
        "years_begun": F.ceil(F.col("tenure_months") / 12),
        "years_completed": F.floor(F.col("tenure_months") / 12),
    }
    return subscribers.withColumns(candidates).select("customer_id", *candidates)


@job
def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max, standard and robust scaling to each numeric feature."""
    subscribers = read_table(spark, data_dir, "subscribers")
    scalers = fit_scalers(
        subscribers, NUMERIC_FEATURES, ["minmax", "standard", "robust"]
    )
    scaled = (
        scaler.scaled().alias(f"{scaler.column}_{scaler.method}") for scaler in scalers
    )
    return subscribers.select("customer_id", *scaled)


@job
def category_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the plan and target-encode the area, and store both encoders."""
    subscribers = read_table(spark, data_dir, "subscribers")
    encoders = {
        "plan_levels": fit_levels(subscribers, "plan", drop_first=True),
        "area_churn": target_means(subscribers, "area", "churn", "area_target_enc"),
    }
    stored = write_outputs(output_folder(spark, out_dir), encoders)
    target_encoded = subscribers.join(stored["area_churn"], "area", "left")
    encoded = with_one_hot(
        target_encoded, "plan", stored["plan_levels"], "plan_one_hot"
    )
    return encoded.select("customer_id", "plan_one_hot", "area_target_enc")


@job
def customer_value_scores(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT
) -> DataFrame:
    """Score subscribers on lifetime value (total charges / plan churn rate) and login recency."""
    subscribers = read_table(spark, data_dir, "subscribers")
    days = F.col("days_since_login")
    recency = first_match(
        ((days <= limit, score) for limit, score in RECENCY_SCORES.items()), 0
    )
    return (
        with_group_statistics(subscribers, ["plan"], {"churn_risk": F.avg("churn")})
        .select(
            "customer_id",
            "churn_risk",
            ratio("total_charges", "churn_risk", default=0.0).alias("lifetime_value"),
            whole_days_between("last_login", timestamp_literal(as_of)).alias(
                "days_since_login"
            ),
        )
        .withColumn("recency_score", recency)
    )
