"""Data quality checks and cleaning for the loan feeds."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.conditions import holds
from driftloom.functions.numeric import clip
from driftloom.operators.aggregation import compute_statistics
from driftloom.operators.drift import (
    fit_bin_profiles,
    interpolated_ks_statistic,
    population_stability,
)
from driftloom.operators.duplicates import repeated_rows
from driftloom.operators.missing import fill_missing, fit_fill_values, missing_report
from driftloom.operators.selection import filter_not_null
from driftloom.operators.validation import (
    SCHEMA_PROBLEM_SCHEMA,
    Constraint,
    ValidationResult,
    delivery_alerts,
    validate,
)
from driftloom.plans.loans.rules import (
    NUMERIC_FEATURES,
    RECORD_CONSTRAINTS,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    TRAINING_FEED,
)
from driftloom.sources.files import read_files
from driftloom.sources.outputs import (
    run_concurrently,
    output_folder,
    records_to_dataframe,
    write_outputs,
)
from driftloom.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

VALID_INCOME_RANGE = (0, 200_000)


def validate_loan_batches(
    records: DataFrame,
    folder: str,
    schema: Mapping[str, str] = REQUIRED_FIELDS,
    constraints: Mapping[str, Constraint] = RECORD_CONSTRAINTS,
) -> ValidationResult:
    """Validate each feed's daily batches and save the results; check ``passed()`` for success."""
    result = validate(records, schema, constraints, by=["feed", "load_date"])
    schema_problems = records_to_dataframe(
        records.sparkSession, result.schema_problems, SCHEMA_PROBLEM_SCHEMA
    )
    outputs = write_outputs(
        folder, {"schema_problems": schema_problems, "batch_findings": result.report}
    )
    return ValidationResult(result.schema_problems, outputs["batch_findings"])


@job
def loan_validation_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate the schema, then report each batch's constraint violations or that it passed.

    Results are written first. A failure then logs a warning, or raises if ``strict`` is set.
    """
    # Read without the declared schema so that the files' actual schema is validated.
    records = read_files(spark, table_path(data_dir, "loan_records"), "parquet")
    folder = output_folder(spark, out_dir)
    result = validate_loan_batches(records, folder)
    if not result.passed():
        message = f"the loans failed validation; the findings are in {folder}"
        if strict:
            raise ValueError(message)
        logger.warning(message)
    return result.report


@job
def feed_health_check(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 31)
) -> DataFrame:
    """Return alerts for stale feeds and for days when a feed had low volume or a high null rate."""
    records = read_table(spark, data_dir, "loan_records")
    value_columns = [name for name in RECORD_FIELDS if name != "user_id"]
    return delivery_alerts(records, "feed", "load_date", value_columns, as_of)


@job
def income_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each production feed's income drift from the training sample using PSI and KS."""
    incomes = filter_not_null(read_table(spark, data_dir, "loan_records"), ["income"])
    is_training = F.col("feed") == TRAINING_FEED
    profiles, ks_stats = run_concurrently(
        spark,
        [
            lambda: fit_bin_profiles(incomes.filter(is_training), ["income"]),
            lambda: interpolated_ks_statistic(incomes, "income", "feed", TRAINING_FEED),
        ],
    )
    stability = population_stability(incomes.filter(~is_training), profiles, ["feed"])
    return stability.join(ks_stats, "feed").selectExpr(
        "feed", "n_values AS n_current", "psi", "ks", "status"
    )


@job
def loan_record_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean loan records: impute missing values, clip income and convert the label to boolean.

    Also reports missing values and the clipped income count. Fails if an imputed column has nulls.
    """
    records = read_table(spark, data_dir, "loan_records").select(
        "record_id", *RECORD_FIELDS
    )
    fill_values = fit_fill_values(
        records, dict.fromkeys([*NUMERIC_FEATURES, "approved"], "median")
    )
    fill_values["category"] = "UNKNOWN"
    repaired = fill_missing(records, fill_values).withColumns(
        {
            "income": clip("income", *VALID_INCOME_RANGE),
            "credit_score": F.col("credit_score").cast("double"),
            "approved": F.col("approved") != 0,
            "income_clipped": holds(~F.col("income").between(*VALID_INCOME_RANGE)),
        }
    )
    tables = {
        "repaired_loans": repaired,
        "missing_before_repair": missing_report(records),
        "clipped_incomes": repaired.agg(
            F.count_if("income_clipped").alias("n_clipped")
        ),
    }
    stored_loans = write_outputs(output_folder(spark, out_dir), tables)[
        "repaired_loans"
    ]

    imputed_columns = [name for name, value in fill_values.items() if value is not None]
    null_counts = compute_statistics(
        stored_loans, {name: F.count_if(F.isnull(name)) for name in imputed_columns}
    )
    if any(null_counts.values()):
        raise RuntimeError(f"nulls are left after filling: {null_counts}")
    return stored_loans


@job
def duplicate_loan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List export rows with a duplicate loan ID, distinguishing exact duplicates from updates."""
    loans = filter_not_null(read_table(spark, data_dir, "raw_loans"), ["loan_id"])
    return repeated_rows(loans, ["loan_id"], "line_no")
