"""Loan ETL pipeline that loads the source system's export into a feature store and logs runs."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftloom.catalog import job
from driftloom.functions.conditions import flag, lookup
from driftloom.functions.dates import is_weekend, parse_iso_timestamp
from driftloom.functions.numeric import clip, ratio_with_min_divisor, ratio, truncate
from driftloom.functions.text import normalize
from driftloom.operators.binning import cut
from driftloom.operators.conversion import cast_columns
from driftloom.operators.duplicates import keep_first
from driftloom.operators.encoding import one_hot_columns
from driftloom.operators.missing import fill_missing, fit_fill_values
from driftloom.operators.profiling import training_set_reports
from driftloom.operators.validation import check_schema
from driftloom.plans.loans.rules import APPLICATION_GATE
from driftloom.scratch import materialize
from driftloom.sources.files import read_csv, read_files, write_files
from driftloom.sources.outputs import (
    run_concurrently,
    output_folder,
    publish_version,
    records_to_dataframe,
    write_outputs,
)
from driftloom.sources.tables import SCHEMAS, table_path

logger = logging.getLogger(__name__)

SourceFormat = Literal["parquet", "csv"]

# The source system's sentinel value for an unknown income.
MISSING_INCOME_SENTINEL = -9999
# Plausible ranges. A credit score above its range is a data entry error, not an excellent score.
VALID_RANGES = {
    "applicant_age": (18, 100),
    "annual_income": (0, None),
    "credit_score": (300, 850),
    "loan_amount": (100, None),
}
MEDIAN_IMPUTED_COLUMNS = ("applicant_age", "annual_income", "credit_score")

# Bin edges, bin labels and category codes expected by consumers of the feature store.
AGE_GROUPS = (18, 25, 35, 50, 65, 100), ("18-25", "25-35", "35-50", "50-65", "65+")
CREDIT_TIERS = (300, 580, 670, 740, 800, 850), (
    "poor",
    "fair",
    "good",
    "very_good",
    "exceptional",
)
EMPLOYMENT_CODES = {"unemployed": 0, "self-employed": 1, "employed": 2}
# Fixed so the store's schema does not depend on the export; "auto" is the dropped reference level.
PURPOSE_LEVELS = ("business", "home", "personal", "unknown")

STEP_SCHEMA = (
    "run_id string, step_no int, step string, input_rows bigint, output_rows bigint, "
    "dropped bigint, n_warnings int, notes string"
)


@dataclass(frozen=True)
class RunLogEntry:
    """Row counts and notes for one step of an ETL run."""

    run_id: str
    step_no: int
    step: str
    input_rows: int
    output_rows: int
    dropped: int
    n_warnings: int
    notes: str


class RunLog:
    """Row count lineage for one run, where each step's input is the previous step's output."""

    def __init__(self) -> None:
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.steps: list[RunLogEntry] = []

    def record(
        self, step: str, rows_out: int, note: str = "", warnings: Sequence[str] = ()
    ) -> None:
        """Record a step with its output row count, and log its warnings."""
        rows_in = self.steps[-1].output_rows if self.steps else rows_out
        notes = "; ".join(filter(None, [note, *warnings]))
        step_no = len(self.steps) + 1
        self.steps.append(
            RunLogEntry(
                self.run_id,
                step_no,
                step,
                rows_in,
                rows_out,
                rows_in - rows_out,
                len(warnings),
                notes,
            )
        )
        for warning in warnings:
            logger.warning("loan ETL %s, %s: %s", self.run_id, step, warning)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the steps to ``path`` as JSON Lines and read them back as a DataFrame."""
        write_files(records_to_dataframe(spark, self.steps, STEP_SCHEMA), path, "jsonl")
        return read_files(spark, path, "jsonl", STEP_SCHEMA)


@dataclass(frozen=True)
class EtlRun:
    """The outputs of an ETL run, each read back from storage."""

    features: DataFrame
    log: DataFrame
    reports: dict[str, DataFrame]


def read_export(
    spark: SparkSession,
    source: str,
    source_format: SourceFormat = "parquet",
    **options: Any,
) -> DataFrame:
    """Read an export and cast it to the declared schema, failing fast on missing columns."""
    schema = StructType.fromDDL(SCHEMAS["raw_loans"])
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    if source_format == "csv":
        export = read_csv(spark, source, schema, **options)
    else:
        export = read_files(spark, source, source_format, **options)
    issues = check_schema(export, expected_types)
    if missing := [issue.column_name for issue in issues if issue.problem == "missing"]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")
    casts = {issue.column_name: issue.expected_type for issue in issues}
    return cast_columns(export.select(*expected_types), casts, strict=False)


def clean_applications(applications: DataFrame) -> DataFrame:
    """Deduplicate to each loan's first row, null out sentinels and scores above range, and clip."""
    score = F.col("credit_score")
    deduplicated = keep_first(applications, ["loan_id"], ["line_no"]).withColumns(
        {
            "annual_income": F.nullif("annual_income", F.lit(MISSING_INCOME_SENTINEL)),
            "credit_score": F.when(score <= VALID_RANGES["credit_score"][1], score),
        }
    )
    clipped = {name: clip(name, *bounds) for name, bounds in VALID_RANGES.items()}
    return deduplicated.withColumns(clipped).drop("line_no")


def impute_and_normalize_applications(cleaned: DataFrame) -> DataFrame:
    """Impute missing values, truncate ages and scores, normalize text and parse timestamps."""
    medians = fit_fill_values(cleaned, dict.fromkeys(MEDIAN_IMPUTED_COLUMNS, "median"))
    return fill_missing(cleaned, {**medians, "purpose": "unknown"}).withColumns(
        {
            "applicant_age": truncate("applicant_age"),
            "credit_score": truncate("credit_score"),
            "purpose": normalize("purpose"),
            "employment": normalize("employment"),
            "application_ts": parse_iso_timestamp("application_ts"),
        }
    )


def with_loan_features(loans: DataFrame) -> DataFrame:
    """Add ratios, log transforms, bins, encodings and time features to cleaned applications."""
    return loans.withColumns(
        {
            "debt_to_income": ratio_with_min_divisor("loan_amount", "annual_income"),
            "monthly_payment": ratio("loan_amount", "term_months"),
            "income_per_age": ratio("annual_income", "applicant_age"),
            "log_income": F.log1p("annual_income"),
            "log_loan_amount": F.log1p("loan_amount"),
            "age_group": cut("applicant_age", *AGE_GROUPS),
            "credit_tier": cut("credit_score", *CREDIT_TIERS),
            "employment_enc": lookup("employment", EMPLOYMENT_CODES, default=1),
            **one_hot_columns("purpose", PURPOSE_LEVELS),
            "app_hour": F.hour("application_ts"),
            "app_month": F.month("application_ts"),
            "app_weekday": F.weekday("application_ts"),
            "is_weekend": flag(is_weekend("application_ts")),
        }
    )


def run_loan_etl(
    spark: SparkSession,
    source: str,
    store_path: str,
    log_dir: str,
    source_format: SourceFormat = "parquet",
    **options: Any,
) -> EtlRun:
    """Transform an export, publish it as a new feature store version and log the run.

    A plain Parquet read of ``store_path`` returns the latest version. Rerunning on the same export
    does not add a version. The log and reports are written to ``<log_dir>/<run_id>``.
    ``options`` are passed to Spark's reader; CSV with multiline fields needs ``multiLine=True``.
    """
    log = RunLog()
    export = read_export(spark, source, source_format, **options)
    validation, cleaned = run_concurrently(
        spark,
        [
            lambda: APPLICATION_GATE.inspect(export),
            lambda: materialize(clean_applications(APPLICATION_GATE.accepted(export))),
        ],
    )
    log.record("extract", validation.n_rows, source)
    log.record("validate", validation.n_accepted, warnings=validation.warnings)

    stored = publish_version(
        store_path, with_loan_features(impute_and_normalize_applications(cleaned))
    )
    feature_cols = [
        name for name in stored.columns if name not in ("loan_id", "approved")
    ]
    n_loans, reports = training_set_reports(stored, feature_cols, "approved")
    # Imputation and feature derivation preserve the row count, so one count covers all three steps.
    log.record("clean", n_loans, "first row of each loan, clipped and filled")
    log.record("transform", n_loans, f"{len(stored.columns)} columns")
    log.record("load", n_loans, store_path)

    run_dir = f"{log_dir}/{log.run_id}"
    writes = [
        lambda: log.save(spark, f"{run_dir}/steps"),
        lambda: write_outputs(run_dir, reports),
    ]
    return EtlRun(stored, *run_concurrently(spark, writes))


def _run_on_raw_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> EtlRun:
    folder = output_folder(spark, out_dir)
    source = table_path(data_dir, "raw_loans")
    return run_loan_etl(
        spark, source, f"{folder}/loan_features", f"{folder}/loan_etl_runs"
    )


@job
def loan_feature_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the loan ETL and return the features, one row per loan, from the feature store."""
    return _run_on_raw_loans(spark, data_dir, out_dir).features


@job
def loan_etl_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the loan ETL and return its saved log: input, output and dropped row counts per step."""
    return _run_on_raw_loans(spark, data_dir, out_dir).log
