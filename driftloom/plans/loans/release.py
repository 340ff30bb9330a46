"""Batch release checks that publish valid loan records and quarantine the rest."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.conditions import matching_condition_names
from driftloom.operators.drift import PSI_DRIFT, fit_bin_profiles
from driftloom.operators.joins import flag_matches
from driftloom.operators.validation import (
    Constraint,
    has_violations,
    check_schema,
    delivery_alerts,
)
from driftloom.plans.loans.rules import RECORD_CONSTRAINTS, RECORD_FIELDS, TRAINING_FEED
from driftloom.scratch import materialize
from driftloom.sources.files import read_files
from driftloom.sources.outputs import run_concurrently, output_folder, publish_version
from driftloom.sources.tables import read_table, table_path

BATCH_KEYS = ["feed", "load_date"]
LOADED_FIELDS = {
    "record_id": "bigint",
    "feed": "string",
    "load_date": "date",
    **RECORD_FIELDS,
}


@dataclass(frozen=True)
class ReleaseRules:
    """Validation rules for batches and the freshness threshold for feeds."""

    schema: Mapping[str, str] = field(default_factory=LOADED_FIELDS.copy)
    constraints: Mapping[str, Constraint] = field(
        default_factory=RECORD_CONSTRAINTS.copy
    )
    baseline_feed: str = TRAINING_FEED
    drift_from: float = PSI_DRIFT
    min_volume_share: float = 0.5
    as_of: date = date(2024, 1, 31)
    max_age_days: int = 1


def release_batches(
    records: DataFrame,
    users: DataFrame,
    rules: ReleaseRules,
    published_path: str,
    quarantine_path: str,
    stale_feeds_path: str,
) -> DataFrame:
    """Publish records from valid batches, quarantine the rest, and return one row per batch.

    A quarantined record lists its batch's failed checks in ``reasons``, plus ``UNKNOWN_USER`` if
    its user has no profile. All three outputs are versioned, so reruns do not create duplicates.

    Raises:
        ValueError: If a column is missing or has the wrong type. Raised before any write.
    """
    spark = records.sparkSession
    if schema_errors := check_schema(records, rules.schema):
        details = ", ".join(
            f"{error.column_name} ({error.problem})" for error in schema_errors
        )
        raise ValueError(f"the loans do not have the declared schema: {details}")

    thresholds = {
        "min_volume_share": rules.min_volume_share,
        "max_age_days": rules.max_age_days,
    }
    alerts = materialize(
        delivery_alerts(records, *BATCH_KEYS, BATCH_KEYS, rules.as_of, **thresholds)
    )
    batches = materialize(_validate_batches(records, alerts, rules))
    is_orphan = F.expr("user_id IS NOT NULL AND NOT _is_known")
    reasons = F.concat(
        "problems", matching_condition_names({"UNKNOWN_USER": is_orphan})
    ).alias("reasons")
    joined = flag_matches(records, users, ["user_id"], "_is_known").join(
        batches, BATCH_KEYS
    )
    checked_records = materialize(joined.select(*records.columns, reasons))

    valid_records = checked_records.filter("size(reasons) = 0").drop("reasons")
    stale_feeds = alerts.filter("alert = 'STALE_DATA'").selectExpr(
        *BATCH_KEYS, "int(observed) AS age_days"
    )
    published, quarantined, _ = run_concurrently(
        spark,
        [
            lambda: publish_version(published_path, valid_records),
            lambda: publish_version(
                quarantine_path, checked_records.filter("size(reasons) > 0")
            ),
            lambda: publish_version(stale_feeds_path, stale_feeds),
        ],
    )
    orphans = quarantined.filter(F.array_contains("reasons", "UNKNOWN_USER"))
    for name, df in {"n_orphans": orphans, "n_published": published}.items():
        counts = df.groupBy(*BATCH_KEYS).agg(F.count("*").alias(name))
        batches = batches.join(counts, BATCH_KEYS, "left").fillna({name: 0})
    return batches


def _validate_batches(
    records: DataFrame, alerts: DataFrame, rules: ReleaseRules
) -> DataFrame:
    """Return each batch's row count, income ``psi`` and ``problems`` using one aggregation."""
    [baseline] = fit_bin_profiles(
        records.filter(F.col("feed") == rules.baseline_feed), ["income"]
    )
    batches = records.groupBy(*BATCH_KEYS).agg(
        F.count("*").alias("n_rows"),
        baseline.stability_index().alias("psi"),
        has_violations(rules.constraints).alias("is_bad"),
    )
    failure_conditions = {
        "BAD_VALUES": "is_bad",
        "DRIFT": F.col("psi") >= rules.drift_from,
        "LOW_VOLUME": "alert IS NOT NULL",
    }
    joined = batches.join(alerts.filter("alert = 'LOW_VOLUME'"), BATCH_KEYS, "left")
    return joined.select(
        *BATCH_KEYS,
        "n_rows",
        "psi",
        matching_condition_names(failure_conditions).alias("problems"),
    )


@job
def loan_batch_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = ReleaseRules.as_of,
) -> DataFrame:
    """Check each batch's values, drift, volume and user references, and publish valid records."""
    # Read without the declared schema so that the files' actual schema is validated.
    records = read_files(spark, table_path(data_dir, "loan_records"), "parquet")
    users = read_table(spark, data_dir, "user_profiles")
    folder = output_folder(spark, out_dir)
    paths = (
        f"{folder}/{name}"
        for name in ("released_loans", "quarantined_loans", "stale_feeds")
    )
    return release_batches(records, users, ReleaseRules(as_of=as_of), *paths)
