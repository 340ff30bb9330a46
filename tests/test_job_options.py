"""Tests for jobs run with non-default options."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from driftloom.catalog import get_all_jobs, read_expected_sql
from driftloom.functions.dates import DateSpan
from driftloom.operators.selection import split_into_batches
from driftloom.plans.calls.labels import (
    labelled_predictions,
    merge_feedback,
    merge_predictions,
)
from driftloom.sources.stores import KeyedTable
from driftloom.sources.tables import read_table
from tests.helpers import assert_matches_sql, run_sql

JOBS = get_all_jobs()


def default_result_sql(job_name):
    return f"({read_expected_sql(JOBS[job_name])})"


DEFAULT_JOIN_SQL = default_result_sql("user_prediction_join")
# Each case is (job name, options, SQL query for the expected result).
OPTION_CASES = [
    (
        "user_prediction_join",
        {"how": "inner"},
        f"FROM {DEFAULT_JOIN_SQL} WHERE match_kind = 'both'",
    ),
    (
        "user_prediction_join",
        {"how": "left"},
        f"FROM {DEFAULT_JOIN_SQL} WHERE match_kind != 'right_only'",
    ),
    (
        "user_prediction_join",
        {"how": "right"},
        f"FROM {DEFAULT_JOIN_SQL} WHERE match_kind != 'left_only'",
    ),
    (
        "csv_partial_load",
        {"columns": ["user_id"], "limit": 2, "overrides": {"user_id": "string"}},
        "SELECT file_id, record_no, user_id::VARCHAR AS user_id "
        f"FROM {default_result_sql('csv_partial_load')} WHERE record_no <= 2",
    ),
    (
        "label_range_lookup",
        {
            "label": "env",
            "labels": ["dev"],
            "label_range": ("a", "dev"),
            "columns": ["env"],
        },
        "SELECT 'list' AS selector, env FROM serving_stats WHERE env = 'dev' "
        "UNION ALL SELECT 'range', env FROM serving_stats WHERE env IN ('canary', 'dev')",
    ),
    (
        "matrix_block_transpose",
        {"rows": (3, 8), "columns": (None, 4)},
        "SELECT j AS i, i AS j, sum(v) AS v FROM matrix_cells c WHERE matrix = 'a' "
        "AND c.i IN (3, 4, 7) AND c.j < 4 AND NOT isnan(c.v) GROUP BY 1, 2 HAVING sum(c.v) != 0",
    ),
    (
        "period_slices",
        {"periods": {"january": DateSpan(date(2024, 1, 9), date(2024, 1, 9))}},
        f"FROM {default_result_sql('period_slices')} WHERE ts::DATE = '2024-01-09'",
    ),
    (
        "positional_event_slice",
        {"start": -1, "stop": -30, "step": -6},
        f"FROM {default_result_sql('positional_event_slice')} "
        "WHERE position_from_end IN (-1, -7, -13, -19, -25)",
    ),
    (
        "feature_ks_drift",
        {"baseline_end": date(2024, 1, 9)},
        read_expected_sql(JOBS["feature_ks_drift"]).replace("2024-01-31", "2024-01-10"),
    ),
    (
        "customer_value_scores",
        {"as_of": date(2024, 2, 1)},
        read_expected_sql(JOBS["customer_value_scores"]).replace(
            "2024-01-01", "2024-02-01"
        ),
    ),
]


@pytest.mark.parametrize(
    ("name", "options", "statement"),
    OPTION_CASES,
    ids=[case[0] for case in OPTION_CASES],
)
def test_job_with_options_matches_expected_sql(
    spark, awkward_data, name, options, statement
):
    result = JOBS[name](spark, awkward_data, **options)
    assert not result.isEmpty()
    assert_matches_sql(result, awkward_data, statement)


def test_empty_audience_is_reported_with_size_zero(spark, awkward_data, tmp_path):
    audiences = {"first": F.col("user_id") == 1, "nobody": "age > 1000"}
    JOBS["user_audiences"](spark, awkward_data, str(tmp_path), audiences)
    sizes = spark.read.parquet(f"{tmp_path}/audience_sizes").collect()
    assert dict(map(tuple, sizes)) == {"first": 1, "nobody": 0}


def test_complete_only_excludes_incomplete_profiles(spark, awkward_data, tmp_path):
    incomplete_df = JOBS["incomplete_profiles"](
        spark, awkward_data, str(tmp_path), complete_only=True
    )
    _, users = run_sql(awkward_data, "SELECT DISTINCT user_id FROM user_profiles")
    assert (
        spark.read.parquet(f"{tmp_path}/usable_profiles").count()
        == len(users) - incomplete_df.count()
    )


def test_output_uses_configured_compression(spark, awkward_data, tmp_path):
    JOBS["headerless_loan_ingest"](
        spark, awkward_data, str(tmp_path), compression="gzip"
    )
    assert list(tmp_path.glob("headerless_loans/status=loaded/*.gz.parquet"))


def test_strict_validation_writes_findings_before_raising(
    spark, awkward_data, tmp_path
):
    with pytest.raises(ValueError, match="failed validation"):
        JOBS["loan_validation_suite"](spark, awkward_data, str(tmp_path), strict=True)
    assert not spark.read.parquet(f"{tmp_path}/batch_findings").isEmpty()


@pytest.mark.parametrize("name", ["loan_store_upsert", "late_label_upsert"])
def test_upsert_resumes_with_different_batch_count(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    successful_merges = iter([KeyedTable.merge] * 2)

    def fail_merge(store, df):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(
            KeyedTable,
            "merge",
            lambda store, df: next(successful_merges, fail_merge)(store, df),
        )
        JOBS[name](spark, awkward_data, str(tmp_path), batches=5)
    result = JOBS[name](spark, awkward_data, str(tmp_path), batches=3)
    assert_matches_sql(result, awkward_data, read_expected_sql(JOBS[name]))


def test_merge_feedback_handles_out_of_order_batches(spark, awkward_data, tmp_path):
    store = labelled_predictions(spark, str(tmp_path))
    merge_predictions(store, read_table(spark, awkward_data, "prediction_logs"))
    feedback = read_table(spark, awkward_data, "label_feedback")
    for batch in reversed(split_into_batches(feedback, "feedback_id", 3)):
        merge_feedback(store, batch)
    expected_sql = f"SELECT * EXCLUDE (label_source) FROM {default_result_sql('late_label_upsert')}"
    assert_matches_sql(store.read().drop("feedback_id"), awkward_data, expected_sql)
