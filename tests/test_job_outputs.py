"""Tests for job side outputs and idempotent reruns."""

import json
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftloom.__main__ import main, parse_option, run_job
from driftloom.catalog import get_all_jobs, read_expected_sql
from driftloom.operators.group_functions import GroupAggregator
from driftloom.operators.quantiles import median
from driftloom.plans.loans.etl import run_loan_etl
from driftloom.sources.files import write_files
from driftloom.sources.folders import ManagedFolder
from driftloom.sources.tables import SCHEMAS, read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    collect_values,
)

JOBS = get_all_jobs()
# Side output folders per job, each mapped to a query that returns the expected number of rows.
SIDE_OUTPUTS = {
    "approved_loans_export": {"approved_loans": "FROM loan_records WHERE approved = 1"},
    "category_encoding": {
        "plan_levels": "SELECT DISTINCT plan FROM subscribers WHERE plan NOT NULL OFFSET 1",
        "area_churn": "SELECT DISTINCT area FROM subscribers WHERE area NOT NULL",
    },
    "churn_feature_matrix": {
        "shape": "FROM range(1)",
        "label_shares": "FROM range(2)",
        "feature_summary": "FROM range(13)",
    },
    "city_value_codes": {
        "coded_profiles": "SELECT DISTINCT user_id FROM user_profiles"
    },
    "format_round_trip": {"format_sizes": "FROM range(4)"},
    "incomplete_profiles": {
        "usable_profiles": "SELECT DISTINCT user_id FROM user_profiles WHERE user_id != 200"
    },
    "late_label_upsert": {
        "unusable_feedback": "FROM label_feedback EXCEPT FROM label_feedback "
        "SEMI JOIN prediction_logs USING (prediction_id) WHERE true_label IN (0, 1)"
    },
    "loan_record_repair": {
        "missing_before_repair": "FROM range(8)",
        "clipped_incomes": "SELECT 1",
    },
    "loan_store_upsert": {},
    "missing_value_report": {"trimmed_raw_loans": "FROM raw_loans"},
    "model_monitoring_run": {
        "alert_days": "SELECT DISTINCT model FROM prediction_logs",
        "current_state": read_expected_sql(JOBS["monitoring_dashboard"]),
        "retraining": read_expected_sql(JOBS["retraining_signal"]),
        "weekly_drift": read_expected_sql(JOBS["weekly_feature_drift"]),
        "log_profile": "FROM range(12)",
    },
    "prediction_coverage": {
        "unscored_users": "SELECT user_id FROM user_profiles "
        "EXCEPT SELECT user_id FROM prediction_logs WHERE NOT isnan(pred_score)"
    },
    "type_narrowing_plan": {"narrow_loans": "FROM loan_records"},
    "user_audiences": {"audience_sizes": "FROM range(8)"},
    "user_prediction_join": {"match_counts": "FROM range(3)"},
    "user_profile_cleaning": {
        "missing_values": "FROM range(13)",
        "repeated_rows": "SELECT 1",
        "income_outliers": "SELECT 1",
    },
}


def expected_result_sql(job_name):
    return f"({read_expected_sql(JOBS[job_name])})"


FEATURE_MATRIX_SQL = f"(SELECT * EXCLUDE (customer_id, churn) FROM {expected_result_sql('churn_feature_matrix')})"
# Reference queries for the side outputs whose values are checked as well.
SIDE_VALUES = {
    "plan_levels": "SELECT row_number() OVER (ORDER BY plan) - 2 AS position, plan "
    "FROM (SELECT DISTINCT plan FROM subscribers WHERE plan NOT NULL) QUALIFY position >= 0",
    "shape": "SELECT count(*), 15, sum(list_sum([*COLUMNS(*)])) "
    f"FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM {FEATURE_MATRIX_SQL})",
    "label_shares": "SELECT churn, count(*), count(*) / sum(count(*)) OVER () "
    "FROM subscribers WHERE churn NOT NULL GROUP BY churn",
    "feature_summary": "SELECT name, avg(value), stddev_samp(value), min(value), max(value) "
    "FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (contract_one_year, contract_two_year))::DOUBLE "
    f"FROM {FEATURE_MATRIX_SQL}) ON COLUMNS(*)) GROUP BY name",
    "clipped_incomes": f"SELECT count_if(income_clipped) FROM {expected_result_sql('loan_record_repair')}",
    "alert_days": "SELECT model, count_if(acc_alert), count_if(latency_alert), "
    f"min(log_date) FILTER (acc_alert) FROM {expected_result_sql('model_monitoring_run')} GROUP BY model",
    "current_state": expected_result_sql("monitoring_dashboard"),
    "retraining": expected_result_sql("retraining_signal"),
    "weekly_drift": expected_result_sql("weekly_feature_drift"),
    "log_profile": expected_result_sql("prediction_log_profile"),
    "match_counts": "SELECT match_kind, count(*) "
    f"FROM {expected_result_sql('user_prediction_join')} GROUP BY match_kind",
    "repeated_rows": "SELECT sum(n - 1) "
    "FROM (SELECT count(*) AS n FROM user_profiles GROUP BY user_id)",
    "income_outliers": "WITH filled AS (SELECT DISTINCT user_id, coalesce(x, avg(x) OVER ()) AS x "
    "FROM (SELECT user_id, if(isnan(income), NULL, income) AS x FROM user_profiles)), "
    "fences AS (SELECT quantile_cont(x, 0.25) AS a, quantile_cont(x, 0.75) AS b FROM filled) "
    "SELECT count(x), count_if(x < a - 1.5 * (b - a) OR x > b + 1.5 * (b - a)) AS n, n / count(x) "
    "FROM filled, fences",
}

LOAN_EXPORT_ROWS = [
    (
        1,
        "L1",
        30.0,
        100.0,
        700.0,
        600.0,
        12,
        " Home",
        "EMPLOYED",
        1,
        "2023-04-01 10:00:00",
    ),
    (
        2,
        "L1",
        99.0,
        999.0,
        800.0,
        900.0,
        12,
        "auto",
        "employed",
        0,
        "2023-04-02 10:00:00",
    ),
    (4, "L2", math.nan, -9999.0, 9999.0, 5.0, 0, None, "other", 0, "pending"),
    (
        5,
        "L3",
        10.0,
        300.0,
        0.0,
        600.0,
        6,
        "auto",
        "unemployed",
        1,
        "2023-04-03 10:00:00",
    ),
    (
        7,
        None,
        40.0,
        100.0,
        700.0,
        600.0,
        12,
        "auto",
        "employed",
        1,
        "2023-04-04 10:00:00",
    ),
]


@pytest.mark.parametrize("name", SIDE_OUTPUTS)
def test_job_rerun_is_idempotent(spark, awkward_data, tmp_path, name):
    JOBS[name](spark, awkward_data, str(tmp_path))
    result = JOBS[name](spark, awkward_data, str(tmp_path))
    assert_matches_sql(result, awkward_data, read_expected_sql(JOBS[name]))
    for output, query in SIDE_OUTPUTS[name].items():
        _, expected_rows = run_sql(awkward_data, query)
        output_df = spark.read.parquet(f"{tmp_path}/{output}")
        assert output_df.count() == len(expected_rows), output
        if output in SIDE_VALUES:
            assert_rows(output_df, run_sql(awkward_data, SIDE_VALUES[output])[1])


@pytest.mark.parametrize("source_format", ["parquet", "csv"])
def test_loan_etl_end_to_end(spark, table, tmp_path, caplog, source_format):
    source_path = f"{tmp_path}/export"
    store_path = f"{tmp_path}/store"
    write_files(
        table(SCHEMAS["raw_loans"], LOAN_EXPORT_ROWS), source_path, source_format
    )
    run = run_loan_etl(spark, source_path, store_path, f"{tmp_path}/log", source_format)

    columns = (
        "loan_id applicant_age annual_income credit_tier monthly_payment employment_enc"
    )
    assert_rows(
        spark.read.parquet(store_path).select(*columns.split()),
        [
            ("L1", 30, 100.0, "good", 50.0, 2),
            ("L2", 24, 200.0, "poor", None, 1),
            ("L3", 18, 300.0, None, 100.0, 0),
        ],
    )
    assert collect_rows(
        run.log.orderBy("step_no").select("step", "input_rows", "dropped", "n_warnings")
    ) == [
        ("extract", 5, 0, 0),
        ("validate", 5, 1, 3),
        ("clean", 4, 1, 0),
        ("transform", 3, 0, 0),
        ("load", 3, 0, 0),
    ]
    [log_file] = tmp_path.glob("log/*/steps/*.json")
    assert (
        json.loads(log_file.read_text().splitlines()[0])["run_id"]
        == log_file.parents[1].name
    )
    assert "purpose is null in 25.0%" in caplog.text
    assert_rows(run.reports["label_shares"], [(0, 1, 1 / 3), (1, 2, 2 / 3)])


def test_loan_etl_fails_on_missing_column(spark, table, tmp_path):
    table(SCHEMAS["raw_loans"], LOAN_EXPORT_ROWS).drop("purpose").write.parquet(
        f"{tmp_path}/export"
    )
    with pytest.raises(ValueError, match="purpose"):
        run_loan_etl(
            spark, f"{tmp_path}/export", f"{tmp_path}/store", f"{tmp_path}/log"
        )
    assert not (tmp_path / "store").exists()


def test_loan_etl_is_idempotent_after_failure(
    spark, awkward_data, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    def run_etl():
        return JOBS["loan_etl_run_log"](spark, awkward_data, str(tmp_path)).collect()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(ManagedFolder, "reveal", simulate_crash)
        run_etl()
    first_log, second_log = run_etl(), run_etl()
    assert len({row.run_id for row in first_log + second_log}) == 2
    features_df = spark.read.parquet(f"{tmp_path}/loan_features").drop("version")
    assert_matches_sql(
        features_df, awkward_data, read_expected_sql(JOBS["loan_feature_etl"])
    )
    assert second_log[-1].output_rows == features_df.count()


@pytest.mark.parametrize(
    ("name", "output", "n_quarantined"),
    [
        ("csv_loan_ingest", "csv_loans", 3),
        ("headerless_loan_ingest", "headerless_loans", 2),
        ("json_loan_ingest", "json_loans", 11),
    ],
)
def test_folder_ingest_matches_table_ingest(
    spark, awkward_data, tmp_path, name, output, n_quarantined
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file in (
        read_table(spark, awkward_data, "loan_files").where("content != ''").collect()
    ):
        (input_dir / f"{file.file_id}.{file.file_format}").write_bytes(
            file.content.encode()
        )
    loaded_df = JOBS[name](spark, awkward_data, str(tmp_path), folder=str(input_dir))
    assert_rows(
        loaded_df.drop("file_id"),
        collect_rows(JOBS[name](spark, awkward_data).drop("file_id")),
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/{output}/status=quarantined")
    assert (
        quarantine_df.where("problem IS NOT NULL AND text IS NOT NULL").count()
        == n_quarantined
    )


@pytest.mark.parametrize("treatment", ["remove", "clip"])
def test_latency_outliers_are_removed_or_clipped(
    spark, awkward_data, tmp_path, treatment
):
    n_outliers = JOBS["latency_outliers"](
        spark, awkward_data, str(tmp_path), treatment
    ).count()
    treated_df = spark.read.parquet(f"{tmp_path}/treated_log")
    assert treated_df.count() == (600 - n_outliers if treatment == "remove" else 600)
    assert (
        spark.read.parquet(f"{tmp_path}/outlier_summary").first().n_outliers
        == n_outliers
    )
    assert treated_df.where("model = 'alder' AND latency_ms = 5000").isEmpty()


def test_model_report_supports_custom_aggregations(spark, awkward_data):
    pandas_median = GroupAggregator(
        summarize=lambda pdf: pdf.accuracy.value_counts(),
        merge=lambda a, b: a.add(b, fill_value=0),
        finish=lambda counts: {
            "theirs": counts.index.repeat(counts.astype(int)).to_series().median()
        },
        returns="theirs double",
    )
    report = JOBS["serving_model_report"](
        spark, awkward_data, {"ours": median("accuracy")}, pandas_median
    )
    assert_rows(
        report.select("model", "ours"), collect_rows(report.select("model", "theirs"))
    )


def test_relative_latency_supports_custom_columns(spark, awkward_data):
    reports = JOBS["model_relative_latency"](
        spark,
        awkward_data,
        aggregates={"best": F.max("accuracy")},
        columns={"ours": F.col("best") - F.col("accuracy")},
        group_function=GroupAggregator(
            summarize=lambda pdf: pdf.accuracy.max(),
            merge=np.fmax,
            finish=lambda pdf, max_accuracy: {"theirs": max_accuracy - pdf.accuracy},
            returns="theirs double",
        ),
    )
    assert_rows(
        reports.select("report_id", "ours"),
        collect_rows(reports.select("report_id", "theirs")),
    )


def test_cli_lists_and_describes_jobs_and_writes_results(
    spark, small_data, tmp_path, capsys
):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    main(["describe", "retraining_signal"])
    assert "retrain" in capsys.readouterr().out
    result = run_job(spark, JOBS["user_segments"], small_data, str(tmp_path))
    assert_rows(spark.read.parquet(f"{tmp_path}/user_segments"), collect_rows(result))


def test_cli_options_are_parsed_and_validated(spark, small_data, capsys):
    raw_options = [
        "as_of=2024-10-10",
        "k=2",
        "rows=(1, None)",
        "how=left",
        "folder=/a=b",
    ]
    assert [parse_option(option)[1] for option in raw_options] == [
        date(2024, 10, 10),
        2,
        (1, None),
        "left",
        "/a=b",
    ]
    assert run_job(spark, JOBS["top_spenders"], small_data, None, k=2).count() == 2
    with pytest.raises(SystemExit):
        main(["run", "top_spenders", "--data", small_data, "--set", "n=2"])
    assert "no option n" in capsys.readouterr().err


def test_run_log_row_counts_match_source_data(spark, sample_data):
    is_valid = "loan_id NOT NULL AND approved IN (0, 1)"
    count_exprs = (
        f"count(*), count_if({is_valid}), count(DISTINCT loan_id) FILTER ({is_valid})"
    )
    _, [(n_rows, n_valid, n_loans)] = run_sql(
        sample_data, f"SELECT {count_exprs} FROM raw_loans"
    )
    log_df = JOBS["loan_etl_run_log"](spark, sample_data).orderBy("step_no")
    assert collect_values(log_df, "input_rows") == [
        n_rows,
        n_rows,
        n_valid,
        n_loans,
        n_loans,
    ]
    assert collect_values(log_df, "output_rows") == [
        n_rows,
        n_valid,
        n_loans,
        n_loans,
        n_loans,
    ]
