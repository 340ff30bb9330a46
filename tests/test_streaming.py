"""Streaming jobs must match batch results regardless of arrival order or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from driftloom.catalog import get_all_jobs, read_expected_sql
from driftloom.operators.monitoring import daily_metrics
from driftloom.session import SHUFFLE_PARTITIONS
from driftloom.sources.folders import ManagedFolder
from driftloom.sources.stores import StoredTable
from driftloom.sources.tables import read_table, table_path
from driftloom.streaming.replicas import STATE_SCHEMA
from driftloom.streaming.runner import INTERVAL_SETTING
from tests.awkward_tables import generate_edge_case_rows, write_part
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    within_rank_error,
)

JOBS = get_all_jobs()
SOURCES = {
    "stream_daily_metrics": ["prediction_logs"],
    "stream_label_join": ["prediction_logs", "label_feedback"],
    "stream_loan_gate": ["raw_loans"],
    "stream_loan_totals": ["loan_records"],
    "stream_prediction_dedup": ["prediction_logs"],
    "stream_replica_error_state": ["serving_stats"],
    "stream_score_drift": ["prediction_logs"],
    "stream_sliding_latency": ["prediction_logs"],
}


def split_into_batches(job_name, table_name):
    """Split a table's rows into three out-of-order batches, with duplicates across batches."""
    rows = generate_edge_case_rows(seed=11)[table_name]
    random.Random(0).shuffle(rows)
    baseline_rows = []
    if job_name == "stream_score_drift":
        baseline_rows = [row for row in rows if row[1].month in (12, 1)]
        rows = [row for row in rows if row[1].month not in (12, 1)]
    return [baseline_rows + rows[0::3], rows[1::3], rows[2::3]]


def assert_daily_metrics(result_df, data_dir):
    exact_df = result_df.drop("p95_latency")
    logs_df = read_table(result_df.sparkSession, data_dir, "prediction_logs")
    assert_rows(
        exact_df,
        collect_rows(daily_metrics(logs_df, ["model"]).select(exact_df.columns)),
    )
    logs_pdf = pd.read_parquet(table_path(data_dir, "prediction_logs"))
    daily_latencies = logs_pdf.groupby([logs_pdf.model, logs_pdf.ts.dt.date]).latency_ms
    for row in result_df.collect():
        latencies = daily_latencies.get_group((row.model, row.log_date)).dropna()
        assert within_rank_error(row.p95_latency, latencies, 0.95)


@pytest.mark.parametrize(
    ("name", "survived_writes"),
    [
        *((name, 0) for name in SOURCES),
        ("stream_label_join", 1),
        ("stream_replica_error_state", 1),
    ],
)
def test_stream_recovers_from_crash_between_write_and_commit(
    spark, tmp_path, monkeypatch, name, survived_writes
):
    data_dir = f"{tmp_path}/data"
    original_write = ManagedFolder.write
    write_counter = count()

    def write_input_batch(batch_index):
        for table_name in SOURCES[name]:
            write_part(
                data_dir, table_name, split_into_batches(name, table_name)[batch_index]
            )

    def run_job():
        return JOBS[name](spark, data_dir, f"{tmp_path}/out", files_per_batch=1)

    def write_and_crash(*args):
        write_index = next(write_counter)
        if write_index <= survived_writes:
            original_write(*args)
        if write_index >= survived_writes:
            raise OSError("made-up crash")

    write_input_batch(0)
    run_job()
    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(ManagedFolder, "write", write_and_crash)
        run_job()
    write_input_batch(2)
    run_job()

    result_df = run_job()
    if name == "stream_daily_metrics":
        assert_daily_metrics(result_df, data_dir)
    else:
        assert_matches_sql(result_df, data_dir, read_expected_sql(JOBS[name]))


def test_streaming_daily_metrics_match_batch(spark, sample_data):
    assert_daily_metrics(JOBS["stream_daily_metrics"](spark, sample_data), sample_data)


def test_totals_are_published_after_each_micro_batch(
    spark, awkward_data, tmp_path, monkeypatch
):
    totals, original_replace = [], StoredTable.replace

    def replace_and_record_total(store, df):
        original_replace(store, df)
        totals.append(sum(row.n_rows for row in store.read().collect()))

    monkeypatch.setattr(StoredTable, "replace", replace_and_record_total)
    JOBS["stream_loan_totals"](spark, awkward_data, str(tmp_path), files_per_batch=1)
    assert totals == [100, 200]


def test_quality_gate_warns_on_high_null_rate(spark, tmp_path, caplog):
    write_part(str(tmp_path), "raw_loans", [(1, "L1", *[None] * 7, 1, "")])
    JOBS["stream_loan_gate"](spark, str(tmp_path))
    assert "batch 0: purpose is null in 100.0%" in caplog.text
    assert "application_ts" not in caplog.text


def test_days_with_drift_are_written_to_alerts_table(spark, small_data, tmp_path):
    drift_df = JOBS["stream_score_drift"](spark, small_data, str(tmp_path))
    alerts_df = StoredTable(
        spark, f"{tmp_path}/score_drift/alerts", drift_df.schema
    ).read()
    assert not alerts_df.isEmpty()
    assert_rows(
        alerts_df, collect_rows(drift_df.where("status IN ('WARNING', 'DRIFT')"))
    )


def test_only_replicas_whose_state_changed_are_published(spark, tmp_path):
    def make_row(report_id, replica_id, day, errors):
        return report_id, replica_id, pd.Timestamp(2024, 1, day), *[None] * 5, errors, 1

    data_dir = f"{tmp_path}/data"
    out_dir = f"{tmp_path}/out"
    write_part(
        data_dir,
        "serving_stats",
        [make_row(1, 1, 1, 2), make_row(2, 1, 5, 0), make_row(3, 2, 5, 0)],
    )
    JOBS["stream_replica_error_state"](spark, data_dir, out_dir)
    write_part(data_dir, "serving_stats", [make_row(4, 1, 1, 1), make_row(5, 2, 5, 1)])
    JOBS["stream_replica_error_state"](spark, data_dir, out_dir)
    changes_df = StoredTable(
        spark, f"{out_dir}/replica_errors/state", STATE_SCHEMA
    ).read()
    changes_df = changes_df.where("batch_no = 1")
    assert_rows(
        changes_df.select("replica_id", "n_high_days", "days_since"), [(1, 1, 4)]
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    out_dir = f"{tmp_path}/out"
    first_row, second_row, *_ = generate_edge_case_rows(seed=11)["loan_records"]
    write_part(data_dir, "loan_records", [first_row])
    JOBS["stream_loan_totals"](spark, data_dir, out_dir)
    write_part(data_dir, "loan_records", [second_row])
    os.utime(f"{table_path(data_dir, 'loan_records')}/part-1.parquet", (1e9, 1e9))
    totals_df = JOBS["stream_loan_totals"](spark, data_dir, out_dir)
    assert sum(row.n_rows for row in totals_df.collect()) == 2


def test_stream_with_trigger_interval_keeps_ingesting_files(spark, tmp_path, configure):
    configure({INTERVAL_SETTING: "200 milliseconds"})
    data_dir = f"{tmp_path}/data"
    rows = generate_edge_case_rows(seed=11)["loan_records"]
    manifest_dir = tmp_path / "loan_totals" / "manifests"

    def wait_for_snapshots(n_snapshots):
        deadline = time.monotonic() + 120
        while (
            len(list(manifest_dir.glob("*.json"))) < n_snapshots
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    write_part(data_dir, "loan_records", rows[:10])
    with ThreadPoolExecutor(1) as pool:
        totals_future = pool.submit(
            JOBS["stream_loan_totals"], spark, data_dir, str(tmp_path)
        )
        try:
            wait_for_snapshots(1)
            write_part(data_dir, "loan_records", rows[10:])
            wait_for_snapshots(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sum(row.n_rows for row in totals_future.result().collect()) == len(rows)


def test_small_state_partition_count_is_capped_at_default_parallelism(
    spark, small_data, tmp_path, configure
):
    configure({SHUFFLE_PARTITIONS: 4000})
    JOBS["stream_loan_totals"](spark, small_data, str(tmp_path))
    partitions = list(tmp_path.glob("loan_totals/_progress/state/0/[0-9]*"))
    assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "4000"
