"""Test jobs on small inputs against hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from driftloom.catalog import get_all_jobs
from driftloom.operators.positions import Selector, at_positions
from driftloom.plans.loans.release import ReleaseRules, release_batches
from driftloom.session import SHUFFLE_ROWS_SETTING
from driftloom.sources.tables import read_table
from tests.awkward_tables import write_part
from tests.helpers import assert_rows, shuffle_sizes, stage_sizes, collect_values

JOBS = get_all_jobs()
NOON = datetime(2024, 1, 10, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables and runs a job with the given options."""

    def run_job(job_name, tables, **options):
        for table_name, rows in tables.items():
            write_part(f"{tmp_path}/data", table_name, rows)
        return JOBS[job_name](spark, f"{tmp_path}/data", **options)

    return run_job


def user(user_id, score=None, tier=None, city=None):
    return (
        user_id,
        None,
        20.0 + user_id,
        None,
        score,
        city,
        None,
        None,
        None,
        tier,
        True,
        3,
        None,
    )


def make_prediction_log(
    prediction_id, user_id, ts=NOON, model="m", score=0.5, prediction=1, label=1
):
    return (
        prediction_id,
        ts,
        ts,
        model,
        user_id,
        score,
        prediction,
        label,
        None,
        None,
        None,
        None,
    )


def report(report_id, model, env="prod", region="north", latency=30.0):
    return report_id, 1, NOON, model, env, region, latency, 0.75, 0, 1


def test_table_inspection_selects_by_position_label_and_condition(run):
    tables = {
        "user_profiles": [
            user(9, 90.0),
            user(1, 10.0),
            user(4, math.nan),
            user(1, 10.0),
        ]
    }
    result_df = run("user_table_inspection", tables)
    first = (1, 0, 21.0, 10.0)
    middle = (4, 1, 24.0, None)
    last = (9, 2, 29.0, 90.0)
    expected = {
        "head": [first, middle],
        "tail": [middle, last],
        "listed": [first, last],
        "corner": [first, middle, last],
        "label_block": [middle],
        "label_cell": [(1, 0, None, 10.0)],
        "position_cell": [(1, 0, None, 10.0)],
        "where": [(9, 2, None, 90.0)],
    }
    selected_df = result_df.select(
        "selector", "user_id", "row_position", "age", "score"
    )
    assert_rows(
        selected_df, [(name, *row) for name, rows in expected.items() for row in rows]
    )
    custom_df = run(
        "user_table_inspection",
        {},
        selectors={"end": Selector(at_positions([-1, 7]), [-1])},
    )
    assert_rows(custom_df, [("end", 9, 2, ["purchases"], None, None, None, None, 3)])


def test_serving_stats_join_registry_on_differently_named_keys(run):
    tables = {
        "serving_stats": [
            report(1, "m"),
            report(2, "m", latency=math.nan),
            report(3, "M"),
        ],
        "model_registry": [
            (model, 2, False, 0.5, 40, None, None) for model in ("m", "idle")
        ],
    }
    result_df = run("serving_registry_join", tables, suffixes=("_a", "_b"))
    assert result_df.columns[5:9] == [
        "accuracy_a",
        "accuracy_b",
        "latency_ms_a",
        "latency_ms_b",
    ]
    common = "m", "m", 2, False, 0.75, 0.5
    assert_rows(
        result_df,
        [(1, *common, 30.0, 40, 0.25, -10.0), (2, *common, None, 40, 0.25, None)],
    )


def test_pivot_adds_column_for_new_environment(run):
    reports = [
        report(1, "m"),
        report(2, "m", "shadow"),
        report(3, "m", "shadow", "south"),
    ]
    result_df = run("region_env_counts", {"serving_stats": reports})
    assert result_df.columns[2:] == ["n_prod", "n_shadow", "n_all"]
    region_rows = [("north", False, 1, 1, 2), ("south", False, 0, 1, 1)]
    assert_rows(result_df, [*region_rows, ("All", True, 1, 2, 3)])


def test_feature_transforms_are_applied_elementwise(run):
    sample = 1, "m", None, None, None, [0.0, -1.5, 1e300, math.inf, None], None
    assert_rows(
        run("feature_element_transforms", {"class_predictions": [sample]}).drop(
            "sample_id"
        ),
        [
            (0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0),
            (1, -1.5, None, math.exp(-1.5), None, math.sin(-1.5), -1.0, -2.0),
            (2, 1e300, 1e150, None, 300 * math.log(10), math.sin(1e300), 1e300, 1e300),
            (3, *[None] * 7),
            (4, *[None] * 7),
        ],
    )


def test_candidate_features_round_tenure_and_cyclically_encode_hour(run):
    subscriber = 1, 30, 13, 1.0, 1.0, 0, None, None, None, datetime(2023, 1, 1, 18), 0
    result_df = run("churn_candidate_features", {"subscribers": [subscriber]})
    assert_rows(
        result_df.select("login_hour_sin", "years_begun", "years_completed"),
        [(-1.0, 2, 1)],
    )


def test_feature_backfill_is_point_in_time_correct(run):
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    events = [
        (1, 7, NOON - week, "purchase", 10.0),
        (2, 7, NOON - week + microsecond, "Purchase", 5.0),
        (3, 7, NOON - microsecond, None, -1.0),
        (4, 7, NOON, "purchase", 100.0),
        (5, None, NOON - microsecond, "purchase", 100.0),
    ]
    logs = [
        make_prediction_log(1, 7),
        make_prediction_log(1, 7),
        make_prediction_log(2, None),
        make_prediction_log(3, 7, NOON + microsecond),
    ]
    result_df = run(
        "user_feature_backfill", {"prediction_logs": logs, "user_events": events * 2}
    )
    expected = [(1, 2, 1, 1, 14.0, 7), (2, 0, 0, 0, 0.0, None), (3, 3, 1, 2, 114.0, 0)]
    assert_rows(result_df.drop("user_id", "ts"), expected)


def test_score_unstack_handles_hundreds_of_models(spark, run, tmp_path):
    logs = [
        make_prediction_log(n, n % 2, model=f"m{n:03}", score=n / 1000)
        for n in range(600)
    ]
    result_df = run(
        "user_score_unstack", {"prediction_logs": logs}, out_dir=str(tmp_path)
    )
    expected_scores = [n / 1000 if n % 2 else None for n in range(600)]
    assert_rows(
        result_df.filter("user_id = 1"), [(1, expected_scores, [0, 1] * 300, 0.3, 300)]
    )
    column_map_df = spark.read.parquet(f"{tmp_path}/user_score_columns").filter(
        "position = 7"
    )
    assert sorted(collect_values(column_map_df, "name")) == [
        "mean_score_m007",
        "n_calls_m007",
    ]


def test_score_unstack_shuffles_once_after_dedup_and_preaggregates_hot_keys(run):
    logs = [
        make_prediction_log(n, n % 2000, model=f"m{n % 3}", score=0.5)
        for n in range(6000)
    ]
    logs += [
        make_prediction_log(n, -1, model="m0", score=0.25) for n in range(6000, 8000)
    ]
    with shuffle_sizes() as sizes:
        result_df = run("user_score_unstack", {"prediction_logs": logs})
    non_skewed_rows = [(n, [0.5] * 3, [1] * 3, 0.5, 3) for n in range(2000)]
    assert_rows(
        result_df,
        [*non_skewed_rows, (-1, [0.25, None, None], [2000, 0, 0], 0.25, 2000)],
    )
    # Deduplication shuffles every row. After that, the hot key's rows are aggregated map-side.
    dedup_size, unstack_size, *other_sizes = sorted(sizes, reverse=True)
    assert (
        dedup_size == 8000 and 5000 < unstack_size <= 6000 and sum(other_sizes) < 1000
    )


def test_score_unstack_deduplicates_only_identical_predictions(run):
    def make_edge_case_logs(user_id):
        scores = [
            (1, 0.25),
            (1, 0.25),
            (1, 1.0),
            (2, 0.25),
            (3, None),
            (4, float("nan")),
        ]
        logs = [
            make_prediction_log(prediction_id, user_id, model="m", score=score)
            for prediction_id, score in scores
        ]
        return [*logs, make_prediction_log(5, user_id, model=None, score=0.5)]

    logs = [
        *make_edge_case_logs(1),
        *make_edge_case_logs(2) * 200,
        *make_edge_case_logs(None),
        make_prediction_log(6, 2, model="", score=0.0),
    ]
    result_df = run("user_score_unstack", {"prediction_logs": logs})
    assert_rows(
        result_df, [(1, [None, 0.5], [0, 3], 0.5, 3), (2, [0.0, 0.5], [1, 3], 0.375, 4)]
    )


def test_segment_accuracy_decay_uses_latest_labels(run):
    recent_ts = NOON + timedelta(days=5)
    tables = {
        "prediction_logs": [
            make_prediction_log(1, 7),
            make_prediction_log(2, 7, recent_ts),
            make_prediction_log(3, None, recent_ts),
        ],
        "label_feedback": [(1, 2, 0, recent_ts), (2, 2, -1, recent_ts)],
        "user_profiles": [user(7, tier=" Gold", city="NYC")],
    }
    result_df = run(
        "segment_accuracy_decay", tables, baseline_days=1, recent_days=1, min_calls=1
    )
    decayed = (1, 1, 1.0, 0.0, 1.0, True)
    no_baseline = (0, 1, None, 1.0, None, False)
    known_segments = [
        ("m", "tier", "gold", *decayed),
        ("m", "city", "new_york", *decayed),
    ]
    assert_rows(
        result_df,
        [
            *known_segments,
            ("m", "tier", "unknown", *no_baseline),
            ("m", "city", "unknown", *no_baseline),
        ],
    )


def test_every_record_is_released_or_quarantined_once(spark, run, tmp_path):
    def make_loan(record_id, feed, day, user_id=1, age=30.0):
        return (
            record_id,
            feed,
            date(2024, 1, day),
            user_id,
            age,
            100.0,
            700,
            1.0,
            1,
            "A",
        )

    records = [
        make_loan(1, "training", 1),
        make_loan(2, "web", 30),
        make_loan(3, "web", 30, user_id=8),
    ]
    records += [
        make_loan(4, "web", 30, user_id=None),
        make_loan(5, "web", 29, user_id=8, age=-1.0),
    ]
    tables = {"loan_records": records, "user_profiles": [user(1)]}
    run("loan_batch_release", tables, out_dir=str(tmp_path))
    result_df = run("loan_batch_release", {}, out_dir=str(tmp_path))
    expected_batches = [(1, [], 0, 1), (3, [], 1, 2), (1, ["BAD_VALUES"], 1, 0)]
    assert_rows(result_df.drop("feed", "load_date", "psi"), expected_batches)

    def read_output(name, *columns):
        return spark.read.parquet(f"{tmp_path}/{name}").select(*columns)

    assert_rows(read_output("released_loans", "record_id"), [(1,), (2,), (4,)])
    expected_reasons = [(3, ["UNKNOWN_USER"]), (5, ["BAD_VALUES", "UNKNOWN_USER"])]
    assert_rows(
        read_output("quarantined_loans", "record_id", "reasons"), expected_reasons
    )
    assert_rows(read_output("stale_feeds", "feed", "age_days"), [("training", 30)])


def test_schema_mismatch_fails_release_before_writing_output(
    spark, awkward_data, tmp_path
):
    records_df = read_table(spark, awkward_data, "loan_records")
    invalid_df = records_df.drop("age").withColumn(
        "income", records_df.income.cast("string")
    )
    with pytest.raises(ValueError, match=r"age \(missing\), income \(wrong_type\)"):
        release_batches(
            invalid_df, records_df, ReleaseRules(), *(f"{tmp_path}/{n}" for n in "abc")
        )
    assert not list(tmp_path.iterdir())


def test_matrix_reshape_rejects_negative_index(run):
    with pytest.raises(ValueError, match="negative index"):
        run("matrix_reshape", {"matrix_cells": [("a", 0, 2, 1.0), ("a", 1, -1, 1.0)]})


@pytest.mark.parametrize(
    ("last", "kind"),
    [(10**9, "bigint"), (10**12, "decimal(38,0)"), (2**63 - 1, "decimal(38,0)")],
)
def test_matrix_reshape_handles_large_indexes_without_overflow(run, last, kind):
    cells = [(0, 70, 1.0), (3, last, 2.0), (last, 5, 3.0), (last, last, 4.0)]
    result_df = run(
        "matrix_reshape", {"matrix_cells": [("a", *cell) for cell in cells]}
    )
    assert sorted(result_df.collect()) == [
        (*divmod(i * (last + 1) + j, 64), v) for i, j, v in cells
    ]
    assert result_df.dtypes == [("i", kind), ("j", "bigint"), ("v", "double")]


def test_monitoring_scales_profiling_tasks_with_log_size(
    spark, run, configure, tmp_path
):
    configure({SHUFFLE_ROWS_SETTING: 20})
    tables = {"prediction_logs": [make_prediction_log(n, n % 7) for n in range(300)]}
    with stage_sizes(spark) as task_counts:
        daily_df = run("model_monitoring_run", tables, out_dir=f"{tmp_path}/out")
    assert task_counts.count(30) == 3
    assert_rows(
        daily_df.select("model", "log_date", "accuracy"), [("m", NOON.date(), 1.0)]
    )
    profile_df = spark.read.parquet(f"{tmp_path}/out/log_profile").filter(
        "n_unique > 1"
    )
    assert_rows(
        profile_df.select("column_name", "n_unique"),
        [("prediction_id", 300), ("user_id", 7)],
    )
