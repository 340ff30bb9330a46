"""Check invariants and error bounds for approximate, randomized and model-fitting jobs."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from driftloom.plans.audits.tables import raw_table_overview
from driftloom.plans.calls.latency import approx_latency_percentiles
from driftloom.plans.calls.profiles import CONTINUOUS_MEASURES, approx_log_profile
from driftloom.plans.calls.traffic import seeded_sample
from driftloom.plans.churn.training import (
    ChurnModel,
    churn_model_holdout,
    train_val_test_split,
)
from driftloom.plans.loans.modelling import approval_linear_fit
from driftloom.plans.loans.rules import NUMERIC_FEATURES
from driftloom.sources.tables import SCHEMAS, read_table, table_path
from tests.helpers import assert_rows, collect_rows, within_rank_error


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def read_pandas_table(data_dir, table_name):
    return pd.read_parquet(table_path(data_dir, table_name))


def test_approx_percentiles_are_within_rank_error(spark, data):
    logs = read_pandas_table(data, "prediction_logs").dropna(subset="latency_ms")
    latencies = logs.groupby("model").latency_ms
    result = approx_latency_percentiles(spark, data).collect()
    assert {row.model: row.n for row in result} == latencies.size().to_dict()
    for model, _, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert within_rank_error(estimate, latencies.get_group(model), quantile)


def test_approx_profile_is_within_error_bounds(spark, data):
    logs = read_pandas_table(data, "prediction_logs")
    profile = approx_log_profile(spark, data).collect()
    assert [row.column_name for row in profile] == list(logs.columns)
    for name, n_null, n_non_null, n_distinct, *quartiles in profile:
        values = logs[name].dropna()
        assert (n_null, n_non_null) == (len(logs) - len(values), len(values))
        assert n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        continuous_values = values if name in CONTINUOUS_MEASURES else []
        assert all(
            map(
                within_rank_error, quartiles, [continuous_values] * 3, (0.25, 0.5, 0.75)
            )
        )


def test_overview_reports_row_and_null_counts_for_all_columns(spark, awkward_data):
    tables = {name: read_pandas_table(awkward_data, name) for name in SCHEMAS}
    expected = [
        (name, column, len(pdf), int(pdf[column].isna().sum()))
        for name, pdf in tables.items()
        for column in pdf
    ]
    assert_rows(raw_table_overview(spark, awkward_data).drop("data_type"), expected)


def test_seeded_sample_returns_100_distinct_log_rows(spark, data):
    sample = seeded_sample(spark, data)
    log_rows = set(
        collect_rows(
            read_table(spark, data, "prediction_logs").select(sample.columns[1:])
        )
    )
    sampled_rows = collect_rows(sample)
    assert sorted(row[0] for row in sampled_rows) == list(range(1, 101))
    assert len({row[1:] for row in sampled_rows} & log_rows) == 100


def test_train_val_test_split_writes_exact_sizes(spark, data, tmp_path):
    subscribers = read_pandas_table(data, "subscribers")
    train_end = 70 * len(subscribers) // 100
    val_end = 85 * len(subscribers) // 100
    assignments = train_val_test_split(spark, data, str(tmp_path)).collect()
    assert sorted(row.customer_id for row in assignments) == sorted(
        subscribers.customer_id
    )
    expected_sizes = {
        "train": train_end,
        "val": val_end - train_end,
        "test": len(subscribers) - val_end,
    }
    assert Counter(row.split for row in assignments) == expected_sizes
    train_df = spark.read.parquet(f"{tmp_path}/subscriber_sets/split=train")
    assert (train_df.count(), train_df.columns) == (
        train_end,
        list(subscribers.columns),
    )


def test_approval_fit_minimizes_log_loss(spark, data):
    loans = (
        read_pandas_table(data, "loan_records")
        .dropna(subset=NUMERIC_FEATURES)
        .query("approved in (0, 1)")
    )
    features = loans[list(NUMERIC_FEATURES)]
    design_matrix = ((features - features.mean()) / features.std(ddof=0)).assign(
        bias=1.0
    )
    fit = approval_linear_fit(spark, data).toPandas().set_index("term")
    probability = 1 / (1 + np.exp(-design_matrix @ fit.weight))
    assert (
        design_matrix.mul(probability - loans.approved, axis=0).mean().abs().max()
        < 1e-6
    )
    log_loss = -np.log(probability.where(loans.approved == 1, 1 - probability)).mean()
    assert list(fit.log_loss) == pytest.approx([log_loss] * 5)
    assert set(fit.n_rows) == {len(loans)}


def test_churn_model_beats_baseline_on_holdout_set(spark, sample_data, tmp_path):
    scores = churn_model_holdout(spark, sample_data, str(tmp_path)).toPandas()
    train, test = (scores[scores.split == name] for name in ("train", "test"))
    assert len(train) == 80 * scores.churn.isin([0, 1]).sum() // 100

    pos_probs, neg_probs = (
        test.churn_probability[test.churn == y].to_numpy() for y in (1, 0)
    )
    auc = (np.sign(pos_probs[:, None] - neg_probs).mean() + 1) / 2
    log_loss = -(np.log(pos_probs).sum() + np.log(1 - neg_probs).sum()) / len(test)
    base_rate = train.churn.mean()
    assert auc > 0.75
    assert log_loss < -(
        len(pos_probs) * math.log(base_rate) + len(neg_probs) * math.log(1 - base_rate)
    ) / len(test)
    metrics = spark.read.parquet(f"{tmp_path}/holdout_quality").first()
    assert (metrics.auc, metrics.log_loss) == pytest.approx((auc, log_loss))


def test_saved_churn_model_is_fitted_on_training_rows_only(
    spark, awkward_data, tmp_path
):
    scores = churn_model_holdout(spark, awkward_data, str(tmp_path))
    subscribers = read_table(spark, awkward_data, "subscribers")
    assert (
        scores.where("churn_probability BETWEEN 0 AND 1").count() == subscribers.count()
    )
    assert scores.where("(split = 'unlabeled') != (churn IS NULL)").isEmpty()

    model = ChurnModel.load(spark, f"{tmp_path}/churn_model")
    assert_rows(
        model.score(subscribers, "customer_id"),
        collect_rows(scores.drop("split", "churn")),
    )
    train = subscribers.join(
        scores.where("split = 'train'"), "customer_id", "left_semi"
    ).toPandas()
    assert_rows(model.encodings.plan_churn, train.groupby("plan").churn.mean().items())
    feature_means = dict(zip(model.classifier.features, model.classifier.means))
    assert feature_means["age"] == pytest.approx(train.age.mean())
