"""Concept drift tests on synthetic prediction logs. Each model is named after its scenario."""

import numpy as np
import pandas as pd
import pytest

from driftloom.plans.monitoring.drift import concept_drift_check
from tests.awkward_tables import write_part
from tests.helpers import assert_rows


def calls(
    model, n_rows, days=80, span=(45, 80), older=0, stricter=0, meaning=0, noise=0.0
):
    """Generate prediction logs whose label probability is a logistic function of age.

    Within the day range ``span``, ``older`` shifts the age distribution, ``stricter`` raises the
    decision threshold, ``meaning`` shifts the age-label relationship (concept drift) and
    ``noise`` is the probability of flipping a prediction.
    """
    rng = np.random.default_rng([n_rows, *model.encode()])
    day = rng.integers(days, size=n_rows)
    in_span = (day >= span[0]) & (day < span[1])
    age = rng.normal(40, 10, n_rows) + older * in_span
    positive_prob = 1 / (1 + np.exp(-(age - 45 - meaning * in_span) / 8))
    prediction = (age > 45 + stricter * in_span) ^ (
        rng.random(n_rows) < noise * in_span
    )
    return pd.DataFrame(
        {
            "model": model,
            "ts": np.datetime64("2024-01-01", "us") + day * np.timedelta64(1, "D"),
            "feature_age": age,
            "feature_income": rng.normal(5e4, 1e4, n_rows),
            "pred_label": prediction.astype("int32"),
            "true_label": (rng.random(n_rows) < positive_prob).astype("int32"),
        }
    )


def run_drift_check(spark, data_dir, logs, select_feedback_rows=lambda logs: logs[:0]):
    logs = pd.concat(logs, ignore_index=True).reset_index(names="prediction_id")
    logs.to_parquet(data_dir / "prediction_logs.parquet", row_group_size=200_000)
    feedback = [
        (row.Index, row.Index, 1, row.ts)
        for row in select_feedback_rows(logs).itertuples()
    ]
    write_part(str(data_dir), "label_feedback", feedback)
    return concept_drift_check(spark, str(data_dir))


@pytest.mark.parametrize("n", [3000, 100_000, 1_000_000])
def test_covariate_and_prediction_shifts_are_not_concept_drift(spark, tmp_path, n):
    logs = [
        calls("nothing", n),
        calls("older", n, older=5),
        calls("much_older", n, older=10),
        calls("stricter", n, stricter=10),
        calls("sloppier", n, noise=0.15),
    ]
    by_model = {
        row.model: row for row in run_drift_check(spark, tmp_path, logs).collect()
    }
    assert [row.status for row in by_model.values()] == ["OK"] * 5


def test_detects_concept_drift_in_any_period(spark, tmp_path):
    hidden_input_log = calls("hidden_input", 40_000, noise=0.5, span=(0, 80))
    misclassified = np.random.default_rng(0).random(len(hidden_input_log)) < np.where(
        hidden_input_log.ts < "2024-03", 0.1, 0.3
    )
    logs = [
        calls("late", 40_000, meaning=5),
        calls("with_older", 40_000, meaning=5, older=5),
        calls("passing", 40_000, span=(34, 48), meaning=8),
        calls("short_lived", 10_000, days=25, span=(15, 25), meaning=8),
        calls("corrected", 5000),
        hidden_input_log.assign(
            true_label=hidden_input_log.pred_label ^ misclassified.astype("int32")
        ),
        calls("one_day", 50, days=1),
        calls("unlabelled", 50).assign(true_label=np.int32(-1)),
    ]
    feedback_filter = "model == 'corrected' and ts > '2024-03'"
    result = run_drift_check(
        spark, tmp_path, logs, lambda log: log.query(feedback_filter)
    )
    expected_drift = [(log.model[0], "CONCEPT_DRIFT") for log in logs[:-2]]
    expected_inconclusive = [
        ("one_day", "TOO_FEW_LABELS"),
        ("unlabelled", "TOO_FEW_LABELS"),
    ]
    assert_rows(
        result.select("model", "status"), expected_drift + expected_inconclusive
    )
    periods = result.where("model = 'passing'").first().drifted_periods
    assert {"2024-02-04/2024-02-10", "2024-02-11/2024-02-17"} <= set(periods)
    assert not any(period > "2024-02-18" for period in periods)
