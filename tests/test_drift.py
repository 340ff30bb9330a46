from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftloom.operators import drift, monitoring
from driftloom.operators.evaluation import evaluate_binary_scores
from tests.helpers import assert_rows, collect_values

RNG = np.random.default_rng(8)
BASELINE = RNG.normal(0, 1, 300).round(1)
SAMPLES = {
    "same": BASELINE,
    "moved": RNG.normal(1, 2, 90).round(2),
    "few": np.array([-0.33, 0.71]),
    "wide": np.array([-9.0, 9.0]),
    "single": np.array([0.1]),
    "above": np.array([50.0, 60.0]),
    "below": np.array([-50.0]),
}


@pytest.fixture
def samples(table):
    rows = [
        (name, x)
        for name, xs in {"base": BASELINE, **SAMPLES}.items()
        for x in [*xs.tolist(), None]
    ]
    return table("g string, x double", rows)


def empirical_cdf(sample, points):
    return (sample[:, None] <= points).mean(axis=0)


def test_psi_matches_reference_implementation(samples):
    edges = sorted(set(np.quantile(BASELINE, np.arange(11) / 10)))

    def bin_fractions(xs):
        cumulative = [(xs < edge).mean() for edge in edges[:-1]] + [
            (xs <= edges[-1]).mean()
        ]
        return np.diff(cumulative) + 1e-6

    def compute_psi(xs):
        return float(
            (bin_fractions(xs) - bin_fractions(BASELINE))
            @ (np.log(bin_fractions(xs)) - np.log(bin_fractions(BASELINE)))
        )

    profiles = drift.fit_bin_profiles(samples.filter("g = 'base'"), ["x"])
    result = drift.population_stability(samples.filter("g != 'base'"), profiles, ["g"])
    expected = [
        (g, compute_psi(xs), "OK" if g == "same" else "DRIFT")
        for g, xs in SAMPLES.items()
    ]
    assert_rows(result.select("g", "psi", "status"), expected)


@pytest.mark.parametrize(
    ("baseline", "expected"), [("single", (0.0, "OK")), ("absent", (None, None))]
)
def test_psi_handles_constant_or_empty_baseline(samples, baseline, expected):
    profiles = drift.fit_bin_profiles(samples.filter(F.col("g") == baseline), ["x"])
    assert_rows(
        drift.population_stability(samples, profiles).select("psi", "status"),
        [expected],
    )


def test_psi_status_thresholds_are_inclusive(table):
    df = table("psi double", [0.0999, 0.1, 0.2])
    assert collect_values(df, drift.stability_status("psi")) == [
        "OK",
        "WARNING",
        "DRIFT",
    ]


def test_ks_statistic_handles_ties(samples, either_strategy):
    shifted = SAMPLES["moved"]
    points = np.concatenate([BASELINE, shifted])
    expected = np.abs(
        empirical_cdf(BASELINE, points) - empirical_cdf(shifted, points)
    ).max()
    result = drift.ks_statistic(
        samples.filter("g IN ('base', 'moved')"), ["x"], F.expr("g = 'base'")
    )
    assert_rows(result, [("x", 300, 90, float(expected))])


def test_interpolated_ks_statistic_matches_brute_force(samples, either_strategy):
    def interpolate_cdf(xs, x):
        lower, upper = xs[xs <= x], xs[xs > x]
        if len(lower) == 0 or len(upper) == 0:
            return len(lower) / len(xs)
        return (len(lower) + (x - lower.max()) / (upper.min() - lower.max())) / len(xs)

    def compute_ks(xs):
        return float(
            max(
                abs(i / len(BASELINE) - interpolate_cdf(xs, x))
                for i, x in enumerate(sorted(BASELINE), 1)
            )
        )

    result = drift.interpolated_ks_statistic(samples, "x", "g", "base")
    assert_rows(result, [(name, compute_ks(xs)) for name, xs in SAMPLES.items()])


def test_auc_matches_pairwise_definition(table, either_strategy):
    rows = [(k * 7 % 11 / 10, int(k * k % 5 < 2)) for k in range(60)]
    positives, negatives = ([p for p, y in rows if y == label] for label in (1, 0))
    auc = np.mean([(p > q) + (p == q) / 2 for p, q in product(positives, negatives)])
    log_loss = -np.mean([np.log((p if y else 1 - p) + 1e-10) for p, y in rows])
    df = table("p double, y int", [*rows, (1.5, 1), (0.5, 2), (None, 0)])
    assert_rows(
        evaluate_binary_scores(df, "p", "y"),
        [(60, len(positives), float(log_loss), float(auc))],
    )


def test_monitoring_flags_degraded_model_but_not_stable_model(table):
    def make_daily_row(model, day):
        is_degraded = model == "decaying" and day >= 33
        metrics = (0.6, 400.0, 0.2, 10) if is_degraded else (0.9, 100.0, 0.65, 100)
        return model, date(2024, 1, 1) + timedelta(days=day), 0.5, *metrics

    schema = (
        "model string, log_date date, f1 double, accuracy double, p95_latency double, "
        "positive_rate double, n_predictions bigint"
    )
    daily_df = table(
        schema,
        [
            make_daily_row(*args)
            for args in product(["decaying", "constant"], range(40))
        ],
    )
    alerts = monitoring.alert_summary(
        monitoring.with_alerts(daily_df, ["model"]), ["model"]
    )
    assert_rows(
        alerts, [("decaying", 7, 6, date(2024, 2, 3)), ("constant", 0, 0, None)]
    )
    retraining_df = monitoring.retraining_scores(daily_df, ["model"])
    scores = retraining_df.select("model", "score", "recommendation")
    assert_rows(scores, [("decaying", 100, "RETRAIN"), ("constant", 0, "OK")])
