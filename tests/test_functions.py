import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftloom.functions import (
    aggregates,
    conditions,
    dates,
    draws,
    numeric,
    text,
    vectors,
)
from driftloom.functions.classification import binary_metrics
from driftloom.operators.aggregation import compute_statistics
from tests.helpers import get_physical_plan, same, collect_values


def test_null_condition_is_false_and_its_negation_is_true(table):
    df = table("x int", [1, 5, None])
    assert collect_values(df, conditions.holds("x > 2")) == [False, True, False]
    assert collect_values(df, ~conditions.holds("x > 2")) == [True, False, True]
    assert collect_values(df, conditions.flag(F.col("x") > 2)) == [0, 1, 0]


def test_first_matching_condition_takes_precedence(table):
    df = table("x int", [1, 5, 9, None])
    case_expr = conditions.first_match([("x > 8", "high"), ("x > 4", "mid")], "low")
    assert collect_values(df, case_expr) == ["low", "mid", "high", "low"]
    matched_names = conditions.matching_condition_names(
        {"big": "x > 4", "odd": "x % 2 = 1"}
    )
    assert collect_values(df, matched_names) == [
        ["odd"],
        ["big", "odd"],
        ["big", "odd"],
        [],
    ]


def test_lookup_falls_back_to_literal_or_column_default(table):
    df = table("city string", ["nyc", "Oslo", None])
    assert collect_values(df, conditions.lookup("city", {"nyc": 1}, default=0)) == [
        1,
        0,
        0,
    ]
    mapped_city = conditions.lookup("city", {"nyc": "new_york"}, default=F.col("city"))
    assert collect_values(df, mapped_city) == ["new_york", "Oslo", None]


def test_clip_preserves_nulls(table):
    df = table("x double", [-5.0, 0.5, 7.0, None])
    assert collect_values(df, numeric.clip("x", 0, 1)) == [0, 0.5, 1, None]
    assert collect_values(df, numeric.clip("x", upper=1)) == [-5, 0.5, 1, None]
    assert collect_values(df, numeric.relu("x")) == [0, 0.5, 7, None]


def test_ratios_handle_zero_and_null_divisors(table):
    df = table("a int, b double", [(6, 4.0), (6, 0.0), (6, None)])
    assert collect_values(df, numeric.ratio("a", "b")) == [1.5, None, None]
    assert collect_values(df, numeric.ratio("a", "b", default=0.0)) == [1.5, 0, 0]
    assert collect_values(df, numeric.ratio_with_min_divisor("a", "b")) == [
        1.5,
        6,
        None,
    ]


def test_integer_division_matches_python_semantics(table):
    values = [-7, -3, 0, 7, 2**62 + 1]
    df = table("x bigint", values)
    assert collect_values(df, numeric.modulo("x", 3)) == [x % 3 for x in values]
    assert collect_values(df, numeric.modulo("x", -3)) == [x % -3 for x in values]
    assert collect_values(df, numeric.floor_divide("x", 3)) == [x // 3 for x in values]


def test_rounding_truncation_and_logarithm(table):
    df = table("x double", [2.5, 3.5, -2.75, 0.0, 1e12])
    assert collect_values(df, numeric.round_half_even("x")) == [2, 4, -3, 0, 1e12]
    assert collect_values(df, numeric.round_half_even("x", 1))[2] == -2.8
    assert collect_values(df, numeric.truncate("x")) == [2, 3, -2, 0, None]
    assert collect_values(df, numeric.natural_log("x"))[2:4] == [None, -math.inf]


def test_normalize_trims_all_whitespace_characters(table):
    df = table("s string", [text.WHITE_SPACE + "\xc9 B" + text.WHITE_SPACE, " ", None])
    assert collect_values(df, text.normalize("s")) == ["\xe9 b", "", None]
    assert text.WHITE_SPACE.isspace()


def test_numeric_parsers_return_null_for_unsupported_formats(table):
    df = table(
        "s string", ["-12", "1.5", "1e3", " 1", "1\n", "9" * 400, " -$1,200.50 ", "$9k"]
    )
    assert collect_values(df, text.parse_integer("s")) == [-12] + [None] * 7
    assert collect_values(df, text.parse_decimal("s")) == [-12, 1.5] + [None] * 6
    assert collect_values(df, text.parse_money("s"))[-2:] == [-1200.5, None]


def test_parses_timestamps_as_strict_iso_or_multiple_formats(table):
    df = table(
        "s string", ["2024-02-29 01:02:03", "2024-02-29", "2023-02-29", "Mar 5, 2024"]
    )
    timestamp = datetime(2024, 2, 29, 1, 2, 3)
    midnight = datetime(2024, 2, 29)
    assert collect_values(df, dates.parse_iso_timestamp("s")) == [
        timestamp,
        None,
        None,
        None,
    ]
    assert collect_values(df, dates.parse_iso_timestamp("s", True)) == [
        timestamp,
        midnight,
        None,
        None,
    ]
    parsed = dates.parse_timestamp("s", ["yyyy-MM-dd", "MMM d, yyyy"])
    assert collect_values(df, parsed) == [None, midnight, None, datetime(2024, 3, 5)]


def test_whole_days_round_toward_negative_infinity(table):
    end = datetime(2024, 1, 1)
    microsecond = timedelta(microseconds=1)
    df = table(
        "t timestamp_ntz",
        [end, end + microsecond, end - microsecond, end - timedelta(days=2)],
    )
    assert collect_values(
        df, dates.whole_days_between("t", dates.timestamp_literal(end))
    ) == [0, -1, 0, 2]


@pytest.mark.parametrize(
    ("period", "code"),
    [
        (dates.DAY, "D"),
        (dates.WEEK, "W"),
        (dates.MONTH, "M"),
        (dates.QUARTER, "Q"),
        (dates.YEAR, "Y"),
    ],
)
def test_calendar_periods_are_labelled_by_end_date(table, period, code):
    timestamps = [
        datetime(1969, 12, 28, 23),
        datetime(2024, 3, 31, 23, 59),
        datetime(2024, 4, 1),
    ]
    labels = collect_values(
        table("t timestamp_ntz", timestamps), period.label(period.number("t"))
    )
    assert labels == [pd.Period(ts, code).end_time.date() for ts in timestamps]


def test_fixed_periods_ignore_daylight_saving(table, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    df = table("t timestamp_ntz", [datetime(2024, 3, 10, 2, 30, 59)])
    assert collect_values(df, dates.HOUR.label(dates.HOUR.number("t"))) == [
        datetime(2024, 3, 10, 2)
    ]
    minute = dates.MINUTE.label(dates.MINUTE.number("t"))
    assert collect_values(df, minute) == [datetime(2024, 3, 10, 2, 30)]


def test_date_span_filter_is_pushed_down_to_scan(spark, small_data):
    assert dates.DateSpan.month(2023, 12) == dates.DateSpan(
        date(2023, 12, 1), date(2023, 12, 31)
    )
    logs = spark.read.parquet(f"{small_data}/prediction_logs.parquet")
    assert "GreaterThanOrEqual(ts" in get_physical_plan(
        logs.where(dates.DateSpan.month(2024, 2).contains("ts"))
    )


def test_constant_column_has_exact_mean_and_zero_std_and_skew(table):
    result = compute_statistics(
        table("x double", [0.1] * 23),
        {
            "mean": aggregates.stable_mean("x"),
            "sample": aggregates.sample_std("x"),
            "population": aggregates.population_std("x"),
            "skew": aggregates.sample_skew("x"),
        },
    )
    assert result == {"mean": 0.1, "sample": 0, "population": 0, "skew": 0}


def test_skew_is_bias_adjusted(table):
    values = [1.0, 2.0, 2.0, 10.0]
    skew = aggregates.sample_skew("x")
    assert same(
        collect_values(table("x double", values), skew), [pd.Series(values).skew()]
    )
    assert collect_values(table("x double", values[:2]), skew) == [None]


def test_first_and_last_skip_nulls(table):
    df = table("t int, x string", [(4, None), (3, "late"), (1, None), (2, "early")])
    assert collect_values(df, aggregates.first_non_null("x", ["t"])) == ["early"]
    assert collect_values(df, aggregates.last_non_null("x", ["t"])) == ["late"]


def test_binary_metrics_count_only_valid_labels(table):
    rows = [(1, 1), (1, 1), (1, 0), (0, 1), (0, 1), (0, 0), (1, None), (2, 1)]
    metrics = compute_statistics(table("p int, y int", rows), binary_metrics("p", "y"))
    assert same(list(metrics.values()), [6, 3 / 6, 2 / 3, 2 / 4, 4 / 7])
    undefined_metrics = compute_statistics(
        table("p int, y int", rows[-2:]), binary_metrics("p", "y")
    )
    assert list(undefined_metrics.values()) == [0, None, 0, 0, 0]


def test_detects_incomplete_vectors_and_ragged_matrices(table):
    df = table(
        "v array<double>", [[1.0, 2.0], [1.0], [], None, [1.0, None], [1.0, math.nan]]
    )
    assert collect_values(df, vectors.is_complete("v", 2)) == [True] + [False] * 5
    assert collect_values(df, vectors.is_complete("v")) == [True, True] + [False] * 4
    matrix_df = table(
        "m array<array<int>>", [[[1, 2], [3, 4]], [[1], [2, 3, 4]], [[1, 2], None]]
    )
    assert collect_values(matrix_df, vectors.has_shape("m", 2, 2)) == [
        True,
        False,
        False,
    ]


def test_vector_arithmetic_matches_numpy(table):
    a = np.array([3.0, -1.0, 3.0])
    b = np.array([0.5, 2.0, 1.0])
    w = np.arange(9.0).reshape(3, 3)
    schema = "a array<double>, b array<double>, w array<array<double>>"
    result = table(schema, [(a.tolist(), b.tolist(), w.tolist())]).select(
        vectors.dot("a", "b"),
        vectors.distance("a", "b"),
        vectors.argmax("a"),
        vectors.softmax("a"),
        vectors.linear_layer("a", "w", "b"),
    )
    softmax = np.exp(a) / np.exp(a).sum()
    assert same(
        result.first(), [a @ b, np.linalg.norm(a - b), 0, [*softmax], [*(a @ w + b)]]
    )


def test_softmax_does_not_overflow(table):
    df = table("v array<double>", [[1e6, 1e6, -1e6]])
    assert collect_values(df, vectors.softmax("v")) == [[0.5, 0.5, 0.0]]


def test_random_values_are_uniformly_distributed(spark):
    value = draws.uniform("id", 42)
    result = spark.range(50_000).agg(F.avg(value), F.var_pop(value)).first()
    assert list(result) == pytest.approx([1 / 2, 1 / 12], rel=0.02)


def test_random_values_depend_on_key_and_seed_but_not_on_partitioning(spark):
    df = spark.range(50, numPartitions=1)
    partitioned_df = spark.range(50, numPartitions=7)
    assert collect_values(df, draws.uniform("id", 1)) == collect_values(
        partitioned_df, draws.uniform("id", 1)
    )
    assert collect_values(df, draws.uniform("id", 1)) != collect_values(
        df, draws.uniform("id", 2)
    )
