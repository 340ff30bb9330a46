import math

import pytest
from pyspark.errors import NumberFormatException

from driftloom.operators import conversion, duplicates, missing, outliers
from tests.helpers import assert_rows, collect_values


@pytest.fixture
def gappy(table):
    rows = [(1, 1.0, "b"), (2, math.nan, "a"), (None, None, ""), (None, 5.0, None)]
    return missing.nan_to_null(table("n int, x float, s string", rows))


def test_drops_columns_with_half_of_values_missing(gappy):
    report = missing.missing_report(gappy).select(
        "column_name", "missing_pct", "keep_column"
    )
    assert_rows(report, [("n", 50.0, False), ("x", 50.0, False), ("s", 25.0, True)])
    assert missing.drop_sparse_columns(gappy).columns == ["s"]
    assert dict(gappy.dtypes)["x"] == "float"


def test_lists_missing_fields_per_row(gappy):
    result = missing.with_missing_fields(gappy, ["x", "n"])
    assert collect_values(result, "missing_columns") == [[], ["x"], ["x", "n"], ["n"]]
    assert collect_values(result, "all_missing") == [False, False, True, False]


def test_imputation_preserves_fractional_median_and_missing_flag(gappy):
    fill_values = missing.fit_fill_values(
        gappy, {"n": "median", "x": "mean", "s": "mode"}
    )
    assert fill_values == {"n": 1.5, "x": 3.0, "s": ""}
    imputed_df = missing.fill_missing(missing.flag_missing(gappy, ["n"]), fill_values)
    assert_rows(
        imputed_df.select("n", "n_missing"), [(1.0, 0), (2.0, 0), (1.5, 1), (1.5, 1)]
    )


def test_deduplication_keeps_entire_first_or_last_row(table):
    df = table(
        "line int, k string, v int",
        [(3, "a", None), (1, "a", 5), (2, None, 6), (4, None, 7)],
    )
    assert_rows(duplicates.keep_first(df, ["k"], ["line"]), [(1, "a", 5), (2, None, 6)])
    assert_rows(
        duplicates.keep_last(df, ["k"], ["line"]), [(3, "a", None), (4, None, 7)]
    )


def test_flags_exact_duplicate_of_any_earlier_row(table):
    rows = [(1, "a", 5), (2, "b", 5), (4, "a", None), (7, "a", None), (9, "a", 5)]
    result = duplicates.repeated_rows(
        table("line int, k string, v int", rows), ["k"], "line"
    )
    assert_rows(
        result, [(4, "a", 2, 1, False), (7, "a", 3, 1, True), (9, "a", 4, 1, True)]
    )


def test_value_at_iqr_bound_is_not_an_outlier(table):
    values = [-50.0, 1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 7.0, 100.0, None]
    flagged_df = outliers.mark_outliers(table("x double", values), "x")
    assert_rows(outliers.outlier_summary(flagged_df, "x"), [(9, 2, 2 / 9)])
    assert collect_values(outliers.treat_outliers(flagged_df, "x", "remove"), "x") == [
        *values[1:8],
        None,
    ]
    clipped_df = outliers.treat_outliers(flagged_df, "x", "clip")
    assert collect_values(clipped_df, "x") == [-1, *values[1:8], 7, None]


def test_downcasting_is_lossless(table):
    schema = (
        "a bigint, b bigint, c bigint, d double, e double, f string, g string, h bigint"
    )
    rows = [(-128, 128, 2**31, 0.5, 0.1, "x", "x", None)] * 3 + [
        (127, 0, 0, None, 1.0, "x", "X", None)
    ]
    df = table(schema, rows)
    target_types = {
        entry.column_name: entry.narrow_type for entry in conversion.plan_narrowing(df)
    }
    expected_types = "tinyint smallint bigint float double category string tinyint"
    assert list(target_types.values()) == expected_types.split()
    downcast_df = conversion.cast_columns(df, target_types)
    assert downcast_df.schema["f"].metadata == {"category": True}
    assert_rows(downcast_df, rows)


def test_invalid_cast_raises_when_strict_and_returns_null_otherwise(table):
    df = table("x string", ["1", "many"])
    assert collect_values(
        conversion.cast_columns(df, {"x": "int"}, strict=False), "x"
    ) == [1, None]
    with pytest.raises(NumberFormatException):
        conversion.cast_columns(df, {"x": "int"}).collect()


def test_only_fractional_columns_are_rounded(table):
    df = table("n int, x double, s string", [(7, 0.125, "s")])
    assert_rows(conversion.round_columns(df, 2), [(7, 0.12, "s")])
