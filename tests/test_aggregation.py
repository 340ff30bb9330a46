import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftloom.operators.aggregation import (
    Mode,
    drill_down,
    compute_statistics,
    summarize,
    value_counts,
    with_group_statistics,
)
from driftloom.operators.group_functions import GroupAggregator
from driftloom.operators.pivoting import crosstab, pivot_table, unstack
from driftloom.operators.profiling import correlations, describe, profile
from driftloom.operators.quantiles import Quantile, median
from driftloom.session import SHUFFLE_ROWS_SETTING, TASK_ROWS_SETTING
from tests.helpers import assert_rows, get_physical_plan, shuffle_sizes, stage_sizes

QUANTILES = [0, 0.1, 0.25, 0.5, 0.7, 0.99, 1]
SAMPLES = {
    "spread": np.random.default_rng(0).normal(0, 1e3, 101).tolist(),
    "tied": [0.0, -0.0] * 20 + [1.0] * 30 + [7.0],
    "crowded": [1e9 + k * 1e-6 for k in range(40)] + [1e9 + 500],
    "extreme": [-1e300, -5e-324, 5e-324, 1e-300, 1e300] * 3,
    "single": [4.0],
}


def test_quantiles_match_numpy_across_distributions(table, either_strategy):
    rows = [(name, x) for name, xs in SAMPLES.items() for x in [*xs, None, math.nan]]
    df = table("g string, x double", [*rows, ("empty", None)])
    result = summarize(
        df, ["g"], {f"q{i}": Quantile("x", p) for i, p in enumerate(QUANTILES)}
    )
    by_group = {name: values for name, *values in result.collect()}
    assert by_group.pop("empty") == [None] * len(QUANTILES)
    assert by_group == {
        name: pytest.approx(np.quantile(xs, QUANTILES), rel=2e-14, abs=0)
        for name, xs in SAMPLES.items()
    }
    assert by_group["crowded"][3] == SAMPLES["crowded"][20]


def test_quantile_at_integer_rank_returns_exact_value(spark, either_strategy):
    df = spark.range(91).selectExpr("id * 0.1D AS x", "id AS y")
    result = compute_statistics(
        df, {"x": Quantile("x", 0.7), "y": median("y"), "n": F.count("*")}
    )
    assert result == {"x": 63 * 0.1, "y": 45, "n": 91}


def test_median_of_large_group_avoids_collect_list(spark, configure):
    configure({TASK_ROWS_SETTING: 100})
    result = summarize(
        spark.range(1001).selectExpr("id", "1 AS g"), ["g"], {"m": median("id")}
    )
    assert "collect_list" not in get_physical_plan(result)
    assert_rows(result, [(1, 500.0)])


def test_quantile_rejects_out_of_range_probability():
    with pytest.raises(ValueError, match="95"):
        Quantile("x", 95)


@pytest.fixture
def sales(table):
    rows = [
        ("a", "x", 1.0),
        ("a", "y", 2.0),
        ("a", "y", 6.0),
        ("b", "z", 10.0),
        ("b", "x", None),
    ]
    return table(
        "shop string, item string, price double",
        [*rows, (None, "x", 5.0), ("c", None, 7.0)],
    )


def test_summarize_drops_null_keys_by_default(sales, either_strategy):
    aggs = {"top": Mode("item"), "middle": median("price"), "n": F.count("*")}
    expected = [("a", "y", 2.0, 3), ("b", "x", 10.0, 2), ("c", None, 7.0, 1)]
    assert_rows(summarize(sales, ["shop"], aggs), expected)
    assert_rows(
        summarize(sales, ["shop"], aggs, True), [*expected, (None, "x", 5.0, 1)]
    )


def test_group_statistics_are_added_to_every_row(sales):
    result = with_group_statistics(sales, ["shop"], {"mean": F.avg("price")}).select(
        "shop", "mean"
    )
    assert_rows(
        result, [("a", 3.0)] * 3 + [("b", 10.0)] * 2 + [(None, None), ("c", 7.0)]
    )
    overall = with_group_statistics(sales, [], {"top": F.max("price")})
    assert_rows(overall.select("top"), [(10.0,)] * 7)


def test_value_counts_excludes_nulls(sales):
    assert_rows(
        value_counts(sales, "item"), [("x", 3, 0.5), ("y", 2, 2 / 6), ("z", 1, 1 / 6)]
    )


def test_drill_down_includes_null_keys_in_parent_totals(sales):
    result = drill_down(
        sales.filter("shop > 'a'"), ["shop", "item"], {"n": F.count("*")}
    )
    expected = [(0, "All", "All", 3), (1, "b", "All", 2), (1, "c", "All", 1)]
    assert_rows(result, [*expected, (2, "b", "x", 1), (2, "b", "z", 1)])
    assert_rows(
        drill_down(sales.filter("false"), ["shop"], {"n": F.count("*")}),
        [(0, "All", 0)],
    )


def test_pivot_margins_average_source_rows_not_cells(sales):
    result = pivot_table(sales, "shop", "item", ["x", "y"], ["price"], margins=True)
    assert result.columns == ["shop", "is_total", "price_x", "price_y", "price_all"]
    shop_rows = [("a", False, 1.0, 4.0, 3.0), ("b", False, None, None, 10.0)]
    assert_rows(result, [*shop_rows, ("All", True, 1.0, 4.0, 19 / 4)])
    assert_rows(
        pivot_table(sales, "shop", "item", ["y"], ["price"], F.count),
        [("a", 2), ("b", 0)],
    )


def test_crosstab_includes_zero_count_cells(sales):
    shop_a_rows = [("a", "x", 1, 3), ("a", "y", 2, 3), ("a", "z", 0, 3)]
    shop_b_rows = [("b", "x", 1, 2), ("b", "y", 0, 2), ("b", "z", 1, 2)]
    assert_rows(crosstab(sales, "shop", "item"), shop_a_rows + shop_b_rows)


def make_price_range_aggregator(finalize, output_schema):
    return GroupAggregator(
        summarize=lambda pdf: (pdf.price.min(), pdf.price.max()),
        merge=lambda a, b: (np.fmin(a[0], b[0]), np.fmax(a[1], b[1])),
        finish=finalize,
        returns=output_schema,
    )


def test_group_aggregator_uses_all_rows_in_group(sales):
    price_range = make_price_range_aggregator(
        lambda bounds: {"gap": bounds[1] - bounds[0]}, "gap double"
    )
    assert_rows(
        price_range.per_group(sales, ["shop"]), [("a", 5.0), ("b", 0.0), ("c", 0.0)]
    )
    above_min = make_price_range_aggregator(
        lambda pdf, bounds: {"above": pdf.price - bounds[0]}, "above double"
    )
    result = above_min.per_row(sales, ["shop"]).filter("item = 'y' OR shop IS NULL")
    assert_rows(result.select("price", "above"), [(2.0, 1.0), (6.0, 5.0), (5.0, None)])


def test_group_aggregator_processes_hot_key_in_batches(spark, configure):
    configure({TASK_ROWS_SETTING: 500})
    skewed_df = spark.range(4000, numPartitions=8).selectExpr("id", "'hot' AS shop")
    aggregator = GroupAggregator(
        summarize=lambda pdf: [len(pdf)],
        merge=lambda a, b: a + b,
        finish=lambda pdf, batch_sizes: {
            "n": sum(batch_sizes),
            "most": max(*batch_sizes, len(pdf)),
        },
        returns="n int, most int",
    )
    result = aggregator.per_row(skewed_df, ["shop"]).selectExpr(
        "count(*)", "min(n)", "max(most) < 700"
    )
    assert_rows(result, [(4000, 4000, True)])


def test_unstack_creates_unique_column_per_level(table):
    rows = [("a", "x"), ("a", "x"), ("a", "X"), ("b", "all"), ("b", "x.y")]
    rows += [("b", None), (None, "z")]
    df = table("shop string, item string", rows)
    wide_df, pivot_columns = unstack(
        df, "shop", "item", {"n": F.count("*")}, ["n"], total_row=True
    )
    assert [column.level for column in pivot_columns] == ["X", "all", "x", "x.y"]
    assert wide_df.columns == [
        "shop",
        "is_total",
        "n__58_",
        "n__61_ll",
        "n_x",
        "n_x_2e_y",
        "n_all",
    ]
    shop_rows = [("a", False, 1, 0, 2, 0, 3), ("b", False, 0, 1, 0, 1, 2)]
    assert_rows(wide_df, [*shop_rows, ("All", True, 1, 1, 2, 1, 5)])


def test_unstack_pre_aggregates_low_cardinality_keys(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "id % 101 AS shop", "9 + id % 2 AS size"
    )
    with shuffle_sizes() as sizes:
        wide_df, _ = unstack(df, "shop", "size", {"n": F.count("*")})
    assert wide_df.columns == ["shop", "n_9", "n_10", "n_all"]
    assert_rows(wide_df.groupBy().sum("n_9", "n_10", "n_all"), [(3000, 3000, 6000)])
    assert sum(sizes) < 1000
    empty_df, pivot_columns = unstack(
        df.filter("false"), "shop", "size", {"n": F.count("*")}
    )
    assert empty_df.isEmpty() and not pivot_columns


def test_profile_covers_all_columns_and_handles_empty_input(sales):
    result = profile(sales).select(
        "column_name", "data_type", "n_null", "n_unique", "median"
    )
    string_profiles = [("shop", "string", 1, 3, None), ("item", "string", 1, 3, None)]
    assert_rows(result, [*string_profiles, ("price", "double", 1, 6, 5.5)])
    assert_rows(describe(sales.filter("false")).select("n", "mean"), [(0, None)])
    assert profile(sales.drop("price")).count() == 2
    assert_rows(
        profile(sales.filter("price < 0")).select("n_unique", "mean"), [(0, None)] * 3
    )


def test_correlation_uses_complete_pairs_and_is_null_for_constants(table):
    rows = [(1, 2.0, 0.1), (2, 1.0, 0.1), (3, 0.0, 0.1), (None, 9.0, 0.5)]
    result = correlations(table("a int, b double, c double", rows), ["a", "b", "c"])
    assert result.count() == 9
    assert_rows(
        result.filter("feature_b = 'a'").drop("feature_b"),
        [("a", 3, 1.0, 1.0), ("b", 3, -1.0, -1.0), ("c", 3, 0.0, None)],
    )


@pytest.mark.parametrize("n_groups", [30, 90])
def test_sort_parallelism_scales_with_group_count(spark, configure, n_groups):
    configure({TASK_ROWS_SETTING: 10, SHUFFLE_ROWS_SETTING: 20})
    df = spark.range(10 * n_groups, numPartitions=2).selectExpr(
        "nullif(id DIV 10, 0) AS g", "id"
    )
    with stage_sizes(spark) as task_counts:
        result = summarize(df, ["g"], {"middle": median("id")}, keep_null_keys=True)
        assert_rows(result, [(g or None, 10 * g + 4.5) for g in range(n_groups)])
    assert max(task_counts) == n_groups // 2
