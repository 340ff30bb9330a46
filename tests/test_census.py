import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftloom.operators.census import (
    DECILES,
    ColumnProfile,
    OrderStatistics,
    profile_table,
)
from driftloom.scratch import materialize
from driftloom.session import SHUFFLE_ROWS_SETTING
from tests.helpers import shuffle_sizes, stage_sizes

RNG = np.random.default_rng(0)
MEASURES = {
    "any_magnitude": RNG.normal(size=200) * 10.0 ** RNG.integers(-300, 60, 200),
    "one_band": 1e9 + RNG.random(200),
    "tied": RNG.choice([-2.0, -5e-324, -0.0, 0.0, 5e-324, 2.0], 200),
}


def test_quantiles_are_exact_at_any_magnitude(table, either_strategy):
    columns = (values.tolist() for values in MEASURES.values())
    rows = [*zip(range(200), *columns, strict=True), (0, None, None, None)]
    df = table("id int, any_magnitude double, one_band double, tied double", rows)
    table_profile = profile_table(df, list(MEASURES), F.col("id") < 70)
    for profile, (name, values) in zip(
        table_profile.columns[1:], MEASURES.items(), strict=True
    ):
        actual = [profile.min, profile.p25, profile.median, profile.p75, profile.max]
        assert actual == pytest.approx(
            np.quantile(values, np.arange(5) / 4), rel=1e-12, abs=0
        )
        assert profile.std == pytest.approx(values.std(ddof=1))
        assert (profile.n_null, profile.n_unique) == (1, len(set(values)))
        order_stats, baseline = table_profile.baseline[name], values[:70]
        edges = [order_stats.quantile(fraction) for fraction in DECILES]
        assert edges == pytest.approx(
            np.quantile(baseline, DECILES), rel=1e-12, abs=1e-320
        )
        assert [*map(order_stats.count_below, edges)] == [
            (baseline < edge).sum() for edge in edges
        ]


def test_min_and_max_include_infinite_values(table):
    [profile] = profile_table(
        table("x double", [-math.inf, 1.0, 2.0, 3.0, math.inf]), ["x"]
    ).columns
    assert (profile.min, profile.median, profile.max) == (-math.inf, 2.0, math.inf)


def test_empty_table_returns_default_profile(table):
    table_profile = profile_table(table("x double", []), ["x"])
    assert (table_profile.columns, table_profile.baseline) == (
        [ColumnProfile("x", "double")],
        {"x": OrderStatistics()},
    )


def test_profiling_parallelism_scales_with_cardinality(spark, configure):
    df = spark.range(6000).selectExpr(
        "id", "double(id % 2000) AS x", "IF(id < 9, NULL, 'a') AS g"
    )
    expected = profile_table(df, ["x"], df.id < 70)
    configure({SHUFFLE_ROWS_SETTING: 100})
    conf_before = spark.conf.getAll
    with stage_sizes(spark) as task_counts:
        assert profile_table(df, ["x"], df.id < 70) == expected
    # Three stages: before, between and after the two aggregations.
    assert task_counts.count(30) == 3
    assert spark.conf.getAll == conf_before
    assert not spark.catalog.listTables("global_temp")


@pytest.mark.parametrize("shuffle_rows", [300, 100])
def test_profiling_materialized_table_shuffles_only_counts(
    spark, configure, shuffle_rows
):
    columns = [f"double(id % {10 * n}) AS x{n}" for n in range(1, 7)]
    df = materialize(
        spark.range(6000, numPartitions=10).selectExpr(*columns, "'a' AS g")
    )
    configure(
        {SHUFFLE_ROWS_SETTING: shuffle_rows, "spark.sql.files.minPartitionNum": 10}
    )
    with shuffle_sizes() as sizes:
        table_profile = profile_table(df, df.columns[:6])
    assert [profile.n_unique for profile in table_profile.columns] == [
        10,
        20,
        30,
        40,
        50,
        60,
        1,
    ]
    # Each of the ten files shuffles one row per distinct value; only the string column's count
    # is shuffled again.
    assert sum(sizes) == 10 * 211 + 1


@pytest.mark.parametrize("shuffle_rows", [10_000, 60, 10, 2])
def test_edge_case_profiles_are_independent_of_partitioning(
    table, configure, shuffle_rows
):
    rows = [(1, "a", {"k": 1}, 2**53 + 1, 0.0, 7)] * 2 + [
        (1, "", {}, 2**53, -0.0, None)
    ]
    rows += [(2, "A", {"k": 1}, 0, 3.0, None), (None,) * 6]
    ddl = "id long, g string, tags map<string,int>, big long, x double, k int"
    df = materialize(table(ddl, rows * 120).repartition(10))
    configure(
        {SHUFFLE_ROWS_SETTING: shuffle_rows, "spark.sql.files.minPartitionNum": 10}
    )
    table_profile = profile_table(df, ["big", "x", "k"], F.col("id") == 1)
    actual = [
        (profile.n_null, profile.n_unique, profile.median)
        for profile in table_profile.columns
    ]
    count_only_stats = [(120, 2, None), (120, 3, None), (120, 2, None)]
    assert actual == [
        *count_only_stats,
        (120, 3, 2.0**53),
        (120, 2, 0.0),
        (360, 1, 7.0),
    ]
    assert table_profile.baseline["big"] == OrderStatistics(360, ((2.0**53, 0),))
    assert table_profile.baseline["x"] == OrderStatistics(360, ((0.0, 0),))
