import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from driftloom.functions.dates import DAY, WEEK
from driftloom.functions.series import rolling_mean, rows_since, shift
from driftloom.operators import ordering
from driftloom.operators.ordering import Ordering, Running
from driftloom.operators.positions import (
    at_positions,
    chunk_number,
    in_slice,
    split_label,
    join_by_position,
    with_position,
)
from driftloom.operators.resampling import resample
from driftloom.operators.windows import cumulative, fill_gaps, trailing_extreme
from driftloom.session import SHUFFLE_ROWS_SETTING, TASK_ROWS_SETTING
from tests.helpers import (
    assert_rows,
    max_partition_rows,
    get_physical_plan,
    collect_values,
)

START_TIME = datetime(2024, 1, 1)


def make_skewed_rows(count=60):
    dice = random.Random(1)
    groups = ["hot", "hot", "hot", None, None, "a", "b"]
    return [
        (dice.choice(groups), t, dice.choice([None, *range(4)])) for t in range(count)
    ]


def test_running_aggregates_match_a_loop(table, either_strategy):
    rows = make_skewed_rows()
    spans = {
        "through": lambda t, now: t <= now,
        "before": lambda t, now: t < now,
        "onward": lambda t, now: t >= now,
        "after": lambda t, now: t > now,
        "all": lambda t, now: True,
    }
    functions = {"sum": sum, "min": min, "max": max, "nearest": lambda xs: xs[0]}
    cases = [
        (f, span)
        for f in functions
        for span in spans
        if (f, span) != ("nearest", "all")
    ]

    def expected(group, now, function, span):
        by_distance = sorted(rows, key=lambda row: abs(row[1] - now))
        xs = [
            x
            for g, t, x in by_distance
            if g == group and x is not None and spans[span](t, now)
        ]
        return functions[function](xs) if xs else None

    columns = {
        f"{function}_{span}": Running(function, "x", span) for function, span in cases
    }
    found = cumulative(table("g string, t int, x int", rows), columns, ["t"], ["g"])
    assert_rows(
        found,
        [(g, t, x, *(expected(g, t, *case) for case in cases)) for g, t, x in rows],
    )


def test_sliding_windows_see_across_block_borders(table, either_strategy):
    xs = [float(t * t % 11) for t in range(40)]
    df = table("t int, x double", list(enumerate(xs)))
    found = Ordering.measure(df, ["t"]).sliding(
        df,
        lambda w: {"mean": rolling_mean("x", w, 6), "ahead": shift("x", w, -2)},
        5,
        2,
    )
    means = [None] * 5 + np.convolve(xs, np.ones(6) / 6, "valid").tolist()
    assert_rows(found, zip(range(40), xs, means, xs[2:] + [None, None]))


def test_a_hot_group_is_spread_even_if_its_times_all_tie(spark, configure):
    configure(
        {
            TASK_ROWS_SETTING: 2000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(90_000).selectExpr(
        "id",
        "IF(id % 3 = 0, -1, id div 30) AS g",
        "TIMESTAMP_NTZ'2024-01-01 0:0:0.000007' AS t",
    )
    order = Ordering.measure(df, ["t", "id"], ["g"])
    assert len({fence.group_hash for fence in order.fences}) == 1
    numbered = order.running(df, {"n": Running("sum", F.lit(1))})
    tasks = numbered.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("g < 0 AND n > 0"))
    )
    assert max(row[1] for row in tasks.collect()) < 30_000 / 3
    assert numbered.filter("g < 0 AND n != id / 3 + 1").isEmpty()


def test_a_large_table_is_numbered_without_gathering_it(spark, configure, monkeypatch):
    configure({TASK_ROWS_SETTING: 10})
    monkeypatch.setattr(ordering, "MAX_BLOCKS", 100)
    df = spark.range(20_000)
    order = Ordering.measure(df, ["id"])
    assert 80 < len(order.fences) < 120
    positioned = with_position(df, order)
    assert "hashpartitioning(_block" in get_physical_plan(positioned)
    assert positioned.filter("row_position != id OR row_count != 20000").isEmpty()


def test_slices_count_as_python_does(table, either_strategy):
    ids = list(range(100, 160, 3))
    slices = [
        (None, 5, 1),
        (-5, None, 1),
        (1, None, 3),
        (None, None, -1),
        (-2, 3, -4),
        (-99, 99, 7),
    ]
    slices += [(99, -99, -3), (5, 2, 1)]
    positioned = with_position(table("id int", ids[::-1]), ["id"]).orderBy("id")
    flags = positioned.select(
        *(in_slice(*each) for each in slices), at_positions([0, -2])
    ).collect()
    chosen = [
        [i for i, row in zip(ids, flags) if row[k]] for k in range(len(slices) + 1)
    ]
    assert chosen == [sorted(ids[slice(*each)]) for each in slices] + [
        [ids[0], ids[-2]]
    ]


@pytest.mark.parametrize("count", [2, 10, 11])
def test_chunks_and_shares_have_exact_sizes(spark, count):
    positioned = with_position(spark.range(count), ["id"]).orderBy("id")
    chunks = np.array_split(range(count), 3)
    assert collect_values(positioned, chunk_number(3)) == [
        k for k in range(3) for _ in chunks[k]
    ]
    first = 7 * count // 10
    labels = collect_values(positioned, split_label({"a": 0.7, "b": 0.3}))
    assert labels == ["a"] * first + ["b"] * (count - first)


def test_senseless_slices_and_shares_are_refused(spark):
    with pytest.raises(ValueError, match="step"):
        in_slice(step=0)
    with pytest.raises(ValueError, match="shares"):
        split_label({"a": 2, "b": -1})


def test_tables_are_paired_by_position(table):
    paired = join_by_position(table("k int", [9, 5]), table("k int", [7]), ["k"])
    assert_rows(paired.select("row_position", "k_x", "k_y"), [(0, 5, 7), (1, 9, None)])


def test_gaps_are_filled_three_ways(table):
    hours_and_values = [(0, None), (1, 10.0), (2, None), (5, 30.0), (9, None)]
    rows = [(START_TIME + timedelta(hours=h), x) for h, x in hours_and_values]
    filled = fill_gaps(table("t timestamp_ntz, x double", rows), "x", "t").orderBy("t")
    assert collect_values(filled, "forward_filled") == [None, 10, 10, 30, 30]
    assert collect_values(filled, "backward_filled") == [10, 10, 30, 30, None]
    assert collect_values(filled, "interpolated") == [None, 10, 15, 30, 30]


@pytest.mark.parametrize("function", [min, max])
def test_a_time_window_is_open_at_its_start_and_holds_all_ties(
    table, either_strategy, function
):
    dice = random.Random(2)
    length = timedelta(hours=6)
    rows = [
        (
            k,
            START_TIME + timedelta(hours=dice.randrange(-9, 21)),
            dice.choice([None, *range(30)]),
        )
        for k in range(70)
    ]

    def extreme(now):
        inside = (x for _, t, x in rows if now - length < t <= now and x is not None)
        return function(inside, default=None)

    df = table("k int, t timestamp_ntz, x int", [*rows, *rows[:5], (99, None, 1)])
    found = trailing_extreme(df, function.__name__, "x", "t", length, "extreme")
    assert_rows(
        found, [(*row, extreme(row[1])) for row in rows] + [(99, None, 1, None)]
    )


@pytest.mark.parametrize("burst", [0, 2000])
def test_a_time_window_takes_more_tasks_for_more_rows(spark, configure, burst):
    configure({TASK_ROWS_SETTING: 200, SHUFFLE_ROWS_SETTING: 200})
    minute = f"greatest(id, {burst})"
    df = spark.range(10_000).selectExpr(
        "id AS x", f"timestamp_seconds(60 * {minute}) AS t"
    )
    df = df.withColumn("t", df.t.cast("timestamp_ntz"))
    found = trailing_extreme(df, "min", "x", "t", timedelta(hours=1), "lowest").drop(
        "t"
    )
    assert max_partition_rows(found) < 1000
    assert_rows(found, [(x, x - 59 if x - 59 > burst else 0) for x in range(10_000)])


@pytest.mark.parametrize("size", [10, 10_000])
def test_running_and_sliding_windows_take_more_tasks_for_more_rows(
    spark, configure, size
):
    configure({TASK_ROWS_SETTING: 200, SHUFFLE_ROWS_SETTING: 200})
    df = spark.range(10_000).selectExpr("id", f"id div {size} AS g")
    order = Ordering.measure(df, ["id"], ["g"])
    numbered = order.running(df, {"n": Running("sum", F.lit(1))}).drop("g")
    lagged = order.sliding(
        df, lambda window: {"before": shift("id", window, 1)}, 1
    ).drop("g")
    assert max(max_partition_rows(numbered), max_partition_rows(lagged)) < 1000
    assert_rows(numbered, [(k, k % size + 1) for k in range(10_000)])
    assert_rows(lagged, [(k, k - 1 if k % size else None) for k in range(10_000)])


def test_rows_since_an_event(table):
    df = table(
        "t int, high boolean", list(enumerate([False, False, True, None, True, False]))
    )
    order = Window.orderBy("t")
    assert collect_values(df, rows_since(F.col("high"), order)) == [1, 2, 0, 1, 0, 1]
    assert collect_values(df, rows_since(F.col("high"), order, False)) == [
        None,
        None,
        0,
        1,
        0,
        1,
    ]


def test_resampling_emits_empty_periods_within_each_span(table):
    rows = [("a", datetime(2024, 1, 7, 23), 1.0), ("a", datetime(2024, 1, 15), 3.0)]
    df = table(
        "g string, t timestamp_ntz, x double",
        [*rows, ("b", START_TIME, None), (None, START_TIME, 9.0)],
    )
    figures = {"n": F.count("x"), "mean": F.avg("x")}
    assert_rows(
        resample(df, "t", WEEK, "week", figures, ["g"], zero_when_empty=["n"]),
        [
            ("a", date(2024, 1, 7), 1, 1.0),
            ("a", date(2024, 1, 14), 0, None),
            ("a", date(2024, 1, 21), 1, 3.0),
            ("b", date(2024, 1, 7), 0, None),
        ],
    )
    assert resample(df, "t", DAY, "day", figures).count() == 15
    assert resample(df.filter("false"), "t", DAY, "day", figures).isEmpty()
