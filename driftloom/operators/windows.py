"""Window operations for groups of any size: running totals, gap filling and rolling windows."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftloom.functions.aggregates import total
from driftloom.functions.columns import quoted
from driftloom.functions.dates import epoch_micros, to_micros
from driftloom.functions.numeric import floor_divide, ratio
from driftloom.operators.joins import join_null_safe
from driftloom.operators.ordering import Ordering, Running
from driftloom.scratch import materialize
from driftloom.session import deal, get_max_task_rows

# Fall back to the finer bucketing if a coarse bucket exceeds the per-task row limit.
BUCKETS_PER_WINDOW = (8, 720)


def cumulative(
    df: DataFrame,
    columns: Mapping[str, Running],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums, running min/max, or forward- or backward-filled values."""
    return Ordering.measure(df, order_by, by).running(df, columns)


def fill_gaps(
    df: DataFrame,
    column: str,
    time_col: str,
    tie_break: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``forward_filled``, ``backward_filled`` and ``interpolated`` versions of a column.

    Interpolation is linear in time. Trailing nulls take the last non-null value and leading nulls
    stay null. If both neighbouring values have the same timestamp, the preceding one is used.
    """
    value = F.col(column)
    point = F.when(
        value.isNotNull(), F.struct(value.alias("value"), F.col(time_col).alias("time"))
    )
    neighbours = {
        "_earlier": Running("nearest", point),
        "_later": Running("nearest", point, "onward"),
    }
    prev_val = F.col("_earlier.value")
    next_val = F.col("_later.value")
    prev_time = epoch_micros("_earlier.time")
    weight = ratio(
        epoch_micros(time_col) - prev_time, epoch_micros("_later.time") - prev_time
    )
    return cumulative(df, neighbours, [time_col, *tie_break], by).select(
        *df.columns,
        prev_val.alias("forward_filled"),
        next_val.alias("backward_filled"),
        F.coalesce(prev_val + (next_val - prev_val) * weight, prev_val).alias(
            "interpolated"
        ),
    )


def trailing_extreme(
    df: DataFrame,
    function: Literal["min", "max"],
    column: str,
    time_col: str,
    duration: timedelta,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows and add each group's rolling min or max over ``(t - duration, t]``.

    A range frame would rescan the window for each row. Instead, rows are bucketed by time, so each
    window covers a prefix of the current bucket, several full buckets and a suffix of the oldest
    bucket. Full buckets are read from a small pre-aggregated table. For the suffix, a value is
    emitted again as an expiry event, but only if it is more extreme than all the full buckets that
    follow it, which is rare.

    Buckets are also the unit of parallelism. Larger inputs use finer buckets, and only those that
    are still oversized, such as a burst at one timestamp, are split at sampled range boundaries.
    The task count scales with the row count to keep per-task memory bounded.
    """
    is_arrival = F.col("_arrives")
    sign = -1 if function == "max" else 1
    window_us = to_micros(duration)
    max_task_rows = get_max_task_rows(df.sparkSession)
    keys = [*by, "_bucket"]
    cost = F.when(F.isnotnull(time_col), sign * F.col(column))
    time_us = epoch_micros(time_col)

    def assign_buckets(input_df: DataFrame, buckets_per_window: int) -> DataFrame:
        offset = floor_divide(
            F.pmod("_at", F.lit(window_us)) * buckets_per_window, window_us
        )
        timed_df = input_df.select(
            *by, time_us.alias("_at"), cost.alias("_cost"), F.struct("*").alias("_row")
        )
        return timed_df.withColumn(
            "_bucket", floor_divide("_at", window_us) * buckets_per_window + offset
        )

    for buckets_per_window in BUCKETS_PER_WINDOW:
        grouped = assign_buckets(df, buckets_per_window).groupBy(*keys)
        buckets_df = grouped.agg(
            F.count("*").alias("_n"), F.min("_cost").alias("_best")
        )
        bucket_window = Window.partitionBy(*by).orderBy("_bucket")
        neighbours = {
            "_behind": F.min("_best").over(
                bucket_window.rangeBetween(1 - buckets_per_window, -1)
            ),
            "_ahead": F.min("_best").over(
                bucket_window.rangeBetween(1, buckets_per_window - 1)
            ),
        }
        buckets_df = materialize(buckets_df.withColumns(neighbours).drop("_best"))
        skewed_total = total(F.when(F.col("_n") > max_task_rows, F.col("_n")))
        n_buckets, n_rows, n_skewed_rows = buckets_df.agg(
            F.count("*"), total("_n"), skewed_total
        ).first()
        if not n_skewed_rows:
            break
    # Both hash join strategies stream the input rows, whereas a sort-merge join would sort them.
    buckets_df = buckets_df.hint(
        "broadcast" if n_buckets <= max_task_rows else "shuffle_hash"
    )

    def build_events(input_df: DataFrame) -> DataFrame:
        bucketed_df = join_null_safe(
            assign_buckets(input_df, buckets_per_window), buckets_df, keys, "left"
        )
        return _build_window_events(bucketed_df, window_us, buckets_per_window)

    # At equal timestamps, expiry events sort first so they are excluded from the window. Arrivals
    # follow, most extreme first, so the running aggregate includes that value for all of them.
    order_by = ["_at", "_arrives", "_unknown", "_cost", "_tie"]
    if n_skewed_rows:
        skewed_df = build_events(df).filter(F.col("_n") > max_task_rows)
        ordering = replace(
            Ordering.measure(skewed_df, order_by, keys, n_skewed_rows), n_rows=n_rows
        )
        events_df = build_events(
            deal(df, [*map(quoted, df.columns)], n_rows).distinct()
        )
    else:
        # Duplicates share a bucket, so one shuffle covers both deduplication and windowing.
        ordering = Ordering(order_by, keys)
        events_df = deal(build_events(df).repartition(*keys), keys, n_rows).distinct()
    running_mins = {
        "_new": Running("min", F.when(is_arrival, F.col("_cost"))),
        "_old": Running("min", F.when(~is_arrival, F.col("_cost")), "onward"),
    }
    arrivals_df = ordering.running(events_df, running_mins).filter(is_arrival)
    return arrivals_df.select(
        "_row.*", (sign * F.least("_new", "_behind", "_old")).alias(name)
    )


def _build_window_events(
    df: DataFrame, window_us: int, buckets_per_window: int
) -> DataFrame:
    """Emit an arrival event per row, plus an expiry event if it can still be the minimum then."""
    is_candidate = "_cost IS NOT NULL AND (_ahead IS NULL OR _cost < _ahead)"
    is_arrival = F.expr(f"explode(IF({is_candidate}, array(true, false), array(true)))")
    event_cols = {
        "_at": F.expr(f"IF(_arrives, _at, _at + {window_us})"),
        "_bucket": F.expr(f"IF(_arrives, _bucket, _bucket + {buckets_per_window})"),
        "_unknown": F.isnull("_cost"),
        "_tie": F.hash("_row"),
        "_row": F.when(F.col("_arrives"), F.col("_row")),
    }
    return df.withColumn("_arrives", is_arrival).withColumns(event_cols).drop("_ahead")
