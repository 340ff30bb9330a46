"""Distributed prefix sums using range partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloom.operators.joins import join_null_safe
from driftloom.scratch import materialize

RANGE_PARTITION_ID = "_range"


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every expression in ``sums``.

    Range partitioning distributes a large group across tasks in proportion to its size. The result
    is materialized so that the ranges stay stable even if an executor is lost. Each partition is
    then summed independently and offset by the totals of the preceding partitions. Tied rows are
    accumulated one at a time. Rows are materialized and shuffled twice, so keep them narrow.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            RANGE_PARTITION_ID, F.spark_partition_id()
        )
    )

    def sum_preceding(
        value: Column, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    range_keys = [*by, RANGE_PARTITION_ID]
    offset_cols = {name: f"_carried_{name}" for name in sums}
    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(sums[name]).alias(offset_cols[name]) for name in sums)
    )
    offset_exprs = {
        c: sum_preceding(F.col(c), by, [RANGE_PARTITION_ID])
        for c in offset_cols.values()
    }
    offsets = totals.withColumns(offset_exprs)
    results = {
        name: F.col(offset_cols[name]) + sum_preceding(sums[name], range_keys, order_by)
        for name in sums
    }
    return (
        join_null_safe(partitioned, offsets, range_keys)
        .withColumns(results)
        .drop(RANGE_PARTITION_ID, *offset_cols.values())
    )
