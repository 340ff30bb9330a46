"""User-defined pandas aggregations and transforms for groups of any size."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftloom.functions.conditions import any_of
from driftloom.operators.joins import union_by_name
from driftloom.operators.selection import filter_not_null
from driftloom.scratch import materialize
from driftloom.session import get_max_task_rows

# Pre-merge each group's summaries in this many buckets, so no task receives one from every batch.
MERGE_BUCKETS = 64


@dataclass(frozen=True)
class GroupAggregator:
    """A three-phase aggregation that never requires a whole group to fit in a single task.

    Attributes:
        summarize: Reduces any subset of a group's rows to a summary (any picklable object).
        merge: Combines two summaries; must be associative and commutative.
        finish: Returns a mapping of result columns. Takes the group's summary for
            :meth:`per_group`, or a subset of the rows followed by the summary for :meth:`per_row`.
        returns: The DDL schema of the result columns.
    """

    summarize: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[..., Mapping[str, Any]]
    returns: str

    def per_group(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return one row per group, excluding null keys."""
        finish, keys = self.finish, list(by)

        def finalize(summary_pdf: pd.DataFrame) -> pd.DataFrame:
            return summary_pdf[keys].assign(
                **finish(pickle.loads(summary_pdf["_summary"].iloc[0]))
            )

        grouped = self._summaries(df, keys).groupBy(*keys)
        return grouped.applyInPandas(
            finalize, _extend_schema(df.select(*keys), self.returns)
        )

    def per_row(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add the result columns to every row; they are null for rows with a null key."""
        finish, keys = self.finish, list(by)

        def finalize(rows: pd.DataFrame, summary_pdf: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop(columns="_slice")
            if rows.empty:
                return pd.DataFrame()
            return rows.assign(
                **finish(rows, pickle.loads(summary_pdf["_summary"].iloc[0]))
            )

        summaries = materialize(self._summaries(df, keys))
        n_salts = F.ceil(F.col("_rows") / get_max_task_rows(df.sparkSession))
        salted = df.join(materialize(summaries.drop("_summary")), keys).select(
            *df.columns, F.pmod(F.xxhash64(*df.columns), n_salts).alias("_slice")
        )
        replicated = summaries.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        cogrouped = salted.groupBy(*keys, "_slice").cogroup(
            replicated.groupBy(*keys, "_slice")
        )
        result = cogrouped.applyInPandas(finalize, _extend_schema(df, self.returns))
        return union_by_name([result, df.where(any_of(map(F.isnull, keys)))])

    def _summaries(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Summarise each group with map-side aggregation, so only the summaries are shuffled."""
        summarize, merge = self.summarize, self.merge

        def summarize_batches(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, rows in batch.groupby(keys, dropna=False):
                    summary = pickle.dumps(summarize(rows))
                    yield rows[keys][:1].assign(_rows=len(rows), _summary=[summary])

        def merge_summaries(partials: pd.DataFrame) -> pd.DataFrame:
            summary = pickle.dumps(
                reduce(merge, map(pickle.loads, partials["_summary"]))
            )
            return partials[keys][:1].assign(
                _rows=partials["_rows"].sum(), _summary=[summary]
            )

        schema = _extend_schema(df.select(*keys), "_rows bigint, _summary binary")
        partials = filter_not_null(df, keys).mapInPandas(summarize_batches, schema)
        bucketed = partials.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS)
        merged = bucketed.groupBy(*keys, "_lane").applyInPandas(merge_summaries, schema)
        return merged.groupBy(*keys).applyInPandas(merge_summaries, schema)


def _extend_schema(df: DataFrame, ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(ddl)])
