"""Helpers to inspect query execution and compare DataFrames, ignoring row order and rounding."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrameWriter

from driftloom.sources.tables import SCHEMAS, table_path


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def collect_values(df, column):
    """Collect the values of a column expression in the DataFrame's row order."""
    return [row[0] for row in df.select(column).collect()]


def get_physical_plan(df):
    """Return the physical plan, which is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_row_counts(df):
    """Execute the DataFrame and return the number of rows written by each shuffle."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@contextmanager
def shuffle_sizes():
    """Yield a list that records per-shuffle row counts for each DataFrame written to Parquet."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        row_counts.extend(shuffle_row_counts(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield row_counts


def max_partition_rows(df):
    """Return the row count of the DataFrame's largest output partition."""
    return max(df.rdd.glom().map(len).collect())


@contextmanager
def stage_sizes(spark):
    """Yield a list that is populated on exit with the task count of each executed stage."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    task_counts = []
    sc.addJobTag(tag)
    try:
        yield task_counts
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    task_counts.extend(
        info.numCompletedTasks for info in stage_infos if info.numCompletedTasks
    )


def same(found, expected):
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(same, found, expected))
    if isinstance(found, float) and isinstance(expected, (int, float)):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def _sort_key(row):
    """Sort by the exact fields first, so that rounding errors cannot reorder distinct rows."""
    exact_fields = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return (
        exact_fields,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [pair for pair in zip(actual, expected) if not same(*pair)]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_rows(df, expected)


def within_rank_error(estimate, values, fraction, error=0.001):
    """Return whether a percentile estimate is within the given rank error of the exact value."""
    sorted_values = sorted(values)
    if not sorted_values:
        return estimate is None
    n = len(sorted_values)
    ranks = math.floor((fraction - error) * n), math.ceil((fraction + error) * n) + 1
    low, high = (sorted_values[min(max(rank, 1), n) - 1] for rank in ranks)
    return low <= estimate <= high
