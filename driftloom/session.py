"""Spark session defaults and partition sizing utilities."""

import math
import threading
import uuid
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"
TASK_ROWS_SETTING = "spark.driftloom.taskRows"
DEFAULT_TASK_ROWS = 250_000
SHUFFLE_ROWS_SETTING = "spark.driftloom.shuffleRows"
DEFAULT_SHUFFLE_ROWS = 400_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_distribution_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended defaults, overridden by ``config``."""
    builder = SparkSession.builder.appName("driftloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply config ``overrides`` without affecting other jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to another session in the same application, to run with its config."""
    if df.sparkSession is session:
        return df
    view = f"driftloom_{uuid.uuid4().hex}"
    database = session.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view)
    try:
        return session.table(f"{database}.{view}")
    finally:
        session.catalog.dropGlobalTempView(view)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a single group is split across tasks.

    The setting only selects the physical strategy; it never affects results.
    """
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` has at most :func:`get_max_task_rows` rows, scanning only as needed."""
    return df.offset(get_max_task_rows(df.sparkSession)).isEmpty()


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few partitions across all cores, ahead of CPU-intensive work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def estimate_partition_count(spark: SparkSession, n_rows: float) -> int | None:
    """Return the partition count needed for ``n_rows``, or None if the defaults are sufficient.

    By default, Spark uses a fixed partition count or derives it from the compressed data size,
    which greatly underestimates the memory needed to sort or aggregate the rows.
    """
    target_rows = int(spark.conf.get(SHUFFLE_ROWS_SETTING, str(DEFAULT_SHUFFLE_ROWS)))
    default_partitions = min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return (
        math.ceil(n_rows / target_rows)
        if n_rows > default_partitions * target_rows
        else None
    )


def deal(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition a large DataFrame by ``keys`` to bound task size for a window or aggregation."""
    n_partitions = estimate_partition_count(df.sparkSession, n_rows)
    return df.repartition(n_partitions, *keys) if n_partitions and keys else df


def split_into_partitions(
    df: DataFrame, n_rows: float, max_load: float
) -> tuple[DataFrame, float | None]:
    """Repartition a large DataFrame evenly and use the same partition count for later shuffles.

    Unlike :func:`deal`, this allows partial aggregation before shuffling by key, so it tolerates
    skewed keys. ``n_rows`` is the number of rows that the downstream aggregations must hold.

    Reading Parquet splits is cheaper than shuffling, so a Parquet scan is not repartitioned if its
    load factor (rows in the largest split relative to an even partition) is at most ``max_load``.
    The second return value is the load factor in that case, and None otherwise.
    """
    n_partitions = estimate_partition_count(df.sparkSession, n_rows)
    if not n_partitions:
        return df, None
    overrides = {SHUFFLE_PARTITIONS: str(n_partitions), COALESCE_PARTITIONS: "false"}
    session = clone_session(df.sparkSession, overrides)
    if _is_parquet_scan(df):
        partition_sizes = df.groupBy(F.spark_partition_id()).count()
        [load_factor] = partition_sizes.agg(
            n_partitions * F.max("count") / F.sum("count")
        ).first()
        if load_factor <= max_load:
            return bind_to_session(session, df), load_factor
    return bind_to_session(session, df.repartition(n_partitions)), None


def _is_parquet_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so tasks can import it without installing it."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-sources.zip"
    )
    with _distribution_lock:
        # A package imported from an archive was already shipped with the application.
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(str(archive_path))
