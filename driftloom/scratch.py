"""Utilities for writing intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="driftloom-")).as_uri()
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory in shared storage, deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/driftloom-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a reduced DataFrame and truncate its lineage, for plans that reuse it."""
    spark = df.sparkSession
    shared_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write a DataFrame of any size to Parquet and read it back, so it is computed only once.

    Later scans benefit from column pruning, and Spark has accurate size statistics, so it chooses
    a broadcast join if and only if the table is actually small.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
