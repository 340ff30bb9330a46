"""Write job outputs: tables, reports and fitted parameters."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from driftloom.scratch import create_scratch_folder
from driftloom.sources.folders import ManagedFolder

T = TypeVar("T")


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a shared scratch folder with the application's lifetime."""
    return create_scratch_folder(spark) if out_dir is None else str(out_dir)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def superseding(spark: SparkSession, path: str, name: str) -> Iterator[str]:
    """Yield an unused path to write to, and publish its contents as ``path/name``.

    Any existing output stays in place until the write succeeds, and is then archived in
    ``path/_earlier``. Nothing is deleted.
    """
    folder = ManagedFolder(spark, path)
    staging_name = f"_draft-{uuid.uuid4().hex}" if folder.holds(name) else name
    yield f"{path}/{staging_name}"
    if staging_name != name:
        folder.archive(name)
        folder.reveal(staging_name, name)


def write_output(
    folder: str,
    name: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write a DataFrame as Parquet to ``folder/name`` and read it back.

    A rerun replaces only this output; other outputs in the folder are unaffected.
    """
    with superseding(df.sparkSession, folder, name) as path:
        df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def write_outputs(
    folder: str, tables: Mapping[str, DataFrame], **options: str
) -> dict[str, DataFrame]:
    """Write several independent tables concurrently with :func:`write_output`."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_output, folder, name, df, **options)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def publish_version(path: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as ``path/version=<n>`` if it has changed, and return the latest version.

    Publishing is atomic and idempotent: a rerun on the same input adds no version. Earlier
    versions are archived in ``path/_earlier``, so reading ``path`` returns only the latest one
    while a model's training data always remains available.
    """
    spark = df.sparkSession
    folder = ManagedFolder(df.sparkSession, path)

    def read_version(name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def compute_fingerprint(name: str) -> tuple:
        table = spark.read.parquet(f"{path}/{name}")
        row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns))
        return (
            table.dtypes,
            table.agg(F.count("*"), F.sum(row_hash.cast("decimal(28)"))).first(),
        )

    # The underscore prefix hides the staging folder from readers of the parent folder.
    staging_name = folder.make(f"_draft-{uuid.uuid4().hex}")
    df.write.mode("append").parquet(f"{path}/{staging_name}")
    versions = {int(name.partition("=")[2]) for name in folder.glob("version=*")}
    latest = max(versions, default=0)
    if latest and compute_fingerprint(staging_name) == compute_fingerprint(
        f"version={latest}"
    ):
        folder.discard_all_but([])
    else:
        latest += 1
        folder.reveal(staging_name, f"version={latest}")
    for version in versions - {latest}:
        folder.archive(f"version={version}")
    return read_version(f"version={latest}")


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Any], schema: str
) -> DataFrame:
    """Convert a small number of dataclass instances, such as fitted parameters, to a DataFrame."""
    payload = json.dumps([asdict(record) for record in records])
    rows = F.from_json(
        F.lit(payload), ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def read_records(
    spark: SparkSession, path: str, record_type: Callable[..., T], schema: str
) -> list[T]:
    """Load dataclass instances from the saved output of :func:`records_to_dataframe`."""
    return [
        record_type(**row.asDict())
        for row in spark.read.schema(schema).parquet(path).collect()
    ]
