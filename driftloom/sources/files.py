"""Read and write folders of CSV, JSON or Parquet files that share a schema."""

from collections.abc import Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from driftloom.functions.numeric import floor_divide
from driftloom.operators.missing import nan_to_null

FileFormat = Literal["csv", "jsonl", "json", "parquet"]
FORMATS: tuple[FileFormat, ...] = ("csv", "jsonl", "json", "parquet")

# Readers parse an entire JSON array at once, so limit the number of records per file.
RECORDS_PER_ARRAY = 20_000

_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READERS = {
    "csv": (
        "csv",
        {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False, "mode": "FAILFAST"},
    ),
    "jsonl": ("json", {"mode": "FAILFAST"}),
    "json": ("json", {"multiLine": True, "mode": "FAILFAST"}),
    "parquet": ("parquet", {}),
}


def read_files(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read files with ``schema``, or infer it in an extra pass; fail on malformed records.

    ``options`` are passed to Spark's reader. CSV is read in multiline mode, which makes files
    non-splittable; pass ``multiLine=False`` for large files with no multiline fields.
    """
    source, defaults = _READERS[file_format]
    reader = spark.read.format(source).options(
        **{"inferSchema": True, **defaults, **options}
    )
    return nan_to_null(reader.load(path, schema=schema))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    null_tokens: Sequence[str] = (),
    **options: Any,
) -> DataFrame:
    """Read the schema's columns by name from CSV files that share the same header.

    Extra columns are not parsed, and columns missing from the header are omitted. Values that
    match ``null_tokens`` or cannot be cast become null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_options = {**_CSV_OPTIONS, "enforceSchema": False, **options}
    header = spark.read.options(**csv_options).csv(path).columns
    string_schema = StructType([StructField(name, StringType()) for name in header])

    def cast_column(field: StructField) -> Column:
        text = F.col(field.name)
        value = F.when(~text.isin(list(null_tokens)), text)
        return value.try_cast(field.dataType).alias(field.name)

    columns = [cast_column(field) for field in schema if field.name in header]
    return nan_to_null(
        spark.read.options(**csv_options).csv(path, string_schema).select(*columns)
    )


def write_files(
    df: DataFrame, path: str, file_format: FileFormat, **options: Any
) -> None:
    """Write a DataFrame to a new folder so that it round-trips through :func:`read_files`.

    The only exception is CSV, where empty strings are read back as null. ``options``, such as
    ``compression`` or ``sep``, are passed to Spark's writer.
    """
    if file_format == "json":
        _pack_json_arrays(df).write.options(maxRecordsPerFile=1, **options).text(path)
        return
    defaults = {**_TIME_FORMATS, **(_CSV_OPTIONS if file_format == "csv" else {})}
    source, _ = _READERS[file_format]
    df.write.format(source).options(**{**defaults, **options}).save(path)


def folder_size(spark: SparkSession, path: str) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` of a folder's data files, without reading them."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        "count(*) AS n_files", "coalesce(sum(length), 0) AS n_bytes"
    )


def _pack_json_arrays(df: DataFrame) -> DataFrame:
    """Serialize rows into JSON arrays of at most ``RECORDS_PER_ARRAY`` records.

    Each partition is split into chunks. Records are sorted first so that the chunks are
    deterministic across task retries.
    """
    records = df.select(F.to_json(F.struct("*"), _TIME_FORMATS).alias("record"))
    chunk_id = floor_divide("number", RECORDS_PER_ARRAY)
    json_array = F.concat(
        F.lit("["), F.array_join(F.collect_list("record"), ",\n"), F.lit("]")
    )
    return (
        records.sortWithinPartitions(F.xxhash64("record"), "record")
        .withColumn("number", F.monotonically_increasing_id())
        .groupBy(chunk_id)
        .agg(json_array.alias("text"))
        .select("text")
    )
