"""Ingest third-party files, with the full text of each stored in a ``content`` column.

These files have varying headers and may be malformed, so each is parsed independently. Every
parser returns one row per record, with a ``problem`` column that is null for valid records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.sources.outputs import write_output


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as one row per file, using the ``loan_files`` schema.

    ``file_format`` is the file extension and ``file_id`` is a hash of the path.
    """
    return spark.read.text(folder, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_name AS file_name",
        "lower(substring_index(_metadata.file_name, '.', -1)) AS file_format",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS delivered_at",
        "value AS content",
    )


def content_lines(skip: int = 0) -> Column:
    """Return a file's non-empty lines after skipping the first ``skip`` lines, empty or not."""
    lines = F.split("content", r"\r?\n")
    return F.array_remove(
        F.slice(lines, skip + 1, F.size(lines)) if skip else lines, ""
    )


def store_records(
    spark: SparkSession, parsed_df: DataFrame, folder: str, name: str, **options: str
) -> DataFrame:
    """Write parsed records to Parquet in one pass and read the valid ones back using ``spark``.

    Valid records go to ``name/status=loaded``. Invalid records go to ``name/status=quarantined``,
    with their source file, record number, problem and original text.
    """
    is_valid = F.isnull("problem")
    classified_df = parsed_df.withColumns(
        {
            "text": F.when(~is_valid, F.col("text")),
            "status": F.when(is_valid, "loaded").otherwise("quarantined"),
        }
    )
    write_output(folder, name, classified_df, partition_by=["status"], **options)
    stored_df = spark.read.schema(classified_df.schema).parquet(f"{folder}/{name}")
    return stored_df.filter("status = 'loaded'").drop("problem", "text", "status")
