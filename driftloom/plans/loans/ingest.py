"""Ingestion jobs for loan files delivered by brokers.

Each job reads the ``loan_files`` table, or the files in ``folder`` if one is given.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.plans.loans.rules import RECORD_FIELDS, REQUIRED_FIELDS
from driftloom.session import clone_session, spread
from driftloom.sources.delimited import Dialect, check_delimited_schema, parse_delimited
from driftloom.sources.deliveries import read_deliveries, store_records
from driftloom.sources.json_records import PARSER_SETTINGS, parse_json_records
from driftloom.sources.outputs import output_folder
from driftloom.sources.tables import read_table

EXTRACT_DIALECT = Dialect(separator=";", skip_lines=2, names=tuple(RECORD_FIELDS))


def _read_loan_files(
    spark: SparkSession, data_dir: str, folder: str | None, *formats: str
) -> DataFrame:
    files = (
        read_deliveries(spark, folder)
        if folder
        else read_table(spark, data_dir, "loan_files")
    )
    return spread(files.filter(F.col("file_format").isin(*formats)), "file_id")


@job
def csv_loan_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load CSV files with any column order into one typed table and quarantine malformed rows."""
    files = _read_loan_files(spark, data_dir, folder, "csv")
    parsed = parse_delimited(files, RECORD_FIELDS)
    return store_records(spark, parsed, output_folder(spark, out_dir), "csv_loans")


@job
def headerless_loan_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    dialect: Dialect = EXTRACT_DIALECT,
    compression: str = "zstd",
) -> DataFrame:
    """Load headerless, semicolon-delimited files into a compressed table, skipping title lines."""
    parsed = parse_delimited(
        _read_loan_files(spark, data_dir, folder, "txt"), RECORD_FIELDS, dialect
    )
    target_dir = output_folder(spark, out_dir)
    return store_records(
        spark, parsed, target_dir, "headerless_loans", compression=compression
    )


@job
def json_loan_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load JSON Lines and JSON arrays into one typed table and quarantine malformed records."""
    files = _read_loan_files(
        clone_session(spark, PARSER_SETTINGS), data_dir, folder, "jsonl", "json"
    )
    columns = {**RECORD_FIELDS, "review.remark": "string"}
    parsed = parse_json_records(files, columns, keep=["file_id", "file_format"])
    key_columns = ["file_id", "record_no"]
    loans = store_records(spark, parsed, output_folder(spark, out_dir), "json_loans")
    return loans.select(*key_columns, *loans.drop(*key_columns).columns)


@job
def csv_partial_load(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    columns: Sequence[str] = ("user_id", "age", "approved"),
    limit: int = 10,
    overrides: Mapping[str, str] = MappingProxyType({"approved": "boolean"}),
) -> DataFrame:
    """Preview ``columns`` for the first ``limit`` rows of each CSV file, malformed or not."""
    column_types = {**RECORD_FIELDS, **overrides}
    schema = {name: column_types.get(name, "string") for name in columns}
    preview = parse_delimited(
        _read_loan_files(spark, data_dir, folder, "csv"), schema, limit=limit
    )
    return preview.select("file_id", "record_no", *columns)


@job
def csv_schema_check(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    expected: Mapping[str, str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Report missing columns and type mismatches in each CSV file before it is loaded."""
    return check_delimited_schema(
        _read_loan_files(spark, data_dir, folder, "csv"), expected
    )
