"""Export, conversion and maintenance jobs for stored loan tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.operators.conversion import (
    NARROWING_SCHEMA,
    cast_columns,
    plan_narrowing,
)
from driftloom.operators.duplicates import keep_last
from driftloom.operators.joins import union_with_source_label
from driftloom.operators.selection import split_into_batches
from driftloom.plans.loans.rules import APPLICATION_GATE
from driftloom.sources.files import (
    FORMATS,
    FileFormat,
    folder_size,
    read_files,
    write_files,
)
from driftloom.sources.outputs import (
    run_concurrently,
    output_folder,
    records_to_dataframe,
    superseding,
    write_output,
    write_outputs,
)
from driftloom.sources.stores import KeyedTable, partition_by_hash
from driftloom.sources.tables import SCHEMAS, read_table


def current_loans(spark: SparkSession, path: str) -> KeyedTable:
    """Return the applications table, which keeps the latest row per loan by ``line_no``."""
    layout = partition_by_hash(spark, "loan_id")
    return KeyedTable(
        spark, path, SCHEMAS["raw_loans"], ["loan_id"], ["line_no"], layout=layout
    )


@job
def loan_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the export in batches into a table holding the latest valid version of each loan.

    The upsert is idempotent, so an interrupted job can safely be rerun.
    """
    store = current_loans(spark, f"{output_folder(spark, out_dir)}/current_loans")
    for batch in split_into_batches(
        read_table(spark, data_dir, "raw_loans"), "line_no", batches
    ):
        store.merge(
            keep_last(APPLICATION_GATE.accepted(batch), store.key, store.version)
        )
    loans = store.read()
    return loans.select("loan_id", *loans.drop("loan_id").columns)


@job
def format_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the loans in four file formats, report their sizes and return the rows read back."""
    records = read_table(spark, data_dir, "loan_records")
    folder = output_folder(spark, out_dir)

    def export(fmt: FileFormat) -> tuple[FileFormat, str]:
        with superseding(spark, folder, f"loans_{fmt}") as path:
            write_files(records, path, fmt)
        return fmt, f"{folder}/loans_{fmt}"

    paths = dict(run_concurrently(spark, [partial(export, fmt) for fmt in FORMATS]))
    sizes = {fmt: folder_size(spark, path) for fmt, path in paths.items()}
    write_outputs(
        folder, {"format_sizes": union_with_source_label(sizes, "file_format")}
    )
    reloaded = {
        fmt: read_files(spark, path, fmt, records.schema) for fmt, path in paths.items()
    }
    return union_with_source_label(reloaded, "file_format")


@job
def approved_loans_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write approved loans to Parquet, verify the row count and schema, and return four columns."""
    approved = read_table(spark, data_dir, "loan_records").filter(
        F.col("approved") == 1
    )
    folder = output_folder(spark, out_dir)
    write_output(folder, "approved_loans", approved)

    path = f"{folder}/approved_loans"
    published = read_files(spark, path, "parquet")
    n_expected, n_actual = run_concurrently(spark, [approved.count, published.count])
    if (n_actual, published.dtypes) != (n_expected, approved.dtypes):
        raise RuntimeError(
            f"{path} holds {n_actual} rows of {published.dtypes}, "
            f"not {n_expected} rows of {approved.dtypes}"
        )
    return published.select("record_id", "user_id", "age", "approved")


@job
def type_narrowing_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downcast each column to its narrowest lossless type, write the table and return the plan."""
    records = read_table(spark, data_dir, "loan_records")
    plan = plan_narrowing(records)
    narrowed = cast_columns(
        records, {entry.column_name: entry.narrow_type for entry in plan}
    )
    tables = {
        "narrowing_plan": records_to_dataframe(spark, plan, NARROWING_SCHEMA),
        "narrow_loans": narrowed,
    }
    return write_outputs(output_folder(spark, out_dir), tables)["narrowing_plan"]
