"""Completeness and referential integrity checks for the raw tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.operators.integrity import join_cardinality, find_orphan_keys
from driftloom.operators.joins import union_by_name, union_with_source_label
from driftloom.operators.missing import drop_sparse_columns, missing_report
from driftloom.operators.profiling import table_info
from driftloom.sources.outputs import output_folder, write_output, write_outputs
from driftloom.sources.tables import SCHEMAS, read_table


class KeyRelationship(NamedTuple):
    """A join key or foreign key relationship between two tables."""

    table: str
    column: str
    other_table: str
    other_column: str


FORM_TABLES = ("user_profiles", "raw_loans", "subscribers")
PLANNED_JOINS = (
    KeyRelationship("user_profiles", "user_id", "user_events", "user_id"),
    KeyRelationship("user_events", "user_id", "prediction_logs", "user_id"),
    KeyRelationship("model_registry", "model_id", "prediction_logs", "model"),
    KeyRelationship(
        "prediction_logs", "prediction_id", "label_feedback", "prediction_id"
    ),
)
FOREIGN_KEYS = (
    KeyRelationship("prediction_logs", "user_id", "user_profiles", "user_id"),
    KeyRelationship("user_events", "user_id", "user_profiles", "user_id"),
    KeyRelationship("loan_records", "user_id", "user_profiles", "user_id"),
    KeyRelationship("prediction_logs", "model", "model_registry", "model_id"),
    KeyRelationship(
        "label_feedback", "prediction_id", "prediction_logs", "prediction_id"
    ),
)


@job
def raw_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every raw table with their data type, row count and null count."""
    tables = {name: table_info(read_table(spark, data_dir, name)) for name in SCHEMAS}
    return union_with_source_label(tables, "table_name")


@job
def missing_value_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report missing values per raw column and write the tables with sparse columns dropped."""
    tables = {name: read_table(spark, data_dir, name) for name in FORM_TABLES}
    reports = {name: missing_report(table) for name, table in tables.items()}
    folder = output_folder(spark, out_dir)
    report = write_output(
        folder, "missing_by_column", union_with_source_label(reports, "table_name")
    )
    trimmed = {
        f"trimmed_{name}": drop_sparse_columns(
            table, report.filter(F.col("table_name") == name)
        )
        for name, table in tables.items()
    }
    write_outputs(folder, trimmed)
    return report


@job
def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each planned join's cardinality, output size and unmatched rows without running it."""

    def check_join(rel: KeyRelationship) -> DataFrame:
        left = read_table(spark, data_dir, rel.table).select(rel.column)
        right = read_table(spark, data_dir, rel.other_table).select(rel.other_column)
        names = F.lit(rel.table).alias("left_table"), F.lit(rel.other_table).alias(
            "right_table"
        )
        return join_cardinality(left, right.toDF(rel.column), [rel.column]).select(
            *names, "*"
        )

    return union_by_name(map(check_join, PLANNED_JOINS))


@job
def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values with no matching user, model or prediction."""

    def check_foreign_key(rel: KeyRelationship) -> DataFrame:
        child, parent = (
            read_table(spark, data_dir, name) for name in (rel.table, rel.other_table)
        )
        return find_orphan_keys(child, rel.column, parent, rel.other_column).select(
            F.lit(rel.table).alias("child_table"),
            F.lit(rel.column).alias("child_column"),
            F.col(rel.column).cast("string").alias("orphan_value"),
            "n_rows",
        )

    return union_by_name(map(check_foreign_key, FOREIGN_KEYS))
