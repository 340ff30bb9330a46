"""Unions and joins of the loan data sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.operators.joins import union_with_source_label
from driftloom.operators.positions import POSITION, join_by_position
from driftloom.plans.loans.rules import NUMERIC_FEATURES
from driftloom.sources.tables import read_table

COLUMN_MAPPINGS = {
    "raw_loans": {
        "line_no": "source_row",
        "applicant_age": "age",
        "annual_income": "income",
    },
    "loan_records": {"record_id": "source_row"},
}


@job
def loan_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw export and the loaded records under a common schema, labelled by source."""
    sources = {
        table: read_table(spark, data_dir, table).withColumnsRenamed(mapping)
        for table, mapping in COLUMN_MAPPINGS.items()
    }
    id_cols = ["source_table", "source_row", "loan_id", "user_id"]
    detail_cols = ["term_months", "purpose", "category", "approved"]
    return union_with_source_label(sources, "source_table").select(
        *id_cols, *NUMERIC_FEATURES, *detail_cols
    )


@job
def feeds_side_by_side(
    spark: SparkSession, data_dir: str, left: str = "web", right: str = "mobile"
) -> DataFrame:
    """Join two feeds by row position, with each feed ordered by ``record_id``."""
    records = read_table(spark, data_dir, "loan_records")
    feeds = [
        records.filter(F.col("feed") == feed).select("record_id", "income", "approved")
        for feed in (left, right)
    ]
    joined = join_by_position(*feeds, ["record_id"], (f"_{left}", f"_{right}"))
    return joined.select(POSITION, *joined.drop(POSITION).columns)
