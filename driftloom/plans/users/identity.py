"""Entity resolution: find duplicate users by exact sign-up date and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.text import normalize
from driftloom.operators.near_duplicates import (
    near_duplicate_groups,
    near_duplicate_pairs,
)
from driftloom.sources.tables import read_table


def _read_normalized_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's normalised name and sign-up date, converting empty strings to null."""
    empty = F.lit("")
    name = F.nullif(normalize("name"), empty).alias("name")
    joined_date = F.nullif("joined_date", empty).alias("joined_date")
    return (
        read_table(spark, data_dir, "user_profiles")
        .select("user_id", name, joined_date)
        .distinct()
    )


@job
def near_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of users with the same sign-up date and names within an edit distance of 1."""
    return near_duplicate_pairs(
        _read_normalized_signups(spark, data_dir), "user_id", "name", ["joined_date"]
    )


@job
def near_duplicate_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate users transitively and resolve each group to one canonical user."""
    return near_duplicate_groups(
        _read_normalized_signups(spark, data_dir), "user_id", "name", ["joined_date"]
    )
