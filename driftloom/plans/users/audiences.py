"""Rule-based user audiences and segmentation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.conditions import Condition, first_match
from driftloom.operators.selection import rows_by_condition, update_where
from driftloom.sources.outputs import output_folder, write_output
from driftloom.sources.tables import read_distinct, read_table

# "IS NOT TRUE" is a null-safe negation: it also matches users whose value is null.
AUDIENCES = {
    "active_gold": "tier = 'gold' AND active",
    "high_value": "score > 70 OR purchases > 40",
    "young_active": "active AND (age > 40) IS NOT TRUE",
    "bronze_silver": "tier IN ('bronze', 'silver')",
    "mid_score": "score BETWEEN 40 AND 70",
    "senior_gold": "age > 30 AND score > 60 AND tier = 'gold'",
    "prime": "age BETWEEN 25 AND 45 AND score > 50 AND (tier = 'bronze') IS NOT TRUE",
    "engaged": "active AND (score > 80 OR purchases > 30)",
}


@job
def user_audiences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    audiences: Mapping[str, Condition] = AUDIENCES,
) -> DataFrame:
    """Write the members and sizes of audiences defined by SQL strings or column expressions."""
    matches = rows_by_condition(
        read_table(spark, data_dir, "user_profiles"), audiences, "audience"
    )
    output_path = output_folder(spark, out_dir)
    members = write_output(
        output_path, "audiences", matches.select("audience", "user_id").distinct()
    )
    counts = F.array(*(F.count_if(F.col("audience") == name) for name in audiences))
    sizes = members.agg(
        F.map_from_arrays(F.lit(list(audiences)), counts).alias("sizes")
    )
    write_output(
        output_path,
        "audience_sizes",
        sizes.selectExpr("explode(sizes) AS (audience, n_users)"),
    )
    return members


@job
def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set top scores to 100, upgrade frequent buyers, then segment and grade users by score."""
    users = (
        read_distinct(spark, data_dir, "user_profiles", "score", "tier", "purchases")
        .transform(update_where, "score > 80", {"score": 100})
        .transform(update_where, "purchases > 45", {"tier": "platinum"})
    )
    segment = first_match([("score >= 70", "high"), ("score >= 40", "mid")], "low")
    grade = first_match([("score >= 60", "pass")], "fail")
    return users.select(
        "user_id", "score", segment.alias("segment"), grade.alias("grade"), "tier"
    )
