"""Cleaning jobs for the user export, which contains manually entered data and duplicate rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.conditions import flag, lookup
from driftloom.functions.dates import parse_iso_timestamp
from driftloom.functions.numeric import truncate
from driftloom.functions.text import normalize, parse_money
from driftloom.operators.aggregation import Mode, compute_statistics
from driftloom.operators.encoding import replace_with_codes, build_value_dictionary
from driftloom.operators.missing import (
    fill_missing,
    fit_fill_values,
    flag_missing,
    missing_report,
    with_missing_fields,
)
from driftloom.operators.outliers import mark_outliers, outlier_summary, treat_outliers
from driftloom.operators.selection import update_where
from driftloom.scratch import materialize
from driftloom.sources.outputs import output_folder, write_output, write_outputs
from driftloom.sources.tables import read_distinct, read_table

# Maps trimmed, lowercased city aliases to canonical names.
CITY_ALIASES = {
    "new york": "new_york",
    "nyc": "new_york",
    "la": "los_angeles",
    "los angeles": "los_angeles",
}
# Required form fields; the notes field is optional.
FORM_FIELDS = (
    "name",
    "age",
    "income",
    "score",
    "city",
    "category",
    "joined_date",
    "salary_str",
    "tier",
    "active",
    "purchases",
)


def normalize_city() -> Column:
    """Return the canonical name of a user's city."""
    city = normalize("city")
    return lookup(city, CITY_ALIASES, default=city)


def clean_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Impute nulls from the raw data, duplicates included, then convert types and deduplicate."""
    fill_values = fit_fill_values(
        raw_profiles, {"age": "median", "income": "mean", "score": "median"}
    )
    imputed = fill_missing(
        raw_profiles, {**fill_values, "category": "UNKNOWN", "city": "UNKNOWN"}
    )
    return imputed.select(
        "user_id",
        truncate("age").alias("age"),
        "income",
        "score",
        "category",
        normalize_city().alias("city"),
        parse_money("salary_str").alias("salary"),
        parse_iso_timestamp("joined_date", time_optional=True).alias("joined_date"),
    ).distinct()


@job
def user_profile_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the user export into a clean, typed table with income outliers clipped.

    Also writes reports on missing values per column, duplicate rows and outliers.
    """
    raw_profiles = read_table(spark, data_dir, "user_profiles")
    flagged = mark_outliers(materialize(clean_profiles(raw_profiles)), "income")
    outputs = {
        "clean_profiles": treat_outliers(flagged, "income", "clip"),
        "missing_values": missing_report(raw_profiles),
        "repeated_rows": raw_profiles.selectExpr(
            "count(*) - count(DISTINCT user_id) AS n_repeated"
        ),
        "income_outliers": outlier_summary(flagged, "income"),
    }
    return write_outputs(output_folder(spark, out_dir), outputs)["clean_profiles"]


@job
def incomplete_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    complete_only: bool = False,
) -> DataFrame:
    """List users with incomplete profiles and their missing fields.

    Also writes profiles with at least one form field populated, or all with ``complete_only``.
    """
    raw_profiles = read_table(spark, data_dir, "user_profiles")
    usable = raw_profiles.dropna("any" if complete_only else "all", subset=FORM_FIELDS)
    incomplete = with_missing_fields(raw_profiles, FORM_FIELDS).filter("n_missing > 0")
    outputs = {
        "profile_gaps": incomplete.select(
            "user_id", "missing_columns", "n_missing", "all_missing"
        ),
        "usable_profiles": usable,
    }
    deduplicated = {name: df.distinct() for name, df in outputs.items()}
    return write_outputs(output_folder(spark, out_dir), deduplicated)["profile_gaps"]


@job
def flagged_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute category, tier and income, and flag the imputed values.

    Null categories and tiers use the mode; null or negative incomes use the mean positive income.
    """
    users = read_distinct(
        spark, data_dir, "user_profiles", "category", "tier", "income"
    )
    income = F.col("income")
    fill_values = compute_statistics(
        users,
        {
            "category": Mode("category"),
            "tier": Mode("tier"),
            "income": F.avg(F.when(income > 0, income)),
        },
    )
    flagged = flag_missing(users, list(fill_values)).withColumn(
        "income_replaced", flag(income < 0)
    )
    replaced = update_where(flagged, income < 0, {"income": fill_values.pop("income")})
    return fill_missing(replaced, fill_values)


@job
def city_value_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a dictionary of normalised cities, and write the profiles with the city encoded."""
    profiles = read_table(spark, data_dir, "user_profiles").withColumn(
        "city", normalize_city()
    )
    output_path = output_folder(spark, out_dir)
    cities = build_value_dictionary(
        profiles.select("user_id", "city").distinct(), "city"
    )
    city_codes = write_output(
        output_path, "city_codes", cities.withColumnRenamed("n", "n_users")
    )
    write_output(
        output_path,
        "coded_profiles",
        replace_with_codes(profiles.distinct(), "city", city_codes),
    )
    return city_codes
