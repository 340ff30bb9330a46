"""Serving statistics by model, environment and region."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import (
    first_non_null,
    last_non_null,
    ratio_of_sums,
    sample_std,
    share,
    stable_mean,
    total,
)
from driftloom.functions.conditions import holds
from driftloom.functions.dates import DateSpan
from driftloom.functions.numeric import natural_log, ratio, round_half_even
from driftloom.operators.aggregation import (
    Aggregate,
    Mode,
    drill_down,
    summarize,
    with_group_statistics,
)
from driftloom.operators.conversion import round_columns
from driftloom.operators.group_functions import GroupAggregator
from driftloom.operators.joins import merge, union_with_source_label
from driftloom.operators.monitoring import LATENCY_SLA_MS
from driftloom.operators.pivoting import crosstab, pivot_table, unstack
from driftloom.operators.quantiles import Quantile, median
from driftloom.operators.selection import (
    mark_highest,
    rows_in_label_range,
    rows_with_labels,
    filter_not_null,
)
from driftloom.sources.tables import read_table

ENVIRONMENTS = ("prod", "staging", "dev")


@job
def serving_model_report(
    spark: SparkSession,
    data_dir: str,
    aggregates: Mapping[str, Aggregate] | None = None,
    group_function: GroupAggregator | None = None,
) -> DataFrame:
    """Summarise each model's latency, accuracy, error rate, SLA breach rate and top region.

    Add columns with ``aggregates``, or with ``group_function`` for logic they cannot express.
    """
    reports = read_table(spark, data_dir, "serving_stats")
    default_aggs = {
        "n": F.count("*"),
        "mean_latency": F.avg("latency_ms"),
        "p95_latency": Quantile("latency_ms", 0.95),
        "mean_accuracy": F.avg("accuracy"),
        "total_errors": total("error_count"),
        "total_requests": total("requests"),
        "error_rate": ratio_of_sums("error_count", "requests"),
        "sla_breach": share(F.col("latency_ms") > LATENCY_SLA_MS),
        "top_region": Mode("region"),
    }
    summary = summarize(reports, ["model"], {**default_aggs, **(aggregates or {})})
    if group_function:
        summary = summary.join(group_function.per_group(reports, ["model"]), "model")
    return summary


@job
def model_env_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive latency statistics for each model and environment."""
    reports = read_table(spark, data_dir, "serving_stats")
    group_keys = ["model", "env"]
    latency_col = "latency_ms"
    order_by = ["ts", "report_id"]
    count_aggs = {"n_reports": F.count("*"), "n_values": F.count(latency_col)}
    latency_aggs = {
        "sum_latency": total(latency_col),
        "mean_latency": F.avg(latency_col),
        "min_latency": F.min(latency_col),
        "max_latency": F.max(latency_col),
        "median_latency": median(latency_col),
        "std_latency": sample_std(latency_col),
        "first_latency": first_non_null(latency_col, order_by),
        "last_latency": last_non_null(latency_col, order_by),
    }
    # Count distinct values separately to avoid shuffling all other aggregates once per value.
    distinct_counts = summarize(
        reports, group_keys, {"n_distinct": F.count_distinct(latency_col)}
    )
    joined = summarize(reports, group_keys, {**count_aggs, **latency_aggs}).join(
        distinct_counts, group_keys
    )
    return joined.select(*group_keys, *count_aggs, "n_distinct", *latency_aggs)


@job
def serving_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, accuracy and error rate overall and by region, environment and model."""
    levels = ["region", "env", "model"]
    reports = filter_not_null(read_table(spark, data_dir, "serving_stats"), ["region"])
    # Pre-aggregate so that the rollup does not duplicate every report once per grouping level.
    pre_aggregated = reports.groupBy(*levels).agg(
        F.count("*").alias("reports"),
        F.count("accuracy").alias("accuracies"),
        *(F.sum(name).alias(name) for name in ("accuracy", "requests", "error_count")),
    )
    rollup_aggs = {
        "n_reports": total("reports"),
        "total_requests": total("requests"),
        "mean_accuracy": ratio_of_sums("accuracy", "accuracies"),
        "error_rate": ratio_of_sums("error_count", "requests"),
    }
    return drill_down(pre_aggregated, levels, rollup_aggs)


@job
def serving_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean latency and accuracy by model and environment, with margins."""
    reports = read_table(spark, data_dir, "serving_stats")
    return pivot_table(
        reports, "model", "env", ENVIRONMENTS, ["latency_ms", "accuracy"], margins=True
    )


@job
def region_env_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot report counts by region and every environment in the data, with margins."""
    reports = read_table(spark, data_dir, "serving_stats")
    pivoted, _ = unstack(
        reports, "region", "env", {"n": F.count("*")}, ["n"], total_row=True
    )
    return pivoted


@job
def serving_registry_join(
    spark: SparkSession,
    data_dir: str,
    report_keys: Sequence[str] = ("model",),
    registry_keys: Sequence[str] = ("model_id",),
    suffixes: tuple[str, str] = ("_reported", "_declared"),
) -> DataFrame:
    """Join reports to registered models to compare reported and declared accuracy and latency."""
    reports = read_table(spark, data_dir, "serving_stats")
    registry = read_table(spark, data_dir, "model_registry")
    joined = merge(
        reports,
        registry,
        report_keys,
        right_on=registry_keys,
        suffixes=suffixes,
        nulls_match=False,
    )
    accuracy_cols = [f"accuracy{suffix}" for suffix in suffixes]
    latency_cols = [f"latency_ms{suffix}" for suffix in suffixes]
    diff_pairs = {"accuracy_gap": accuracy_cols, "latency_gap": latency_cols}
    return joined.select(
        "report_id",
        "model",
        "model_id",
        "version",
        "deployed",
        *accuracy_cols,
        *latency_cols,
    ).withColumns(
        {
            name: F.col(reported) - F.col(declared)
            for name, (reported, declared) in diff_pairs.items()
        }
    )


@job
def model_region_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by model and region, add row percentages and flag the highest count."""
    counts = crosstab(read_table(spark, data_dir, "serving_stats"), "model", "region")
    # Compute tenths of a percent with a single division of integers so rounding ties are exact.
    row_pct = round_half_even(1000 * F.col("n") / F.col("row_total")) / 10
    counts_with_pct = counts.select("model", "region", "n", row_pct.alias("row_pct"))
    return mark_highest(counts_with_pct, "n", ["model", "region"], "is_top")


@job
def model_relative_latency(
    spark: SparkSession,
    data_dir: str,
    aggregates: Mapping[str, Aggregate] | None = None,
    columns: Mapping[str, Column] | None = None,
    group_function: GroupAggregator | None = None,
) -> DataFrame:
    """Compute each report's mean-centred latency, z-score and high-error flag within its model.

    Extra ``columns`` may reference the report's columns, the per-model ``aggregates`` and the
    per-row output of ``group_function``.
    """
    reports = read_table(spark, data_dir, "serving_stats")
    source_cols = reports.columns
    if group_function:
        reports = group_function.per_row(reports, ["model"])
    model_aggs = {
        "model_mean_latency": stable_mean("latency_ms"),
        "model_std_latency": sample_std("latency_ms"),
        "model_median_errors": median("error_count"),
        **(aggregates or {}),
    }
    deviation = F.col("latency_ms") - F.col("model_mean_latency")
    return with_group_statistics(reports, ["model"], model_aggs).select(
        "report_id",
        "model",
        "model_mean_latency",
        deviation.alias("latency_vs_model"),
        ratio(deviation, "model_std_latency").alias("latency_zscore"),
        "model_median_errors",
        holds("error_count > model_median_errors").alias("high_error"),
        *reports.columns[len(source_cols) :],
        *(column.alias(name) for name, column in (columns or {}).items()),
    )


@job
def monthly_serving_comparison(
    spark: SparkSession,
    data_dir: str,
    first: tuple[int, int] = (2024, 1),
    second: tuple[int, int] = (2024, 3),
    suffixes: tuple[str, str] = ("_jan", "_mar"),
) -> DataFrame:
    """Compare deployment metrics between two months, including deployments present in only one."""
    reports = read_table(spark, data_dir, "serving_stats")
    deployment_keys = ["model", "env", "region"]
    aggs = {
        "n_reports": F.count("*"),
        "latency_ms": F.avg("latency_ms"),
        "accuracy": F.avg("accuracy"),
    }
    monthly_summaries = (
        summarize(
            reports.filter(month.contains("ts")),
            deployment_keys,
            aggs,
            keep_null_keys=True,
        )
        for month in (DateSpan.month(*first), DateSpan.month(*second))
    )
    return merge(*monthly_summaries, deployment_keys, "full", suffixes=suffixes)


@job
def label_range_lookup(
    spark: SparkSession,
    data_dir: str,
    label: str = "model",
    labels: Sequence[str] = ("birch", "oak", "walnut"),
    label_range: tuple[str, str] = ("cedar", "fir"),
    columns: Sequence[str] = ("report_id", "model", "latency_ms", "accuracy"),
) -> DataFrame:
    """Select reports by a list of labels and by an inclusive label range, and union the results."""
    reports = read_table(spark, data_dir, "serving_stats")
    selections = {
        "list": rows_with_labels(reports, label, labels, columns),
        "range": rows_in_label_range(reports, label, *label_range, columns),
    }
    return union_with_source_label(selections, "selector")


@job
def serving_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's deployment, day, error rate, log latency and SLA flag for display."""
    scores = read_table(spark, data_dir, "serving_stats").select(
        "report_id",
        F.upper(F.concat("model", F.lit("/"), "env")).alias("deployment"),
        F.date_format(F.to_date("ts"), "MM-dd").alias("day"),
        ratio(1000.0 * F.col("error_count"), "requests").alias("errors_per_thousand"),
        natural_log("latency_ms").alias("log_latency"),
        holds(F.col("latency_ms") <= LATENCY_SLA_MS).alias("within_service_level"),
    )
    return round_columns(scores, 3)
