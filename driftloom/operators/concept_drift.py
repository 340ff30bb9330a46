"""Concept drift detection that controls for covariate shift.

Outcomes are compared only within the same fine-grained cell of the feature space, so a shift in the
feature distribution is not mistaken for a change in outcome. Cells are too sparse to test
individually, so their residuals are pooled by region, as in the Cochran-Mantel-Haenszel test.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloom.functions.conditions import holds
from driftloom.functions.numeric import clip, ratio, relu
from driftloom.operators.aggregation import compute_statistics
from driftloom.operators.profiling import sketch_percentiles

BIN_BITS = 6
REGIONS_PER_INPUT = 3
BASELINE_CASES_PER_CELL = 4
# Minimum variance of a region's pooled residual for the chi-square approximation to hold.
MIN_VARIANCE = 2.0


@dataclass(frozen=True)
class DriftTestConfig:
    """Comparison periods and thresholds for drift detection.

    Attributes:
        baseline_days: Number of initial days in a group's baseline, capped at a third of its
            date range.
        period_days: Lengths of the periods that the days after the baseline are split into. Short
            periods detect transient drift and long ones detect small shifts.
        min_z_score: Significance threshold, set high to account for multiple testing.
        min_shift: Minimum effect size.
    """

    baseline_days: int = 30
    period_days: Sequence[int] = (7, 28, 364)
    min_z_score: float = 3.5
    min_shift: float = 0.02


def input_bins(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return each feature's bin index, using approximate quantiles of ``df``; nulls map to -1."""
    fractions = [i / 2**BIN_BITS for i in range(1, 2**BIN_BITS)]
    edges = compute_statistics(
        df, {name: sketch_percentiles(name, fractions) for name in features}
    )

    def build_binary_search(name: str, low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        lower = build_binary_search(name, low, middle)
        upper = build_binary_search(name, middle + 1, high)
        return f"IF({name} <= double('{edges[name][middle]!r}'), {lower}, {upper})"

    bin_sql = {
        name: build_binary_search(name, 0, len(edges[name] or [])) for name in features
    }
    return [
        F.expr(f"IF({name} IS NULL, -1, {bin_sql[name]})").alias(name)
        for name in features
    ]


def detect_outcome_drift(
    counts: DataFrame,
    features: Sequence[str],
    outcome_column: str,
    date_column: str,
    by: Sequence[str],
    stratify_by: Sequence[str] = (),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Test each group and period for outcomes that differ from the baseline for similar features.

    ``counts`` holds the sample count ``n`` by ``date_column``, :func:`input_bins`, the 0/1
    ``outcome_column`` and the non-null categorical columns ``stratify_by``. Adjacent bins are
    merged for groups with few samples, so cells get finer with more data. Each period spans
    ``first_day`` to ``last_day`` and reports:

    - ``input_shift``: the share of samples that moved between regions (total variation distance).
    - ``concept_shift``: the RMS change in per-region outcome rates, corrected for sampling noise.
    - ``z_score``: the regions' summed chi-square as a z-score (Wilson-Hilferty), or null if there
      are too few samples.
    - ``drifted``: whether the change meets both the significance and effect size thresholds.
    """
    cells = _cells(counts, features, date_column, by, config)
    region_keys = [*(f"_region_{name}" for name in features), *stratify_by]
    cell_keys = [*by, *features, *region_keys]
    n_samples = F.sum("n")
    n_positives = F.sum(F.col("n") * F.col(outcome_column))
    baseline_df = (
        cells.filter("_age < 0")
        .groupBy(*cell_keys)
        .agg(n_samples.alias("n0"), n_positives.alias("y0"))
        .withColumn(
            "_in_region", F.sum("n0").over(Window.partitionBy(*by, *region_keys))
        )
    )
    period_keys = [*by, "n_baseline", "_length", "_period"]
    date_bounds = F.min("first_day").alias("first_day"), F.max("last_day").alias(
        "last_day"
    )
    current_df = (
        cells.filter("_age >= 0")
        .withColumn("_length", F.explode(F.lit(list(config.period_days))))
        .selectExpr(
            "*",
            "_age div _length AS _period",
            f"{date_column} AS first_day",
            f"{date_column} AS last_day",
        )
        .groupBy(*period_keys, *features, *region_keys)
        .agg(n_samples.alias("n1"), n_positives.alias("y1"), *date_bounds)
    )

    weight = "n0 / (n0 + n1) * n1"
    pooled_rate = "(y0 + y1) / (n0 + n1)"
    variance = (
        f"{weight} * {pooled_rate} * (1 - {pooled_rate}) * (n0 + n1) / (n0 + n1 - 1)"
    )
    region_stats = (
        current_df.join(baseline_df, cell_keys, "left")
        .groupBy(*period_keys, *region_keys)
        .agg(
            F.sum("n1").alias("n"),
            F.zeroifnull(F.max("_in_region")).alias("_in_region"),
            F.expr(f"sum({weight})").alias("_weight"),
            F.expr(f"sum({weight} * (y1 / n1 - y0 / n0))").alias("_surplus"),
            F.expr(
                f"IF(sum({variance}) >= {MIN_VARIANCE}, sum({variance}), NULL)"
            ).alias("_noise"),
            *date_bounds,
        )
        .withColumn("n_current", F.sum("n").over(Window.partitionBy(*period_keys)))
    )

    cube_root_variance = ratio(F.lit(2 / 9), F.count("_noise"))
    reduced_chi_square = F.expr("avg(_surplus * _surplus / _noise)")
    debiased_sum_squares = F.expr("sum((_surplus * _surplus - _noise) / _weight)")
    mean_squared_shift = debiased_sum_squares / F.expr(
        "sum(nvl2(_noise, _weight, NULL))"
    )
    period_stats = region_stats.groupBy(*period_keys, "n_current").agg(
        *date_bounds,
        F.expr("1 - sum(least(n / n_current, _in_region / n_baseline))").alias(
            "input_shift"
        ),
        F.sqrt(relu(mean_squared_shift)).alias("concept_shift"),
        (
            (F.cbrt(reduced_chi_square) - 1 + cube_root_variance)
            / F.sqrt(cube_root_variance)
        ).alias("z_score"),
    )
    has_drifted = (F.col("z_score") > config.min_z_score) & (
        F.col("concept_shift") >= config.min_shift
    )
    deduplicated_df = period_stats.drop("_length", "_period").dropDuplicates(
        [*by, "first_day", "last_day"]
    )
    return deduplicated_df.withColumn("drifted", holds(has_drifted))


def _cells(
    counts: DataFrame,
    features: Sequence[str],
    date_column: str,
    by: Sequence[str],
    config: DriftTestConfig,
) -> DataFrame:
    """Coarsen bins to suit the baseline size; add regions and ``_age`` (days past the baseline)."""
    group_window = Window.partitionBy(*by)
    first_day = F.min(date_column).over(group_window)
    last_day = F.max(date_column).over(group_window)
    baseline_days = F.least(
        F.lit(config.baseline_days), F.ceil((F.datediff(last_day, first_day) + 1) / 3)
    )
    daily_counts = counts.groupBy(*by, date_column).agg(F.sum("n").alias("n"))
    baselines = (
        daily_counts.withColumn(
            "_end", F.date_add(first_day, baseline_days.cast("int"))
        )
        .filter(F.col(date_column) < F.col("_end"))
        .groupBy(*by, "_end")
        .agg(F.sum("n").alias("n_baseline"))
    )
    bits_per_feature = F.floor(
        F.log2(F.col("n_baseline") / BASELINE_CASES_PER_CELL) / len(features)
    )
    bin_width = F.pow(2, BIN_BITS - clip(bits_per_feature, 1, BIN_BITS)).cast("int")
    region_exprs = {
        f"_region_{name}": F.floor(F.col(name) * REGIONS_PER_INPUT / 2**BIN_BITS)
        for name in features
    }
    return (
        counts.join(baselines, list(by))
        .withColumns({name: F.col(name) - F.pmod(name, bin_width) for name in features})
        .withColumns({**region_exprs, "_age": F.datediff(date_column, "_end")})
    )
