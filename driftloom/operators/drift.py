"""Metrics for distribution drift relative to a baseline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloom.functions.aggregates import population_std, total
from driftloom.functions.columns import ColumnOrName, as_column
from driftloom.functions.conditions import holds
from driftloom.functions.numeric import floor_divide, magnitude_bin, ratio
from driftloom.operators.aggregation import compute_statistics, summarize
from driftloom.operators.binning import bin_counts, quantile_edges
from driftloom.operators.census import DECILES, OrderStatistics
from driftloom.operators.ordering import Ordering, Running
from driftloom.operators.pivoting import unpivot_features
from driftloom.operators.selection import filter_not_null
from driftloom.scratch import checkpoint, materialize
from driftloom.session import get_max_task_rows

# Conventional population stability index (PSI) thresholds, and a smoothing term added to every
# bin's proportion to avoid log(0) for empty bins.
PSI_WARNING = 0.1
PSI_DRIFT = 0.2
PSI_EPSILON = 1e-6

BIN_PROFILE_SCHEMA = (
    "feature string, n bigint, edges array<double>, shares array<double>"
)
RANKS_PER_BUCKET = 256

# In the two-sample KS statistic, _a counts baseline values and _b counts current values.
_CUMULATIVE_COUNTS = {
    "_a_so_far": Running("sum", "_a"),
    "_b_so_far": Running("sum", "_b"),
}
_SAMPLE_SIZES = {
    "n_baseline": Running("sum", "_a", "all"),
    "n_current": Running("sum", "_b", "all"),
}


@dataclass(frozen=True)
class BinProfile:
    """Bin edges and proportions of a feature's ``n`` baseline values, used to compute PSI."""

    feature: str
    n: int
    edges: Sequence[float]
    shares: Sequence[float]

    @classmethod
    def of(cls, feature: str, order_stats: OrderStatistics) -> "BinProfile":
        """Build a profile from precomputed order statistics without rescanning the baseline."""
        edges = sorted(
            {order_stats.quantile(fraction) for fraction in DECILES} - {None}
        )
        cumulative_counts = [*map(order_stats.count_below, edges[:-1]), order_stats.n]
        shares = [
            (high - low) / order_stats.n for low, high in pairwise(cumulative_counts)
        ]
        return cls(feature, order_stats.n, edges, shares)

    def stability_index(self) -> Column:
        """Return the PSI aggregate for a group against the baseline; null if either is empty."""
        if self.n == 0:
            return F.lit(None).cast("double")
        n_values = F.count(self.feature)

        def psi_term(count: Column, baseline: Column) -> Column:
            current = ratio(count, n_values) + PSI_EPSILON
            return (current - baseline) * F.ln(current / baseline)

        baseline = F.lit([share + PSI_EPSILON for share in self.shares]).cast(
            "array<double>"
        )
        terms = F.zip_with(bin_counts(self.feature, self.edges), baseline, psi_term)
        return F.when(
            n_values > 0, F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        )


def fit_bin_profiles(
    baseline: DataFrame, features: Sequence[str], bins: int = 10
) -> list[BinProfile]:
    """Bin each feature at its distinct baseline quantiles and record each bin's proportion."""
    quantiles = quantile_edges(baseline, dict.fromkeys(features, bins))
    edges = {name: sorted(set(quantiles[name]) - {None}) for name in features}
    feature_stats = compute_statistics(
        baseline,
        {
            name: F.struct(F.count(name), bin_counts(name, edges[name]))
            for name in features
        },
    )
    return [
        BinProfile(name, n, edges[name], [count / n for count in counts])
        for name, (n, counts) in feature_stats.items()
    ]


def stability_status(psi: ColumnOrName) -> Column:
    """Classify a PSI value as ``OK``, ``WARNING`` or ``DRIFT``."""
    psi = as_column(psi)
    return (
        F.when(psi < PSI_WARNING, "OK")
        .when(psi < PSI_DRIFT, "WARNING")
        .when(psi.isNotNull(), "DRIFT")
    )


def population_stability(
    df: DataFrame, profiles: Sequence[BinProfile], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_values``, ``psi`` and ``status`` per group and ``feature``.

    All groups and features are counted in one aggregation, so ``df`` may be a streaming DataFrame.
    Values outside the baseline's range fall in no bin but still count in the denominator.
    """
    feature_structs = [
        F.struct(
            F.lit(profile.feature).alias("feature"),
            F.count(profile.feature).alias("n_values"),
            profile.stability_index().alias("psi"),
        )
        for profile in profiles
    ]
    aggregated = summarize(
        df, by, {"n_rows": F.count("*"), "_features": F.array(*feature_structs)}
    )
    exploded = aggregated.select(*by, "n_rows", F.inline("_features"))
    return exploded.withColumn("status", stability_status("psi"))


def ks_statistic(
    df: DataFrame, features: Sequence[str], is_baseline: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact two-sample Kolmogorov-Smirnov statistic ``ks`` per group and ``feature``.

    ``is_baseline`` separates the two samples. Groups missing either sample are omitted. A
    histogram first prunes the bins that cannot contain the maximum CDF difference, so only
    values in the remaining bins are shuffled and ranked.
    """
    group_keys = [*by, "feature"]
    bin_keys = [*by, "feature", "_bin"]
    values = unpivot_features(
        df.withColumn("_old", holds(is_baseline)), features, [*by, "_old"]
    )
    values = values.withColumn("_bin", magnitude_bin("value"))
    bins = materialize(_filter_candidate_bins(values, group_keys))
    candidates = values.join(bins, bin_keys)

    is_skewed = F.col("_rows") > get_max_task_rows(df.sparkSession)
    n_skewed_rows = compute_statistics(
        bins.filter(is_skewed), {"rows": total("_rows")}
    )["rows"]
    ordering = Ordering.measure(
        candidates.filter(is_skewed), ["value"], bin_keys, n_skewed_rows
    )
    ranked = ordering.running(
        _count_by_sample(candidates, [*bins.columns, "value"]), _CUMULATIVE_COUNTS
    )
    cdf_diff = F.abs(_cdf_difference("_a_below + _a_so_far", "_b_below + _b_so_far"))
    return ranked.groupBy(*group_keys, *_SAMPLE_SIZES).agg(F.max(cdf_diff).alias("ks"))


def interpolated_ks_statistic(
    df: DataFrame, column: str, group: str, baseline: str
) -> DataFrame:
    """Return each group's maximum CDF difference ``ks``, evaluated at the baseline group's values.

    A group's CDF is linearly interpolated between its values. Evaluating it at every baseline
    value would require a cross join of groups and baseline values. However, the CDF rises by only
    1/m between consecutive values in a group of size m, so the baseline ranks at an interval's
    endpoints bound its maximum difference to within 1/m. Only intervals that could contain the
    group's maximum are joined to the baseline values inside them.
    """
    baseline_points, intervals = _rank_against_baseline(df, column, group, baseline)
    n, m, k, start, end = map(F.col, ("_n", "_m", "_k", "_rank", "_next._rank"))
    upper_bound = F.when(
        end > start, F.greatest(end / n - k / m, (k + 1) / m - (start + 1) / n)
    )
    tail_diff = F.greatest(F.min(start / n), F.min(1 - (start + 1) / n))
    bounds = checkpoint(
        intervals.groupBy(group).agg(
            # Use twice the required 1/m margin to allow for rounding error.
            F.max(upper_bound - 2 / m).alias("_floor"),
            tail_diff.alias("_gap"),
        )
    )

    buckets = F.sequence(
        floor_divide(start, RANKS_PER_BUCKET), floor_divide(end, RANKS_PER_BUCKET)
    )
    candidates = (
        intervals.join(bounds, group)
        .filter(upper_bound >= F.col("_floor"))
        .withColumn("_page", F.explode(buckets))
        .join(
            baseline_points.withColumn(
                "_page", floor_divide("_last", RANKS_PER_BUCKET)
            ),
            "_page",
        )
        .filter((F.col("_last") > start) & (F.col("_last") <= end))
    )
    group_cdf = (k + F.expr("(_x - value) / (_next.value - value)")) / m
    cdf_diff = F.greatest(
        F.col("_last") / n - group_cdf, group_cdf - F.col("_first") / n
    )
    diffs = candidates.select(group, cdf_diff.alias("_gap")).unionByName(
        bounds.drop("_floor")
    )
    return diffs.groupBy(group).agg(F.max("_gap").alias("ks"))


def compute_mean_shift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each group's mean shift in baseline standard deviations, with an ``alert`` flag."""

    def build_aggregates(prefix: str) -> Mapping[str, Column]:
        return {
            f"{prefix}_mean": F.avg("value"),
            f"{prefix}_std": population_std("value"),
        }

    baseline_stats = summarize(
        unpivot_features(baseline, features), ["feature"], build_aggregates("baseline")
    )
    current_stats = summarize(
        unpivot_features(current, features, by),
        [*by, "feature"],
        build_aggregates("current"),
    )
    shift = ratio(F.abs(F.col("current_mean") - F.col("baseline_mean")), "baseline_std")
    # Safe to broadcast: the baseline statistics have only one row per feature.
    return current_stats.join(F.broadcast(baseline_stats), "feature", "left").select(
        *by,
        "feature",
        "baseline_mean",
        "baseline_std",
        "current_mean",
        "current_std",
        shift.alias("shift"),
        holds(shift > threshold).alias("alert"),
    )


def _count_by_sample(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return summarize(
        values, by, {"_a": F.count_if("_old"), "_b": F.count_if(~F.col("_old"))}
    )


def _cdf_difference(baseline_count: str, current_count: str) -> Column:
    """Return the baseline CDF minus the current CDF, given cumulative counts as SQL expressions."""
    return F.expr(
        f"try_divide({baseline_count}, n_baseline) - try_divide({current_count}, n_current)"
    )


def _filter_candidate_bins(values: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Keep bins where the CDF difference could reach the maximum seen at any bin's upper edge."""
    counts = _count_by_sample(values, [*group_keys, "_bin"])
    # The range of doubles bounds the number of bins, so range partitioning is unnecessary.
    bins = Ordering(["_bin"], group_keys).running(
        counts, _CUMULATIVE_COUNTS | _SAMPLE_SIZES
    )
    bins = bins.selectExpr(
        "*", "_a_so_far - _a AS _a_below", "_b_so_far - _b AS _b_below"
    )
    max_edge_diff = F.max(F.abs(_cdf_difference("_a_so_far", "_b_so_far"))).over(
        Window.partitionBy(*group_keys)
    )
    upper_bound = F.greatest(
        _cdf_difference("_a_so_far", "_b_below"),
        -_cdf_difference("_a_below", "_b_so_far"),
    )
    return (
        bins.withColumns(
            {"_open": upper_bound >= max_edge_diff, "_rows": F.expr("_a + _b")}
        )
        .filter("_open")
        .select(*group_keys, "_bin", *_SAMPLE_SIZES, "_a_below", "_b_below", "_rows")
    )


def _rank_against_baseline(
    df: DataFrame, column: str, group: str, baseline: str
) -> tuple[DataFrame, DataFrame]:
    """Rank all distinct values against the baseline's ``_n`` values in one ordered pass.

    Returns the baseline points ``_x`` with their ``_first`` and ``_last`` ranks, and the other
    groups' values, each with the count of smaller baseline values (``_rank``), its rank within
    its group (``_k`` out of ``_m``), and the group's ``_next`` value.
    """
    values = filter_not_null(df, [group, column]).select(
        group, F.col(column).alias("value"), (F.col(group) == baseline).alias("_old")
    )
    n_values = values.count()
    counts = values.groupBy(*values.columns).agg(F.count("*").alias("_count"))
    baseline_count = F.when(F.col("_old"), F.col("_count")).otherwise(0)
    global_ordering = Ordering.measure(
        values, ["value", "_old", group], n_rows=n_values
    )
    ranks = {
        "_rank": Running("sum", baseline_count),
        "_n": Running("sum", baseline_count, "all"),
    }
    ranked = checkpoint(global_ordering.running(counts, ranks))

    baseline_points = ranked.filter("_old").selectExpr(
        "value AS _x", "_rank - _count + 1 AS _first", "_rank AS _last"
    )
    non_baseline = ranked.filter("NOT _old AND _n > 0")
    intervals = Ordering.measure(non_baseline, ["value"], [group], n_values).running(
        non_baseline,
        {
            "_k": Running("sum", "_count"),
            "_m": Running("sum", "_count", "all"),
            "_next": Running("nearest", F.struct("value", "_rank"), "after"),
        },
    )
    return baseline_points, checkpoint(intervals)
