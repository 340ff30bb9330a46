"""Binning with fixed, quantile or equal-width edges, and histograms."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName, as_column, quoted
from driftloom.functions.conditions import first_match
from driftloom.operators.aggregation import compute_statistics
from driftloom.operators.quantiles import Quantile


def cut(
    column: ColumnOrName,
    edges: Sequence[float | None],
    labels: Sequence[Any] | None = None,
    include_lowest: bool = False,
) -> Column:
    """Assign values to right-closed bins, labelled by zero-based index by default.

    Out-of-range values map to null, as does the lowest edge unless ``include_lowest`` is set.
    Duplicate edges produce an empty bin.
    """
    value = as_column(column)
    labels = range(len(edges) - 1) if labels is None else labels
    is_below_range = value < edges[0] if include_lowest else value <= edges[0]
    cases = [
        (value <= edge, label) for edge, label in zip(edges[1:], labels, strict=True)
    ]
    return first_match([(is_below_range, None), *cases])


def quantile_edges(
    df: DataFrame, bins: Mapping[str, int]
) -> dict[str, list[float | None]]:
    """Return exact equal-frequency bin edges for each column, including both endpoints.

    Pass them to :func:`cut` with ``include_lowest``. An empty or all-null column has null edges.
    """
    quantiles = {
        (name, k): Quantile(name, k / n_bins)
        for name, n_bins in bins.items()
        for k in range(n_bins + 1)
    }
    edges = compute_statistics(df, quantiles)
    return {
        name: [edges[name, k] for k in range(n_bins + 1)]
        for name, n_bins in bins.items()
    }


def quantile_labels(bins: int) -> list[str]:
    """Return quantile bin labels, starting at ``Q1`` for the lowest bin."""
    return [f"Q{number}" for number in range(1, bins + 1)]


def bin_counts(column: str, edges: Sequence[float]) -> Column:
    """Return an aggregate expression for the array of counts per left-closed bin.

    The last bin includes its upper edge, and out-of-range values are ignored. The expression
    supports map-side partial aggregation and also works on streaming DataFrames.
    """
    operators = [">="] * (len(edges) - 1) + [">"]
    tail_counts = [
        f"count_if({quoted(column)} {op} double('{edge!r}'))"
        for op, edge in zip(operators, edges)
    ]
    counts_sql = ", ".join(
        f"{lower} - {upper}" for lower, upper in pairwise(tail_counts)
    )
    return F.expr(f"CAST(array({counts_sql}) AS array<bigint>)")


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count each column's values in equal-width bins from its minimum to its maximum.

    Returns ``feature``, ``bin_no``, ``lower_edge``, ``upper_edge`` and ``n``, including empty bins.
    A constant column uses a range of width 1; an empty or all-null column produces no rows.
    """
    ranges = compute_statistics(
        df, {name: F.array(F.min(name), F.max(name)) for name in columns}
    )

    def build_histogram(name: str) -> Column:
        edges = _equal_width_edges(*ranges[name], bins)
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(edges).cast("array<double>").alias("edges"),
            bin_counts(name, edges).alias("counts"),
        )

    histograms = df.agg(F.array(*map(build_histogram, columns)).alias("_all")).select(
        F.inline("_all")
    )
    return histograms.selectExpr("*", "posexplode(counts) AS (bin_no, n)").selectExpr(
        "feature",
        "bin_no",
        "edges[bin_no] AS lower_edge",
        "edges[bin_no + 1] AS upper_edge",
        "n",
    )


def _equal_width_edges(low: float | None, high: float | None, bins: int) -> list[float]:
    if low is None:
        return []
    padding = 0.5 if low == high else 0.0
    low, high = float(low) - padding, float(high) + padding
    return [*(low + k * ((high - low) / bins) for k in range(bins)), high]
