"""Scalers and imputers that are fitted once and can then be applied to any table or stream."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.functions.aggregates import population_std, sample_std
from driftloom.functions.numeric import ratio
from driftloom.operators.aggregation import Aggregate
from driftloom.operators.missing import fill_missing
from driftloom.operators.profiling import summarize_columns
from driftloom.operators.quantiles import Quantile, median

Method = Literal["minmax", "standard", "standard_population", "robust"]

SCALER_STATS = ("center", "low", "high")
SCALER_SCHEMA = (
    "column string, method string, center double, spread double, fill double"
)


@dataclass(frozen=True)
class Scaler:
    """The transform ``(x - center) / spread`` for one column, imputing nulls with ``fill``."""

    column: str
    method: Method
    center: float | None
    spread: float | None
    fill: float | None = None

    def scaled(self) -> Column:
        """Return the scaled column, which is null if the spread is 0 or undefined."""
        value = F.col(self.column).cast("double")
        if self.fill is not None:
            value = F.coalesce(value, F.lit(self.fill))
        return ratio(value - self.center, F.lit(self.spread))


def fit_scalers(
    df: DataFrame,
    columns: Sequence[str],
    methods: Sequence[Method],
    fill: Mapping[str, float | None] | None = None,
) -> list[Scaler]:
    """Fit every method to every column in one aggregation, after filling nulls from ``fill``."""
    fill = fill or {}
    aggregates = {
        f"{method}_{name}": aggregate
        for method in methods
        for name, aggregate in _scaler_aggregates(method).items()
    }
    summary_df = summarize_columns(fill_missing(df, fill), columns, aggregates)
    stats_by_column = {row.column_name: row for row in summary_df.collect()}

    def build_scaler(column: str, method: Method) -> Scaler:
        center, low, high = (
            stats_by_column[column][f"{method}_{name}"] for name in SCALER_STATS
        )
        spread = None if high is None else high - low
        return Scaler(column, method, center, spread, fill.get(column))

    return [build_scaler(column, method) for column in columns for method in methods]


def _scaler_aggregates(method: Method) -> dict[str, Aggregate]:
    """Return the aggregates for a method's center and the lower and upper bounds of its spread."""
    match method:
        case "minmax":
            stats = F.min("value"), F.min("value"), F.max("value")
        case "standard":
            stats = F.avg("value"), F.lit(0.0), sample_std("value")
        case "standard_population":
            stats = F.avg("value"), F.lit(0.0), population_std("value")
        case "robust":
            stats = median("value"), Quantile("value", 0.25), Quantile("value", 0.75)
        case _:
            raise ValueError(f"unknown scaling method {method!r}")
    return dict(zip(SCALER_STATS, stats, strict=True))
