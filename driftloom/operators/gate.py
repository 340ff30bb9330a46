"""A row-level data quality gate that rejects invalid rows and reports quality warnings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.functions.conditions import first_match


@dataclass(frozen=True)
class QualityGateReport:
    """Input and accepted row counts, with any data quality warnings."""

    n_rows: int
    n_accepted: int
    warnings: Sequence[str]


@dataclass(frozen=True)
class QualityGate:
    """Validation rules that map rejection reasons to SQL conditions; the first match is reported.

    Attributes:
        max_null_share: Warn if a column's null fraction among accepted rows exceeds this value.
    """

    rejections: Mapping[str, str]
    max_null_share: float = 0.15

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass validation."""
        return df.filter(self._reason().isNull())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail validation, each with its rejection ``reason``."""
        return df.withColumn("reason", self._reason()).filter(F.isnotnull("reason"))

    def inspect(self, df: DataFrame) -> QualityGateReport:
        """Build a report in one aggregation, which unlike accumulators is exact on task retries."""
        is_valid = self._reason().isNull()
        null_count_exprs = (
            F.count_if(is_valid & F.isnull(name)) for name in df.columns
        )
        [(n_rows, n_accepted, *null_counts)] = df.agg(
            F.count("*"), F.count_if(is_valid), *null_count_exprs
        ).collect()
        warnings = [
            f"{name} is null in {n_null / n_accepted:.1%} of the accepted rows"
            for name, n_null in zip(df.columns, null_counts, strict=True)
            if n_null and n_null / n_accepted > self.max_null_share
        ]
        if n_accepted < n_rows:
            warnings.insert(0, f"{n_rows - n_accepted} of {n_rows} rows were rejected")
        return QualityGateReport(n_rows, n_accepted, warnings)

    def _reason(self) -> Column:
        return first_match(
            (condition, reason) for reason, condition in self.rejections.items()
        )
