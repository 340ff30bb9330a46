"""Data quality checks for schemas, column values and daily deliveries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from numbers import Number
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloom.functions.columns import quoted
from driftloom.functions.conditions import any_of
from driftloom.functions.dates import DAY
from driftloom.operators.joins import join_null_safe
from driftloom.operators.resampling import resample

PASSED = "passed"
NOT_ALLOWED = "not_allowed"
SCHEMA_PROBLEM_SCHEMA = (
    "column_name string, problem string, expected_type string, found_type string"
)


@dataclass(frozen=True)
class SchemaProblem:
    """A schema mismatch for one column: either ``missing`` or ``wrong_type``."""

    column_name: str
    problem: str
    expected_type: str
    found_type: str | None


@dataclass(frozen=True)
class Rule:
    """A column rule that fails when a batch's fraction of invalid rows exceeds ``tolerance``."""

    column: str
    name: str
    offending: Column
    tolerance: float = 0.0

    def is_broken(self) -> Column:
        """Return an aggregate expression that is true if the batch violates this rule."""
        return F.try_divide(F.count_if(self.offending), F.count("*")) > self.tolerance


@dataclass(frozen=True)
class Constraint:
    """Constraints on a column's values. Nulls can only violate the null check.

    Attributes:
        required: If true, any null is a violation; otherwise up to ``max_null_share`` is allowed.
        minimum: The lowest valid value.
        maximum: The highest valid value.
        one_of: The allowed values, matched exactly.
    """

    required: bool = False
    max_null_share: float = 0.1
    minimum: float | None = None
    maximum: float | None = None
    one_of: Sequence[Any] | None = None

    def rules(self, column: str) -> list[Rule]:
        """Return the rules for a column, which can be evaluated even if it has the wrong type."""
        value = F.col(column)
        numeric_value = value.try_cast("double")
        if self.required:
            rules = [Rule(column, "not_nullable", value.isNull())]
        else:
            rules = [Rule(column, "null_share", value.isNull(), self.max_null_share)]
        if self.minimum is not None:
            rules.append(Rule(column, "below_min", numeric_value < self.minimum))
        if self.maximum is not None:
            rules.append(Rule(column, "above_max", numeric_value > self.maximum))
        if self.one_of is not None:
            is_numeric = all(isinstance(allowed, Number) for allowed in self.one_of)
            if is_numeric:
                is_valid = numeric_value.isin(
                    [float(allowed) for allowed in self.one_of]
                )
            else:
                is_valid = value.cast("string").isin(
                    [str(allowed) for allowed in self.one_of]
                )
            rules.append(
                Rule(
                    column, NOT_ALLOWED, value.isNotNull() & ~is_valid.eqNullSafe(True)
                )
            )
        return rules


@dataclass(frozen=True)
class ValidationResult:
    """The result of :func:`validate`."""

    schema_problems: Sequence[SchemaProblem]
    report: DataFrame

    def passed(self) -> bool:
        """Return whether the schema matches and no batch violates a rule."""
        return (
            not self.schema_problems
            and self.report.filter(F.col("rule") != PASSED).isEmpty()
        )


def check_schema(df: DataFrame, expected: Mapping[str, str]) -> list[SchemaProblem]:
    """Compare column types with ``expected`` without reading data. Extra columns are allowed."""
    actual = dict(df.dtypes)
    return [
        SchemaProblem(
            name, "wrong_type" if name in actual else "missing", dtype, actual.get(name)
        )
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]


def has_violations(constraints: Mapping[str, Constraint]) -> Column:
    """Return an aggregate expression that is true if the batch violates any rule."""
    rules = (
        rule
        for name, constraint in constraints.items()
        for rule in constraint.rules(name)
    )
    return any_of(rule.is_broken() for rule in rules)


def check_values(
    df: DataFrame, constraints: Mapping[str, Constraint], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per batch and violated rule, or a single ``passed`` row for a valid batch.

    Rows are grouped into batches by ``by``. Missing columns are skipped. ``n_bad`` counts the
    invalid rows, and ``unexpected`` lists the distinct values that are not allowed.
    """
    rules = [
        rule
        for column, constraint in constraints.items()
        if column in df.columns
        for rule in constraint.rules(column)
    ]
    n_rows = F.count("*")

    def build_result(column: str, rule: str, n_bad: Column) -> Column:
        fields = F.lit(column).alias("column_name"), F.lit(rule).alias("rule")
        return F.struct(*fields, n_bad.cast("bigint").alias("n_bad"))

    def evaluate_rule(rule: Rule) -> Column:
        return F.when(
            rule.is_broken(),
            build_result(rule.column, rule.name, F.count_if(rule.offending)),
        )

    # Append a "passed" result to every batch and keep it only if there are no violations.
    results = F.array_compact(
        F.array(*map(evaluate_rule, rules), build_result("*", PASSED, F.lit(0)))
    )
    report = (
        df.groupBy(*by)
        .agg(n_rows.alias("n_rows"), results.alias("_findings"))
        .select(
            *by, F.inline("_findings"), "n_rows", F.size("_findings").alias("_count")
        )
        .filter((F.col("rule") != PASSED) | (F.col("_count") == 1))
        .drop("_count")
    )
    return _with_unexpected_values(
        report, df, [rule for rule in rules if rule.name == NOT_ALLOWED], by
    )


def validate(
    df: DataFrame,
    schema: Mapping[str, str],
    constraints: Mapping[str, Constraint],
    by: Sequence[str] = (),
) -> ValidationResult:
    """Validate the schema, then the values of the constrained columns that are present."""
    return ValidationResult(check_schema(df, schema), check_values(df, constraints, by))


def delivery_alerts(
    df: DataFrame,
    source: str,
    day: str,
    columns: Sequence[str],
    as_of: date,
    min_volume_share: float = 0.5,
    max_null_rate: float = 0.1,
    max_age_days: int = 1,
) -> DataFrame:
    """Return a row for each ``alert`` on daily deliveries, with ``observed`` and ``threshold``.

    ``LOW_VOLUME`` flags days, including empty ones, below ``min_volume_share`` of the source's
    median daily row count. ``HIGH_NULL_RATE`` flags days whose null rate across ``columns`` exceeds
    ``max_null_rate``. ``STALE_DATA`` flags a source's latest day if it is more than
    ``max_age_days`` before ``as_of``.
    """
    null_count_sql = " + ".join(f"count(*) - count({quoted(name)})" for name in columns)
    metrics = {
        "_rows": F.count("*"),
        "_null_rate": F.expr(f"({null_count_sql}) / ({len(columns)} * count(*))"),
    }
    daily_df = resample(df, day, DAY, day, metrics, [source], zero_when_empty=["_rows"])
    source_window = Window.partitionBy(source)
    is_latest = F.col(day) == F.max(day).over(source_window)
    daily_df = daily_df.withColumns(
        {
            "_floor": min_volume_share * F.median("_rows").over(source_window),
            "_age": F.when(is_latest, F.datediff(F.lit(as_of), day)),
        }
    )

    def build_alert(
        name: str, condition: Column, observed: str, threshold: Column | float
    ) -> Column:
        values = F.col(observed).cast("double"), F.lit(threshold).cast("double")
        fields = zip((F.lit(name), *values), ("alert", "observed", "threshold"))
        return F.when(
            condition, F.struct(*(value.alias(label) for value, label in fields))
        )

    alerts = F.array(
        build_alert(
            "LOW_VOLUME", F.col("_rows") < F.col("_floor"), "_rows", F.col("_floor")
        ),
        build_alert(
            "HIGH_NULL_RATE",
            F.col("_null_rate") > max_null_rate,
            "_null_rate",
            max_null_rate,
        ),
        build_alert("STALE_DATA", F.col("_age") > max_age_days, "_age", max_age_days),
    )
    return daily_df.select(source, day, F.inline(F.array_compact(alerts)))


def _with_unexpected_values(
    report: DataFrame, df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    """Add the invalid values to the report, deduplicating across tasks before collecting them."""
    empty_array = F.array().cast("array<string>")
    if not rules:
        return report.withColumn("unexpected", empty_array)
    stack_args = [
        expr
        for rule in rules
        for expr in (
            F.lit(rule.column),
            F.when(rule.offending, F.col(rule.column).cast("string")),
        )
    ]
    unexpected_df = (
        df.select(
            *by, F.stack(F.lit(len(rules)), *stack_args).alias("column_name", "_value")
        )
        .filter(F.isnotnull("_value"))
        .distinct()
        .groupBy(*by, "column_name", F.lit(NOT_ALLOWED).alias("rule"))
        .agg(F.sort_array(F.collect_list("_value")).alias("unexpected"))
    )
    joined_df = join_null_safe(
        report, unexpected_df, [*by, "column_name", "rule"], "left"
    )
    return joined_df.withColumn("unexpected", F.coalesce("unexpected", empty_array))
