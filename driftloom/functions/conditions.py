"""Null-safe predicates and conditional expressions: a null condition is treated as false."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName, as_column

Condition = Column | str


def as_condition(condition: Condition) -> Column:
    """Convert a Spark SQL predicate string to a Column; return an existing Column unchanged."""
    return F.expr(condition) if isinstance(condition, str) else condition


def holds(condition: Condition) -> Column:
    """Evaluate the condition with null treated as false, so ``~holds(...)`` is true for null."""
    return as_condition(condition).eqNullSafe(True)


def flag(condition: Condition) -> Column:
    """Return 1 where the condition is true, else 0."""
    return holds(condition).cast("int")


def any_of(conditions: Iterable[Condition]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, map(as_condition, conditions), F.lit(False))


def first_match(cases: Iterable[tuple[Condition, Any]], default: Any = None) -> Column:
    """Return the value of the first case whose condition is true, else ``default``."""
    case_expr = None
    for condition, value in cases:
        when = F.when if case_expr is None else case_expr.when
        case_expr = when(as_condition(condition), value)
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def lookup(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in a small mapping, returning ``default`` for null or unmapped keys.

    Pass the column itself as ``default`` to replace aliases and leave other values unchanged.
    """
    if not mapping:
        return F.lit(default)
    map_expr = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(map_expr[as_column(column)], F.lit(default))


def matching_condition_names(conditions: Mapping[str, Condition]) -> Column:
    """Return an array of the names of all true conditions, in input order."""
    names = (
        F.when(as_condition(condition), name) for name, condition in conditions.items()
    )
    return F.array_compact(F.array(*names))
