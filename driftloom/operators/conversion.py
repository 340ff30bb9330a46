"""Column type casting, narrowing and rounding."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from driftloom.functions.conditions import first_match
from driftloom.functions.numeric import round_half_even
from driftloom.operators.aggregation import compute_statistics
from driftloom.operators.selection import columns_of_type

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
CATEGORY = "category"
# A string column is categorical if its ratio of distinct values to rows is below this threshold.
MAX_CATEGORY_SHARE = 0.5

NARROWING_SCHEMA = "column_name string, source_type string, narrow_type string"


@dataclass(frozen=True)
class TypeNarrowing:
    """A column's current type and the narrowest type that can hold its values."""

    column_name: str
    source_type: str
    narrow_type: str


def cast_columns(
    df: DataFrame, target_types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast columns; an invalid value fails the job if ``strict`` is set, or else becomes null.

    A ``category`` column is kept as a string and flagged in the column metadata, since Parquet
    dictionary-encodes such columns automatically.
    """

    def cast_column(name: str) -> Column:
        column = F.col(name)
        if target_types[name] == CATEGORY:
            return column.cast("string").alias(name, metadata={CATEGORY: True})
        return (column.cast if strict else column.try_cast)(target_types[name]).alias(
            name
        )

    return df.select(
        *(cast_column(name) if name in target_types else name for name in df.columns)
    )


def plan_narrowing(df: DataFrame) -> list[TypeNarrowing]:
    """Find the narrowest type that each column can be cast to losslessly."""
    narrowest_types = compute_statistics(
        df, {field.name: _narrowest_type(field) for field in df.schema}
    )
    return [
        TypeNarrowing(name, dtype, narrowest_types[name]) for name, dtype in df.dtypes
    ]


def round_columns(df: DataFrame, digits: int) -> DataFrame:
    """Round every floating-point column using half-even (banker's) rounding."""
    float_columns = columns_of_type(df, FloatType, DoubleType)
    return df.withColumns(
        {name: round_half_even(name, digits) for name in float_columns}
    )


def _narrowest_type(field: StructField) -> Column:
    value, cases = F.col(field.name), []
    if isinstance(field.dataType, IntegralType):
        for dtype, bits in INTEGER_BITS.items():
            in_range = value.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
            cases.append((F.count_if(~in_range) == 0, dtype))
    elif isinstance(field.dataType, DoubleType):
        cases.append((F.count_if(value.cast("float") != value) == 0, "float"))
    elif isinstance(field.dataType, StringType):
        n_distinct = F.count_distinct(value)
        cases.append(
            (
                (n_distinct == 0) | (n_distinct < MAX_CATEGORY_SHARE * F.count("*")),
                CATEGORY,
            )
        )
    return first_match(cases, field.dataType.simpleString())
