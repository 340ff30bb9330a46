"""Parse and validate delivered CSV and other delimited files. Multiline fields are unsupported."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.functions.conditions import first_match, lookup
from driftloom.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_decimal,
    parse_integer,
)
from driftloom.sources.deliveries import content_lines

# From narrowest to widest: each type can hold all values of those before it.
INFERRED_TYPES = ("bigint", "double", "string")


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    Attributes:
        separator: Single-character field delimiter, treated as literal inside double quotes.
        skip_lines: Number of leading lines to skip.
        names: Ordered column names, for files without a header line.
        null_tokens: Field values to read as null, matched exactly.
    """

    separator: str = ","
    skip_lines: int = 0
    names: Sequence[str] | None = None
    null_tokens: Sequence[str] = ("", "NA", "N/A", "null")

    def fields(self, line: Column) -> Column:
        """Split a line into unquoted fields; an unclosed quote extends to the end of the line."""
        separator = re.escape(self.separator)
        pattern = f'{separator}((?:"[^"]*+"?|[^"{separator}]++)*+)'
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(self.separator), line), F.lit(pattern)
        )
        split_fields = F.split(line, separator)
        return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
            split_fields
        )


def parse_delimited(
    files: DataFrame,
    column_types: Mapping[str, str],
    dialect: Dialect = Dialect(),
    limit: int | None = None,
    keep: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse each file into records, numbered from 1 and cast to ``column_types``.

    Missing columns and values that cannot be cast are null. ``problem`` is ``open_quote`` or
    ``field_count`` for a malformed line. ``limit`` restricts parsing to the first records of each
    file.
    """
    records = _records(files, list(column_types), dialect, keep, limit).filter(
        F.isnotnull("text")
    )
    n_quotes = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    error_cases = [
        (n_quotes % 2 == 1, "open_quote"),
        (F.size("_fields") != F.col("_width"), "field_count"),
    ]
    return records.select(
        *keep,
        "record_no",
        *(
            _cast_field(_extract_field(index, dialect), data_type).alias(name)
            for index, (name, data_type) in enumerate(column_types.items())
        ),
        first_match(error_cases).alias("problem"),
        "text",
    )


def check_delimited_schema(
    files: DataFrame,
    expected_types: Mapping[str, str],
    dialect: Dialect = Dialect(),
    keep: Sequence[str] = ("file_id", "file_name"),
) -> DataFrame:
    """Return schema violations (``missing`` or ``wrong_type``), one row per file and column.

    A column's inferred type is the narrowest that holds all its values, ignoring lines with the
    wrong field count. A column with no non-null values passes the type check.
    """
    records = _records(files, list(expected_types), dialect, keep)
    field_count_matches = F.size("_fields") == F.col("_width")

    def check_column(index: int, name: str) -> Column:
        value = F.when(field_count_matches, _extract_field(index, dialect))
        type_checks = (
            value.rlike(INTEGER_PATTERN),
            value.rlike(DECIMAL_PATTERN),
            value.isNotNull(),
        )
        widest_rank = F.max(
            first_match((check, rank) for rank, check in enumerate(type_checks))
        )
        inferred_type = F.get(F.lit(list(INFERRED_TYPES)), widest_rank)
        error_cases = [
            (F.count(f"_at_{index}") == 0, "missing"),
            (inferred_type != expected_types[name], "wrong_type"),
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            first_match(error_cases).alias("problem"),
            F.lit(expected_types[name]).alias("expected_type"),
            inferred_type.alias("found_type"),
        )

    checks = F.array(
        *(check_column(index, name) for index, name in enumerate(expected_types))
    )
    file_results = records.groupBy(*keep).agg(checks.alias("_findings"))
    return file_results.select(*keep, F.inline("_findings")).filter(
        F.isnotnull("problem")
    )


def _records(
    files: DataFrame,
    column_names: Sequence[str],
    dialect: Dialect,
    keep: Sequence[str],
    limit: int | None = None,
) -> DataFrame:
    """Return one row per data line, or a single row with null ``text`` for a file with none.

    The header is parsed once per file to get its field count (``_width``) and the position
    (``_at_<index>``) of each requested column.
    """
    lines = F.col("_lines")
    has_header = dialect.names is None
    header = (
        dialect.fields(F.get(lines, 0)) if has_header else F.lit(list(dialect.names))
    )
    body = F.slice(
        lines, 2 if has_header else 1, F.size(lines) if limit is None else limit
    )
    positions = [
        F.nullifzero(F.array_position("_header", name))
        .cast("int")
        .alias(f"_at_{index}")
        for index, name in enumerate(column_names)
    ]
    return (
        files.select(*keep, content_lines(dialect.skip_lines).alias("_lines"))
        .select(*keep, header.alias("_header"), body.alias("_body"))
        .select(*keep, F.size("_header").alias("_width"), *positions, "_body")
        .select("*", F.posexplode_outer("_body").alias("_index", "text"))
        .withColumn("record_no", F.col("_index").cast("bigint") + 1)
        .withColumn("_fields", dialect.fields(F.col("text")))
    )


def _extract_field(index: int, dialect: Dialect) -> Column:
    text = F.try_element_at("_fields", f"_at_{index}")
    return F.when(~text.isin(list(dialect.null_tokens)), text)


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return parse_integer(text, data_type)
    if data_type in ("float", "double"):
        return parse_decimal(text, data_type)
    if data_type == "boolean":
        return lookup(text, {"1": True, "0": False})
    return text.try_cast(data_type)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
