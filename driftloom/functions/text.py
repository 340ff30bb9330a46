"""Text normalization and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def strip(column: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def normalize(column: ColumnOrName) -> Column:
    """Trim and lowercase text so that variants of the same value compare equal."""
    return F.lower(strip(column))


def parse_integer(column: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign; return null on invalid input or overflow."""
    text = as_column(column)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(column: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a plain decimal number; return null on invalid input or overflow."""
    text = as_column(column)
    number = text.try_cast(data_type)
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_money(column: ColumnOrName) -> Column:
    """Parse a currency amount such as ``$41,620`` or ``-$5.50``; return null on invalid input."""
    return parse_decimal(strip(F.translate(column, "$,", "")))
