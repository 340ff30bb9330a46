"""Ways of naming a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return the column of that name, or the given expression itself."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Return a column name in the form that SQL text needs."""
    return "`" + name.replace("`", "``") + "`"
