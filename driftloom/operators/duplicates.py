"""Key-based deduplication and duplicate detection. To drop exact duplicates, use ``distinct``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.operators.ordering import Running
from driftloom.operators.windows import cumulative


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key with all its columns; null is treated as a regular key value."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key with all its columns; null is treated as a regular key value."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def repeated_rows(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """Return rows that duplicate an earlier row's key, based on the unique ``sequence`` column.

    ``occurrence`` is the 1-based row number per key; ``first_<sequence>`` identifies the first row.
    ``exact_copy`` is true if an earlier row matches on every column except ``sequence``.
    """
    running_aggregates = {
        "occurrence": Running("sum", F.lit(1)),
        f"first_{sequence}": Running("min", sequence),
    }
    numbered = cumulative(
        df.select(sequence, *keys), running_aggregates, [sequence], keys
    )
    duplicates = numbered.filter("occurrence > 1")
    data_columns = [name for name in df.columns if name != sequence]
    originals = (
        df.groupBy(*data_columns)
        .agg(F.min(sequence).alias("_original"))
        .select("_original")
    )
    joined = duplicates.join(originals, F.col(sequence) == F.col("_original"), "left")
    return joined.withColumn("exact_copy", F.isnull("_original")).drop("_original")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate by aggregation, so each task shuffles one row per key, even for skewed keys."""
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        aggregate(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
