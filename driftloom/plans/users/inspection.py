"""Inspection of the user table with position- and label-based selection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.operators.ordering import Ordering
from driftloom.operators.positions import (
    POSITION,
    Selector,
    at_positions,
    apply_selectors,
    in_slice,
    with_position,
)
from driftloom.operators.selection import columns_between
from driftloom.sources.tables import read_table

INDEX_COLUMN = "user_id"
INSPECTED_COLUMNS = ("age", "score", "tier", "active", "purchases")


@job
def user_table_inspection(
    spark: SparkSession,
    data_dir: str,
    condition: str = "score > 70",
    selectors: Mapping[str, Selector] | None = None,
) -> DataFrame:
    """Preview the user table: head, tail, selected rows, slices, cells and ``condition`` matches.

    Rows are numbered by ascending user ID. Pass ``selectors`` to override the default selections.
    """
    profiles = read_table(spark, data_dir, "user_profiles").select(
        INDEX_COLUMN, *INSPECTED_COLUMNS
    )
    users = with_position(
        profiles.distinct(), Ordering.measure(profiles, [INDEX_COLUMN])
    )
    selectors = selectors or {
        "head": Selector(in_slice(stop=2)),
        "tail": Selector(in_slice(-2)),
        "listed": Selector(at_positions([0, 2, 4]), [0, 1]),
        "corner": Selector(in_slice(-5), slice(3)),
        "label_block": Selector(
            F.col(INDEX_COLUMN).between(3, 6), columns_between(users, "age", "score")
        ),
        "label_cell": Selector(F.col(INDEX_COLUMN) == 1, ["score"]),
        "position_cell": Selector(at_positions([0]), [1]),
        "where": Selector(condition, ["score"]),
    }
    return apply_selectors(
        users, selectors, [INDEX_COLUMN, POSITION], INSPECTED_COLUMNS
    )
