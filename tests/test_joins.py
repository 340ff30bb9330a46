from itertools import product

import pytest
from pyspark.sql import functions as F

from driftloom.operators import joins
from driftloom.operators.integrity import join_cardinality, find_orphan_keys
from driftloom.session import TASK_ROWS_SETTING
from tests.helpers import assert_rows, get_physical_plan

MATCHED_ROWS = [(1, "a", "p", "both"), (1, "a", "q", "both"), (None, "c", "s", "both")]
LEFT_ONLY = (2, "b", None, "left_only")
RIGHT_ONLY = (3, None, "r", "right_only")


@pytest.fixture
def left(table):
    return table("k int, v string", [(1, "a"), (2, "b"), (None, "c")])


@pytest.fixture
def right(table):
    return table("k int, v string", [(1, "p"), (1, "q"), (3, "r"), (None, "s")])


@pytest.mark.parametrize(
    ("how", "skewed", "unmatched"),
    [
        ("inner", None, []),
        ("left", None, [LEFT_ONLY]),
        ("right", None, [RIGHT_ONLY]),
        ("full", None, [LEFT_ONLY, RIGHT_ONLY]),
        ("full", "left", [LEFT_ONLY, RIGHT_ONLY]),
        ("full", "right", [LEFT_ONLY, RIGHT_ONLY]),
    ],
)
def test_merge_keeps_unmatched_rows_by_join_type(left, right, how, skewed, unmatched):
    merged_df = joins.merge(left, right, ["k"], how, indicator="kind", skewed=skewed)
    assert merged_df.columns == ["k", "v_x", "v_y", "kind"]
    assert_rows(merged_df, MATCHED_ROWS + unmatched)


def test_merge_with_different_key_names_and_null_matching_disabled(left, right):
    merged_df = joins.merge(
        left, right.toDF("id", "k"), ["k"], right_on=["id"], nulls_match=False
    )
    assert merged_df.columns == ["k", "v", "id", "k_y"]
    assert_rows(merged_df, [(1, "a", 1, "p"), (1, "a", 1, "q")])


def test_full_join_on_hot_key_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    calls = spark.range(60_000).selectExpr(
        "id AS call", "IF(id % 10 > 0, 0, id) AS user"
    )
    users = spark.range(100).toDF("user")
    merged_df = joins.merge(
        users, calls, ["user"], "full", nulls_match=False, skewed="right"
    )
    assert len(merged_df.collect()) == 60_090
    assert "skew=true" in get_physical_plan(merged_df)


def test_flag_matches_does_not_duplicate_rows(left, right):
    flagged_df = joins.flag_matches(left, right, ["k"], "known")
    assert_rows(flagged_df, [(1, "a", True), (2, "b", False), (None, "c", False)])


def test_union_resolves_columns_by_name_and_widens_types(table):
    sources = {
        "old": table("x int, y int", [(1, 2)]),
        "new": table("z string, x double", [("z", 0.5)]),
    }
    assert_rows(
        joins.union_with_source_label(sources, "part"),
        [("old", 1.0, 2, None), ("new", 0.5, None, "z")],
    )


def test_many_to_many_join_splits_hot_key_across_partitions(spark, configure):
    configure({TASK_ROWS_SETTING: 400})
    left_df = spark.range(205).selectExpr("greatest(id - 199, 0) AS k", "id AS a")
    joined_df = joins.join_many_to_many(left_df, left_df.toDF("k", "b"), ["k"])
    hot_key_rows = [(0, a, b) for a, b in product(range(200), repeat=2)]
    assert_rows(joined_df, hot_key_rows + [(k, 199 + k, 199 + k) for k in range(1, 6)])
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < len(hot_key_rows) / 4


@pytest.mark.parametrize("list_length", [1000, 2])
def test_cross_join_members_returns_cartesian_product(spark, monkeypatch, list_length):
    monkeypatch.setattr(joins, "MEMBERS_PER_LIST", list_length)
    joined_df = joins.cross_join_members(spark.range(3), spark.range(7).toDF("member"))
    assert_rows(joined_df, product(range(3), range(7)))


def test_reports_join_cardinality_and_orphan_keys(left, right):
    assert_rows(join_cardinality(left, right, ["k"]), [(1, 2, "1:many", 3, 1, 1)])
    assert_rows(find_orphan_keys(right, "k", left.toDF("id", "v"), "id"), [(3, 1)])
