from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from driftloom.operators import selection
from driftloom.operators.positions import split_at_random
from tests.helpers import assert_rows, get_physical_plan, collect_rows, collect_values

SCHEMA = "name string, age int, score double, tier string"
USERS = [("ann", 30, 9.0, "gold"), ("bo", None, 7.0, None), ("cy", 20, 9.0, "gold")]


def test_selects_columns_by_type_and_range(table):
    users = table(SCHEMA, USERS)
    assert selection.columns_of_type(users, NumericType) == ["age", "score"]
    assert selection.columns_between(users, "age", "tier") == ["age", "score", "tier"]


def test_selects_rows_by_label(table):
    users = table(SCHEMA, USERS)
    assert_rows(
        selection.rows_with_labels(users, "name", ["cy", "zed"], ["age"]), [(20,)]
    )
    in_range_df = selection.rows_in_label_range(users, "name", "bo", "cy", ["name"])
    assert_rows(in_range_df, [("bo",), ("cy",)])


def test_emits_one_row_per_matching_condition(table):
    conditions = {"gold": "tier = 'gold'", "older": F.col("age") > 25}
    users = table(SCHEMA, USERS)
    result = selection.rows_by_condition(users, conditions, "set").select("set", "name")
    assert_rows(result, [("gold", "ann"), ("gold", "cy"), ("older", "ann")])


def test_later_updates_overwrite_earlier_values(table):
    users = selection.update_where(table(SCHEMA, USERS), "score > 8", {"band": "good"})
    users = selection.update_where(
        users, "age > 25", {"band": "best", "age": F.col("age") + 1}
    )
    assert_rows(users.select("age", "band"), [(31, "best"), (None, None), (20, "good")])


def test_nulls_sort_last(table):
    users = table(SCHEMA, USERS)
    assert collect_values(
        selection.sort_rows(users, ["age"], descending=True), "age"
    ) == [30, 20, None]
    assert collect_values(selection.head(users, ["age"], 2), "age") == [20, 30]
    assert collect_values(selection.tail(users, ["age"], 2), "age") == [30, None]


def test_top_per_group_ignores_duplicates_and_limits_before_shuffle(table):
    rows = [("a", 9)] * 20 + [("a", 8), ("a", 7), ("b", 1)]
    top_df = selection.top_per_group(
        table("g string, x int", rows), ["g"], [F.desc("x")], 2
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df)
    assert_rows(top_df, [("a", 9, 1), ("a", 8, 2), ("b", 1, 1)])


def test_mark_highest_flags_only_first_maximum(table):
    flagged_df = selection.mark_highest(table(SCHEMA, USERS), "score", ["name"], "top")
    assert collect_values(flagged_df.filter("top"), "name") == ["ann"]
    null_age_df = table(SCHEMA, USERS[1:2])
    assert collect_values(
        selection.mark_highest(null_age_df, "age", ["name"], "top"), "top"
    ) == [False]


def test_sample_is_independent_of_duplicates_and_partitioning(spark, either_strategy):
    ids = spark.range(60)
    ids_with_duplicates = ids.union(spark.range(20_000).selectExpr("7L")).repartition(5)
    sampled_rows = sorted(collect_rows(selection.sample_rows(ids, "id", 20, seed=1)))
    assert [rank for rank, _ in sampled_rows] == list(range(1, 21))
    assert len({key for _, key in sampled_rows}) == 20
    assert_rows(
        selection.sample_rows(ids_with_duplicates, "id", 20, seed=1), sampled_rows
    )
    assert (
        sorted(collect_rows(selection.sample_rows(ids, "id", 20, seed=2)))
        != sampled_rows
    )
    assert selection.sample_rows(ids, "id", 100, seed=1).count() == 60


def test_random_split_is_exact_deterministic_and_uncorrelated_with_key(spark):
    def assign_splits(n_partitions, seed):
        ids = spark.range(1999, numPartitions=n_partitions)
        return dict(
            collect_rows(split_at_random(ids, "id", {"a": 70, "b": 15, "c": 15}, seed))
        )

    assignments = assign_splits(1, seed=3)
    assert [list(assignments.values()).count(name) for name in "abc"] == [
        1399,
        300,
        300,
    ]
    assert assignments == assign_splits(17, seed=3)
    assert assignments != assign_splits(1, seed=4)
    assert 650 < sum(assignments[key] == "a" for key in range(1000)) < 750


def test_random_split_avoids_shuffle_and_allows_empty_splits(spark):
    split_df = split_at_random(
        spark.range(2), "id", {"a": 70, "b": 15, "c": 15}, seed=1
    )
    assert sorted(collect_values(split_df, "split")) == ["a", "c"]
    assert "Exchange" not in get_physical_plan(split_df)


def test_batches_cover_every_row_once(table):
    batches = selection.split_into_batches(table("n bigint", [-4, 0, 1, 5, 5]), "n", 3)
    assert [collect_values(batch, "n") for batch in batches] == [[-4], [0, 1], [5, 5]]
