import random
from itertools import combinations, pairwise

import pytest

from driftloom.operators import near_duplicates
from driftloom.operators.components import connected_components
from driftloom.operators.near_duplicates import (
    near_duplicate_groups,
    near_duplicate_pairs,
)
from tests.helpers import assert_rows

SCHEMA = "id bigint, name string, day int"


def edit_distance(a, b):
    prev_row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("piece_length", [256, 2])
def test_pairs_match_brute_force_comparison(
    table, either_strategy, monkeypatch, piece_length
):
    monkeypatch.setattr(near_duplicates, "PIECE_LENGTH", piece_length)
    rng = random.Random(5)
    rows = [
        (
            k,
            "".join(rng.choices("a\xe9\U0001f600", k=rng.randint(1, 4))),
            rng.randrange(2),
        )
        for k in range(70)
    ]
    expected = [
        (id_a, id_b, edit_distance(name_a, name_b))
        for (id_a, name_a, day_a), (id_b, name_b, day_b) in combinations(rows, 2)
        if day_a == day_b and edit_distance(name_a, name_b) <= 1
    ]
    rows_with_nulls = [
        (100, None, 0),
        (101, None, 0),
        (102, "a", None),
        (103, "a", None),
    ]
    assert_rows(
        near_duplicate_pairs(
            table(SCHEMA, rows + rows_with_nulls), "id", "name", ["day"]
        ),
        expected,
    )


def test_groups_are_transitive_and_exclude_transpositions(table):
    names = ["cart", "ab", "cat", "ba", "cut", "cut", "cute", None]
    df = table(SCHEMA, [(k, name, 1) for k, name in enumerate(names)])
    group_rows = [(k, 0, 5) for k in (0, 2, 4, 5, 6)]
    assert_rows(
        near_duplicate_groups(df, "id", "name", ["day"]),
        [*group_rows, (1, 1, 1), (3, 3, 1), (7, 7, 1)],
    )


def test_long_strings_are_compared_without_truncation(table):
    long_text = "abc" * 7000
    names = [
        long_text,
        long_text + "d",
        long_text[:9000] + long_text[9001:],
        long_text + "xy",
    ]
    df = table(SCHEMA, [(k, name, 1) for k, name in enumerate(names)])
    assert_rows(near_duplicate_pairs(df, "id", "name", ["day"]), [(0, 1, 1), (0, 2, 1)])


def test_large_duplicate_group_avoids_pairwise_comparison(spark):
    df = spark.range(200_000).selectExpr(
        "id", "IF(id % 2 = 0, 'ann', 'anne') AS name", "1 AS day"
    )
    groups = near_duplicate_groups(df, "id", "name", ["day"])
    assert_rows(groups.drop("id").distinct(), [(0, 200_000)])


def test_connected_components_on_path_and_star_graphs(table, either_strategy):
    path_nodes = list(range(150))
    random.Random(3).shuffle(path_nodes)
    edges = [
        *pairwise(path_nodes),
        *((900, k) for k in range(500, 540)),
        (700, 700),
        (701, None),
    ]
    result = connected_components(table("x bigint, y bigint", edges), "x", "y")
    assert_rows(
        result,
        [(k, 0) for k in path_nodes] + [(k, 500) for k in [900, *range(500, 540)]],
    )
