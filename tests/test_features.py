import numpy as np
import pytest
from pyspark.sql import functions as F

from driftloom.operators import binning, encoding, matrices, vectors
from driftloom.operators.logistic import fit_logistic
from driftloom.operators.scaling import fit_scalers
from tests.helpers import assert_rows, same, collect_values


def test_scalers_match_reference_formulas(table):
    xs = np.array([1.0, 2.0, 4.0, 9.0])
    df = table("x double", [*xs.tolist(), None])
    expected = {
        "minmax": (xs - 1) / 8,
        "standard": (xs - 4) / xs.std(ddof=1),
        "standard_population": (xs - 4) / xs.std(),
        "robust": (xs - 3) / 3.5,
    }
    for scaler in fit_scalers(df, ["x"], list(expected)):
        assert same(
            collect_values(df, scaler.scaled()), [*expected[scaler.method], None]
        )


def test_constant_and_empty_columns_scale_to_null(table):
    df = table("a double, b double", [(0.1, None)] * 11)
    scalers = fit_scalers(df, ["a", "b"], ["minmax", "standard", "robust"])
    assert set(df.select(*(scaler.scaled() for scaler in scalers)).first()) == {None}


def test_bins_are_closed_on_the_right(table):
    df = table("x int", [17, 18, 19, 30, 31, 46, None])
    labels = collect_values(df, binning.cut("x", [18, 30, 45], ["young", "mid"]))
    assert labels == [None, None, "young", "young", "mid", None, None]
    assert collect_values(df, binning.cut("x", [18, 30, 45], include_lowest=True))[
        :2
    ] == [None, 0]


def test_equal_values_share_a_quantile_bin(table):
    df = table("x int", [1, 1, 1, 1, 1, 2, 3, 4, 5])
    edges = binning.quantile_edges(df, {"x": 4})["x"]
    assert edges == [1, 1, 1, 3, 5]
    assert collect_values(df, binning.cut("x", edges, include_lowest=True)) == [
        0
    ] * 5 + [2, 2, 3, 3]


def test_histograms_match_numpy(table):
    columns = {"x": [0.0, 0.3, 0.6, 0.9, 0.9], "flat": [2.0] * 5}
    df = table(
        "x double, flat double, none double", list(zip(*columns.values(), [None] * 5))
    )
    expected = []
    for name, values in columns.items():
        counts, edges = (array.tolist() for array in np.histogram(values, 3))
        expected += [(name, k, edges[k], edges[k + 1], counts[k]) for k in range(3)]
    assert_rows(binning.compute_histograms(df, df.columns, 3), expected)


def test_one_hot_drops_first_level_and_encodes_null_as_zeros(table):
    df = table("plan string", ["b", "a", "c-d", None])
    levels = encoding.fit_levels(df, "plan", drop_first=True)
    encoded_df = encoding.with_one_hot(df, "plan", levels, "hot")
    assert_rows(
        encoded_df, [("b", [1, 0]), ("a", [0, 0]), ("c-d", [0, 1]), (None, [0, 0])]
    )
    wide_df = df.withColumns(encoding.one_hot_columns("plan", ["b", "c-d"]))
    assert collect_values(wide_df, "plan_c_d") == [False, False, True, False]


def test_one_hot_supports_high_cardinality(spark):
    levels = encoding.fit_levels(spark.range(10_002), "id")
    encoded_df = encoding.with_one_hot(spark.range(10_000, 10_001), "id", levels, "hot")
    assert collect_values(encoded_df, "hot") == [[0] * 10_000 + [1, 0]]


def test_logistic_fit_continues_until_convergence_or_raises(table):
    df = table("x double, y int", [(k / 7, int(k % 5 < k / 10)) for k in range(60)])
    with pytest.raises(ArithmeticError, match="no convergence"):
        fit_logistic(df, ["x"], "y", iteration_limits=[1])
    model = fit_logistic(df, ["x"], "y", penalty=0.1, iteration_limits=[1, 100])
    assert same(model.weights, fit_logistic(df, ["x"], "y", penalty=0.1).weights)


def test_dictionary_encoding_replaces_values_with_codes(table):
    df = table("city string", ["b", "b", "B", "c", None])
    dictionary = encoding.build_value_dictionary(df, "city")
    assert_rows(
        dictionary, [("B", 0, 1, 0.25, 2), ("b", 1, 2, 0.5, 1), ("c", 2, 1, 0.25, 3)]
    )
    assert_rows(
        encoding.replace_with_codes(df, "city", dictionary),
        [(1,), (1,), (0,), (2,), (None,)],
    )


def test_logistic_fit_recovers_group_rates_and_ignores_constant_features(table):
    rows = [(0.0, 0.1, y) for y in (0, 0, 0, 1)] + [(5.0, 0.1, y) for y in (0, 1, 1, 1)]
    schema = "x double, flat double, y int"
    model = fit_logistic(table(schema, rows), ["x", "flat"], "y")
    assert model.weights[1] == 0
    test_df = table(schema, [rows[0], rows[-1], (None, 7.0, 0), (np.inf, 7.0, 0)])
    assert collect_values(test_df, model.probability()) == pytest.approx(
        [0.25, 0.75, 0.5, 0.5], abs=1e-6
    )


@pytest.mark.parametrize("labels", [(1, 1, 1), (0, 0, 0), (0, 0, 1)])
def test_logistic_fit_is_finite_for_single_class_or_separable_data(table, labels):
    df = table("x int, y int", list(enumerate(labels)))
    model = fit_logistic(df, ["x"], "y")
    assert np.isfinite([model.bias, *model.weights]).all()
    assert collect_values(df, model.probability()) == pytest.approx(labels, abs=1e-5)


@pytest.mark.parametrize("list_length", [1000, 1])
def test_nearest_centroid_breaks_ties_by_label_order(table, monkeypatch, list_length):
    monkeypatch.setattr(vectors, "MEMBERS_PER_LIST", list_length)
    rows = [
        (1, "b", [0.0, 2.0]),
        (2, "b", [0.0, 6.0]),
        (3, "a", [6.0, 4.0]),
        (4, None, [3.0, 0.0]),
    ]
    df = table("id int, label string, v array<double>", rows)
    result = vectors.centroid_distances(
        df, "id", "v", vectors.centroids(df, "v", 2, "label")
    )
    assert_rows(
        result.filter("id = 4"), [(4, "a", 18.0, 5.0, True), (4, "b", 0.0, 5.0, False)]
    )


def to_sparse_entries(matrix):
    return [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]


def test_sparse_matrix_operations_match_numpy(table, either_strategy):
    rng = np.random.default_rng(4)
    a = rng.integers(0, 3, (6, 4))
    b = rng.integers(0, 3, (4, 5))
    left, right = (
        table("i bigint, j bigint, v double", to_sparse_entries(matrix))
        for matrix in (a, b)
    )
    assert_rows(matrices.multiply(left, right), to_sparse_entries(a @ b))
    assert_rows(matrices.transpose(left), to_sparse_entries(a.T))
    assert_rows(matrices.reshape(left, 4, 8), to_sparse_entries(a.reshape(-1, 8)))
    assert_rows(matrices.block(left, (None, 2), (0, 3)), to_sparse_entries(a[:2, :3]))
    column_sums = matrices.reduce_along(left, "j", F.sum)
    assert_rows(
        matrices.combine_along(left, column_sums, "j", F.try_divide),
        to_sparse_entries(a / a.sum(axis=0)),
    )


def test_duplicate_entries_are_summed_and_zeros_dropped(table):
    entries = [(0, 0, 1.0), (0, 0, 1.0), (0, 1, 2.0), (0, 1, -2.0), (1, 1, None)]
    assert_rows(
        matrices.sum_duplicate_entries(table("i int, j int, v double", entries)),
        [(0, 0, 2.0)],
    )
