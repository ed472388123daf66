import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tablewright.operators.binning import (
    fit_equal_frequency,
    fit_equal_width,
    fit_fixed_bins,
)
from tablewright.operators.components import fit_pca
from tablewright.operators.outliers import (
    fit_outlier_filter,
    fit_sequential_outlier_filter,
)
from tablewright.operators.reshape import (
    TransformColumns,
    ColumnTransform,
    fit_power_transforms,
    add_transformed_columns,
)
from tablewright.operators.scale import fit_scaler, fit_grouped_scaler, normalize_l2
from tests import brute_force
from tests.helpers import INF, NAN, rows, values

RNG = np.random.default_rng(3)


@pytest.fixture
def sample(frame):
    return frame(
        "x double, same double, empty double",
        [(x, 0.1, None) for x in (1.0, 2.0, 3.0, 10.0, NAN)],
    )


@pytest.mark.parametrize(
    "method, expected",
    [
        ("minmax", [0, 1 / 9, 2 / 9, 1]),
        ("standard", [-0.848528, -0.565685, -0.282843, 1.697056]),
    ],
)
def test_scaling(sample, method, expected):
    scaled = fit_scaler(sample, sample.columns, method).transform(sample)
    assert values(scaled, "x") == pytest.approx([*expected, None], abs=1e-6)
    assert set(rows(scaled, "same", "empty")) == {(0, None)}


def test_new_rows_are_scaled_without_clipping(sample, frame):
    assert rows(
        fit_scaler(sample, ["x", "same"]).transform(
            frame("x int, same double", [(19, 2.1)])
        )
    ) == [(2, 2)]


def test_grouped_scaler_scales_groups_independently(frame):
    df = frame(
        "g string, x int",
        [("a", 0), ("a", 10), ("b", 10), ("b", 15), ("b", 30), (None, 1)],
    )
    assert values(fit_grouped_scaler(df, ["x"], "g").transform(df), "x") == [
        0,
        1,
        0,
        0.25,
        1,
        None,
    ]


def test_l2_normalization_handles_extreme_magnitudes(frame):
    data = [
        (3.0, -4.0),
        (3e300, 4e300),
        (3e-300, 4e-300),
        (0.0, 0.0),
        (INF, 2.0),
        (None, NAN),
    ]
    df = frame("a double, b double", data)
    expected = [(0.6, -0.8), (0.6, 0.8), (0.6, 0.8), (0, 0), (None, 1), (None, None)]
    assert rows(normalize_l2(df, ["a", "b"])) == [
        pytest.approx(row) for row in expected
    ]


def test_equal_width_bins_are_right_closed(frame):
    df = frame("x int, same int", [(x, 4) for x in range(11)])
    bins = fit_equal_width(df, ["x", "same"])
    assert rows(bins.transform(df)) == [(max(x - 1, 0), 0) for x in range(11)]
    assert values(
        bins.transform(frame("x double, same int", [(-5.0, 4), (50.0, 4), (NAN, 4)])),
        "x",
    ) == [0, 9, None]


def test_equal_frequency_bins_merge_ties(frame):
    df = frame("x int", [1, 1, 1, 1, 2, 3, 4, 5])
    assert values(fit_equal_frequency(df, ["x"], 4).transform(df), "x") == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_fixed_bins(frame):
    df = frame(
        "n int, x double",
        [(17, 0.05), (-17, -0.5), (5, 2.0), (None, 0.0), (-(2**31), 1e300), (0, NAN)],
    )
    expected = [
        (10, 5),
        (-10, -50),
        (0, 200),
        (None, 0),
        (-2147483640, None),
        (0, None),
    ]
    assert rows(fit_fixed_bins(df, ["n", "x"]).transform(df)) == expected


def test_outlier_filter_keeps_missing_and_boundary_values(sample, frame):
    outlier_filter = fit_outlier_filter(sample, sample.columns)
    assert outlier_filter.bounds == {"x": [-2.75, 9.25], "same": [0.1, 0.1]}
    df = frame(
        "x double, same double", [(x, None) for x in (9.25, 9.26, None, INF, -2.76)]
    )
    assert values(outlier_filter.transform(df), "x") == [9.25, None, INF]


def test_sequential_outlier_filter_depends_on_column_order(frame):
    df = frame("a int, b int", [(1, 1), (2, 2), (3, 3), (2, 10), (100, 12)])
    assert fit_sequential_outlier_filter(df, ["a", "b"]).transform(df).count() == 3
    assert fit_sequential_outlier_filter(df, ["b", "a"]).transform(df).count() == 4


def test_outlier_filter_applies_only_to_selected_class(frame):
    df = frame("x int, y int", [(1, 1), (2, 1), (3, 1), (10, 1), (99, 0), (99, None)])
    assert values(fit_outlier_filter(df, ["x"], among="y = 1").transform(df), "x") == [
        1,
        2,
        3,
        99,
        99,
    ]


def test_transforms_handle_out_of_domain_values(frame):
    df = frame("x double", [4.0, 0.0, -1.0, NAN])
    outputs = {
        method: ColumnTransform("x", method)
        for method in ("log", "log1p", "reciprocal", "power")
    }
    assert rows(add_transformed_columns(df, outputs), *outputs, "n_invalid") == [
        pytest.approx((math.log(4), math.log(5), 0.25, 2, 0)),
        (None, 0, None, 0, 2),
        (None, None, -1, None, 3),
        (None, None, None, None, 0),
    ]
    assert values(
        TransformColumns(
            {"x": ColumnTransform("x", "power", at_least=0)}, strict=True
        ).transform(df),
        "x",
    ) == [2, 0, 0, None]
    with pytest.raises(PySparkException, match="outside the domain of log"):
        add_transformed_columns(df, outputs, strict=True).collect()


@pytest.mark.parametrize(
    "method, x",
    [
        ("box_cox", RNG.lognormal(3, 2, 400)),
        ("box_cox", 2 - RNG.exponential(0.01, 400)),
        ("yeo_johnson", RNG.standard_cauchy(400) * 1000),
        ("yeo_johnson", -RNG.gamma(2, 3, 400)),
        ("yeo_johnson", RNG.poisson(2, 400).astype(float)),
    ],
)
def test_fitted_exponents_maximise_likelihood(frame, method, x):
    (transform,) = fit_power_transforms(
        frame("x double", [*x, None, INF]), [("x", method)]
    )
    assert transform.exponent == pytest.approx(
        brute_force.find_best_exponent(x, getattr(brute_force, method)), abs=1e-5
    )


def test_exponent_is_none_for_constant_or_all_null_columns(sample):
    transforms = fit_power_transforms(
        sample, [("same", "box_cox"), ("empty", "yeo_johnson")]
    )
    assert [transform.exponent for transform in transforms] == [None, None]
    assert set(
        values(TransformColumns({"same": transforms[0]}).transform(sample), "same")
    ) == {None}


@pytest.mark.parametrize("width, k", [(4, 2), (20, 10)])
def test_pca_matches_svd_with_large_offset(frame, width, k):
    x = 1e7 + RNG.normal(size=(300, width)) @ RNG.normal(size=(width, width))
    incomplete_rows = [(None, *x[0, 1:]), (INF, *x[0, 1:])]
    df = frame(
        ", ".join(f"x{i} double" for i in range(width)),
        [*incomplete_rows, *map(tuple, x)],
    )
    pca = fit_pca(df, df.columns, k)
    expected, variance_ratios = brute_force.components(x, k)
    result = rows(pca.transform(df))
    np.testing.assert_allclose(result[2:], expected, atol=1e-6)
    assert (
        pca.shares == pytest.approx(variance_ratios) and result[:2] == [(None,) * k] * 2
    )
