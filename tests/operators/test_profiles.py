import pytest
from pyspark.sql import functions as F

from tablewright.operators import distribution, profile
from tablewright.operators.correlation import (
    compute_pairwise_correlations,
    top_correlated,
    variance_inflation_factors,
)
from tablewright.workflows.diagnostics import compare_transforms, find_most_collinear
from tests.helpers import INF, NAN, rows


@pytest.fixture
def sample(frame):
    data = [(x, x + 1e9, 0.1, None) for x in (1.0, 2.0, 3.0, 10.0, NAN)]
    return frame("x double, shifted double, same double, empty double", data)


def rows_by_name(df) -> dict:
    return {name: tuple(rest) for name, *rest in rows(df)}


def test_column_at_null_threshold_is_sparse(frame):
    df = frame("x double", [None, NAN, INF, *[1.0] * 7])
    assert rows(profile.null_profile(df, ["x"], 0.3)) == [
        ("x", 10, 3, 0.3, False, True)
    ]
    assert rows(profile.null_profile(df.limit(0), ["x"], 0.3)) == [
        ("x", 0, 0, 0, True, False)
    ]


@pytest.mark.parametrize(
    "threshold, discrete",
    [(None, {"nine"}), (-1, {"nine"}), (9, set()), (100, {"nine", "ten"})],
)
def test_column_roles_depend_on_cardinality_threshold(frame, threshold, discrete):
    data = [(x, i % 10, "") for i, x in enumerate([*range(9), -0.0, NAN, None])]
    df = frame("nine double, ten int, text string", data)
    expected = {
        "nine": "continuous",
        "ten": "continuous",
        "text": "categorical",
    } | dict.fromkeys(discrete, "discrete")
    assert (
        dict(
            rows(
                profile.infer_column_roles(df, df.columns, threshold),
                "column_name",
                "column_role",
            )
        )
        == expected
    )
    summaries = profile.summarize_columns(df, df.columns, threshold)
    assert {name: summaries[name].role for name in summaries} == expected
    approx_profile = profile.approximate_profile(df, ["nine", "ten"], threshold)
    assert (
        dict(rows(approx_profile, "column_name", "column_role")).items()
        < expected.items()
    )


def test_entropy(sample):
    assert rows_by_name(profile.entropy_profile(sample, ["x", "same", "empty"])) == {
        "x": (4, 4, 2),
        "same": (5, 1, 0),
        "empty": (0, 0, None),
    }


def test_shape_profile_is_shift_invariant(sample):
    stats = rows_by_name(
        distribution.shape_profile(sample, sample.columns).drop("mean", "deviation")
    )
    assert stats["x"] == pytest.approx((4, 1.763633, 2.2304)) and stats[
        "shifted"
    ] == pytest.approx(stats["x"])
    assert (stats["same"], stats["empty"]) == ((5, 0, None), (0, None, None))
    assert list(distribution.top_skewed(sample, ["same", "empty", "x"], 3)) == [
        "x",
        "same",
    ]


def test_histogram_edges(sample):
    assert sorted(
        rows(
            distribution.histogram(sample, ["x", "same", "empty"], bins=9),
            "column_name",
            "bin",
            "n",
        )
    ) == [
        *(("same", i, n) for i, n in enumerate([0, 0, 0, 0, 5, 0, 0, 0, 0])),
        *(("x", i, n) for i, n in enumerate([1, 1, 1, 0, 0, 0, 0, 0, 1])),
    ]


def test_ks_distance_handles_ties(frame):
    df = frame(
        "first boolean, x int, lone int",
        [(True, 1, 1), (True, 2, 1), (False, 2, None), (False, 2, None)],
    )
    distances = distribution.ks_two_sample(
        df, ["x", "lone"], F.col("first"), ~F.col("first")
    )
    assert rows_by_name(distances) == {"x": (2, 2, 0.5), "lone": (2, 0, None)}


def test_compare_transforms_reports_only_counts_for_degenerate_columns(sample):
    assert {
        tuple(row[2:]) for row in rows(compare_transforms(sample, ["same", "empty"]))
    } == {
        (5, 0, None, None, None),
        (0, 0, None, None, None),
    }


def test_undefined_correlations_are_excluded(sample):
    assert rows(compute_pairwise_correlations(sample, sample.columns)) == [
        ("x", "shifted", 4, pytest.approx(1))
    ]
    negated_df = sample.withColumn("a", -F.col("x"))
    assert list(top_correlated(negated_df, ["x", "same", "a"], "shifted", 5)) == [
        "a",
        "x",
    ]


def test_perfectly_collinear_columns_have_infinite_vif(frame):
    data = [
        (a / 10, b / 10, (a + b) / 10, a * b, 0, None)
        for a, b in [(1, 2), (2, 1), (3, 5), (4, 4), (7, 1)]
    ]
    df = frame("b double, a double, total double, free int, zero int, empty int", data)
    assert list(variance_inflation_factors(df, ["b", "a", "free"]).values())[0] < INF
    ranked = rows(find_most_collinear(df, df.columns), "feature", "vif")
    assert (
        ranked[:3] == [("a", INF), ("b", INF), ("total", INF)]
        and len(ranked) == 4
        and 1 < ranked[3][1] < INF
    )
