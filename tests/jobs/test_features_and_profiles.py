import json
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tablewright.jobs import cleaning, features, profiling
from tablewright.jobs.datasets import ANALOG_SENSORS, SENSORS
from tests import brute_force
from tests.brute_force import mask_invalid_values, fill_with_median
from tests.helpers import to_pandas


def test_normal_qq(spark, data_dir, readings):
    result = to_pandas(profiling.normal_qq(spark, data_dir), ["column_name", "pct"])
    for name, sensor in mask_invalid_values(readings, ANALOG_SENSORS).items():
        points = result.loc[name]
        np.testing.assert_allclose(
            points.sample_quantile, sensor.quantile(np.arange(1, 100) / 100), atol=1e-9
        )
        coefficients = np.polyfit(points.normal_quantile, points.sample_quantile, 1)
        np.testing.assert_allclose(points[["slope", "intercept"]], [coefficients] * 99)
        assert points.normal_quantile[50] == 0 and points.normal_quantile[
            95
        ] == pytest.approx(1.6448536)


def test_approximate_profile_is_within_error_bounds(spark, data_dir, readings):
    result = to_pandas(profiling.approx_column_profile(spark, data_dir), "column_name")
    for name, sensor in mask_invalid_values(readings, SENSORS).items():
        profile = result.loc[name]
        tolerance = 0.001 + 1 / sensor.count()
        assert profile.n == sensor.count() and profile.n_distinct == pytest.approx(
            sensor.nunique(), rel=0.05
        )
        assert profile.column_role == (
            "discrete" if sensor.nunique() < 10 else "continuous"
        )
        for quartile, p in ((profile.q1, 0.25), (profile.q2, 0.5), (profile.q3, 0.75)):
            assert (
                sensor.quantile(p - tolerance)
                <= quartile
                <= sensor.quantile(p + tolerance)
            )
        assert profile.upper_bound == profile.q3 + 1.5 * (profile.q3 - profile.q1)


def test_vif_ranks_most_collinear_sensors(spark, data_dir, readings):
    result = to_pandas(profiling.vif_top_features(spark, data_dir), "place")
    expected = brute_force.compute_vif(
        fill_with_median(mask_invalid_values(readings, SENSORS))
    ).head(5)
    assert list(result.feature) == list(expected.index)
    np.testing.assert_allclose(result.vif, expected, rtol=1e-8)
    assert list(result.column_role == "discrete") == [
        readings[name].nunique() < 10 for name in result.feature
    ]


def ks_distance_to_normal(sample) -> float:
    x = np.sort(sample)
    cdf = np.vectorize(NormalDist(x.mean(), x.std(ddof=1)).cdf)(x)
    return np.abs(cdf - (np.arange(len(x)) + 0.5) / len(x)).max() + 0.5 / len(x)


def test_ks_normality(spark, data_dir, payments):
    result = to_pandas(profiling.ks_normality(spark, data_dir), "feature")
    expected = mask_invalid_values(payments, result.index).apply(
        lambda feature: ks_distance_to_normal(feature.dropna())
    )
    np.testing.assert_allclose(result.ks_distance, expected, atol=1e-7)
    assert len(result) == 29


def test_transform_report(spark, data_dir, readings):
    result = to_pandas(
        profiling.distribution_transform_report(spark, data_dir),
        ["column_name", "method"],
    )
    assert len(result) == 18
    for (name, method), row in result.iterrows():
        x = mask_invalid_values(readings, [name])[name].dropna().to_numpy()
        valid_x = {
            "log": x[x > 0],
            "box_cox": x[x > 0],
            "reciprocal": x[x != 0],
            "power": x[x >= 0],
        }.get(method, x)
        if method in ("box_cox", "yeo_johnson"):
            transform = getattr(brute_force, method)
            assert row.exponent == pytest.approx(
                brute_force.find_best_exponent(valid_x, transform), abs=1e-3
            )
            t = transform(valid_x, row.exponent)
        else:
            assert np.isnan(row.exponent)
            t = {
                "none": np.asarray,
                "log": np.log,
                "reciprocal": np.reciprocal,
                "power": np.sqrt,
            }[method](valid_x)
        assert (row.n_used, row.n_rejected) == (len(t), len(x) - len(t))
        assert row.skewness == pytest.approx(pd.Series((t - t.mean()) / t.std()).skew())
        assert row.ks_distance == pytest.approx(ks_distance_to_normal(t), abs=1e-6)


@pytest.mark.parametrize(
    "method, table", [("box_cox", "particles"), ("yeo_johnson", "payments")]
)
def test_fitted_power_transforms(spark, data_dir, request, method, table):
    source = request.getfixturevalue(table)
    transform = getattr(brute_force, method)
    result = to_pandas(
        getattr(features, method)(spark, data_dir), ["feature", source.index.name]
    )
    assert len(result) == 4 * len(source)
    for name in result.index.levels[0]:
        x = mask_invalid_values(source, [name])[name]
        actual = result.loc[name]
        x = x.where(x > 0) if method == "box_cox" else x
        (exponent,) = actual.exponent.unique()
        assert exponent == pytest.approx(
            brute_force.find_best_exponent(x.dropna().to_numpy(), transform), abs=1e-5
        )
        np.testing.assert_allclose(
            actual.transformed, transform(x.to_numpy(), exponent), atol=1e-9
        )


def test_table_pca(spark, data_dir, readings):
    result = to_pandas(features.table_pca(spark, data_dir), "reading_id")
    expected, _ = brute_force.components(
        brute_force.min_max_scale(
            fill_with_median(mask_invalid_values(readings, SENSORS))
        ),
        3,
    )
    np.testing.assert_allclose(result[["pca_0", "pca_1", "pca_2"]], expected, atol=1e-9)


def test_vector_pca(spark, data_dir, loans):
    def parse_vector(text):
        try:
            vector = json.loads(text.replace("(", "[").replace(")", "]"))
        except ValueError:
            return None
        return vector if len(vector) == 8 else None

    result = to_pandas(features.vector_pca(spark, data_dir), "application_id")
    vectors = loans.history.dropna().map(parse_vector).dropna()
    assert len(result) == len(loans) and result.drop(vectors.index).isna().all().all()
    np.testing.assert_allclose(
        result.loc[vectors.index],
        brute_force.components(list(vectors), 3)[0],
        atol=1e-9,
    )


def test_note_embeddings(spark, data_dir, loans):
    result = to_pandas(features.embed_text(spark, data_dir), "application_id")
    vectors = np.stack(result.embedding)
    notes = loans.note.fillna("")
    assert vectors.shape == (len(loans), 384) and (result.n_dims == 384).all()
    has_words = notes.map(lambda note: any(character.isalnum() for character in note))
    np.testing.assert_allclose(np.linalg.norm(vectors[has_words], axis=1), 1, atol=1e-5)
    assert (result.embedding.map(bytes).groupby(notes).nunique() == 1).all()


def test_em_imputation_matches_row_level_reference(spark, data_dir, readings, reports):
    result = to_pandas(cleaning.impute_em(spark, data_dir), "reading_id")
    x = mask_invalid_values(
        readings[~readings.index.duplicated()], ANALOG_SENSORS
    ).to_numpy()
    missing, imputed = np.isnan(x), x.copy()
    patterns = [
        (mask, np.flatnonzero((missing == mask).all(axis=1)))
        for mask in np.unique(missing, axis=0)
        if mask.any()
    ]
    mean = np.nanmean(x, axis=0)
    covariance = np.diag(np.nanvar(x, axis=0))
    for _ in range(100):
        cov_correction = np.zeros_like(covariance)
        for mask, row_indices in patterns:
            slopes = np.linalg.solve(
                covariance[np.ix_(~mask, ~mask)], covariance[np.ix_(~mask, mask)]
            )
            imputed[np.ix_(row_indices, mask)] = (
                mean[mask] + (x[np.ix_(row_indices, ~mask)] - mean[~mask]) @ slopes
            )
            conditional_cov = (
                covariance[np.ix_(mask, mask)]
                - covariance[np.ix_(mask, ~mask)] @ slopes
            )
            cov_correction[np.ix_(mask, mask)] += len(row_indices) * conditional_cov
        mean = imputed.mean(axis=0)
        covariance = np.cov(imputed.T, bias=True) + cov_correction / len(x)

    actual = result[list(ANALOG_SENSORS)].to_numpy()
    np.testing.assert_allclose(actual, imputed, atol=1e-5)
    assert (actual[~missing] == x[~missing]).all() and (
        result.n_filled == missing.sum(axis=1)
    ).all()
    assert reports["expectation-maximisation"][0]["converged"]
