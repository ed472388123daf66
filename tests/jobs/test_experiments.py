import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tablewright.jobs import experiments
from tablewright.jobs.datasets import PARTICLE_FEATURES, PAYMENT_FEATURES, SENSORS
from tablewright.jobs.sql import load_statements
from tablewright.sources import csv_files
from tests.brute_force import (
    mask_invalid_values,
    fill_with_median,
    find_nearest_neighbours,
)
from tests.helpers import to_pandas, read_csv_folder, run_sql


def compute_expected_interpolations(
    synthetic_df: pd.DataFrame, key: str, minority_df: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected features of the synthetic rows and whether each neighbour is among the five nearest."""
    base_x = minority_df.loc[synthetic_df[key]].to_numpy()
    neighbour_x = minority_df.loc[synthetic_df.neighbour_id].to_numpy()
    knn_radius = pd.Series(
        find_nearest_neighbours(minority_df, minority_df, 6)[1][:, -1],
        minority_df.index,
    )
    assert (
        synthetic_df[key] != synthetic_df.neighbour_id
    ).all() and synthetic_df.gap.between(0, 1).all()
    is_top_k = (
        np.linalg.norm(neighbour_x - base_x, axis=1)
        <= knn_radius[synthetic_df[key]].to_numpy() + 1e-9
    )
    return (
        base_x + synthetic_df.gap.to_numpy()[:, None] * (neighbour_x - base_x),
        is_top_k,
    )


def test_stratified_split(spark, data_dir, marked):
    result = to_pandas(experiments.stratified_split(spark, data_dir), "reading_id")
    test_df = result[result.split == "test"]
    assert (result.y == marked.y).all() and len(test_df) == math.ceil(
        len(marked) * 3 / 10
    )
    assert (
        test_df.y.value_counts() - marked.y.value_counts(normalize=True) * len(test_df)
    ).abs().max() <= 0.5
    assert np.mean(test_df.index) == pytest.approx(np.mean(result.index), rel=0.05)


def test_random_split_respects_fraction_and_seed(spark, data_dir, loans):
    first, second = (
        to_pandas(
            experiments.random_split(spark, data_dir, 0.1, seed), "application_id"
        )
        for seed in (0, 1)
    )
    assert (
        (first.split == "test").sum()
        == (second.split == "test").sum()
        == math.ceil(len(loans) / 10)
    )
    assert (first.split != second.split).any() and first.outcome.equals(loans.outcome)


def test_smote_interpolates_between_nearest_neighbours(
    spark, data_dir, settled, tmp_path
):
    result = to_pandas(
        experiments.smote_oversample(spark, data_dir, str(tmp_path)), "synthetic_no"
    )
    fraud_df = fill_with_median(mask_invalid_values(settled, PAYMENT_FEATURES))[
        settled.is_fraud == 1
    ]
    assert list(result.index) == list(
        range(1, (len(settled) - len(fraud_df)) * 15 // 100 - len(fraud_df) + 1)
    )
    expected, is_top_k = compute_expected_interpolations(result, "payment_id", fraud_df)
    np.testing.assert_allclose(result[list(PAYMENT_FEATURES)], expected, atol=1e-9)
    assert is_top_k.all() and (result.is_fraud == 1).all()
    assert len(pd.read_parquet(tmp_path / "balanced")) == len(settled) + len(result)


def test_upsampling_balances_classes_without_modifying_rows(
    spark, data_dir, readings, marked
):
    result = to_pandas(experiments.upsample_minority(spark, data_dir), "reading_id")
    majority_df = result[result.origin == "kept"]
    upsampled_df = result[result.origin == "drawn"]
    assert (
        majority_df.index.equals(readings.index[readings.y == 0])
        and len(upsampled_df) == len(majority_df)
        and (upsampled_df.y == 1).all()
    )
    np.testing.assert_array_equal(
        result[list(SENSORS)], marked.loc[result.index, list(SENSORS)]
    )
    assert upsampled_df.index.nunique() == (marked.y == 1).sum()


def test_fault_dataset(spark, data_dir, readings, tmp_path, reports):
    result = to_pandas(
        experiments.fault_dataset_build(spark, data_dir, str(tmp_path)), "reading_id"
    )
    labels = (
        run_sql(data_dir, load_statements()["stream_fault_label"])
        .to_pandas()
        .set_index("reading_id")
        .fault
    )
    assert result.index.equals(readings.index) and list(result.fault) == list(
        labels[result.index]
    )
    for name in ("tp2", "tp3", "h1", "reservoirs"):
        is_masked = result[f"{name}_blanked"].to_numpy()
        assert is_masked.sum() == round(Fraction(15 * len(readings), 100))
        np.testing.assert_array_equal(result[name], readings[name].mask(is_masked))
    assert (result.tp2_blanked & result.tp3_blanked).mean() == pytest.approx(
        0.15**2, abs=0.01
    )
    assert list(read_csv_folder(tmp_path / "dataset").columns[3:]) == [
        *SENSORS,
        "fault",
    ]
    assert reports["class shares"][0]["fault"][1] == pytest.approx(result.fault.mean())
    assert reports["fault log"][0]["unusable"]


def test_balanced_noisy_dataset(spark, data_dir, marked, tmp_path):
    result = to_pandas(
        experiments.balanced_noisy_dataset(spark, data_dir, str(tmp_path)), "stamp"
    )
    n = len(result)
    imputed = fill_with_median(mask_invalid_values(marked, SENSORS))
    assert list(result.y_clean.value_counts()) == [(marked.y == 0).sum()] * 2
    assert (result.index == pd.date_range("2019-09-01", periods=n, freq="min")).all()
    assert list(result.reading_id[: len(marked)]) == list(
        marked.index
    ) and result.gap.isna().sum() == len(marked)

    synthetic, is_top_k = compute_expected_interpolations(
        result[len(marked) :], "reading_id", imputed[marked.y == 1]
    )
    sensor_values = result[list(SENSORS)].to_numpy()
    np.testing.assert_allclose(
        sensor_values,
        np.where(np.isnan(sensor_values), np.nan, np.vstack([imputed, synthetic])),
        atol=1e-9,
    )
    assert is_top_k.mean() >= 0.9
    assert list(np.isnan(sensor_values).sum(axis=0)) == [
        round(Fraction(n * pct, 100)) for pct in [0] * 3 + [60] * 6 + [65] * 5
    ]
    label_flip_counts = (result.y != result.y_clean).groupby(result.y_clean).sum()
    assert list(label_flip_counts) == [round(Fraction(n, 8)), round(Fraction(n, 20))]
    assert list(read_csv_folder(tmp_path / "dataset")) == ["stamp", *SENSORS, "y"]


def test_large_noisy_dataset_is_gzipped_without_data_loss(
    spark, small_data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_PLAIN_CELLS", 100)
    result = to_pandas(
        experiments.balanced_noisy_dataset(spark, small_data_dir, str(tmp_path)),
        "stamp",
    )
    parts = [pd.read_csv(path) for path in tmp_path.glob("dataset/*.csv.gz")]
    saved_df = pd.concat([part for part in parts if len(part)]).sort_values("stamp")
    np.testing.assert_allclose(
        saved_df[[*SENSORS, "y"]], result[[*SENSORS, "y"]], atol=1e-12
    )


def test_particle_null_dataset(spark, data_dir, particles):
    result = to_pandas(experiments.particle_null_dataset(spark, data_dir), "event_id")
    for name, feature in mask_invalid_values(
        particles, PARTICLE_FEATURES, -999
    ).items():
        is_masked = np.array([name in masked_cols for masked_cols in result.blanked])
        assert is_masked.sum() == round(Fraction(3 * len(particles), 10))
        np.testing.assert_array_equal(result[name], feature.mask(is_masked))
