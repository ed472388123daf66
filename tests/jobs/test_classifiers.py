import math

import numpy as np
import pandas as pd
import pytest

from tablewright.jobs import classifiers
from tablewright.jobs.backfills import stream_score_payments
from tablewright.jobs.datasets import (
    PARTICLE_FEATURES,
    PAYMENT_FEATURES,
    SENSORS,
    WINE_FEATURES,
)
from tablewright.workflows.prepare import apply_saved_step
from tests.brute_force import (
    ReferenceLogisticRegression,
    mask_invalid_values,
    fill_with_median,
    min_max_scale,
    find_nearest_neighbours,
    outside,
    scores,
)
from tests.helpers import load, to_pandas, read_csv_folder


@pytest.fixture(scope="module")
def graded(wines):
    return (wines.split == "train") & wines.quality.notna()


def predict_reference_grades(wines: pd.DataFrame) -> pd.Series:
    train = (wines.split == "train") & wines.quality.notna()
    x = fill_with_median(mask_invalid_values(wines, WINE_FEATURES), train)
    return pd.Series(
        ReferenceLogisticRegression(
            x[train], wines.quality[train], multinomial=True
        ).predict(x),
        wines.index,
    )


@pytest.fixture(scope="module")
def wine_neighbours(wines, graded):
    x = min_max_scale(
        fill_with_median(mask_invalid_values(wines, WINE_FEATURES), graded), graded
    )
    return x, *find_nearest_neighbours(x[wines.split == "test"], x[graded], 3)


def test_logistic_weights_converge_to_reference_optimum(spark, data_dir, classified):
    result = to_pandas(classifiers.train_logistic(spark, data_dir)).set_index("term")
    train_df = classified[classified.split == "train"]
    reference = ReferenceLogisticRegression(
        min_max_scale(
            fill_with_median(mask_invalid_values(train_df, PARTICLE_FEATURES, -999))
        ),
        train_df.y,
    )
    np.testing.assert_allclose(
        result.weight[[*PARTICLE_FEATURES, "intercept"]],
        reference.weights[1],
        atol=1e-3,
    )
    np.testing.assert_allclose(
        result.objective, reference.objective(reference.weights), rtol=1e-7
    )
    assert (result.n_train == len(train_df)).all()


def test_best_model_scores_raw_rows_after_loading(
    spark, data_dir, marked, tmp_path, reports
):
    result = to_pandas(
        classifiers.best_model_export(spark, data_dir, str(tmp_path)), "reading_id"
    )
    x = min_max_scale(fill_with_median(mask_invalid_values(marked, SENSORS)))
    train = result.split == "train"
    x["lps"], positives = np.log1p(x.lps), train & (marked.y == 1)
    keep_mask = ~(positives & outside(x.oil_temperature, positives))
    assert (result.kept == keep_mask).all() and (
        result.prediction == (result.probability > 0.5)
    ).all()
    expected = ReferenceLogisticRegression(
        x[train & keep_mask], marked.y[train & keep_mask]
    ).probability(x)
    np.testing.assert_allclose(result.probability, expected, atol=1e-3)

    reloaded = to_pandas(
        apply_saved_step(
            spark, f"{tmp_path}/model", f"{data_dir}/compressor_readings.parquet"
        ),
        "reading_id",
    )
    assert (
        reloaded.probability.groupby(level=0)
        .first()[result.index]
        .equals(result.probability)
    )
    assert sorted(read_csv_folder(tmp_path / "train_targets").reading_id) == list(
        result.index[train & keep_mask]
    )
    assert reports["test scores"][0]["f1"] == pytest.approx(
        scores(result.y[~train], result.prediction[~train])["f1"]
    )


def test_saved_model_validation(spark, data_dir, payments, tmp_path):
    result = to_pandas(
        classifiers.saved_model_validation(spark, data_dir, str(tmp_path)), "payment_id"
    )
    train = (payments.split == "train") & payments.is_fraud.isin([0, 1])
    x = fill_with_median(mask_invalid_values(payments, PAYMENT_FEATURES), train)
    expected = ReferenceLogisticRegression(
        x[train], payments.is_fraud[train]
    ).probability(x[payments.split == "test"])
    np.testing.assert_allclose(result.probability, expected, atol=1e-3)
    saved_df = (
        read_csv_folder(tmp_path / "predictions").set_index("payment_id").sort_index()
    )
    assert (saved_df.prediction == result.prediction).all()


def test_streamed_scores_equal_batch_scores(spark, data_dir, payments, tmp_path):
    result = to_pandas(
        stream_score_payments(spark, data_dir, str(tmp_path)), "payment_id"
    )
    train = (payments.split == "train") & payments.is_fraud.isin([0, 1])
    x = fill_with_median(mask_invalid_values(payments, PAYMENT_FEATURES), train)
    x["amount"] = np.log1p(x.amount.clip(lower=0))
    expected = ReferenceLogisticRegression(
        x[train], payments.is_fraud[train]
    ).probability(x)
    np.testing.assert_allclose(result.probability, expected, atol=1e-3)
    batch_result = to_pandas(
        apply_saved_step(
            spark, f"{tmp_path}/model", f"{data_dir}/card_payments.parquet"
        ),
        "payment_id",
    )
    assert result.equals(batch_result[result.columns])


def test_prepare_and_train(spark, data_dir, loans, decided):
    result = to_pandas(classifiers.prepare_and_train(spark, data_dir), "application_id")
    train = result.split == "train"
    assert (~train).sum() == math.ceil(len(decided) / 10)
    numeric_df = mask_invalid_values(
        loans, ["age", "income", "amount", "rate", "balance", "collateral"]
    )
    x = fill_with_median(
        numeric_df.loc[decided.index, numeric_df.isna().mean() < 0.3], train
    )
    for name in ("home", "purpose"):
        category = decided[name].fillna("Missing")
        target_means = (
            decided.target[train].groupby(category).mean().sort_values(kind="stable")
        )
        x[name] = category.map(
            {value: code for code, value in enumerate(target_means.index)}
        )
    is_encoded = x.notna().all(axis=1)
    expected = ReferenceLogisticRegression(
        x[train], decided.target[train], multinomial=True
    ).predict(x[is_encoded])
    assert (result.prediction.notna() == is_encoded).all() and (
        result.prediction[is_encoded] == expected
    ).mean() > 0.998


def test_wine_logistic_regression_from_table_and_csv(spark, data_dir, wines, tmp_path):
    result = to_pandas(
        classifiers.wine_quality_classifier(spark, data_dir), "sample_id"
    )
    assert result.index.equals(
        wines.index[(wines.split == "test") & wines.quality.notna()]
    )
    assert (
        result.prediction == predict_reference_grades(wines)[result.index]
    ).mean() > 0.995
    wines.to_csv(tmp_path / "wines.csv", sep=";")
    csv_result = classifiers.wine_quality_classifier(
        spark, "", str(tmp_path / "wines.csv")
    )
    assert to_pandas(csv_result, "sample_id").equals(result)


def test_boosted_trees_meet_f1_target_on_held_out_readings(
    spark, data_dir, marked, reports
):
    result = to_pandas(classifiers.train_boosted_trees(spark, data_dir), "reading_id")
    test_df = result[result.split == "test"]
    assert result.index.equals(marked.index) and result.prediction.isin([0, 1]).all()
    assert (
        scores(test_df.y, test_df.prediction)["f1"] >= 0.85
        and reports["test scores"][0]["reaches_goal"]
    )


def test_boosted_multiclass_accuracy_is_close_to_logistic_on_large_dataset(
    spark, large_data_dir
):
    result = to_pandas(
        classifiers.boosted_multiclass(spark, large_data_dir), "sample_id"
    )
    wines = load(large_data_dir, "wine_samples")
    assert (
        len(result) == (wines.split == "test").sum()
        and result.prediction.isin(wines.quality.dropna()).all()
    )
    labelled = result.dropna()
    reference_predictions = predict_reference_grades(wines)[labelled.index]
    assert (labelled.prediction == labelled.quality).mean() >= (
        reference_predictions == labelled.quality
    ).mean() - 0.1


def test_exact_knn_predicts_by_majority_vote(
    spark, data_dir, wines, graded, wine_neighbours
):
    result = to_pandas(classifiers.knn_classify(spark, data_dir), "sample_id")
    _, indices, distances = wine_neighbours
    neighbour_labels = wines.quality[graded].to_numpy().astype(int)[indices]
    assert list(result.prediction) == [
        np.bincount(labels).argmax() for labels in neighbour_labels
    ]
    np.testing.assert_allclose(result.farthest_distance, distances[:, -1], atol=1e-12)


def test_approximate_knn_has_high_recall(spark, large_data_dir):
    result = to_pandas(
        classifiers.approx_knn_classify(spark, large_data_dir), "sample_id"
    )
    wines = load(large_data_dir, "wine_samples")
    train = (wines.split == "train") & wines.quality.notna()
    x = min_max_scale(
        fill_with_median(mask_invalid_values(wines, WINE_FEATURES), train), train
    )
    _, exact_distances = find_nearest_neighbours(x[wines.split == "test"], x[train], 3)
    reported_distances = np.stack(result.distances)
    ids = np.stack(result.neighbour_ids)
    offsets = x.loc[ids.ravel()].to_numpy() - x.loc[result.index.repeat(3)].to_numpy()
    np.testing.assert_allclose(
        reported_distances.ravel(), np.linalg.norm(offsets, axis=1), atol=1e-12
    )
    assert 0.95 <= (
        reported_distances <= exact_distances[:, -1:] + 1e-12
    ).mean() < 1 and all(len(set(row)) == 3 for row in ids)


@pytest.mark.parametrize(
    "job", [classifiers.tree_importance, classifiers.permutation_importance]
)
def test_most_correlated_feature_ranks_in_top_ten(spark, data_dir, classified, job):
    result = to_pandas(job(spark, data_dir), "place")
    x = fill_with_median(
        mask_invalid_values(classified, PARTICLE_FEATURES, -999),
        classified.split == "train",
    )
    assert x.corrwith(classified.y).abs().idxmax() in list(result.feature[:10])
    assert (
        sorted(result.feature) == sorted(PARTICLE_FEATURES)
        and result.importance.is_monotonic_decreasing
    )
    assert (result.importance[1], result.importance[27]) == (1, 0)
    if "raw_share" in result:
        assert result.raw_share.sum() == pytest.approx(1)
    else:
        assert (
            result.base_accuracy[1]
            > classified.y[classified.split == "test"]
            .value_counts(normalize=True)
            .max()
        )
