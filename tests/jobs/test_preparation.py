import math

import numpy as np
import pandas as pd
import pytest

from tablewright.jobs import preparation
from tablewright.workflows.exports import read_splits
from tests import brute_force
from tests.helpers import assert_same_rows, to_pandas, read_csv_folder


def test_auto_preprocess_writes_each_stage(spark, data_dir, decided, tmp_path, reports):
    result = to_pandas(preparation.auto_preprocess(spark, data_dir, str(tmp_path)))
    imputed, trimmed, scaled = (
        read_csv_folder(tmp_path / stage / "strategy=median")
        for stage in ("imputed", "trimmed", "scaled")
    )
    assert len(imputed) == len(decided) and not imputed.isna().any().any()
    assert (
        set(trimmed.application_id)
        == set(scaled.application_id)
        == set(result.application_id)
    )
    assert [scaled.columns[0], *scaled.columns[-2:]] == [
        "application_id",
        "outcome",
        "split",
    ]
    assert scaled.iloc[:, 1:-2].to_numpy().sum() == pytest.approx(result.value.sum())
    (report,) = reports["columns"]
    assert (
        report["discrete"],
        report["continuous"],
        report["categorical"],
        report["dropped"],
    ) == (1, 3, 2, ["collateral"])


def test_all_column_roles_produce_scaled_features(spark, small_data_dir, tmp_path):
    result = to_pandas(
        preparation.auto_preprocess_all_roles(spark, small_data_dir, str(tmp_path)),
        "application_id",
    )
    features = set(result.columns) - {"outcome", "split"}
    expected = "details_debt_ratio dec_flags desk_codenum desk_codecat history_pca_2 note_vec_383 applied_at_year"
    assert features >= {
        *expected.split(),
        "applied_at_time_seconds",
        "due_on_day",
        "call_time_time_seconds",
    }
    assert not features & {
        "due_on_time_seconds",
        "call_time_year",
        "collateral",
        "note",
        "details_promo",
    }
    feature_matrix = result[sorted(features)].to_numpy()
    assert ((feature_matrix >= 0) & (feature_matrix <= 1)).all()
    scaled = (
        read_csv_folder(tmp_path / "scaled" / "strategy=median")
        .set_index("application_id")
        .sort_index()
    )
    assert list(scaled.columns) == list(result.columns)
    np.testing.assert_allclose(scaled[sorted(features)], feature_matrix, atol=1e-12)


def test_train_test_preprocessing_matches_reference(spark, data_dir, decided):
    result = to_pandas(
        preparation.auto_preprocess_train_test(spark, data_dir), "application_id"
    )
    is_train = result.split == "train"
    assert (~is_train).sum() == math.ceil(len(decided) * 3 / 10) and (
        result.target == decided.target
    ).all()

    raw = decided.assign(desk_codenum=decided.desk_code.str.extract(r"([0-9]+)")[0])
    features = brute_force.fill_with_median(
        brute_force.mask_invalid_values(raw, ["income", "amount", "desk_codenum"]),
        is_train,
    )
    category = decided.desk_code.str[:1].fillna("Missing")
    target_means = (
        decided.target[is_train].groupby(category).mean().sort_values(kind="stable")
    )
    features["desk_codecat"] = category.map(
        {value: code for code, value in enumerate(target_means.index)}
    )
    is_inlier = ~brute_force.outside(features.amount)
    scaled = pd.concat(
        [
            brute_force.min_max_scale(features[is_inlier & mask])
            for mask in (is_train, ~is_train)
        ]
    ).reindex(features.index)
    assert (result.kept == is_inlier).all()
    np.testing.assert_allclose(result[scaled.columns], scaled, atol=1e-12)


def test_imputation_variants_are_written_without_sparse_sensors(
    spark, small_data_dir, tmp_path
):
    result = to_pandas(
        preparation.imputation_variants(spark, small_data_dir, str(tmp_path))
    )
    for strategy, variant in result.groupby("strategy"):
        stored = read_csv_folder(tmp_path / "scaled" / f"strategy={strategy}")
        assert "oil_level" not in stored and stored.tp3.sum() == pytest.approx(
            variant.tp3.sum()
        )
    assert len(list(tmp_path.glob("*/strategy=*"))) == 12


def test_label_encode_export_writes_target_column_last(
    spark, data_dir, tmp_path, reports
):
    result = to_pandas(preparation.label_encode_export(spark, data_dir, str(tmp_path)))
    stored, (report,) = read_csv_folder(tmp_path / "labelled"), reports["columns"]
    assert (
        stored.columns[-1] == "event_class"
        and len(stored) == len(result)
        and report["target_had_nulls"]
    )
    assert report["dropped"] == list(result.columns[result.isna().all()]) and not set(
        report["dropped"]
    ) & set(stored)


def test_exported_features_and_targets_align_by_key(
    spark, data_dir, payments, tmp_path
):
    scaled_df = preparation.train_test_export(spark, data_dir, str(tmp_path))
    assert len(read_csv_folder(tmp_path / "draft")) == len(payments)
    for split, rows in payments[payments.is_fraud.notna()].groupby("split"):
        for part in ("features", "targets", "scaled_features"):
            assert sorted(
                read_csv_folder(tmp_path / f"{split}_{part}").payment_id
            ) == list(rows.index)
    joined_df = read_splits(
        spark, str(tmp_path), ["payment_id"], ["scaled_features", "targets"]
    )
    assert_same_rows(joined_df.select(scaled_df.columns).toArrow(), scaled_df.toArrow())
