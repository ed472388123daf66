import numpy as np
import pytest

from tablewright.jobs import comparisons
from tablewright.jobs.datasets import PARTICLE_FEATURES, PAYMENT_FEATURES
from tests.brute_force import (
    ReferenceLogisticRegression,
    components,
    mask_invalid_values,
    held_out_scores,
    compute_vif,
    fill_with_median,
    min_max_scale,
    outside,
    scores,
)
from tests.helpers import load, to_pandas, read_csv_folder


def assert_scores(row, expected: dict, decimals: int = 3):
    """Assert that the scores match, allowing for rounding and for one test row on the decision boundary."""
    for name in expected.keys() & set(row.index):
        assert row[name] == pytest.approx(
            expected[name], abs=0.5 * 10**-decimals + 0.004
        ), name


def test_saved_variants_are_ranked(spark, data_dir, classified, tmp_path, reports):
    result = to_pandas(
        comparisons.score_variants(spark, data_dir, str(tmp_path)),
        ["stage", "strategy"],
    )
    x = mask_invalid_values(classified, PARTICLE_FEATURES, -999)
    train = classified.split == "train"
    for strategy in ("mean", "median", "max", "min"):
        imputed = x.fillna(x[train].agg(strategy))
        assert_scores(
            result.loc["imputed", strategy],
            held_out_scores(imputed, classified.y, train, ~train),
            2,
        )
        scaled = min_max_scale(imputed, train)
        assert_scores(
            result.loc["scaled", strategy],
            held_out_scores(scaled, classified.y, train, ~train),
            2,
        )
    assert (
        list(result.status) == ["untrainable"] + ["ok"] * 8
        and (result.n_train == train.sum()).all()
    )
    assert list(
        result.dropna().sort_values("f1", ascending=False, kind="stable").place
    ) == list(range(1, 9))
    assert list(
        read_csv_folder(tmp_path / "scores", encoding="cp949").place[:8]
    ) == list(range(1, 9))
    assert sum("confusion" in payload for payload in reports["variant"]) == 8
    with pytest.raises(FileExistsError):
        comparisons.score_variants(spark, data_dir, str(tmp_path))


def test_multiclass_scores_match_reference_on_saved_stages(spark, data_dir, tmp_path):
    result = to_pandas(
        comparisons.loan_variant_scores(spark, data_dir, str(tmp_path)),
        ["stage", "strategy"],
    )
    assert len(result) == 8
    for (stage, strategy), row in result.iterrows():
        saved_df = read_csv_folder(tmp_path / stage / f"strategy={strategy}")
        x = saved_df.iloc[:, 1:-2]
        y = saved_df.outcome
        train = saved_df.split == "train"
        accuracy = (
            ReferenceLogisticRegression(x[train], y[train], multinomial=True).predict(
                x[~train]
            )
            == y[~train]
        ).mean()
        assert_scores(
            row, {"f1": accuracy, "accuracy": accuracy, "n_train": train.sum()}, 2
        )


def test_em_imputation_ranks_first_for_correlated_sensors(spark, data_dir, readings):
    result = to_pandas(
        comparisons.imputation_errors(spark, data_dir), ["column_name", "method"]
    )
    assert len(result) == 49 and result.place["reservoirs", "em"] == 1
    for name, sensor in mask_invalid_values(
        readings, ["tp2", "h1", "motor_current"]
    ).items():
        assert result.n[name, "mean"] == pytest.approx(sensor.count() / 10, rel=0.05)
        for method in ("mean", "median", "min", "max"):
            expected = ((sensor - sensor.agg(method)) ** 2).mean() ** 0.5
            assert result.rmse[name, method] == pytest.approx(expected, rel=0.06)


def test_transform_search(spark, data_dir, classified, reports):
    result = to_pandas(
        comparisons.transform_search(spark, data_dir), ["log_column", "trim_column"]
    )
    x = min_max_scale(
        fill_with_median(mask_invalid_values(classified, PARTICLE_FEATURES, -999))
    )
    y = classified.y
    train = classified.split == "train"
    skewed_cols = x[train].skew().abs().nlargest(3).index
    correlated_cols = x[train].corrwith(y[train]).abs().nlargest(3).index
    expected = {
        ("none", "none"),
        ("combined", "none"),
        *((a, b) for a in skewed_cols for b in ["none", *correlated_cols]),
    }
    assert set(result.index) == expected
    for (log_col, trim_col), row in result.iterrows():
        trial_x = x.assign(
            **{
                name: np.log1p(x[name])
                for name in skewed_cols
                if log_col in (name, "combined")
            }
        )
        fit_rows = (
            train
            if trim_col == "none"
            else train & ~((y == 1) & outside(trial_x[trim_col], train & (y == 1)))
        )
        assert row.n_train == fit_rows.sum()
        assert_scores(row, held_out_scores(trial_x, y, fit_rows, ~train))
    assert list(reports["leaderboard"][0]["f1"]) == [
        ":".join(name) for name in result.sort_values("place").index
    ]


def test_pca_sweep(spark, data_dir, settled):
    result = to_pandas(comparisons.pca_sweep(spark, data_dir), "n_components")
    x = fill_with_median(mask_invalid_values(settled, PAYMENT_FEATURES))
    train = settled.split == "train"
    projections, variance_ratios = components((x - x.mean()) / x.std(ddof=0), 14)
    assert list(result.index) == list(range(2, 15))
    for n_components, row in result.iterrows():
        assert row.explained_share == pytest.approx(
            variance_ratios[:n_components].sum()
        )
        assert_scores(
            row,
            held_out_scores(
                projections[:, :n_components], settled.is_fraud, train, ~train
            ),
        )


def test_vif_ablation(spark, data_dir, classified):
    result = to_pandas(comparisons.vif_ablation(spark, data_dir), "trial")
    train = classified.split == "train"
    x = fill_with_median(
        mask_invalid_values(classified, PARTICLE_FEATURES, -999), train
    )
    cols_by_vif = compute_vif(x).index
    assert list(result.index) == [
        "baseline",
        "drop_1",
        "drop_1_2",
        "drop_1_2_3",
        "drop_2",
        "drop_3",
    ]
    for trial, row in result.iterrows():
        dropped_cols = [cols_by_vif[int(rank) - 1] for rank in trial.split("_")[1:]]
        assert row.dropped == "/".join(dropped_cols)
        assert_scores(
            row,
            held_out_scores(x.drop(columns=dropped_cols), classified.y, train, ~train),
        )


def test_individual_preprocessing_step_scores(spark, data_dir, settled):
    result = to_pandas(comparisons.preparation_step_scores(spark, data_dir), "trial")
    y = settled.is_fraud
    train = settled.split == "train"
    x = fill_with_median(mask_invalid_values(settled, PAYMENT_FEATURES), train)
    x_by_trial = {
        "imputed": x,
        "minmax": min_max_scale(x, train),
        "power": x.assign(amount=x.amount.clip(lower=0) ** 0.3),
    }
    for trial, trial_x in x_by_trial.items():
        assert_scores(result.loc[trial], held_out_scores(trial_x, y, train, ~train))

    is_inlier = ~outside(x, train).any(axis=1)
    trimmed = result.loc["trimmed"]
    assert (trimmed.n_train, trimmed.n_test) == (
        (train & is_inlier).sum(),
        (~train & is_inlier).sum(),
    )
    if y[train & is_inlier].nunique() < 2:
        assert trimmed[["f1", "f1_macro", "accuracy"]].isna().all()
    else:
        assert_scores(
            trimmed, held_out_scores(x, y, train & is_inlier, ~train & is_inlier)
        )
    oversampled = result.loc["oversampled"]
    assert (oversampled.n_train, oversampled.n_test) == (
        2 * (y[train] == 0).sum(),
        (~train).sum(),
    )
    assert (
        oversampled.accuracy > 0.9
        and oversampled.f1 > 0.4
        and oversampled.f1_macro > 0.65
    )


def test_fraud_scores_before_and_after_preprocessing(spark, large_data_dir):
    result = to_pandas(
        comparisons.fraud_before_after_scores(spark, large_data_dir),
        ["preparation", "model"],
    )
    labelled = load(large_data_dir, "card_payments").query("is_fraud in (0, 1)")
    y = labelled.is_fraud
    train = labelled.split == "train"
    x = fill_with_median(mask_invalid_values(labelled, PAYMENT_FEATURES), train)
    preprocessed = x.assign(amount=np.log1p(x.amount.clip(lower=0))), train & ~(
        (y == 1) & outside(x.v14, train & (y == 1))
    )
    for preparation, (trial_x, fit_rows) in {
        "before": (x, train),
        "after": preprocessed,
    }.items():
        assert_scores(
            result.loc[preparation, "logistic"],
            held_out_scores(trial_x, y, fit_rows, ~train),
        )
        assert (result.n_train[preparation] == fit_rows.sum()).all() and y[
            fit_rows
        ].sum() >= 500
        assert result.accuracy[preparation, "boosted"] > 1 - y[~train].mean()
        assert (
            result.f1[preparation, "boosted"]
            >= result.f1[preparation, "logistic"] - 0.15
        )


def test_variant_search_ranks_candidates_and_exports_winner(
    spark, data_dir, classified, tmp_path
):
    key = ["strategy", "model", "log_column", "trim_column"]
    result = to_pandas(
        comparisons.variant_model_search(spark, data_dir, str(tmp_path)), key
    )
    raw_x = mask_invalid_values(classified, PARTICLE_FEATURES, -999)
    y = classified.y
    train = classified.split == "train"
    for strategy in ("mean", "median", "max", "min"):
        x = min_max_scale(raw_x.fillna(raw_x.agg(strategy)))
        skewed_cols, correlated_cols = (
            x[train].skew().abs().nlargest(3).index,
            x[train].corrwith(y[train]).abs().nlargest(3).index,
        )
        logistic_results = result.loc[strategy, "logistic"]
        assert set(logistic_results.index) == {
            ("none", "none"),
            *((a, b) for a in skewed_cols for b in ["none", *correlated_cols]),
        }
        assert list(result.loc[strategy, "boosted"].index) == [("none", "none")]
        for (log_col, trim_col), row in logistic_results.iterrows():
            trial_x = (
                x if log_col == "none" else x.assign(**{log_col: np.log1p(x[log_col])})
            )
            fit_rows = (
                train
                if trim_col == "none"
                else train & ~((y == 1) & outside(trial_x[trim_col], train & (y == 1)))
            )
            assert_scores(
                row,
                held_out_scores(trial_x, y, fit_rows, ~train)
                | {"n_train": fit_rows.sum()},
            )
    assert list(result.sort_values("f1", ascending=False, kind="stable").place) == list(
        range(1, 57)
    )

    winner = result[result.place == 1].iloc[0]
    y_pred = (
        read_csv_folder(tmp_path / "predictions")
        .set_index("event_id")
        .prediction.sort_index()
    )
    assert scores(y[~train], y_pred)["f1"] == pytest.approx(winner.f1, abs=0.02)
    export_names = [
        f"{split}_{part}"
        for split in ("train", "test")
        for part in ("features", "targets")
    ]
    row_counts = [len(read_csv_folder(tmp_path / name)) for name in export_names]
    assert row_counts == [winner.n_train] * 2 + [(~train).sum()] * 2
    with pytest.raises(FileExistsError):
        comparisons.variant_model_search(spark, data_dir, str(tmp_path))
