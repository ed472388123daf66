import numpy as np
import pytest

from tablewright.jobs.datasets import PAYMENT_FEATURES
from tablewright.models import boosted, logistic, newton
from tablewright.models.boosted import Boosting, fit_boosted
from tablewright.models.importance import permutation_importance, tree_importance
from tablewright.models.knn import knn_classify
from tablewright.models.logistic import fit_logistic
from tablewright.models.metrics import (
    METRICS,
    binary_metrics,
    confusion_matrix,
    collect_confusion_counts,
    multiclass_metrics,
)
from tablewright.models.trials import MODELS, Trial, run_trials
from tests.brute_force import ReferenceLogisticRegression
from tests.helpers import INF, to_pandas, rows, values

FEATURES = ["signal", "noise", "same"]


@pytest.fixture
def planted(spark):
    """Return synthetic data whose labels are determined by ``signal``, with label noise in 5% of rows."""
    return spark.range(600, numPartitions=4).selectExpr(
        "id",
        "pmod(hash(id), 90) / 30 AS signal",
        "pmod(hash(id, 1), 1000) * 1e3 AS noise",
        "0.99D AS same",
        "IF(id % 20 = 0, INT(id % 3), INT(signal)) AS grade",
        "INT(grade = 2) AS y",
        "IF(id % 7 < 2, 'test', 'train') AS split",
    )


@pytest.mark.parametrize(
    "label, multinomial", [("y", False), ("y", True), ("grade", True)]
)
@pytest.mark.parametrize("newton_limit", [logistic.MAX_NEWTON_PARAMETERS, 0])
def test_newton_and_lbfgs_converge_to_same_optimum(
    planted, monkeypatch, label, multinomial, newton_limit
):
    monkeypatch.setattr(logistic, "MAX_NEWTON_PARAMETERS", newton_limit)
    pdf = to_pandas(planted)
    reference_model = ReferenceLogisticRegression(
        pdf[FEATURES], pdf[label], multinomial
    )
    model = fit_logistic(planted, FEATURES, label, multinomial=multinomial)
    assert model.objective(planted, label) == (
        pytest.approx(reference_model.objective(reference_model.weights), rel=1e-7),
        600,
    )
    assert values(model.transform(planted), "prediction") == list(
        reference_model.predict(pdf[FEATURES])
    )


@pytest.mark.parametrize("newton_limit", [logistic.MAX_NEWTON_PARAMETERS, 0])
def test_weight_is_invariant_to_large_feature_offset(
    planted, monkeypatch, newton_limit
):
    expected = fit_logistic(planted, ["signal"], "y", warm_start_rows=0).weights[1][0]
    monkeypatch.setattr(logistic, "MAX_NEWTON_PARAMETERS", newton_limit)
    for offset in (0, 1e7, 1e9):
        shifted_df = planted.selectExpr(f"signal + {offset}D AS signal", "y")
        assert fit_logistic(shifted_df, ["signal"], "y").weights[1][0] == pytest.approx(
            expected, abs=1e-3
        )


def test_trial_scores_are_invariant_to_large_feature_offset(planted):
    results = run_trials(
        planted,
        "y",
        {offset: Trial([f"signal + {offset}D"]) for offset in (0, 1e7, 1e9)},
    )
    assert (
        results[0].scores() == results[1e7].scores() == results[1e9].scores()
        and results[0].scores()[0] > 0.85
    )


@pytest.mark.parametrize("newton_limit", [logistic.MAX_NEWTON_PARAMETERS, 0])
def test_fit_raises_on_non_convergence(planted, monkeypatch, newton_limit):
    monkeypatch.setattr(logistic, "MAX_NEWTON_PARAMETERS", newton_limit)
    monkeypatch.setattr(logistic, "MAX_LBFGS_PASSES", 1)
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic(planted, FEATURES, "y")


@pytest.mark.parametrize("label", ["y", "grade"])
def test_converges_in_few_passes_when_partitioned_by_label(planted, monkeypatch, label):
    monkeypatch.setattr(newton, "MAX_PASSES", 12)
    partitioned_model = fit_logistic(
        planted.repartitionByRange(7, label, "id"), FEATURES, label
    )
    np.testing.assert_allclose(
        partitioned_model.weights,
        fit_logistic(planted, FEATURES, label).weights,
        atol=1e-3,
    )


def test_discards_poor_warm_start(spark, large_data_dir, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 15)
    payments_df = spark.read.parquet(f"{large_data_dir}/card_payments.parquet").dropna()
    partitioned_df = payments_df.repartitionByRange(16, "is_fraud", "v1")
    baseline_model, partitioned_model = (
        fit_logistic(df, PAYMENT_FEATURES, "is_fraud")
        for df in (payments_df, partitioned_df)
    )
    np.testing.assert_allclose(
        baseline_model.weights, partitioned_model.weights, atol=1e-4
    )


@pytest.mark.parametrize("fit", [fit_logistic, fit_boosted])
def test_single_class_missing_labels_and_incomplete_rows(frame, fit):
    df = frame(
        "x double, y string",
        [(1.0, "only"), (2.0, "only"), (INF, "only"), (None, None)],
    )
    assert values(fit(df, ["x"], "y").transform(df), "prediction") == [
        "only",
        "only",
        None,
        None,
    ]
    with pytest.raises(ValueError, match="to learn from"):
        fit(df.where("y IS NULL"), ["x"], "y")


def test_boosting_is_invariant_to_partitioning_and_row_order(spark, planted):
    input_dfs = (
        planted,
        planted.repartition(3, "noise").sortWithinPartitions("signal"),
    )
    baseline_model, partitioned_model = (
        fit_boosted(df, FEATURES, "grade", ["id"], Boosting(trees=3))
        for df in input_dfs
    )
    assert (
        baseline_model.gain_shares() == partitioned_model.gain_shares()
        and baseline_model.models[0].getNumTrees == 3
    )
    assert (
        collect_confusion_counts(baseline_model.transform(planted), "grade").accuracy
        > 0.93
    )
    assert (
        values(tree_importance(spark, baseline_model), "feature") == FEATURES
        and baseline_model.gain_shares()["same"] == 0
    )


def test_permuting_signal_reduces_accuracy_to_chance_level(planted):
    model = fit_logistic(planted, FEATURES, "y")
    importance_pdf = to_pandas(
        permutation_importance(model, planted, ["id"], "y"), "feature"
    )
    scored_pdf = to_pandas(model.transform(planted))
    accuracy = (scored_pdf.y == scored_pdf.prediction).mean()
    prevalence = scored_pdf.y.mean()
    predicted_positive_rate = scored_pdf.prediction.mean()
    assert (
        importance_pdf.base_accuracy["signal"] == pytest.approx(accuracy)
        and importance_pdf.place["signal"] == 1
    )
    assert importance_pdf.mean_drop["signal"] == pytest.approx(
        accuracy
        - prevalence * predicted_positive_rate
        - (1 - prevalence) * (1 - predicted_positive_rate),
        abs=0.02,
    )
    assert (
        importance_pdf.mean_drop["same"] == 0
        and abs(importance_pdf.mean_drop["noise"]) < 0.01
    )


def test_knn_breaks_ties_by_lowest_class(frame):
    train_df = frame(
        "id int, x double, y int",
        [(1, 1.0, 9), (2, 2.0, 4), (3, 3.0, 7), (4, 3.0, 9), (5, 0.0, None)],
    )
    query_df = frame("id int, x double", [(0, 0.0)])
    assert rows(knn_classify(train_df, query_df, "id", ["x"], "y")) == [
        (0, 0, [1, 2, 3], [1, 2, 3], 4)
    ]
    assert rows(knn_classify(train_df.limit(0), query_df, "id", ["x"], "y")) == [
        (0, 0, [], [], None)
    ]


@pytest.mark.parametrize("model", MODELS)
def test_untrainable_trials_do_not_abort_other_trials(planted, model):
    trials = {
        "signal": Trial(["signal"]),
        "gaps": Trial(["nullif(signal, 1)"]),
        "one class": Trial(["signal"], train="grade = 0"),
    }
    results = run_trials(planted, "grade", trials, model)
    assert (results["signal"].n_train, results["signal"].n_test) == (428, 172)
    assert results["signal"].scores()[0] > 0.85
    assert results["gaps"].scores() == results["one class"].scores() == (None,) * 4


def test_binary_metrics(frame):
    df = frame(
        "y int, prediction int",
        [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5 + [(None, 1)],
    )
    expected = {"accuracy": 0.7, "precision": 2 / 3, "recall": 0.5, "f1": 4 / 7}
    assert rows(binary_metrics(df, "y", "prediction")) == [
        (2, 1, 2, 5, *expected.values())
    ]
    assert collect_confusion_counts(df, "y").scores() == expected
    assert rows(
        binary_metrics(df.where("y + prediction = 0"), "y", "prediction"), *METRICS
    ) == [(0, 0, 0)]


def test_driver_and_distributed_metric_averages_match(frame):
    df = frame(
        "y string, prediction string",
        [("a", "a"), ("a", "b"), ("b", "b"), ("c", "d"), ("e", None)],
    )
    confusion_counts = collect_confusion_counts(df, "y")
    for averaging, *metrics in rows(
        multiclass_metrics(df, "y", "prediction"), "averaging", *METRICS
    ):
        assert metrics == pytest.approx(
            list(confusion_counts.averaged(averaging).values())
        )
    cell_counts = [n for *_, n in sorted(rows(confusion_matrix(df, "y", "prediction")))]
    assert cell_counts == sum(confusion_counts.summary()["confusion"], [])
    assert rows(multiclass_metrics(df.where("y = 'e'"), "y", "prediction")) == []


def test_boosting_adds_partitions_to_bound_task_size(spark, monkeypatch):
    partition_sizes = []
    original_fit = boosted.GBTClassifier.fit

    def fit_and_record_sizes(estimator, train_df):
        partition_sizes.extend(
            values(
                train_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(boosted.GBTClassifier, "fit", fit_and_record_sizes)
    monkeypatch.setattr(boosted, "MAX_BYTES_PER_TASK", 27_000)
    df = spark.range(1200).selectExpr("id", "DOUBLE(id % 2) AS x", "id % 2 AS y")
    model = fit_boosted(df, ["x"], "y", ["id"], Boosting(trees=1))
    assert (
        sum(partition_sizes) == 1200
        and len(partition_sizes) == 12
        and max(partition_sizes) < 150
    )
    assert model.transform(df).where("prediction = y").count() == 1200
