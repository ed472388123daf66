from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators.carry_forward import forward_fill
from tablewright.operators.gaussian_fill import fit_gaussian_fill
from tablewright.operators.impute import (
    STRATEGIES,
    CategoricalImputer,
    ConstantImputer,
    fit_fill,
    fit_imputers,
    fit_mode_imputer,
)
from tablewright.plans import ordering
from tablewright.plans.storage import materialize
from tests.helpers import INF, NAN, to_pandas, rows, values


def test_imputation_strategies(frame):
    df = frame(
        "x double, empty int",
        [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None, NAN, -INF)],
    )
    imputers = fit_imputers(df, df.columns, STRATEGIES)
    assert [
        imputers[strategy].values["x"] for strategy in ("mean", "median", "max", "min")
    ] == [4, 2.5, 10, 1]
    assert rows(imputers["median"].transform(df))[3:] == [
        (10, None),
        (2.5, None),
        (2.5, None),
        (2.5, None),
    ]
    with pytest.raises(ValueError, match="unknown imputation strategy"):
        fit_fill(df, strategy="mode")


def test_imputes_numeric_columns_with_median_by_default(frame):
    df = frame(
        "n int, flag boolean, text string",
        [(1, True, "a"), (2, True, None), (None, None, "b")],
    )
    assert rows(fit_fill(df).transform(df)) == [
        (1, 1, "a"),
        (2, 1, None),
        (1.5, 1, "b"),
    ]


def test_mode_imputer_breaks_ties_by_native_sort_order(frame):
    data = [(10, "", None), (2, "", None), (None, "b", None), (None, None, None)]
    df = frame("n int, t string, empty string", data)
    assert rows(fit_mode_imputer(df, df.columns).transform(df))[-1] == (2, "", None)


def test_mode_imputer_handles_wide_table(spark):
    df = spark.range(3).selectExpr(*(f"{i} + id % 2 AS c{i}" for i in range(70)))
    assert fit_mode_imputer(df, df.columns).values == {
        f"c{i}": str(i) for i in range(70)
    }


def test_constant_imputation_preserves_column_types(frame):
    df = frame("n int, x double, t string", [(None, INF, None)])
    imputed_df = CategoricalImputer(["t"]).transform(
        ConstantImputer({"n": 0, "x": 0}).transform(df)
    )
    assert rows(imputed_df) == [(0, 0, "Missing")] and imputed_df.dtypes == df.dtypes


@pytest.mark.parametrize("by", [["unit"], []])
def test_forward_fill_matches_pandas_across_many_chunks(spark, monkeypatch, by):
    monkeypatch.setattr(ordering, "ROWS_PER_CHUNK", 20)
    df = (
        spark.range(3000, numPartitions=5)
        .selectExpr("IF(id % 3 = 0, 1000, id) AS id")
        .selectExpr(
            "id",
            "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 7 > 0 THEN id % 40 END AS unit",
            "IF(id % 11 = 0, NULL, pmod(hash(id), 300)) AS time",
            "IF(pmod(hash(id, 1), 150) = 0, DOUBLE(id), DOUBLE('nan')) AS rare",
            "IF(pmod(hash(id, 2), 2) = 0, id, NULL) AS common",
        )
    )
    expected_pdf = to_pandas(df).sort_values(["time", "id"])
    timestamped_pdf = expected_pdf[expected_pdf.time.notna()]
    expected_pdf.update(
        timestamped_pdf.groupby(timestamped_pdf.unit.fillna(-1) * len(by))[
            ["rare", "common"]
        ].ffill()
    )
    result_pdf = to_pandas(forward_fill(df, ["rare", "common"], by, ["time", "id"]))
    np.testing.assert_array_equal(result_pdf.sort_values(["time", "id"]), expected_pdf)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "time", ["id", "7", "INT(NULL)"], ids=["one long series", "all copies", "no times"]
)
def test_forward_fill_splits_single_series_across_partitions(spark, time):
    df = spark.range(8000, numPartitions=32).selectExpr(
        "1 AS unit", f"{time} AS time", "DOUBLE(id % 2) AS x"
    )
    filled_df = forward_fill(materialize(df), ["x"], ["unit"], ["time"])
    partition_ids = values(filled_df.withColumn("task", F.spark_partition_id()), "task")
    assert max(Counter(partition_ids).values()) <= 8000 / 2


def test_forward_fill_handles_all_null_timestamps(frame):
    assert values(
        forward_fill(frame("t int, x double", [(None, NAN)]), ["x"], [], ["t"]), "x"
    ) == [None]


def test_gaussian_imputation_recovers_exact_linear_relationship(frame):
    observed_rows = [(float(x), 2.0 * x + 1, 0.1, None) for x in range(20)]
    df = frame(
        "x double, y double, same double, empty double",
        [*observed_rows, (30.0, NAN, None, None), (None,) * 4],
    )
    imputer = fit_gaussian_fill(df, df.columns)
    mean = (sum(range(20)) + 30) / 21
    expected = [*observed_rows, (30, 61, 0.1, None), (mean, 2 * mean + 1, 0.1, None)]
    assert imputer.converged and rows(imputer.transform(df)) == [
        pytest.approx(row, abs=1e-5) for row in expected
    ]
    assert not fit_gaussian_fill(df, df.columns, max_iterations=1).converged
