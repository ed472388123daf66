import statistics
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.plans import quantiles
from tablewright.plans.bounded import SizeLimitError, collect_bounded, create_local_df
from tablewright.plans.quantiles import (
    Quantiles,
    SeriesKey,
    exact_quantiles,
    compute_order_statistics,
)
from tests.helpers import INF, NAN

PROBABILITIES = [0.01, 0.25, 0.5, 0.7, 0.99]
RNG = np.random.default_rng(1)
SAMPLES = {
    "normal": RNG.normal(size=20_001),
    "a third tied": np.where(RNG.random(20_000) < 1 / 3, 0.1, RNG.normal(size=20_000)),
    "far from zero": 1e12 + RNG.random(20_000),
    "neighbouring doubles": 1 + RNG.integers(0, 1000, 20_000) * 2.0**-52,
    "every magnitude": RNG.choice([-1, 1], 20_000)
    * 10.0 ** RNG.uniform(-320, 300, 20_000),
}


def test_quartiles_interpolate_and_skip_missing_values(frame):
    df = frame(
        "x double, empty int",
        [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None, NAN, INF, -INF)],
    )
    assert exact_quantiles(df, ["x", "empty"], [0.25, 0.5, 0.75]) == {
        "x": Quantiles(4, 1, 10, (1.75, 2.5, 4.75))
    }


@pytest.mark.parametrize("subdivisions", [quantiles.MAX_SUBDIVISIONS, 16])
def test_quantiles_match_full_sort_on_pathological_distributions(
    frame, monkeypatch, subdivisions
):
    monkeypatch.setattr(quantiles, "MAX_SUBDIVISIONS", subdivisions)
    columns = [[*sample, None][:20_001] for sample in SAMPLES.values()]
    df = frame(
        ", ".join(f"`{name}` double" for name in SAMPLES), list(zip(*columns))
    ).repartition(5)
    result = exact_quantiles(df, list(SAMPLES), PROBABILITIES)
    for name, sample in SAMPLES.items():
        percentiles = statistics.quantiles(
            map(Fraction, np.sort(sample)), n=100, method="inclusive"
        )
        assert result[name].values == tuple(
            float(percentiles[round(100 * p) - 1]) for p in PROBABILITIES
        ), name


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40)
)
def test_order_statistics_match_sorted_values(spark, sample):
    df = create_local_df(spark, [(x,) for x in sample], "x double")
    result = compute_order_statistics(
        df, ["x"], lambda _: {SeriesKey(0): range(len(sample))}
    )[SeriesKey(0)]
    assert [result.values[rank] for rank in range(len(sample))] == sorted(sample)


def test_grouped_order_statistics_preserve_bigint_precision(frame):
    data = [
        (group, 2**63 - 1 - i * step)
        for group, step in (("a", 1), (None, 2))
        for i in range(99)
    ]
    df = frame("g string, x bigint", data)
    result = compute_order_statistics(
        df, ["x"], lambda counts: dict.fromkeys(counts, [88]), group="g"
    )
    assert {series: stats.values[88] for series, stats in result.items()} == {
        SeriesKey(0, "a"): 2**63 - 11,
        SeriesKey(0, None): 2**63 - 21,
    }


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(SizeLimitError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")
