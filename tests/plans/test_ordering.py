from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.plans import ordering
from tablewright.plans.ordering import (
    CHUNK,
    binary_search,
    cumulative_counts,
    number_rows,
    plan_chunks,
)
from tests.helpers import explain_plan, rows, values


@pytest.fixture
def skewed(spark):
    return spark.range(6000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 7, pmod(hash(id), 500)) AS key"
    )


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_in_order_across_partitions(skewed):
    numbered, count = number_rows(skewed, ["key"], "n")
    sorted_rows = sorted(rows(numbered, "n", "key"))
    assert count == 6000 and len(numbered.inputFiles()) > 4
    assert sorted_rows == list(enumerate(sorted(values(skewed, "key"))))


def test_number_rows_handles_empty_input(frame):
    numbered, count = number_rows(frame("key int", []), ["key"], "n")
    assert (rows(numbered), count) == ([], 0)


def test_chunks_preserve_sort_order_and_split_hot_keys(skewed):
    assignments = sorted(
        rows(plan_chunks(skewed, ["key", "id"]).assign(skewed), "key", "id", CHUNK)
    )
    chunks = [chunk for *_, chunk in assignments]
    assert chunks == sorted(chunks) and max(Counter(chunks).values()) < 6000 / 5


def test_filter_after_deep_binary_search_keeps_query_plan_small(spark):
    result = binary_search(
        spark.range(100_000),
        "n",
        60_000,
        lambda i: F.when(i < 60_000, F.col("id") > i * 2),
    )
    assert len(explain_plan(result.filter("n = 40000"))) < 20_000
    assert values(result.filter("n = 40000"), "id") == [79_999, 80_000]


def test_cumulative_counts_across_chunks(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_CHUNK", 50)
    df = skewed.selectExpr("INT(id % 2) AS series", "DOUBLE(key) AS value")
    counts = Counter(rows(df))
    result = rows(
        cumulative_counts(df, {"n": F.count("*")}),
        "series",
        "value",
        "n",
        "n_upto",
        "n_total",
    )
    assert sorted(result) == [
        (
            series,
            value,
            n,
            sum(m for (s, v), m in counts.items() if s == series and v <= value),
            3000,
        )
        for (series, value), n in sorted(counts.items())
    ]
