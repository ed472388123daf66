from collections import Counter

import pytest

from tablewright.operators import balance
from tablewright.operators.balance import smote, upsample
from tablewright.operators.sampling import inject_nulls, flip_labels, train_test_split
from tablewright.plans import lookup
from tests.helpers import explain_plan, rows, values

SAMPLING_OPERATIONS = {
    "split": lambda df: train_test_split(df, ["id"], 0.3, stratify="y"),
    "blank": lambda df: inject_nulls(df, ["id"], {"x": 0.5}),
    "flip": lambda df: flip_labels(df, ["id"], "y", {0: 0.25, 1: 0.1}),
    "upsample": lambda df: upsample(df, ["id"], "y", 1),
    "smote": lambda df: smote(df, "id", ["x"], "y").stacked,
}


@pytest.fixture
def table(spark):
    return spark.range(1000).selectExpr("id", "sqrt(id) AS x", "INT(id % 10 = 0) AS y")


@pytest.mark.parametrize("draw", SAMPLING_OPERATIONS)
def test_sampling_is_independent_of_row_order_and_partitioning(table, draw):
    repartitioned = table.repartition(3, "x").sortWithinPartitions(
        "id", ascending=False
    )
    assert Counter(rows(SAMPLING_OPERATIONS[draw](table))) == Counter(
        rows(SAMPLING_OPERATIONS[draw](repartitioned))
    )


@pytest.mark.parametrize("draw", SAMPLING_OPERATIONS)
def test_sampling_handles_empty_input(table, draw):
    assert rows(SAMPLING_OPERATIONS[draw](table.filter("id < 0"))) == []


@pytest.mark.parametrize("draw", ["split", "blank", "flip"])
def test_exact_sampling_avoids_shuffle(table, draw):
    assert "Exchange" not in explain_plan(SAMPLING_OPERATIONS[draw](table))


def test_split_fraction_is_exact_and_validated(spark):
    assert (
        train_test_split(spark.range(100), ["id"], 0.07)
        .filter("split = 'test'")
        .count()
        == 7
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        train_test_split(spark.range(100), ["id"], 30)


def test_stratified_split_allocates_by_largest_remainder_then_lowest_label(frame):
    df = frame(
        "id int, y int", list(enumerate([10] * 5 + [2] * 5 + [7] * 6 + [None] * 4))
    )
    test_df = train_test_split(df, ["id"], 0.3, stratify="y").filter("split = 'test'")
    assert Counter(values(test_df, "y")) == {2: 2, 10: 1, 7: 2, None: 1}


def test_injected_null_counts_round_half_to_even(spark):
    df = spark.range(10).selectExpr("id", "id AS a", "id AS b", "id AS c")
    with_nulls = inject_nulls(df, ["id"], {"a": 0.25, "b": 0.35, "c": 0.0})
    assert [values(with_nulls, name).count(None) for name in "abc"] == [2, 4, 0]


def test_flip_labels_uses_per_class_fractions(table):
    flipped = rows(
        SAMPLING_OPERATIONS["flip"](table.withColumn("before", table.y)), "before", "y"
    )
    assert Counter(flipped) == {(0, 0): 675, (0, 1): 225, (1, 1): 90, (1, 0): 10}


def test_upsampling_is_uniform_when_minority_exceeds_broadcast_threshold(
    table, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    counts = Counter(
        values(
            upsample(table, ["id"], "y", 1, draws=20_000).filter("origin = 'drawn'"),
            "id",
        )
    )
    assert sum(counts.values()) == 20_000 and len(counts) == 100
    assert 60 < sum((n - 200) ** 2 / 200 for n in counts.values()) < 150
    assert upsample(table, ["id"], "y", 5).count() == 1000


def test_smote_handles_duplicate_points_and_tiny_classes(frame):
    duplicates_df = frame(
        "id string, x double, y string",
        [(f"r{i}", 1.0, "rare" if i < 9 else "usual") for i in range(100)],
    )
    synthetic = rows(
        smote(duplicates_df, "id", ["x"], "y").synthetic, "id", "neighbour_id", "x", "y"
    )
    assert len(synthetic) == 82 and all(
        a != b and rest == [1, "rare"] for a, b, *rest in synthetic
    )
    assert (
        smote(duplicates_df.filter("id = 'r0' OR y = 'usual'"), "id", ["x"], "y").count
        == 0
    )
    assert smote(duplicates_df, "id", ["x"], "y", ratio=0.05).synthetic.count() == 0


def test_smote_returns_same_rows_without_join_above_broadcast_threshold(
    spark, monkeypatch
):
    df = spark.range(400).selectExpr(
        "id", "DOUBLE(id * id) AS x", "INT(id % 40 = 0) AS y"
    )
    expected = sorted(rows(smote(df, "id", ["x"], "y").synthetic))
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(balance, "DRAWS_PER_LIST", 4)
    synthetic = smote(df, "id", ["x"], "y").synthetic
    assert "Join" not in explain_plan(synthetic) and "Exchange" not in explain_plan(
        synthetic
    )
    assert sorted(rows(synthetic)) == expected and [row[0] for row in expected] == list(
        range(1, 381)
    )
    assert all(
        a != b and x == pytest.approx(a * a + gap * (b * b - a * a))
        for _, a, b, gap, x, _ in expected
    )
