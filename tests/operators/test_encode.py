import pytest

from tablewright.operators import encode
from tablewright.operators.encode import (
    fit_label_encoder,
    fit_one_hot,
    fit_target_ordinal_encoder,
)
from tablewright.plans import lookup
from tablewright.plans.bounded import SizeLimitError
from tests.helpers import NAN, rows, values


def test_label_encoder_uses_native_sort_order(frame):
    numeric_df = frame("y double", [10.0, 2.0, 33.0, None, NAN])
    string_df = frame("y string", ["b", "\U0001f600", "B", "～"])
    assert values(fit_label_encoder(numeric_df, "y").transform(numeric_df), "y") == [
        1,
        0,
        2,
        None,
        None,
    ]
    assert values(fit_label_encoder(string_df, "y").transform(string_df), "y") == [
        1,
        3,
        0,
        2,
    ]


def test_one_hot_categories_are_case_sensitive(frame):
    encoder = fit_one_hot(frame("`c.d` string", ["a", "A", "x`y", None]), ["c.d"])
    assert encoder.labels() == {
        "c.d_A": "c.d_A",
        "c.d_a__2": "c.d_a",
        "c.d_x`y": "c.d_x`y",
    }
    assert rows(encoder.transform(frame("`c.d` string", ["a", "new", None]))) == [
        (0, 1, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(SizeLimitError):
        fit_one_hot(spark.range(encode.MAX_ONE_HOT_COLUMNS + 1), ["id"])


@pytest.mark.parametrize(
    "literal_codes, broadcast_bytes", [(128, 2**20), (1, 2**20), (1, 0)]
)
def test_target_ordinal_encoding_with_literal_broadcast_and_shuffle_lookups(
    frame, monkeypatch, literal_codes, broadcast_bytes
):
    monkeypatch.setattr(encode, "MAX_LITERAL_CODES", literal_codes)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    train_df = frame(
        "c string, y int",
        [("a", 1), ("a", 1), ("b", 0), ("c", 0), ("c", 1), ("Z", 1), ("late", None)],
    )
    df = frame("i int, c string", list(enumerate(["b", "c", "Z", "a", "late", None])))
    encoded_df = fit_target_ordinal_encoder(train_df, ["c"], "y").transform(df)
    assert (
        values(encoded_df.orderBy("i"), "c") == [0, 1, 2, 3, None, None]
        and dict(encoded_df.dtypes)["c"] == "int"
    )


def test_target_means_are_compared_beyond_double_precision(frame):
    df = frame("c string, y bigint", [("a", 2**60), ("a", 2**60 + 1), ("b", 2**60)])
    assert values(fit_target_ordinal_encoder(df, ["c"], "y").transform(df), "c") == [
        1,
        1,
        0,
    ]
