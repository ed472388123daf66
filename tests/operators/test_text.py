"""Tests for parsing text columns. The malformed values are synthetic."""

import datetime
import json

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tablewright.operators.components import fit_vector_pca
from tablewright.operators.dates import (
    FEATURES,
    DateFeatures,
    fit_date_features,
    infer_temporal_kinds,
)
from tablewright.operators.embedding import EmbedText
from tablewright.operators.json_columns import (
    ParseJson,
    fit_json_columns,
    explode_json_members,
)
from tablewright.operators.text_columns import (
    RadixToInteger,
    SplitAlphanumeric,
    standardize_spellings,
)
from tests.helpers import INF, rows, values


def test_splits_alphanumeric_codes(frame):
    codes = frame("c string", ["C85", "B57 B59", "T", "", None, "-007.5"])
    expected = [(85, "C"), (57, "B"), (None, "T"), (None, ""), (None, None), (7, "-")]
    assert rows(SplitAlphanumeric(["c"]).transform(codes)) == expected


@pytest.mark.parametrize("start, end", [(1, 3), (-2, 9), (0, -1), (3, 1), (-9, 2)])
def test_split_alphanumeric_follows_python_slice_semantics(frame, start, end):
    texts = ["", "a", "\U0001f600bcde"]
    result = SplitAlphanumeric(["c"], start, end).transform(frame("c string", texts))
    assert values(result, "ccat") == [text[start:end] for text in texts]


def test_parses_radix_literals(frame):
    valid = {
        "0b101": 5,
        " 0X1F\t": 31,
        "-42": -42,
        "+007": 7,
        "0x0": 0,
        "0x" + "0" * 30 + "f": 15,
    }
    valid |= {
        "0b" + "1" * 63: 2**63 - 1,
        "0x7fffffffffffffff": 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "0o17",
        "0x1g",
        "1.5",
        "",
        "0x",
        "-0b1",
        "0b2",
        "1 2",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    invalid += ["0x" + "f" * 16, "0b1" + "0" * 63, str(2**63)]
    result = RadixToInteger(["n"]).transform(frame("n string", [*valid, *invalid]))
    assert values(result, "dec_n") == [*valid.values(), *[None] * len(invalid)]


def test_calendar_features(frame):
    dates = frame(
        "d string", ["2021-01-01", "2/29/2024 1:05 PM", " 2024/03/10T2:30:01.5 "]
    )
    assert rows(DateFeatures({"d": list(FEATURES)}).transform(dates)) == [
        (2021, 1, 1, 4, 1, 1, 53, 1, 0, 0.0),
        (2024, 2, 29, 3, 1, 60, 9, 0, 1, 47100.0),
        (2024, 3, 10, 6, 1, 70, 10, 0, 0, 9001.5),
    ]


def test_parses_time_of_day(frame):
    valid = {"12:00 AM": 0, "12:30pm": 45000, "01:02:03 pM": 46923, "12:05": 43500}
    valid |= {"0:00:00.25": 0.2, "0:00:00.35": 0.4}
    valid |= {"12/12/2012 1:12:00 am": 4320, "23:59:59.123456789": 86399.1}
    invalid = [
        "24:00",
        "0:30 AM",
        "1:60",
        "1:00:60",
        "1:00:00.5 PM",
        "1:5",
        "1:00  PM",
        "",
        "1:00Z",
    ]
    invalid += ["2023-02-29 1:00"]
    result = DateFeatures({"t": ["time_seconds"]}).transform(
        frame("t string", [*valid, *invalid])
    )
    assert values(result, "t_time_seconds") == [*valid.values(), *[None] * len(invalid)]


def test_date_features_depend_on_inferred_temporal_kind(frame):
    noon = datetime.datetime(2024, 5, 6, 12)
    df = frame(
        "d date, t string, b timestamp_ntz, none string",
        [(noon.date(), "1:05", noon, "x"), (None,) * 4],
    )
    assert sorted(rows(infer_temporal_kinds(df, df.columns))) == [
        ("b", "both", 1, 0, 1),
        ("d", "date", 1, 0, 1),
        ("none", None, 0, 1, 1),
        ("t", "time", 1, 0, 1),
    ]
    expanded = fit_date_features(
        df, ["d", "t", "b"], ["year", "time_seconds"]
    ).transform(df)
    assert expanded.columns == [
        "none",
        "d_year",
        "t_time_seconds",
        "b_year",
        "b_time_seconds",
    ]


def test_date_options_and_errors(frame):
    df = frame("d string", ["31.12.2023", None])
    transformer = DateFeatures(
        {"d": ["day"]}, strict=True, drop_original=False, patterns={"d": ["dd.MM.yyyy"]}
    )
    assert rows(transformer.transform(df)) == [("31.12.2023", 31), (None, None)]
    with pytest.raises(PySparkException, match="unreadable date or time: 31.12.2023"):
        DateFeatures({"d": ["day"]}, strict=True).transform(df).collect()
    with pytest.raises(ValueError, match="unknown date feature"):
        DateFeatures({"d": ["century"]})
    with pytest.raises(ValueError, match="lacks the columns"):
        DateFeatures({"e": ["day"]}).transform(df)


def test_json_keys_become_typed_columns(frame):
    valid = [
        '{"a": 1, "A": true, "b.c": "1", "n": 1}',
        '{"a": 2, "n": 2.0, "o": {"p": [1]}, "z": null}',
        "{}",
    ]
    invalid = [
        "{bad",
        '{"a": 1} x',
        '{"a": 1}, {"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        "",
        "7",
        None,
    ]
    invalid += ['{"a":1},{"b":2}]', '{"a":1},null] junk', '{"a":1},{"end":""}]']
    parsed = ParseJson(["j"]).transform(frame("j string", valid + invalid))
    flattened = fit_json_columns(parsed, "j").transform(parsed)
    assert flattened.columns == ["j_A", "j_a__2", "j_b.c", "j_n", "j_o"]
    assert [dtype for _, dtype in flattened.dtypes] == [
        "boolean",
        "bigint",
        "string",
        "double",
        "string",
    ]
    assert rows(flattened) == [
        (True, 1, "1", 1.0, None),
        (None, 2, None, 2.0, '{"p":[1]}'),
        *[(None,) * 5] * 13,
    ]
    assert parsed.filter("j IS NULL").count() == len(invalid)


def test_explode_json_members_preserves_types(frame):
    text = r'{"k": 1, "k": "last", "gone": 1, "gone": null, "é\"": "a\nb", "big": 9223372036854775808, "e": -1e999}'
    members_df = explode_json_members(
        ParseJson(["j"]).transform(frame("j string", [text])), "j", []
    )
    assert sorted(
        rows(members_df, "column_name", "column_type", "number_value", "text_value")
    ) == [
        ("j_big", "double", 2.0**63, None),
        ("j_e", "double", -INF, None),
        ("j_k", "string", None, "last"),
        ('j_é"', "string", None, "a\nb"),
    ]


def test_thousands_of_json_keys_become_typed_columns(frame, reports):
    members = {f"k{i:04}": i for i in range(2500)}
    parsed = ParseJson(["j"]).transform(
        frame("j string", [json.dumps(members), '{"k0000": 7}'])
    )
    dfs = [
        group.transform(parsed) for group in fit_json_columns(parsed, "j").in_groups()
    ]
    assert [field for df in dfs for field in df.dtypes] == [
        (f"j_{key}", "bigint") for key in members
    ]
    assert [value for df in dfs for value in rows(df)[0]] == list(members.values())
    assert fit_json_columns(parsed, "j", min_values=2).keys == ["k0000"]
    assert reports["json keys"][-1] == {"column": "j", "too_rare": 2499, "columns": 1}


def test_custom_date_patterns_require_full_match(frame):
    valid = {
        " 20240229 ": (2024, 29, 0),
        "1.5.0001": (1, 5, 0),
        "2024.03.10 02:30": (2024, 10, 9000),
    }
    invalid = [
        "20230229",
        "00000101",
        "2024015",
        "2024.3.10 02:30",
        "2024.03.10 24:00",
        "２0240229",
        "20240229\n",
        None,
    ]
    transformer = DateFeatures(
        {"d": ["year", "day", "time_seconds"]},
        patterns={"d": ["yyyyMMdd", "M.d.yyyy", "yyyy.MM.dd HH:mm"]},
    )
    assert rows(transformer.transform(frame("d string", [*valid, *invalid]))) == [
        *valid.values(),
        *[(None,) * 3] * 8,
    ]
    with pytest.raises(ValueError, match="date pattern"):
        DateFeatures({"d": ["day"]}, patterns={"d": ["dd MMM yy"]}).transform(
            frame("d string", [])
        )


def test_vector_pca_ignores_malformed_and_wrong_length_vectors(frame):
    invalid = [
        "[1, 2)",
        "[1, 2, 3]",
        "[1] * 2",
        "[1, NaN]",
        "[1, 1e999]",
        "[01, 2]",
        "[1,, 2]",
        '["1", 2]',
        "[]",
        None,
    ]
    df = frame("v string", ["[0, 0]", " ( 3.0 ,4e0 ) ", "[-3,-4]", *invalid])
    projections = values(fit_vector_pca(df, "v", k=1).transform(df), "v_pca_0")
    assert projections[:3] == pytest.approx([0, 5, -5]) and projections[3:] == [
        None
    ] * len(invalid)


def test_duplicate_synonyms_do_not_duplicate_rows(frame):
    synonyms = [
        ("c", " Auto", "van"),
        *[("c", "auto", "car")] * 2,
        ("c", "bus", None),
        ("C", "bus", "x"),
    ]
    synonyms = frame("column_name string, spelling string, canonical string", synonyms)
    result = standardize_spellings(
        frame("c string", ["AUTO ", "Bus", None]), ["c"], synonyms
    )
    assert values(result, "c") == ["car", "bus", None]


def test_default_embedding_does_not_truncate_text(frame):
    long_text = "a " * 50_000
    texts = [
        "one two three four",
        "One two three five",
        "six seven",
        "한글",
        "...",
        None,
        long_text,
        long_text + "z",
    ]
    vectors = np.array(values(EmbedText("t").transform(frame("t string", texts)), "t"))
    assert np.linalg.norm(vectors, axis=1) == pytest.approx([1, 1, 1, 1, 0, 0, 1, 1])
    assert (
        vectors[0] @ vectors[1] > 0.7 > vectors[0] @ vectors[2]
        and (vectors[6] != vectors[7]).any()
    )


def test_embedding_with_custom_encoder(frame):
    def load_encoder():
        return lambda texts: [[len(text), 4] for text in texts]

    df = frame("t string", ["abc", None])
    np.testing.assert_allclose(
        values(EmbedText("t", 2, load_encoder).transform(df), "t"), [[0.6, 0.8], [0, 1]]
    )
    with pytest.raises(PySparkException, match="not 3 numbers per text"):
        EmbedText("t", 3, load_encoder).transform(df).collect()
