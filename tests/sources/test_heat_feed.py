"""Tests for heat feed ingestion. The malformed lines are synthetic."""

import json

import pytest

from tablewright.sources.csv_documents import infer_columns
from tablewright.sources.search_index import SearchIndexClient
from tablewright.workflows.heat import export_feed, load_index
from tests.helpers import read_csv_folder, rows

FILES = {
    "heat_1_7_1.csv": (
        "\N{BYTE ORDER MARK}Reg_Dt,DATE,heat_demand_hour_max\r\n\r\n"
        '"a,""b""",2024-01-01 08:00:00,1d\r\n,2024-01-01 09:00:00, 2.5\r\n'
    ),
    "heat_2_8_2.csv": (
        "date,heat_demand_hour_max\n2024-01-01 24:00:00,1\n2024-01-01 10:00:00,1,\n2024-01-01 11:00:00,1e999"
    ),
    "heat_3_8_3.csv": "",
}


@pytest.fixture
def feed_dir(tmp_path):
    (tmp_path / "feed").mkdir()
    for name, text in FILES.items():
        (tmp_path / "feed" / name).write_bytes(text.encode())
    return str(tmp_path / "feed")


def test_export_feed_unions_files_by_column_name(spark, feed_dir, tmp_path, reports):
    feed_df = export_feed(spark, feed_dir, str(tmp_path))
    assert sorted(
        rows(feed_df, "site_id", "line_no", "date", "heat_demand_hour_max", "reg_dt")
    ) == [
        (7, 3, "2024-01-01T08:00:00.000", None, 'a,"b"'),
        (7, 4, "2024-01-01T09:00:00.000", 2.5, None),
        (8, 4, "2024-01-01T11:00:00.000", None, None),
    ]
    assert read_csv_folder(tmp_path / "export").shape == (3, 6) and reports[
        "feed export"
    ] == [{"bad_lines": 2}]
    assert sorted(
        rows(spark.read.json(f"{tmp_path}/rejected"), "file_name", "line_no", "problem")
    ) == [
        ("heat_2_8_2.csv", 2, "unreadable date"),
        ("heat_2_8_2.csv", 3, "wrong number of fields"),
    ]


def test_rejected_documents_are_reported_and_skipped(
    spark, feed_dir, tmp_path, reports
):
    def send_bulk_request(body: str) -> dict:
        documents = map(json.loads, body.splitlines()[1::2])
        return {
            "items": [
                {"index": {"error": "too early"} if doc["date"] < "2024" else {}}
                for doc in documents
            ]
        }

    recreated_indices = []
    documents = load_index(
        spark,
        feed_dir,
        "Heat",
        str(tmp_path),
        SearchIndexClient(recreated_indices.append, send_bulk_request),
    )
    assert recreated_indices == ["heat"]
    expected = [
        ("heat", "2024-01-01T00:00:00.000"),
        ("heat", "2024-01-01T02:00:00.000"),
    ]
    assert sorted(rows(documents, "index_name", "date")) == expected
    assert reports["index load"][0]["skipped"] == {
        "refused": 1,
        "unreadable date": 1,
        "wrong number of fields": 1,
    }
    with pytest.raises(ValueError, match="valid index name"):
        load_index(spark, feed_dir, "two words", str(tmp_path))


def test_missing_value_widens_integer_column_to_double(frame):
    csv_df = frame(
        "csv_text string",
        ["A,b,c,d\n+1 ,2,3,4\n5,NA,1e3,0x1\nragged", "a,e\n", f"f\n{2**63}"],
    )
    assert sorted(rows(infer_columns(csv_df))) == [
        ("a", 2, 2, 0, "bigint"),
        ("b", 1, 2, 1, "double"),
        ("c", 1, 2, 0, "double"),
        ("d", 1, 2, 0, "string"),
        ("e", 1, 0, 0, "double"),
        ("f", 1, 1, 0, "double"),
    ]
