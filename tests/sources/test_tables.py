from datetime import date, datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError

from tablewright.plans.parallel import partition_count
from tablewright.sources.csv_files import (
    KOREAN_WINDOWS_ENCODING,
    CsvFiles,
    write_csv,
    write_summary_csv,
)
from tablewright.sources.sql_tables import SqlTable
from tablewright.sources.stages import find_variants, read_variant, write_stage
from tablewright.sources.tables import export_json_lines, read_date_range, read_table
from tests.helpers import NAN, explain_plan, rows, values


def test_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    lines = ["n;x.y;t;empty;big", *["1;2;3;;4"] * 500, f"NA;-inf;x;null;{2**63}"]
    (tmp_path / "table.csv").write_text("\n".join(lines))
    df = CsvFiles(str(tmp_path / "table.csv"), delimiter=";").read(spark)
    assert dict(df.dtypes) == {
        "n": "bigint",
        "x.y": "double",
        "t": "string",
        "empty": "double",
        "big": "double",
    }
    assert rows(df)[-2:] == [
        (1, 2, "3", None, 4),
        (None, float("-inf"), "x", None, 2.0**63),
    ]


def test_csv_round_trip_preserves_text(spark, frame, tmp_path):
    data = list(
        enumerate(
            [" padded ", 'a "quote", a comma', "two\nlines", "back\\slash\\", None]
        )
    )
    write_csv(frame("id int, t string", data), f"{tmp_path}/table")
    assert sorted(rows(read_table(spark, f"{tmp_path}/table"))) == data


def test_csv_with_unescaped_quote_is_splittable(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        "id,size\n" + '1,5" disk\n2,"a ""b"", c"\n' * 400_000
    )
    df = read_table(spark, str(tmp_path))
    assert partition_count(df) > 1 and sorted(rows(df.distinct())) == [
        (1, '5" disk'),
        (2, 'a "b", c'),
    ]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_table(spark, str(tmp_path))


def test_writes_summary_csv_in_cp949(frame, tmp_path):
    write_summary_csv(
        frame("name string", ["똠방각하", "b"]),
        f"{tmp_path}/scores",
        KOREAN_WINDOWS_ENCODING,
    )
    (path,) = (tmp_path / "scores").glob("*.csv")
    assert path.read_text("cp949").split() == ["name", "똠방각하", "b"]


def test_write_stage_overwrites_only_the_target_stage(spark, tmp_path):
    root = str(tmp_path)
    (tmp_path / "notes").mkdir()
    write_stage({"mean": spark.range(1), "max": spark.range(2)}, root, "imputed")
    write_stage({"mean": spark.range(3)}, root, "scaled", "parquet")
    write_stage({"min": spark.range(4), "none": spark.range(0)}, root, "imputed")
    row_counts = {
        variant: read_variant(spark, root, *variant).count()
        for variant in find_variants(spark, root)
    }
    assert row_counts == {
        ("imputed", "min"): 4,
        ("imputed", "none"): 0,
        ("scaled", "mean"): 3,
    }
    with pytest.raises(FileExistsError, match="will not be replaced"):
        write_stage({"min": spark.range(4)}, root, "notes")
    with pytest.raises(ValueError, match="plain dataset name"):
        write_stage({"min": spark.range(4)}, root, "..")


def test_json_lines_export_preserves_values_except_non_finite_numbers(frame, tmp_path):
    text = ' "a"\\\n\x00\N{LINE SEPARATOR}\U0001f600 '
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    df = frame(
        "id int, t string, at timestamp_ntz, x double",
        [(1, text, timestamp, 1e-320), (2, "", None, NAN)],
    )
    exported_df = export_json_lines(df, f"{tmp_path}/records").orderBy("id")
    assert rows(exported_df.drop("document")) == [
        (1, text, timestamp, 1e-320),
        (2, "", None, None),
    ]
    first, second = values(exported_df, "document")
    assert (
        len(first.splitlines()) == 1 and second == '{"id":2,"t":"","at":null,"x":null}'
    )


def test_date_range_filter_is_pushed_down_to_parquet(spark, data_dir):
    year_df = read_date_range(
        spark,
        f"{data_dir}/power_meter_days.parquet",
        "dt",
        date(2020, 1, 1),
        date(2020, 12, 31),
    )
    assert "GreaterThanOrEqual(dt,2020-01-01), LessThan(dt,2021-01-01)" in explain_plan(
        year_df
    )


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, frame):
    # Spark's bundled Derby runs embedded in the test JVM, so it needs no server or port.
    url = "jdbc:derby:memory:meters;create=true"
    days = [(i, date(2019, 12, 25) + timedelta(days=i)) for i in range(400)] + [
        (400, None)
    ]
    frame("ID int, DT date", days).coalesce(1).write.jdbc(url, "DAYS")

    full_df = read_table(spark, SqlTable(url, "DAYS", split_by="ID", tasks=4))
    assert full_df.rdd.getNumPartitions() == 4 and sorted(rows(full_df)) == days
    source_by_date = SqlTable(url, "DAYS", split_by="DT", tasks=3)
    year_df = read_date_range(
        spark, source_by_date, "DT", date(2020, 1, 1), date(2020, 12, 31)
    )
    assert year_df.rdd.getNumPartitions() == 3 and sorted(rows(year_df)) == days[7:373]
    assert "GreaterThanOrEqual(DT,2020-01-01)" in explain_plan(year_df)
