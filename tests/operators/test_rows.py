from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tablewright.operators import rows as ops
from tablewright.operators.intervals import fit_interval_label, parse_intervals
from tablewright.plans import lookup
from tests.helpers import NAN, rows, values


def test_select_features_puts_target_last(frame):
    df = frame("a int, y int, b int, c int", [])
    assert ops.select_features(df, "y", keep=["c", "a"]).columns == ["a", "c", "y"]
    assert ops.select_features(df, "y", remove=["b", "absent"]).columns == [
        "a",
        "c",
        "y",
    ]


def test_drops_incomplete_rows(frame):
    df = frame(
        "x double, t string", [(1.0, ""), (NAN, "a"), (-999.0, "a"), (2.0, None)]
    )
    assert rows(ops.drop_incomplete(df, df.columns, -999)) == [(1, "")]


def test_recode_applies_first_matching_rule(frame):
    rules = [(F.col("n") < 4, 4), (F.col("n") <= 5, 5)]
    recoded = ops.recode(frame("n int", [1, 5, 9, None]), "n", rules)
    assert rows(recoded) == [(4, True), (5, False), (9, False), (None, False)]


def test_timestamp_from_position_ignores_daylight_saving(frame):
    start = datetime(2024, 3, 10, 1)
    timestamps_df = frame("n bigint", [0, 90, 2**31]).select(
        ops.timestamp_from_position("n", start, timedelta(minutes=1))
    )
    assert rows(timestamps_df) == [
        (start + timedelta(minutes=n),) for n in (0, 90, 2**31)
    ]


def test_slice_rows_handles_overlaps_out_of_range_pages_and_duplicates(spark):
    df = spark.range(900).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 400 WHEN id % 50 > 0 THEN id END AS t"
    )
    sorted_values = sorted(values(df, "t"), key=lambda t: (t is None, t))
    pages = [range(0, 10), range(5, 15), range(255, 270), range(880, 1000)]
    expected = [
        (i, t) for i, t in enumerate(sorted_values) if any(i in page for page in pages)
    ]
    assert sorted(rows(ops.slice_rows(df, ["t"], lambda _: pages))) == expected
    assert rows(ops.slice_rows(df.limit(0), ["t"], lambda _: pages)) == []


def test_nest_records_pagination_preserves_all_records(frame):
    df = frame(
        "id int, name string", [(i, "a") for i in (5, -1, 3, 0, 2)] + [(7, None)]
    )
    assert rows(ops.nest_records(df, "name", "id").select("records.id")) == [
        ([-1, 0, 2, 3, 5],)
    ]
    paginated = ops.nest_records(df, "name", "id", page_size=3).select(
        "page", "records.id"
    )
    assert sorted(rows(paginated)) == [(0, [-1, 0, 2]), (1, [3, 5])]


def test_duplicate_index_makes_rows_unique(frame):
    indexed_rows = rows(
        ops.add_duplicate_index(frame("id int", [1, 2, 2, 3, 2, 4, 4]), "id", "copy")
    )
    assert len(set(indexed_rows)) == 7 and sorted(key for key, _ in indexed_rows) == [
        1,
        2,
        2,
        2,
        3,
        4,
        4,
    ]


def test_compare_by_key_is_null_safe(frame):
    left = frame("id int, x int", [(1, None), (2, 2), (3, None)])
    right = frame("id int, x int", [(1, None), (2, None)])
    assert rows(ops.compare_by_key(left, right, ["id"], ["x"])) == [("x", 1, 1, 1, 0)]


def test_invalid_intervals_are_flagged_with_reason(frame):
    ends = [" 1/5/2024 7:30 ", None, "2/30/2024 1:00", "1/5/2024 7:29"]
    parsed = parse_intervals(
        frame("a string, b string", [("01/05/2024 07:30", end) for end in ends]),
        "a",
        "b",
    )
    assert values(parsed, "problem") == [None, "incomplete", "unreadable", "reversed"]


@pytest.mark.parametrize(
    "broadcast_bytes, key", [(2**20, ["unit"]), (0, ["unit"]), (2**20, [])]
)
def test_interval_labels_match_brute_force(frame, monkeypatch, broadcast_bytes, key):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(4)
    times = [datetime(2024, 3, 5) + timedelta(hours=i) for i in range(400)]
    start_indices = [rng.randrange(1, 300) for _ in range(25)]
    intervals = [
        (rng.choice([1, 2]), times[i], times[i + rng.choice([-1, 0, 3, 30, 60])])
        for i in start_indices
    ]
    reading_times = [*times, None, *(time + timedelta(seconds=1) for time in times)]
    readings = [(unit, time) for unit in (1, 2, 3) for time in reading_times]

    labeler = fit_interval_label(
        frame("unit int, start timestamp_ntz, end timestamp_ntz", intervals),
        key,
        "t",
        "hit",
    )
    result = rows(labeler.transform(frame("unit int, t timestamp_ntz", readings)))
    assert len(result) == len(readings)
    for unit, time, hit in result:
        assert hit == any(
            time and (not key or unit == interval_unit) and start <= time <= end
            for interval_unit, start, end in intervals
        )


def test_open_ended_interval_keeps_lookup_tables_small(frame):
    start = datetime(2024, 3, 5, 12)
    end = datetime(9999, 12, 31)
    labeler = fit_interval_label(
        frame(
            "unit int, start timestamp_ntz, end timestamp_ntz", [(1, start, end)] * 50
        ),
        ["unit"],
        "t",
        "hit",
    )
    assert labeler.pieces.count() + labeler.eras.count() < 5000 and labeler.small
    times = [start + timedelta(days=n, hours=-1) for n in range(3000)] + [
        datetime(5000, 1, 1),
        end,
        end + timedelta(hours=1),
    ]
    readings = [(unit, time) for unit in (1, 2) for time in times]
    expected = [
        (unit, time, unit == 1 and start <= time <= end) for unit, time in readings
    ]
    assert (
        sorted(rows(labeler.transform(frame("unit int, t timestamp_ntz", readings))))
        == expected
    )
