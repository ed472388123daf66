"""Verify that streaming jobs produce correct output after restarts and micro-batch replays."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.jobs.backfills import stream_score_payments
from tablewright.operators.encode import LookupTableEncoder
from tablewright.operators.impute import NumericImputer
from tablewright.sources.file_tables import stream_files
from tablewright.sources.heat_feed import normalize_feed_files, parse_feed
from tablewright.streaming.apply import apply_to_stream, fit_if_not_saved
from tablewright.streaming.heat import (
    compact_latest_lines,
    forward_lines,
    upsert_latest_lines,
    get_latest_lines,
)
from tablewright.streaming.job import replay_as_stream, replay_parquet
from tablewright.streaming.readings import running_null_profile, store_deduplicated
from tests.helpers import explain_plan, rows

SCHEMA = "id bigint, unit int, x double"
MICRO_BATCHES = [
    [(1, 1, 1.0), (1, 1, 1.0), (5, 1, None)],
    [],
    [(2, 2, None), (5, 1, None)],
    [(1, 1, 1.0), (9, 2, 9.0)],
]

HEADER = "DATE,HEAT_DEMAND_HOUR_MEAN,REG_DT"
MONDAY = "2024-01-01 10:00:00"
TUESDAY = "2024-01-02 10:00:00"
FEED = {
    "heat_5_1_1.csv": [f"{MONDAY},1,b", f"{MONDAY},2,b", f"{TUESDAY},3,", "broken"],
    "heat_6_1_2.csv": [],
    "heat_7_1_3.csv": [f"{MONDAY},4,a"],
    "heat_1_1_4.csv": [f"{MONDAY},5,b", f"{TUESDAY},,a"],
}


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (
        str(last_batch_id),
        f".{last_batch_id}.crc",
        f"{last_batch_id}.crc",
        f".{last_batch_id}.crc.crc",
    ):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver_rows(spark, frame, tmp_path):
    def run(build_job):
        for i, batch in enumerate(MICRO_BATCHES):
            frame(SCHEMA, batch).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/in"
            )
            job = build_job(
                spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in"), str(tmp_path)
            )
            job.catch_up()
            if i == 2:
                delete_last_commit(tmp_path)
        return job.stored()

    return run


@pytest.fixture
def deliver_files(spark, tmp_path):
    def run(build_job):
        (tmp_path / "in").mkdir()
        for name, lines in FEED.items():
            (tmp_path / "in" / name).write_text("\n".join([HEADER, *lines]))
            job = build_job(
                normalize_feed_files(stream_files(spark, f"{tmp_path}/in")),
                str(tmp_path),
            )
            job.catch_up()
            delete_last_commit(tmp_path)
        assert rows(spark.read.json(f"{tmp_path}/rejected"), "line") == [("broken",)]
        return job

    return run


def test_saved_step_is_applied_exactly_once_per_row(deliver_rows, tmp_path):
    NumericImputer({"x": 7.0}).save(f"{tmp_path}/step")
    sink_df = deliver_rows(
        lambda stream, job_dir: apply_to_stream(
            stream, f"{tmp_path}/step", ["id", "x"], job_dir
        )
    )
    assert sorted(rows(sink_df)) == [(1, 1)] * 3 + [(2, 7), (5, 7), (5, 7), (9, 9)]


def test_redelivered_rows_are_deduplicated(deliver_rows):
    sink_df = deliver_rows(
        lambda stream, job_dir: store_deduplicated(
            stream, "id", F.col("unit"), NumericImputer({"x": 0.0}), job_dir
        )
    )
    assert sorted(rows(sink_df)) == [(1, 1, 1), (2, 2, 0), (5, 1, 0), (9, 2, 9)]


def test_null_profile_does_not_double_count_replayed_batches(deliver_rows):
    sink_df = deliver_rows(
        lambda stream, job_dir: running_null_profile(
            stream, ["x"], 0.5, ["unit"], job_dir
        )
    )
    assert sorted(rows(sink_df, "unit", "n_rows", "n_missing", "is_sparse")) == [
        (1, 5, 2, False),
        (2, 2, 1, True),
    ]


def test_valid_lines_are_forwarded_exactly_once(deliver_files):
    sink_df = deliver_files(forward_lines).catch_up()
    expected = [
        (name, i)
        for name, lines in FEED.items()
        for i, line in enumerate(lines, 2)
        if line != "broken"
    ]
    assert sorted(rows(sink_df, "file_name", "line_no")) == sorted(expected)


def test_upsert_keeps_latest_version_after_compaction_and_partial_writes(
    spark, deliver_files, tmp_path
):
    def compact_and_resume(file_stream, job_dir):
        compact_latest_lines(spark, job_dir)
        return upsert_latest_lines(file_stream, job_dir)

    job = deliver_files(compact_and_resume)
    expected = [
        ("2024-01-01T01:00:00.000", 2, "heat_5_1_1.csv"),
        ("2024-01-02T01:00:00.000", None, "heat_1_1_4.csv"),
    ]
    (max((tmp_path / "table").glob("batch=*")) / "_SUCCESS").unlink()
    (tmp_path / "compacted" / "upto=99" / "shard=2024-01-01_0").mkdir(parents=True)
    assert (
        sorted(rows(job.catch_up(), "date", "heat_demand_hour_mean", "file_name"))
        == expected
    )
    compact_latest_lines(spark, str(tmp_path))
    assert (
        sorted(rows(job.stored(), "date", "heat_demand_hour_mean", "file_name"))
        == expected
    )
    assert all("/compacted/" in path for path in job.stored().inputFiles())
    rows_per_batch = [
        spark.read.parquet(str(path)).count()
        for path in sorted((tmp_path / "table").glob("batch=*"))
    ]
    assert rows_per_batch == [2, 0, 1, 2]


def test_reads_for_late_rows_do_not_grow_with_history(spark, tmp_path, reports):
    (tmp_path / "in").mkdir()
    for batch_id in range(20):
        path = tmp_path / "in" / f"{batch_id}.json"
        path.write_text(
            "".join(
                f'{{"id": {key}}}\n'
                for key in [0, *range(10 * batch_id, 10 * batch_id + 10)]
            )
        )
        os.utime(path, (path.stat().st_mtime + batch_id,) * 2)
    stream = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .json(f"{tmp_path}/in")
    )
    assert (
        store_deduplicated(
            stream, "id", F.expr("id div 10"), NumericImputer({}), str(tmp_path)
        )
        .catch_up()
        .count()
        == 200
    )
    assert [metrics["parts_read"] for metrics in reports["stored batch"]] == [0] + [
        1
    ] * 19


def test_partially_saved_step_is_refitted_once(spark, tmp_path):
    (tmp_path / "step" / "metadata").mkdir(parents=True)
    step_path = fit_if_not_saved(
        spark, lambda: NumericImputer({"x": 7.0}), f"{tmp_path}/step"
    )
    assert (
        NumericImputer.load(step_path).values == {"x": 7.0}
        and fit_if_not_saved(spark, pytest.fail, f"{tmp_path}/step") == step_path
    )


def test_encodes_stream_with_large_lookup_table(spark, frame, tmp_path):
    LookupTableEncoder(
        "id", frame("value string, code long", [("1", 5)]), small=False
    ).save(f"{tmp_path}/step")
    stream = replay_as_stream(spark.range(60).selectExpr("id % 2 AS id"), str(tmp_path))
    sink_rows = rows(
        apply_to_stream(stream, f"{tmp_path}/step", ["id"], str(tmp_path)).catch_up()
    )
    assert sink_rows.count((5,)) == sink_rows.count((None,)) == 30


def test_get_latest_lines_partially_deduplicates_before_shuffle(spark, small_data_dir):
    lines_df = parse_feed(
        spark.read.parquet(f"{small_data_dir}/heat_feed_files.parquet")
    )
    assert "row_number(), 1, Partial" in explain_plan(get_latest_lines(lines_df))


def test_backfill_resumes_without_refitting(spark, small_data_dir, tmp_path):
    first_run_rows = sorted(
        rows(stream_score_payments(spark, small_data_dir, str(tmp_path)))
    )
    model_paths = sorted((tmp_path / "model").rglob("*"))
    delete_last_commit(tmp_path)
    assert (
        sorted(rows(stream_score_payments(spark, small_data_dir, str(tmp_path))))
        == first_run_rows
    )
    assert sorted((tmp_path / "model").rglob("*")) == model_paths


def test_running_stream_picks_up_new_files(spark, tmp_path):
    job = store_deduplicated(
        replay_as_stream(spark.range(10), str(tmp_path)),
        "id",
        F.expr("id div 4"),
        NumericImputer({}),
        str(tmp_path),
    )
    query = job.start("0 seconds")
    try:
        spark.range(5, 20, numPartitions=1).write.mode("append").parquet(
            f"{tmp_path}/arrivals"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(rows(job.stored())) == [(i,) for i in range(20)]


def test_table_is_replayed_in_multiple_micro_batches(spark, tmp_path):
    stream = replay_as_stream(spark.range(100), str(tmp_path), batches=3)
    assert (
        store_deduplicated(
            stream, "id", F.expr("id div 50"), NumericImputer({}), str(tmp_path)
        )
        .catch_up()
        .count()
        == 100
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 3


@pytest.mark.parametrize("files, in_place", [(4, True), (1, False)])
def test_table_with_enough_files_is_streamed_in_place(spark, tmp_path, files, in_place):
    table_path = str(tmp_path / "table")
    job_dir = tmp_path / "job"

    def replay_and_collect_ids():
        stream = replay_parquet(spark, table_path, str(job_dir), ["id"])
        return sorted(
            rows(
                store_deduplicated(
                    stream, "id", F.expr("id div 50"), NumericImputer({}), str(job_dir)
                ).catch_up()
            )
        )

    spark.range(0, 40, numPartitions=files).withColumn(
        "unused", F.lit(0)
    ).write.parquet(table_path)
    assert replay_and_collect_ids() == [(i,) for i in range(40)]
    assert len(list((job_dir / "checkpoint" / "commits").glob("[0-9]"))) >= 3

    spark.range(40, 50, numPartitions=3).withColumn("unused", F.lit(0)).write.mode(
        "append"
    ).parquet(table_path)
    assert replay_and_collect_ids() == [(i,) for i in range(50 if in_place else 40)]
    assert (job_dir / "arrivals").exists() != in_place
