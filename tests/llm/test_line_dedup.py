import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tablewright.llm import jobs
from tablewright.llm.line_dedup import LineIndex, dedup_lines
from tests.helpers import explain_plan, rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


def brute_force(pairs, min_chars=20, min_docs=3):
    def normalize(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in pairs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    for doc_id, text in pairs:
        lines = (text or "").split("\n")
        duplicate_mask = [
            len(normalize(line)) >= min_chars
            and len(doc_ids_by_line[normalize(line)]) >= min_docs
            for line in lines
        ]
        retained_lines = [
            line
            for line, is_duplicate in zip(lines, duplicate_mask)
            if not is_duplicate or max(doc_ids_by_line[normalize(line)]) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_job_matches_brute_force(spark, data_dir, corpus):
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force(corpus)
    ]
    assert sorted(rows(jobs.deduplicated_lines(spark, data_dir))) == sorted(expected)


@pytest.mark.parametrize("batches", [1, 10])
def test_edge_cases_match_brute_force_for_any_batch_count(
    documents, many_partitions, batches
):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 5) for seed in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        " " + "x" * 20,
        "x" * 20,
    ]
    formatters = [str, str.upper, " {}\r".format, "\t\x0b{}\x0c".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(line_pool, k=5))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["\n".join(line_pool[-6:] * 2)] * 3,
        "\n".join(line_pool[:3] * 30_000),
        "\n".join(line_pool[:2]),
    ]
    pairs = [
        *enumerate(texts),
        (None, texts[0]),
        (7, texts[7]),
        (7, texts[8]),
        *[(500, generate_text(900, 9))] * 3,
    ]
    deduped_df = dedup_lines(documents(pairs), batches=batches)
    assert Counter(
        rows(deduped_df, "doc_id", "n_lines", "n_dropped", "text")
    ) == Counter(brute_force(pairs))
    assert set(rows(deduped_df, "doc", "_found")) == {("own", "own")}


def test_empty_input_returns_no_rows(documents):
    assert rows(dedup_lines(documents([]))) == []


def test_reopened_index_resumes_and_ignores_partially_written_run(
    spark, documents, tmp_path
):
    footer, dropped_counts = generate_text(0, 6), []
    (tmp_path / "run-2-2-0-8.stopped").mkdir()
    for doc_id in range(4):
        index = LineIndex(spark, str(tmp_path))
        increment_df = documents(
            [(doc_id, f"{generate_text(doc_id + 1, 6)}\n{footer}")]
        )
        dropped_counts += rows(
            dedup_lines(increment_df, min_docs=2, batches=1, index=index), "n_dropped"
        )
    assert dropped_counts == [(0,), (1,), (1,), (1,)]
    assert [run[:3] for run in LineIndex(spark, str(tmp_path)).runs] == [
        (0, 2, 1),
        (3, 3, 0),
    ]
    assert spark.catalog.listTables() == []


def test_index_run_groups_by_line_without_shuffle(spark, frame):
    run_df = LineIndex(spark).add(
        frame("line binary, doc long", [(b"a", 1), (b"a", 2), (b"b", 1)])
    )
    assert sorted(rows(run_df)) == [
        (b"a", 2),
        (b"b", 1),
    ] and "Exchange" not in explain_plan(run_df.groupBy("line").count())


def test_incremental_load_is_idempotent(spark, documents, tmp_path):
    common_line = generate_text(1, 9)
    rare_line = generate_text(2, 9)
    pairs = [
        (1, f"{common_line}\n{rare_line}"),
        (2, f"{rare_line}\n{common_line}"),
        (3, common_line),
    ]
    for _ in range(2):
        deduped_df = dedup_lines(
            documents(pairs), batches=2, index=LineIndex(spark, str(tmp_path))
        )
        assert sorted(
            rows(deduped_df, "doc_id", "n_lines", "n_dropped", "text")
        ) == list(brute_force(pairs))


def test_document_frequency_accumulates_across_loads_without_counting_reruns(
    spark, documents, tmp_path
):
    def ingest_and_count_dropped(doc_id, min_docs=4):
        increment_df = documents(
            [(doc_id, f"{generate_text(doc_id + 1, 6)}\n{generate_text(0, 6)}")]
        )
        deduped_df = dedup_lines(
            increment_df,
            min_docs=min_docs,
            batches=1,
            index=LineIndex(spark, str(tmp_path)),
        )
        return rows(deduped_df, "n_dropped")[0][0]

    assert [ingest_and_count_dropped(doc_id) for doc_id in (5, 2, 2, 7, 1, 9)] == [
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert [ingest_and_count_dropped(doc_id) for doc_id in (5, 7, 1)] == [0, 0, 1]
    with pytest.raises(ValueError, match="smaller min_docs"):
        ingest_and_count_dropped(3, min_docs=6)
