import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import jobs, suffix_dedup
from tablewright.llm.suffix_dedup import remove_duplicate_substrings
from tablewright.llm.suffix_sort import multikey_quicksort
from tests.helpers import load, rows
from tests.llm.samples import EDGE_CASE_TEXTS, apply_random_edits, generate_text


def brute_force(pairs, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in pairs]
    substring_counts = Counter(
        data[offset : offset + window]
        for _, data in encoded_docs
        for offset in range(len(data) - window + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if substring_counts[data[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_equals_brute_force(df, pairs, window):
    result_rows = rows(
        remove_duplicate_substrings(df, window), "doc_id", "removed", "kept"
    )
    actual = [
        (doc_id, tuple((span["start"], span["end"]) for span in spans), retained_bytes)
        for doc_id, spans, retained_bytes in result_rows
    ]
    assert Counter(actual) == Counter(brute_force(pairs, window))


def test_job_matches_brute_force(spark, small_data_dir):
    expected = [
        (
            doc_id,
            len(retained_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in brute_force(
            load(small_data_dir, "documents").text.items(), 400
        )
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert sorted(rows(jobs.repeated_passages(spark, small_data_dir))) == expected


@pytest.mark.parametrize("window", [1, 13, 22])
def test_removes_random_duplicates_across_many_buckets_and_shards(
    documents, monkeypatch, many_partitions, window
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 40 * window)
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 16)
    monkeypatch.setattr(suffix_dedup, "SAMPLE_STEP", 2)
    rng = random.Random(window)
    texts = [
        "".join(
            rng.choices("a\x00" if window > 13 else "aéè\x00", k=rng.randrange(200))
        )
        for _ in range(60)
    ]
    pairs = list(enumerate(texts + EDGE_CASE_TEXTS))
    assert_equals_brute_force(documents(pairs), pairs, window)


def test_passages_near_window_length_and_edge_cases_match_brute_force(documents):
    rng = random.Random(1)
    source_text = generate_text(0, 2000)

    def add_random_padding(passage):
        return (
            "".join(rng.choices("xyz", k=12))
            + passage
            + "".join(rng.choices("xyz", k=12))
        )

    texts = [add_random_padding(source_text[:393]) for _ in range(120)]
    texts += [
        f"{delimiter}{source_text[1000 * n : 1000 * n + 398 + n]}{delimiter}"
        for n in (1, 2, 3)
        for delimiter in "<>"
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "cd" * 90_000,
        generate_text(5, 90) * 2,
        generate_text(6, 15_000),
        apply_random_edits(generate_text(6, 15_000), 1, 200),
    ]
    pairs = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, generate_text(7, 99)),
        (3, generate_text(7, 120)),
        *[(900, generate_text(8, 99))] * 2,
    ]
    assert_equals_brute_force(documents(pairs), pairs, 400)


def test_removes_nothing_when_input_has_no_duplicates(documents):
    assert rows(remove_duplicate_substrings(documents([]))) == []
    assert rows(
        remove_duplicate_substrings(documents([generate_text(1, 200)])),
        "removed",
        "found",
    ) == [([], "own")]


def test_multikey_quicksort_matches_lexicographic_byte_order():
    strings = np.random.default_rng(0).choice(
        np.array([0, 255], np.uint8), (3000, 24), p=[0.95, 0.05]
    )
    assert [row.tobytes() for row in strings[multikey_quicksort(strings)]] == sorted(
        row.tobytes() for row in strings
    )
