import numpy as np
from pyspark.sql import functions as F

from tablewright.llm.fingerprints import (
    MAX_CHUNKS,
    add_fingerprints,
    fingerprint_bytes,
    fingerprint_similarity,
)
from tests.helpers import explain_plan, rows, values
from tests.llm.samples import EDGE_CASE_TEXTS, apply_random_edits, generate_text


def compute_similarities(make_df, pairs):
    pairs_df = add_fingerprints(
        add_fingerprints(make_df("a string, b string", pairs), "a", "a"), "b", "b"
    )
    scores_ab, scores_ba = zip(
        *rows(
            pairs_df.select(
                fingerprint_similarity(F.col("a"), F.col("b")).alias("x"),
                fingerprint_similarity(F.col("b"), F.col("a")),
            )
        )
    )
    assert scores_ab == scores_ba
    return np.array(scores_ab)


def test_similarity_decreases_as_more_text_changes(frame):
    texts = [generate_text(seed, 60 + 40 * seed) for seed in range(60)]
    edited = compute_similarities(
        frame,
        [(text, "A new start " + apply_random_edits(text, 1, 2)) for text in texts],
    )
    half_replaced = compute_similarities(
        frame,
        [
            (text, (text[: len(text) // 2] + generate_text(99, 3000))[: len(text)])
            for text in texts
        ],
    )
    unrelated = compute_similarities(frame, list(zip(texts, texts[1:])))
    assert (
        edited.min() > 0.75
        and 0.45 < half_replaced.mean() < 0.6
        and unrelated.max() < 0.2 < half_replaced.min()
    )


def test_block_sizes_must_be_compatible(frame):
    expected = {
        "4:abzd:q:q": 0.75,
        "8:xz:q:q": 0.5,
        "1:q:q:abcd": 1.0,
        "32:w:w:w": 0.0,
        None: None,
    }
    result = frame("b string", list(expected)).select(
        fingerprint_similarity(F.lit("4:abcd:xy:w"), F.col("b")).alias("near")
    )
    assert values(result, "near") == list(expected.values())
    assert compute_similarities(frame, [(None, "")]) == [1]


def test_text_is_similar_to_its_first_half(frame):
    texts = [generate_text(seed, 100 + seed) for seed in range(300)]
    assert (
        compute_similarities(
            frame, [(text, text[: len(text) // 2]) for text in texts]
        ).min()
        > 0.2
    )


def test_repetitive_text_is_similar_to_half_replaced_copy(frame):
    texts = [
        (generate_text(seed, 1 + seed % 6) + " ") * (50 + 20 * seed)
        for seed in range(100)
    ]
    half_replaced = [
        (text[: len(text) // 2] + generate_text(99, 9000))[: len(text)]
        for text in texts
    ]
    assert compute_similarities(frame, list(zip(texts, half_replaced))).min() > 0.2


def test_appending_to_long_or_repetitive_text_changes_fingerprint():
    for text in (generate_text(1, 400_000), "again " * 100_000):
        original, extended = (
            fingerprint_bytes((text + suffix).encode())
            for suffix in ("", generate_text(2, 50))
        )
        assert original != extended and all(
            len(part) <= MAX_CHUNKS for part in extended.split(":")
        )


def test_edge_case_rows(documents):
    result = add_fingerprints(documents([(None, text) for text in EDGE_CASE_TEXTS * 2]))
    actual = values(result, "fingerprint")
    assert (
        actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
        and len(set(actual)) == len(EDGE_CASE_TEXTS) - 1
    )
    assert actual[:2] == ["1:::", "1:::"] and "Exchange" not in explain_plan(result)
    assert rows(add_fingerprints(documents([]))) == []
