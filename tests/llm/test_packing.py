import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import jobs
from tablewright.llm.packing import assemble_sequences, split_documents, pack
from tablewright.llm.packing_plan import plan_packing
from tablewright.llm.tokens import tokenize, tokenizer_file
from tests.helpers import rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

TOKENIZER_PATH = tokenizer_file("byte_bpe_50k.json")


def reference_chunks(pairs, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.encode_special_tokens = True
    for doc_id, text in pairs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_and_count_sequences(placements, capacity):
    """Return the sequence count, asserting that each sequence is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values()) and list(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_job_matches_reference_tokenizer_and_packs_near_optimally(
    spark, data_dir, corpus
):
    packed_df = jobs.packed_sequences(spark, data_dir)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(corpus, 2048)
    ]
    assert sorted(
        rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == sorted(expected)
    lower_bound = sum(chunk[3] for chunk in expected) / 2048
    assert (
        validate_and_count_sequences(
            rows(packed_df, "sequence_id", "offset", "length"), 2048
        )
        <= 1.002 * lower_bound + 2
    )


def test_edge_cases_round_trip_through_packed_sequences(documents, many_partitions):
    pairs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "again and again")] * 40,
    ]
    pairs += [(51, generate_text(1, 20_000)), (52, "a" + " a" * 30)]
    packed_df = pack(
        split_documents(tokenize(documents(pairs), TOKENIZER_PATH), capacity=16),
        capacity=16,
    )
    expected = Counter(reference_chunks(pairs, 16))
    assert (
        Counter(rows(packed_df, "doc_id", "piece", "start", "length", "token_ids"))
        == expected
    )
    unpacked_chunks = Counter(
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in rows(assemble_sequences(packed_df))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 16])
    )
    assert unpacked_chunks == Counter(
        (chunk[0], chunk[4]) for chunk in expected.elements()
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40)))
def test_plan_assigns_each_chunk_exactly_once(length_counts):
    plan = plan_packing(length_counts, 50)
    placements = {
        (slot.length, rank): (
            slot.first_sequence + i // slot.copies,
            slot.first_offset + i % slot.copies * slot.length,
        )
        for slot in plan.slots
        for i, rank in enumerate(range(slot.first_rank, slot.end_rank))
    }
    assert placements.keys() == {
        (length, rank)
        for length, count in length_counts.items()
        for rank in range(count)
    }
    assert (
        validate_and_count_sequences(
            [(*position, length) for (length, _), position in placements.items()], 50
        )
        == plan.sequences
    )


def test_exact_complements_reach_optimum_where_best_fit_is_11_9_of_optimal():
    billion = 10**9
    plan = plan_packing(
        {51: 6 * billion, 27: 6 * billion, 26: 6 * billion, 23: 12 * billion}, 100
    )
    assert plan.sequences == 9 * billion and len(plan.slots) == 5


def test_empty_input_column_name_collisions_and_invalid_lengths(documents, frame):
    assert rows(pack(split_documents(tokenize(documents([]), TOKENIZER_PATH)))) == []
    df = documents(["x"]).selectExpr("*", "3 AS length", "'old' AS offset")
    assert rows(pack(df, 8), "_size", "count", "sequence_id", "offset") == [
        ("own", "own", 0, 0)
    ]
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(frame("length long", [3, None]), 8)
