"""Build each document's set of word shingles, ordered by document frequency across the corpus."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablewright.llm import arrays

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 6 << 20
# A chunk's partial count for one shingle: 24 hash bits, then its document count in the chunk, capped at 255.
REPORT_DTYPE = np.dtype(np.uint32)
SET_SCHEMA = "doc long, size long, own long, family long, tokens binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words has a
    single shingle, or none if it has no words.
    """
    for part in arrays.slice_by_bytes(texts):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts[part]))
        encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        vocabulary = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        word_hashes = vocabulary[encoded.indices.to_numpy()]
        is_nonempty = word_hashes != xxh3_64_intdigest(b"")
        lengths = np.diff(
            arrays.lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        )

        starts = arrays.lengths_to_offsets(lengths + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[arrays.ranges(starts[:-1], lengths)] = word_hashes[is_nonempty]
        hashes = padded[: len(padded) - width].copy()
        for step in range(1, width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[step : step + len(hashes)]
        hashes = arrays.mix64(hashes)
        for start, length in zip(starts.tolist(), lengths.tolist()):
            sorted_hashes = np.sort(
                hashes[start : start + max(length - width + 1, min(length, 1))]
            )
            yield sorted_hashes[arrays.run_start_mask(sorted_hashes)]


def build_ordered_sets(texts: DataFrame, width: int, min_shared: float) -> DataFrame:
    """Return the shingle set of each (``doc``, ``text``) row, with schema ``SET_SCHEMA``.

    ``size`` is the shingle count, and ``own`` counts the shingles unique to the document. ``tokens`` lists
    the shared shingles in a global order, rarest first. Likely near-duplicates get the same even ``family``
    id. ``tokens`` and ``family`` are null if the shared fraction of the set is below ``min_shared``.

    Documents are hash-partitioned into chunks. Each chunk sends pre-aggregated shingle counts to the
    aggregation buckets and gets back one byte per distinct shingle, so even a shingle found in every document
    is not a hot key. Shingles whose truncated hashes collide are counted together, which can only make a rare
    shingle look shared.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_chunks, num_buckets = (
        max(parallelism, math.ceil(total_bytes / size))
        for size in (CHUNK_BYTES, BUCKET_BYTES)
    )
    chunks = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("doc", "text"), F.lit(num_chunks))
    ).groupBy("chunk")

    def shingle_chunk(docs: pa.Table) -> list[np.ndarray]:
        arrays.release_memory()
        return [
            tokens
            for texts in docs["text"].chunks
            for tokens in compute_shingle_sets(texts, width)
        ]

    def count_shingles(key: tuple, docs: pa.Table) -> pa.Table:
        tokens, counts = arrays.count_values(np.concatenate(shingle_chunk(docs)))
        reports = tokens.astype(REPORT_DTYPE) << 8 | np.minimum(counts, 255).astype(
            REPORT_DTYPE
        )
        bucket, payload = arrays.pack_buckets(
            ((tokens >> 32) * num_buckets >> 32).astype(np.int64), reports
        )
        return pa.table(
            {
                "bucket": bucket,
                "chunk": pa.repeat(key[0], len(bucket)),
                "parcel": payload,
            }
        )

    def order_by_frequency(docs: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets = shingle_chunk(docs)
        levels, _ = arrays.unpack_buckets(
            frequencies.sort_by("bucket")["parcel"], np.uint8
        )
        levels = levels[np.unique(np.concatenate(sets), return_inverse=True)[1]]
        levels_per_set = np.split(levels, np.cumsum([len(tokens) for tokens in sets]))
        columns = zip(
            *(
                _build_set_record(tokens, level, min_shared)
                for tokens, level in zip(sets, levels_per_set)
            )
        )
        arrow_columns = map(
            pa.array, columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        )
        return pa.table(
            [docs["doc"], *arrow_columns], ["doc", "size", "own", "family", "tokens"]
        )

    schema = "bucket long, chunk long, parcel binary"
    frequencies = (
        chunks.applyInArrow(count_shingles, schema)
        .groupBy("bucket")
        .applyInArrow(_compute_frequency_levels, schema)
    )
    return chunks.cogroup(frequencies.groupBy("chunk")).applyInArrow(
        order_by_frequency, SET_SCHEMA
    )


def _compute_frequency_levels(received: pa.Table) -> pa.Table:
    """Return a frequency level for each partial count: ceil(log2(total)), so 0 means a single document."""
    reports, offsets = arrays.unpack_buckets(received["parcel"], REPORT_DTYPE)
    sorted_keys = np.sort(
        reports.astype(np.uint64) << 32 | np.arange(len(reports), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    starts = np.flatnonzero(arrays.run_start_mask(sorted_keys >> 40))
    totals = np.add.reduceat(reports[order] & 255, starts, dtype=np.int64)
    levels = np.empty(len(reports), np.uint8)
    levels[order] = np.repeat(
        np.ceil(np.log2(totals)).astype(np.uint8), np.diff(starts, append=len(reports))
    )
    return received.select(["bucket", "chunk"]).append_column(
        "parcel", arrays.to_binary_column(levels, offsets)
    )


def _build_set_record(
    tokens: np.ndarray, levels: np.ndarray, min_shared: float
) -> tuple:
    size = len(tokens)
    num_shared = np.count_nonzero(levels)
    if not num_shared or num_shared < math.floor(min_shared * size):
        return size, size - num_shared, None, None
    order = np.argsort(levels, kind="stable")[size - num_shared :]
    # Near-duplicates share the min and max hash of their median-frequency shingles, because edits are
    # less frequent and boilerplate is more frequent.
    median_tokens = tokens[levels == levels[order[num_shared // 2]]]
    family = (
        xxh3_64_intdigest(
            median_tokens[[0, -1]].tobytes(), seed=int(2 * math.log2(size))
        )
        >> 2
        << 1
    )
    return size, size - num_shared, family, tokens[order].tobytes()
