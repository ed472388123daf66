"""Exact substring deduplication across a corpus, using a distributed sparse suffix array.

1. Extract each text's anchors (see ``suffix_sort``) and drop those whose leading bytes occur only once.
2. Range-partition the remaining suffixes into buckets using sampled splitters. Sort keys are salted with a
   hash of the document and position, so even a passage found in a third of all texts causes no skew.
3. Sort the suffixes in each bucket and find the duplicate windows within it.
4. Find duplicates across buckets. A window can recur in another bucket only if its suffix matches the
   splitter between them, so each bucket emits one 128-bit hash per distinct boundary window for comparison.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablewright.functions.expressions import bind
from tablewright.llm import arrays
from tablewright.llm.frames import join_findings, keyed_texts, row_key, text_or_empty
from tablewright.llm.suffix_sort import (
    common_prefix_lengths,
    find_duplicate_windows,
    find_anchors,
    lead_bytes,
    build_padded_matrix,
)
from tablewright.plans.storage import materialize

BUCKET_BYTES = 10 << 20
MAX_RANGES = 4096
SAMPLES_PER_RANGE = 24
# Every Nth anchor is stored with its suffix, as a candidate for splitter sampling.
SAMPLE_STEP = 32
OVERSAMPLING_FACTOR = 4
ROWS_PER_BATCH = 20_000
SPAN_SCHEMA = "doc long, digest long, start int, end int"
BOUNDARY_WINDOW_DTYPE = np.dtype(
    [("hash", "S16"), ("doc", "i8"), ("digest", "i8"), ("start", "i4")]
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 400, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    Adds ``removed``, the maximal removed spans as ``start`` and ``end`` byte offsets, and ``kept``, the
    remaining bytes. ``kept`` is binary because a span may end inside a character. All occurrences are
    removed, including overlapping ones and repeats within one text. Matches never cross text boundaries
    and are computed on the original input.

    Nothing is removed from null, empty or short texts. Each row is a separate text regardless of its id,
    so the contents of duplicate rows count as duplicates.
    """
    if window < 1:
        raise ValueError("the window must be at least 1 byte")
    anchors = materialize(_extract_anchors(keyed_texts(docs, key, text), window))
    duplicate_leads = materialize(anchors.groupBy("lead").count().filter("count > 1"))
    candidates = anchors.join(duplicate_leads, "lead", "left_semi")

    num_anchors = duplicate_leads.agg(F.sum("count")).first()[0] or 0
    num_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_anchors * window / BUCKET_BYTES),
    )
    splitters = _sample_splitters(
        candidates, num_anchors, min(num_buckets, MAX_RANGES), window
    )
    suffixes = _bucket_suffixes(
        docs,
        key,
        text,
        candidates,
        splitters,
        math.ceil(num_buckets / MAX_RANGES),
        window,
    )
    periodic_spans = anchors.filter("periodic_end > end").select(
        "doc", "digest", "start", "periodic_end"
    )
    spans = _find_duplicate_spans(suffixes, splitters, num_buckets, window).union(
        periodic_spans
    )

    joined, spans_col = join_findings(docs, key, text, _merge_spans(spans))
    removed = F.coalesce(F.col(spans_col), F.array())
    deduplicated = bind(
        text_or_empty(text).cast("binary"),
        lambda data: _remove_byte_ranges(data, removed),
    )
    return joined.withColumns({"removed": removed, "kept": deduplicated}).drop(
        spans_col
    )


def _extract_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per anchor: its ``position``, its windows' ``start`` and ``end``, and its ``lead`` hash.

    In a periodic region, consecutive anchors have identical context. Only the first is emitted, and
    everything up to its ``periodic_end`` is already known to be duplicated.
    """
    lead_length = lead_bytes(window)
    fields = {
        "position": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "periodic_end": pa.int32(),
    }

    def build_anchor_rows(text_index: int, data: bytes) -> list[list]:
        rows, previous_context = [], None
        for position, start, end in find_anchors(data, window):
            if (context := data[start:end]) == previous_context:
                rows[-1][4] = end
            else:
                lead_hash = (
                    xxh3_64_intdigest(data[position : position + lead_length]) >> 1
                )
                rows.append([text_index, position, start, end, end, lead_hash])
            previous_context = context
        return rows

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in arrays.slice_by_bytes(batch["text"])
        ):
            contents = chunk["text"].cast(pa.binary()).to_pylist()
            rows = [
                row
                for text_index, data in enumerate(contents)
                for row in build_anchor_rows(text_index, data)
            ]
            samples = [None] * len(rows)
            samples[::SAMPLE_STEP] = [
                contents[row[0]][row[1] : row[3]] for row in rows[::SAMPLE_STEP]
            ]
            indices, *offsets, lead_hashes = np.array(rows, np.int64).reshape(-1, 6).T
            columns = [
                *chunk.select(["doc", "digest"]).take(indices).columns,
                *map(pa.array, offsets, fields.values()),
            ]
            names = ["doc", "digest", *fields, "lead", "sample"]
            yield pa.record_batch(
                [*columns, pa.array(lead_hashes), pa.array(samples, pa.binary())], names
            )

    offset_schema = ", ".join(f"{name} int" for name in fields)
    return texts.mapInArrow(
        process_batches,
        f"doc long, digest long, {offset_schema}, lead long, sample binary",
    )


def _build_sort_keys(
    suffixes: list[bytes], docs: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Build range-partitioning keys: the padded suffix, salted with a hash of its document and position."""
    padded = np.array(suffixes, f"S{window}").view(np.uint8).reshape(-1, window)
    salts = arrays.mix64(
        arrays.mix64(docs.astype(np.uint64)) + positions.astype(np.uint64)
    )
    return (
        np.hstack([padded, salts.view(np.uint8).reshape(-1, 8)])
        .view(f"S{window + 8}")
        .ravel()
    )


def _sample_splitters(
    anchors: DataFrame, num_anchors: int, num_ranges: int, window: int
) -> Broadcast:
    """Sample and broadcast fewer than ``num_ranges`` sorted splitters. The sample only affects bucket balance."""
    sample_size = num_ranges * SAMPLES_PER_RANGE
    sample_hash = F.xxhash64("doc", "position")
    # A single task merges every partition's lowest hashes, so prefilter to the rows likely to be selected.
    is_candidate = (
        sample_hash / 2.0**64 + 0.5
        <= OVERSAMPLING_FACTOR * sample_size * SAMPLE_STEP / max(num_anchors, 1)
    )
    candidates = anchors.filter(F.col("sample").isNotNull() & is_candidate).select(
        "sample", "doc", "position"
    )
    sample = candidates.orderBy(sample_hash).limit(sample_size).toArrow()
    keys = _build_sort_keys(
        sample["sample"].to_pylist(),
        sample["doc"].to_numpy(),
        sample["position"].to_numpy(),
        window,
    )
    step = max(1, math.ceil(len(keys) / num_ranges))
    return anchors.sparkSession.sparkContext.broadcast(np.sort(keys)[step::step].copy())


def _bucket_suffixes(
    docs: DataFrame,
    key: str,
    text: str,
    anchors: DataFrame,
    splitters: Broadcast,
    num_shards: int,
    window: int,
) -> DataFrame:
    """Assign each anchor a ``bucket`` and attach the bytes covered by its windows as ``context``.

    To scale beyond ``MAX_RANGES`` buckets, each range is sharded by the hash of the anchor's leading bytes.
    Equal windows have equal leading bytes, so no cross-shard comparison is needed.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in arrays.slice_by_bytes(batch["data"])
        ):
            for doc, digest, data, offsets in zip(*chunk.to_pydict().values()):
                for position, start, end in offsets:
                    yield doc, digest, position, position - start, data[start:end]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(extract_contexts(batches), ROWS_PER_BATCH):
            *int_columns, contexts = zip(*rows)
            doc, digest, position, before = map(
                np.array, int_columns, ("i8", "i8", "i4", "i4")
            )
            suffixes = [
                context[offset:] for offset, context in zip(int_columns[-1], contexts)
            ]
            shard = np.array(
                [
                    xxh3_64_intdigest(suffix[: lead_bytes(window)]) % num_shards
                    for suffix in suffixes
                ]
            )
            bucket = shard * MAX_RANGES + np.searchsorted(
                splitters.value, _build_sort_keys(suffixes, doc, position, window)
            )
            columns = [
                bucket,
                doc,
                digest,
                position,
                before,
                pa.array(contexts, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["bucket", "doc", "digest", "position", "before", "context"]
            )

    doc_anchors = anchors.groupBy("doc", "digest").agg(
        F.collect_set(F.array("position", "start", "end")).alias("found")
    )
    joined, anchors_col = join_findings(docs, key, text, doc_anchors)
    # Filtering on the anchors would turn this into an inner join, which could not reuse the shuffle of the texts.
    data = F.when(F.col(anchors_col).isNotNull(), text_or_empty(text).cast("binary"))
    projected = joined.select(
        *row_key(key, text), data, F.coalesce(anchors_col, F.array())
    )
    schema = (
        "bucket long, doc long, digest long, position int, before int, context binary"
    )
    return projected.toDF("doc", "digest", "data", "found").mapInArrow(
        assign_buckets, schema
    )


def _find_duplicate_spans(
    suffixes: DataFrame, splitters: Broadcast, num_buckets: int, window: int
) -> DataFrame:
    """Return ``SPAN_SCHEMA`` rows that together cover every duplicate window."""

    def sort_bucket(key: tuple, rows: pa.Table) -> pa.Table:
        data, offsets = arrays.flatten_bytes(rows["context"].combine_chunks())
        position = rows["position"].to_numpy()
        before = rows["before"].to_numpy()
        anchors = offsets[:-1] + before
        after = np.diff(offsets) - before
        suffix_matrix = build_padded_matrix(data, anchors, after, window)
        prefix_matrix = build_padded_matrix(
            data[::-1], len(data) - anchors, before, window
        )

        range_index = key[0].as_py() % MAX_RANGES
        boundary_lcp = np.zeros(len(rows), np.int64)
        for splitter in (
            splitters.value[max(range_index - 1, 0) : range_index + 1]
            .view(np.uint8)
            .reshape(-1, window + 8)
        ):
            boundary_lcp = np.maximum(
                boundary_lcp,
                common_prefix_lengths(suffix_matrix[:, :window], splitter[:window]),
            )

        min_offset = np.full(len(rows), window)
        max_offset = np.full(len(rows), -1)
        boundary_windows = []
        for offset, duplicates, distinct in find_duplicate_windows(
            suffix_matrix, prefix_matrix, before, after, window
        ):
            min_offset[duplicates], max_offset[duplicates] = (
                np.minimum(min_offset[duplicates], offset),
                offset,
            )
            indices = distinct[boundary_lcp[distinct] >= window - offset]
            hashes = [
                xxh3_128_digest(data[start : start + window])
                for start in (anchors[indices] - offset).tolist()
            ]
            locations = (
                rows["doc"].take(indices),
                rows["digest"].take(indices),
                position[indices] - offset,
            )
            boundary_windows.append(
                np.rec.fromarrays(
                    [np.array(hashes, "S16"), *locations], BOUNDARY_WINDOW_DTYPE
                )
            )

        spans = _build_span_table(
            rows["doc"],
            rows["digest"],
            position - max_offset,
            position - min_offset + window,
        )
        return pa.concat_tables(
            [
                spans.filter(max_offset >= 0),
                _partition_boundary_windows(boundary_windows, num_buckets),
            ],
            promote_options="default",
        )

    def match_boundary_windows(rows: pa.Table) -> pa.Table:
        windows = arrays.unpack_buckets(rows["parcel"], BOUNDARY_WINDOW_DTYPE)[0]
        _, classes, counts = np.unique(
            windows["hash"], return_inverse=True, return_counts=True
        )
        duplicates = windows[counts[classes] > 1]
        local_spans = rows.select(["doc", "digest", "start", "end"]).drop_null()
        return pa.concat_tables(
            [
                local_spans,
                _build_span_table(
                    duplicates["doc"],
                    duplicates["digest"],
                    duplicates["start"],
                    duplicates["start"] + window,
                ),
            ]
        )

    bucket_results = suffixes.groupBy("bucket").applyInArrow(
        sort_bucket, f"{SPAN_SCHEMA}, address long, parcel binary"
    )
    shuffle_key = F.coalesce(
        "address", F.pmod(F.xxhash64("doc", "start"), F.lit(num_buckets))
    )
    return (
        bucket_results.withColumn("address", shuffle_key)
        .groupBy("address")
        .applyInArrow(match_boundary_windows, SPAN_SCHEMA)
    )


def _build_span_table(doc, digest, start: np.ndarray, end: np.ndarray) -> pa.Table:
    columns = map(
        np.ascontiguousarray, (doc, digest, start, end), ("i8", "i8", "i4", "i4")
    )
    return pa.table(list(columns), ["doc", "digest", "start", "end"])


def _partition_boundary_windows(
    windows: list[np.ndarray], num_buckets: int
) -> pa.Table:
    """Hash-partition ``BOUNDARY_WINDOW_DTYPE`` records into one binary payload per bucket."""
    records = np.concatenate(windows)
    bucket_ids = np.ascontiguousarray(records["hash"]).view(np.int64)[::2] % num_buckets
    order = np.argsort(bucket_ids)
    return pa.table(
        list(arrays.pack_buckets(bucket_ids[order], records[order])),
        ["address", "parcel"],
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into the sorted array column ``found``."""
    doc_window = Window.partitionBy("doc", "digest").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    span_groups = flagged.withColumn(
        "run", F.count_if("opens").over(doc_window)
    ).groupBy("doc", "digest", "run")
    merged = span_groups.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("doc", "digest").agg(
        F.sort_array(F.collect_list("span")).alias("found")
    )


def _remove_byte_ranges(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. Joining as strings is safe: Spark preserves arbitrary bytes."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
