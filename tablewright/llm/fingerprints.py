"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

Text is split wherever a rolling hash of a few bytes falls below a threshold, and each chunk hashes to one character.
Chunk boundaries are content-defined, so an edit changes only the characters of the affected chunks.
A fingerprint is a block size and three signatures, joined by colons. The chunk size in bytes is roughly the block
size in the first signature and doubles in each subsequent one, so a text can be compared with one half its length.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablewright.functions.expressions import bind
from tablewright.llm.arrays import window_hashes
from tablewright.llm.frames import map_values, text_or_empty

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
CONTEXT_BYTES = 7
MAX_CHUNKS = 96
NUM_SIGNATURES = 3
# Maximum factor by which a chunk can be shorter or longer than the block size.
CHUNK_SPREAD = 4
_MAX_HASH = (1 << 64) - 1


def _find_chunk_boundaries(hashes: np.ndarray, block_size: int) -> list[int]:
    """Return the start offset of each chunk, followed by the end offset of the text.

    Repetitive text has so few distinct windows that it triggers constantly or never. Triggers too close to the last
    boundary are skipped, and a long span with no trigger is split at its minimum hash, which is also content-defined.
    """
    triggers = (hashes <= _MAX_HASH // block_size).tobytes() + b"\1"
    min_len = max(1, block_size // CHUNK_SPREAD)
    max_len = block_size * CHUNK_SPREAD
    size = len(hashes)
    offsets = [0]
    while offsets[-1] < size:
        search_start = min(offsets[-1] + min_len, size)
        search_end = offsets[-1] + max_len
        boundary = triggers.find(1, search_start, search_end)
        offsets.append(
            boundary
            if boundary >= 0
            else search_start + int(hashes[search_start:search_end].argmin())
        )
    return offsets


def _compute_signature(data: bytes, boundaries: list[int]) -> str:
    return "".join(
        [
            ALPHABET[xxh3_64_intdigest(data[a:b]) % len(ALPHABET)]
            for a, b in pairwise(boundaries)
        ]
    )


def fingerprint_bytes(data: bytes, max_chunks: int = MAX_CHUNKS) -> str:
    """Compute a fingerprint using a power-of-two block size that yields at most ``max_chunks`` chunks.

    The block size starts at a low estimate based on length and doubles as needed, so similar lengths stay comparable.
    """
    hashes = window_hashes(data, CONTEXT_BYTES)
    block_size = 1 << (len(data) // (2 * max_chunks)).bit_length()
    while len(finest := _find_chunk_boundaries(hashes, block_size)) > max_chunks + 1:
        block_size *= 2
    coarser = (
        _find_chunk_boundaries(hashes, block_size << level)
        for level in range(1, NUM_SIGNATURES)
    )
    return ":".join(
        [
            str(block_size),
            *(
                _compute_signature(data, boundaries)
                for boundaries in (finest, *coarser)
            ),
        ]
    )


def add_fingerprints(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    max_chunks: int = MAX_CHUNKS,
) -> DataFrame:
    """Add a fingerprint column computed from the UTF-8 bytes of each full text, without a shuffle.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same value. Null or
    empty text produces ``1:::``. Very long text produces larger chunks rather than a longer fingerprint.
    """
    if max_chunks < 2:
        raise ValueError("max_chunks must be at least 2")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_bytes(data, max_chunks) for data in texts.to_pylist()],
            pa.string(),
        )

    return docs.withColumn(
        output,
        map_values(
            text_or_empty(text).cast("binary"), lambda: fingerprint_batch, "string"
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    Similarity is one minus the normalized edit distance at the smallest shared block size, or 0 if no
    block size is shared. Identical fingerprints score 1, and unrelated texts score about 0.05 by chance.
    """

    def edit_similarity(a: Column, b: Column) -> Column:
        return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))

    def compare(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        log_ratio = F.round(F.log2(a[0].cast("double") / b[0].cast("double"))).cast(
            "int"
        )
        sig_a, sig_b = (
            fields[1 + F.greatest(level, F.lit(0))]
            for fields, level in ((a, -log_ratio), (b, log_ratio))
        )
        return F.when(
            F.abs(log_ratio) < NUM_SIGNATURES, edit_similarity(sig_a, sig_b)
        ).when(log_ratio.isNotNull(), 0.0)

    return bind(F.array(F.split(left, ":"), F.split(right, ":")), compare)
