"""Byte-level BPE encoding and decoding from a rank file, with merges vectorized over NumPy matrices."""

import base64
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tablewright.functions.expressions import column
from tablewright.llm.arrays import (
    to_binary_column,
    slice_by_size,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)
from tablewright.llm.frames import map_values
from tablewright.llm.tokens import (
    TOKEN_DTYPE,
    Encoder,
    encode_with_cache,
    concat_by_offsets,
)

# Pre-tokenization pattern used by the public byte-level vocabularies. Each match (piece) is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Row padding value, also used as the sentinel rank for pairs that cannot be merged.
PAD_ID = np.iinfo(np.int32).max
MATRIX_CELLS = 1 << 18
# Pieces longer than this are merged in overlapping windows of this size.
WINDOW_BYTES = 512
OVERLAP_BYTES = 128


class PairTable(NamedTuple):
    """An open-addressing hash table mapping each pair of adjacent tokens to its merged token."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ranks: dict[bytes, int]) -> "PairTable":
        """Build the table from every split of a token into two other vocabulary tokens."""
        merges = [
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        size = 4 << len(merges).bit_length()
        table = cls(np.full(size, -1, np.int64), np.full(size, PAD_ID, np.int32))
        keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        slots = table.home(keys)
        while len(keys):
            is_empty = table.keys[slots] < 0
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = table.keys[slots] == keys
            table.ranks[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]
            slots = (slots[~inserted] + 1) % size
        return table

    def home(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to its initial slot for linear probing."""
        return (keys * 0x2545F4914F6CDD1D >> 40) & (len(self.keys) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``PAD_ID`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self.home(keys)
        pending = np.arange(keys.size)
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys >= 0) & (stored_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.ranks[slots].reshape(left.shape)


def merge_rows(
    tokens: np.ndarray, pairs: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply all BPE merges to each matrix row, yielding row indices and their tokens as rows finish.

    Rows must have at least one ``PAD_ID`` on each side. Each iteration merges the leftmost lowest-rank
    pair in every row, so the matrix shrinks by one column and only two ranks per row need recomputing.
    """
    row_ids, ranks = np.arange(len(tokens)), pairs.lookup(tokens[:, :-1], tokens[:, 1:])
    while len(row_ids):
        rows, merge_pos = np.arange(len(row_ids)), ranks.argmin(axis=1)
        merged_ids = ranks[rows, merge_pos]
        if (done := merged_ids == PAD_ID).any():
            yield row_ids[done], tokens[done]
            row_ids, tokens, ranks, merge_pos, merged_ids = (
                array[~done]
                for array in (row_ids, tokens, ranks, merge_pos, merged_ids)
            )
            rows = rows[: len(row_ids)]
        keep_mask = np.ones(tokens.shape, bool)
        keep_mask[rows, merge_pos] = False
        width = tokens.shape[1] - 1
        tokens, ranks = tokens[keep_mask].reshape(-1, width), ranks[
            keep_mask[:, :-1]
        ].reshape(-1, width - 1)
        tokens[rows, merge_pos] = merged_ids
        rows = rows[:, None]
        adjacent_pos = merge_pos[:, None] + (-1, 0)
        ranks[rows, adjacent_pos] = pairs.lookup(
            tokens[rows, adjacent_pos], tokens[rows, adjacent_pos + 1]
        )


def _merge_pieces(pieces: pa.Array, byte_ids: np.ndarray, pairs: PairTable) -> pa.Array:
    """Merge the bytes of each piece into token IDs, batching pieces of similar length into one matrix."""
    data, offsets = flatten_bytes(pieces)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    ids = byte_ids[data]
    buckets = np.ceil(2 * np.log2(lengths))
    for bucket in np.unique(buckets[lengths > 1]):
        bucket_indices = np.flatnonzero(buckets == bucket)
        for batch_slice in slice_by_size(lengths[bucket_indices], MATRIX_CELLS):
            batch = bucket_indices[batch_slice]
            width = lengths[batch].max()
            matrix = np.full((len(batch), width + 2), PAD_ID, np.int32)
            matrix[:, 1:-1][np.arange(width) < lengths[batch, None]] = ids[
                ranges(starts[batch], lengths[batch])
            ]
            for row_ids, tokens in merge_rows(matrix, pairs):
                finished = batch[row_ids]
                token_mask = tokens != PAD_ID
                lengths[finished] = token_mask.sum(axis=1)
                ids[ranges(starts[finished], lengths[finished])] = tokens[token_mask]
    return to_binary_column(
        ids[ranges(starts, lengths)].astype(TOKEN_DTYPE), lengths_to_offsets(lengths)
    )


def _merge_in_windows(
    piece: bytes, merge: Callable[[pa.Array], pa.Array], token_sizes: np.ndarray
) -> bytes:
    """Encode a long piece in overlapping windows to avoid the quadratic cost of merging it as one row.

    A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair.
    Encodings of overlapping windows can therefore be spliced at any token they share at the same byte offset.
    If they share none, as in a misaligned repeating run, the window is re-encoded from progressively earlier tokens.
    """
    spans = [
        (offset, offset + WINDOW_BYTES)
        for offset in range(0, len(piece) - OVERLAP_BYTES, WINDOW_BYTES - OVERLAP_BYTES)
    ]
    windows = list({piece[start:end] for start, end in spans})
    window_cache = dict(zip(windows, merge(pa.array(windows)).to_pylist()))
    tokens: list[int] = []
    offsets: list[int] = []

    def try_splice(start: int, end: int) -> bool:
        if (window := piece[start:end]) not in window_cache:
            window_cache[window] = merge(pa.array([window]))[0].as_py()
        ids = np.frombuffer(window_cache[window], TOKEN_DTYPE).tolist()
        starts = (start + lengths_to_offsets(token_sizes[ids])[:-1]).tolist()
        for i, offset in enumerate(starts):
            splice_pos = bisect_left(offsets, offset)
            if (
                offset == 0
                or splice_pos < len(offsets)
                and (offsets[splice_pos], tokens[splice_pos]) == (offset, ids[i])
            ):
                offsets[splice_pos:], tokens[splice_pos:] = starts[i:], ids[i:]
                return True
        return False

    for start, end in spans:
        lookback = 1
        while not try_splice(start, end):
            lookback *= 2
            start = offsets[max(len(offsets) - lookback, 0)]
    return np.array(tokens, TOKEN_DTYPE).tobytes()


def _make_word_encoder(
    vocabulary: pa.Array, byte_ids: np.ndarray, keys: np.ndarray, ranks: np.ndarray
) -> Encoder:
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    token_sizes = np.diff(flatten_bytes(vocabulary)[1])
    merge = partial(_merge_pieces, byte_ids=byte_ids, pairs=PairTable(keys, ranks))

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        # Skip merging for pieces that are already in the vocabulary.
        vocab_ids = pc.index_in(pieces, vocabulary).fill_null(-1).to_numpy()
        strategies = np.where(
            vocab_ids >= 0, 0, 1 + (pc.binary_length(pieces).to_numpy() > WINDOW_BYTES)
        )
        exact_idx, short_idx, long_idx = (
            np.flatnonzero(strategies == strategy) for strategy in range(3)
        )
        spliced = [
            _merge_in_windows(piece, merge, token_sizes)
            for piece in pieces.take(long_idx).to_pylist()
        ]
        single_tokens = to_binary_column(
            vocab_ids[exact_idx].astype(TOKEN_DTYPE), np.arange(len(exact_idx) + 1)
        )
        ids = pa.concat_arrays(
            [
                single_tokens,
                merge(pieces.take(short_idx)),
                pa.array(spliced, pa.binary()),
            ]
        )
        return ids.take(np.argsort(np.concatenate([exact_idx, short_idx, long_idx])))

    def encode(words: pa.Array) -> pa.Array:
        matches = list(map(pretokenize, words.to_pylist()))
        pieces = (
            pa.array(chain.from_iterable(matches), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        return concat_by_offsets(
            encode_pieces(pieces.dictionary).take(pieces.indices),
            lengths_to_offsets(list(map(len, matches))),
        )

    return encode


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file in which each line holds a base64-encoded token and its rank, which is also its ID."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _build_vocabulary(ranks: dict[bytes, int]) -> pa.Array:
    """Build an array of tokens indexed by ID, with nulls for unused IDs."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())


def bpe_encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token IDs of each full text, without special tokens, packed as described in the ``tokens`` module.

    Rows are encoded independently with no shuffle; only the vocabulary is broadcast. Null or empty
    text produces no IDs. A very long piece, such as an unbroken run of letters, is merged in
    windows and gets the same IDs as if it were merged all at once.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    ids = encode_with_cache(
        docs,
        text_col,
        _make_word_encoder,
        _build_vocabulary(ranks),
        byte_ids,
        *PairTable.build(ranks),
    )
    return docs.withColumn(output_col, ids)


def bpe_decode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the bytes decoded from packed token IDs. Null input produces no bytes; an unknown ID raises an error.

    The output is binary because a token sequence may start or end inside a multi-byte character.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(_build_vocabulary(ranks))

    def decode(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        tokens = vocab_broadcast.value.take(data.view(TOKEN_DTYPE))
        if tokens.null_count or (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError("the ids do not come from this vocabulary")
        return concat_by_offsets(tokens, offsets // TOKEN_DTYPE.itemsize)

    return docs.withColumn(
        output_col, map_values(column(ids_col), lambda: decode, "binary")
    )
