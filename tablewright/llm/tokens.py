"""Tokenize texts, using a cache to avoid re-encoding repeated words.

Each text's token ids are stored as one binary value of little-endian unsigned 32-bit integers, the
format that training code memory-maps: ``numpy.frombuffer(value, "<u4")``.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from tablewright.llm.arrays import to_binary_column, flatten_bytes, lengths_to_offsets
from tablewright.llm.frames import map_values, text_or_empty

TOKEN_DTYPE = np.dtype("<u4")
CACHE_BYTES = 24 << 20
ENTRY_BYTES = 8
TEXT_SLICE_BYTES = 4 << 20
WORDS_PER_CALL = 256

Encoder = Callable[[pa.Array], pa.Array]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between successive offsets."""
    data, byte_offsets = flatten_bytes(values)
    return to_binary_column(data, byte_offsets[offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping each word's leading space. Return the words and each text's offset into them.

    The byte-level pre-tokenizer regex always ends a match between a visible character and whitespace, between
    a letter and punctuation or a digit, and before the space that precedes a visible character. Splitting at
    these boundaries does not change the tokens, provided both sides are ASCII.
    """
    data, offsets = flatten_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == 0x0A))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return to_binary_column(data, starts).view(pa.string()), np.searchsorted(
        starts, offsets
    )


class WordCache:
    """Encodes texts word by word, calling the underlying encoder only on cache misses.

    When full, the cache retains only the words reused since the last eviction, up to half its capacity.
    """

    def __init__(self, encode_words: Encoder):
        self.encode_words = encode_words
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        self.reused = np.zeros(0, bool)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return concat_by_offsets(
            self._ids_of(encoded.dictionary).take(encoded.indices), offsets
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        self.reused = np.append(
            self.reused | (input_indices >= 0), np.zeros(len(misses), bool)
        )
        if len(misses):
            cache_indices[misses] = len(self.words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self.words = pa.concat_arrays([self.words, new_words])
            self.ids = pa.concat_arrays([self.ids, self.encode_words(new_words)])
        ids = self.ids.take(cache_indices)
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            sizes = (
                pc.add(
                    pc.binary_length(self.words), pc.binary_length(self.ids)
                ).to_numpy()
                + ENTRY_BYTES
            )
            retained = np.flatnonzero(
                self.reused & (np.cumsum(sizes * self.reused) <= CACHE_BYTES // 2)
            )
            self.words, self.ids, self.reused = (
                self.words.take(retained),
                self.ids.take(retained),
                np.zeros(len(retained), bool),
            )
        return ids


def encode_with_cache(
    docs: DataFrame, text: str, make_encoder: Callable[..., Encoder], *vocabulary
) -> Column:
    """Return a column of each text's token ids, using the word encoder built by ``make_encoder(*vocabulary)``.

    The vocabulary is broadcast. Each worker stores its ``WordCache`` on its copy, so later tasks can reuse it.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_create_cache() -> WordCache:
        if "cache" not in broadcast.value:
            broadcast.value["cache"] = WordCache(
                make_encoder(*broadcast.value["vocabulary"])
            )
        return broadcast.value["cache"]

    return map_values(
        text_or_empty(text), get_or_create_cache, "binary", TEXT_SLICE_BYTES
    )


def _make_word_encoder(definition: str, token_bytes: np.ndarray) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode(words: pa.Array) -> pa.Array:
        ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_pylist()
            (encoding,) = tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
        ids = np.concatenate(ids)
        return to_binary_column(
            ids,
            np.searchsorted(
                lengths_to_offsets(token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )

    return encode


def tokenize(
    docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add each text's untruncated token ids, using a byte-level ``tokenizers`` file.

    Null and empty texts have no tokens. No special tokens are added, and special token strings inside a
    text are encoded as ordinary text. The file is read on the driver and broadcast, so executors do not
    need their own copy.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return docs.withColumn(
        output,
        encode_with_cache(
            docs, text, _make_word_encoder, tokenizer.to_str(), token_bytes
        ),
    )
