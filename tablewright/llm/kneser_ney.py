"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1998), stored in sorted hash arrays.

Text is normalized to 16-bit symbols: letters are lowercased, and each run of non-letters becomes one space.
An n-gram is packed into 64 bits, with its last symbol in the least significant bits.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm import arrays

ORDER = 4
SYMBOL_BITS = 16
SPACE_SYMBOL = ord(" ")
SYMBOLS_PER_BATCH = 1 << 20

# Sorted hashes and their corresponding values.
HashArray = tuple[np.ndarray, np.ndarray]
# One entry per order, starting at unigrams: each n-gram's discounted probability and each context's backoff weight.
Model = list[tuple[HashArray, HashArray]]


def build_symbol_table() -> np.ndarray:
    """Map every code point to a symbol. Letters beyond 16 bits share the otherwise unused surrogate range."""
    table = np.full(sys.maxunicode + 1, SPACE_SYMBOL, np.uint16)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        code_point = ord(letter.lower()[0])
        table[ord(letter)] = (
            code_point if code_point < 1 << SYMBOL_BITS else 0xD800 + code_point % 0x800
        )
    return table


def iter_ngram_batches(
    texts: pa.Array, symbol_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the n-grams ending at each symbol, with each text's offset in the batch.

    Every text is left-padded with spaces and ends with one space. A text without letters has no n-grams.
    """
    terminated = pc.binary_join_element_wise(
        texts, pa.scalar(" ", texts.type), pa.scalar("", texts.type)
    )
    code_points = np.frombuffer(
        str(arrays.flatten_bytes(terminated)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    symbols = symbol_table.take(code_points)
    keep_mask = symbols != SPACE_SYMBOL
    keep_mask[1:] |= keep_mask[:-1]
    lengths = np.add.reduceat(
        keep_mask,
        arrays.lengths_to_offsets(pc.utf8_length(terminated).to_numpy())[:-1],
        dtype=np.int64,
    )
    offsets = arrays.lengths_to_offsets(lengths)
    # In the reversed array, any four adjacent symbols already form a packed n-gram.
    reversed_symbols = np.append(
        symbols[keep_mask][::-1], np.full(ORDER, SPACE_SYMBOL, np.uint16)
    ).astype("<u2", copy=False)
    ngrams = np.ndarray(offsets[-1], "<u8", reversed_symbols, strides=2)[::-1]
    padding = np.full(ORDER, SPACE_SYMBOL, "<u2").view("<u8")
    for start in range(0, len(ngrams), SYMBOLS_PER_BATCH):
        batch = ngrams[start : start + SYMBOLS_PER_BATCH].copy()
        for n_symbols in range(1, ORDER):
            positions = offsets[:-1][lengths >= n_symbols] + n_symbols - 1 - start
            text_mask = _suffix_mask(n_symbols)
            positions = positions[(positions >= 0) & (positions < len(batch))]
            batch[positions] = batch[positions] & text_mask | padding & ~text_mask
        yield batch, np.clip(offsets - start, 0, len(batch))


def _suffix_mask(n_symbols: int) -> np.uint64:
    return np.uint64((1 << SYMBOL_BITS * n_symbols) - 1)


def _build_hash_array(ngrams: np.ndarray, values: np.ndarray) -> HashArray:
    hashes = arrays.mix64(ngrams)
    sort_order = np.argsort(hashes)
    return hashes[sort_order], values[sort_order].astype(np.float32)


def _lookup_ngrams(table: HashArray, ngrams: np.ndarray, default: float) -> np.ndarray:
    found, positions = arrays.find_sorted(table[0], arrays.mix64(ngrams))
    values = np.full(len(ngrams), default)
    values[found] = table[1][positions]
    return values


def estimate_discount(n_singletons, n_doubletons):
    """Estimate the absolute discount for one order from the numbers of n-grams seen exactly once and twice."""
    return (n_singletons + 3) / (n_singletons + 2 * n_doubletons + 4)


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> Model:
    """Estimate a model from the counts of distinct highest-order n-grams. Lower orders use continuation counts."""
    model = []
    for order in range(ORDER, 0, -1):
        discount = estimate_discount(
            np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
        )
        contexts, context_ids = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
        totals = np.bincount(context_ids, counts)
        n_successors = np.bincount(context_ids)
        discounted_probs = (counts - discount) / totals[context_ids]
        backoff_weights = discount * n_successors / totals
        model.insert(
            0,
            (
                _build_hash_array(ngrams, discounted_probs),
                _build_hash_array(contexts, backoff_weights),
            ),
        )
        ngrams, counts = arrays.count_values(ngrams & _suffix_mask(order - 1))
    return model


def probabilities(model: Model, ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last symbol given its context."""
    probs = np.full(len(ngrams), 1 / (1 << SYMBOL_BITS))
    for order, (discounted_probs, backoff_weights) in enumerate(model, 1):
        suffixes = ngrams & _suffix_mask(order)
        probs = (
            _lookup_ngrams(discounted_probs, suffixes, 0.0)
            + _lookup_ngrams(backoff_weights, suffixes >> SYMBOL_BITS, 1.0) * probs
        )
    return probs


def cross_entropies(
    models: list[Model], texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per symbol of each text (row) under each model (column), and each text's symbol count."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, offsets in iter_ngram_batches(texts, symbol_table):
        encoded = pa.array(ngrams).dictionary_encode()
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        for model_index, model in enumerate(models):
            surprisals = -np.log2(probabilities(model, distinct))
            bits[nonempty_rows, model_index] += np.add.reduceat(
                surprisals.take(codes), offsets[nonempty_rows]
            )
        lengths += np.diff(offsets)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def build_pruned_models(ngrams: np.ndarray, probs: np.ndarray) -> list[Model]:
    """Build one pruned model per column of ``probs``, containing only the given n-grams (rows).

    The probabilities are already interpolated, so no lower orders are needed.
    """
    hashes, values = _build_hash_array(ngrams, probs)
    return [
        [((hashes, model_probs), (hashes[:0], model_probs[:0]))]
        for model_probs in np.ascontiguousarray(values.T)
    ]


def score_pruned_models(
    models: list[Model], texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Score texts with models from ``build_pruned_models``.

    For each text, return the total bits of the n-grams found in the models, its symbol count and its missing n-grams.
    """
    prob_tables = [prob_table for [(prob_table, _)] in models]
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    missing_ngrams = [np.empty(0, np.uint64)]
    n_missing = np.zeros(len(texts), np.int64)
    for ngrams, offsets in iter_ngram_batches(texts, symbol_table):
        encoded = pa.array(ngrams).dictionary_encode()
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        found, positions = arrays.find_sorted(prob_tables[0][0], arrays.mix64(distinct))
        surprisals = np.zeros(len(distinct))
        is_missing = ~found.take(codes)
        for model_index, (_, probs) in enumerate(prob_tables):
            surprisals[found] = -np.log2(probs[positions], dtype=float)
            bits[nonempty_rows, model_index] += np.add.reduceat(
                surprisals.take(codes), offsets[nonempty_rows]
            )
        missing_ngrams.append(ngrams[is_missing])
        n_missing[nonempty_rows] += np.add.reduceat(
            is_missing, offsets[nonempty_rows], dtype=np.int64
        )
        lengths += np.diff(offsets)
    return (
        bits,
        lengths,
        pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(n_missing),
            np.concatenate(missing_ngrams).view(np.int64),
        ),
    )
