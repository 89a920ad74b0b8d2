"""Variable-order Markov models over the bytes of short strings, with Witten-Bell smoothing.

An n-gram (a symbol and up to ``MAX_CONTEXT_LENGTH`` preceding symbols) is packed into one integer, with the last symbol
in the lowest bits. No symbol is zero, so n-grams of different lengths never collide and shorter ones sort first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithmart.llm.arrays import (
    rebatch_by_bytes,
    to_bytes_and_offsets,
    columns,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
)
from kithmart.llm.corpus import to_utf8_bytes
from kithmart.llm.runtime import Batches, map_batches

SYMBOL_BITS = 9
# Bytes map to symbols 1 to 256. This extra symbol marks the start and end of every string.
BOUNDARY_SYMBOL = 257
MAX_CONTEXT_LENGTH = 6
DEFAULT_CONTEXT_LENGTH = 5
CHUNK_BYTES = 1 << 19


class MarkovModel:
    """Predicts each symbol from the longest known context, interpolated with all shorter ones.

    A context's escape count, which weights the next shorter context, is the number of distinct symbols seen after it.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, context: int):
        sort_indices = np.argsort(ngrams)
        self.context = context
        self._grams = ngrams[sort_indices]
        counts = counts[sort_indices]
        self._contexts, context_indices, distinct_counts = np.unique(
            self._grams >> SYMBOL_BITS, return_inverse=True, return_counts=True
        )
        denominators = np.bincount(context_indices, counts) + distinct_counts
        self._shares = counts / denominators[context_indices]
        self._escapes = distinct_counts / denominators

    def __len__(self) -> int:
        return len(self._grams)

    def log_likelihoods(self, strings: pa.Array) -> np.ndarray:
        """Return each string's mean log2 probability over its bytes and its end symbol."""
        symbols, prefix_lengths = _encode_symbols(strings)
        probabilities = np.full(len(symbols), 1 / BOUNDARY_SYMBOL)
        for positions, ngrams in _grams(symbols, prefix_lengths, self.context):
            context_found, context_indices = find_sorted(
                self._contexts, ngrams >> SYMBOL_BITS
            )
            probabilities[positions[context_found]] *= self._escapes[context_indices]
            ngram_found, ngram_indices = find_sorted(self._grams, ngrams)
            probabilities[positions[ngram_found]] += self._shares[ngram_indices]
        starts = np.flatnonzero(prefix_lengths == 0)
        probabilities[starts] = 1
        return np.add.reduceat(np.log2(probabilities), starts) / (
            np.diff(starts, append=len(symbols)) - 1
        )


def fit_markov(
    df: DataFrame, column: str, context: int = DEFAULT_CONTEXT_LENGTH
) -> MarkovModel:
    """Fit an unpruned model on a bounded set of strings, collecting up to one n-gram per symbol and context length."""
    if not 0 <= context <= MAX_CONTEXT_LENGTH:
        raise ValueError(f"A context has 0 to {MAX_CONTEXT_LENGTH} symbols.")
    strings = df.select(to_utf8_bytes(column).alias("text"))
    counts = map_batches(
        strings, partial(_count_ngrams, context=context), "gram bigint, count bigint"
    )
    totals = counts.groupBy("gram").agg(F.sum("count").alias("count"))
    return MarkovModel(*columns(totals.toArrow(), "gram", "count"), context)


def _count_ngrams(batches: Batches, context: int) -> Batches:
    for chunk in rebatch_by_bytes(batches, "text", CHUNK_BYTES):
        for _, ngrams in _grams(*_encode_symbols(chunk["text"]), context):
            yield pa.record_batch(
                list(np.unique(ngrams, return_counts=True)), names=["gram", "count"]
            )


def _encode_symbols(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols of all strings, including boundary symbols, and each symbol's index within its string."""
    data, offsets = to_bytes_and_offsets(strings)
    lengths = np.diff(offsets)
    symbols = np.full(len(data) + 2 * len(lengths), BOUNDARY_SYMBOL, np.int64)
    symbols[concat_ranges(lengths_to_offsets(lengths + 2)[:-1] + 1, lengths)] = (
        data.astype(np.int64) + 1
    )
    return symbols, concat_ranges(np.zeros_like(lengths), lengths + 2)


def _grams(
    symbols: np.ndarray, prefix_lengths: np.ndarray, context: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length from zero up, yield the predicted positions with that much context and their n-grams."""
    positions = np.flatnonzero(prefix_lengths)
    ngrams = np.zeros(len(positions), np.int64)
    for context_length in range(context + 1):
        has_context = prefix_lengths[positions] >= context_length
        positions = positions[has_context]
        ngrams = (
            ngrams[has_context]
            | symbols[positions - context_length] << SYMBOL_BITS * context_length
        )
        yield positions, ngrams
