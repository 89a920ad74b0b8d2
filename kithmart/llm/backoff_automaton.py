"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history. An observed n-gram is an arc from its history, labelled with its last word and weighted with
its smoothed log10 probability. A word without an arc follows the failure arc to the history without its oldest word,
adds the backoff weight and is retried; at the root (the empty history), it gets the out-of-vocabulary weight.

Texts are concatenated into one stream of word ids, in which ``END_TOKEN`` terminates each text and is the entire
initial history of the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kithmart.llm.arrays import find_sorted, lengths_to_offsets

END_TOKEN = 0
ROOT_STATE = 0
LANE_TOKENS = 64


class NGrams(NamedTuple):
    """The distinct n-grams of one length in a token stream, sorted by history and word.

    ``history`` and ``shorter`` are the indices of each n-gram's prefix and suffix among the (n-1)-grams.
    ``at`` is the index of the n-gram that ends at each token, or -1 where it would cross into the previous text.
    """

    history: np.ndarray
    word: np.ndarray
    shorter: np.ndarray
    at: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Parameters for Jelinek-Mercer interpolation, with unigrams additively smoothed by ``pseudo_count``.

    A history seen c times gives its own relative frequencies the weight ``trust * c / (c + doubt)``, and the remaining
    weight to the lower-order distribution.
    """

    pseudo_count: float = 0.5
    trust: float = 0.5
    doubt: float = 5.0


def iter_ngrams(tokens: np.ndarray, vocab_size: int, order: int) -> Iterator[NGrams]:
    """Yield the n-grams of each length from 1 to ``order``."""
    zeros = np.zeros(vocab_size, np.int32)
    ngrams = NGrams(
        zeros, np.arange(vocab_size, dtype=np.int32), zeros, tokens.astype(np.int32)
    )
    yield ngrams
    is_text_start = np.roll(tokens, 1) == END_TOKEN
    for length in range(2, order + 1):
        prefix_ids = np.roll(ngrams.at, 1)
        positions = np.flatnonzero((prefix_ids >= 0) & ~(is_text_start & (length > 2)))
        keys, inverse = np.unique(
            prefix_ids[positions].astype(np.int64) * vocab_size + tokens[positions],
            return_inverse=True,
        )
        ngram_ids = np.full(len(tokens), -1, np.int32)
        suffix_ids = np.empty(len(keys), np.int32)
        ngram_ids[positions], suffix_ids[inverse] = inverse, ngrams.at[positions]
        ngrams = NGrams(
            *(part.astype(np.int32) for part in np.divmod(keys, vocab_size)),
            suffix_ids,
            ngram_ids,
        )
        yield ngrams


class BackoffAutomaton:
    """The subset of a model that covers the given n-grams, built from their counts in the full training corpus."""

    def __init__(
        self,
        ngrams: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        tokens: int,
        words: int,
        smoothing: Smoothing,
    ):
        """``tokens`` and ``words`` are the total and distinct token counts of the training corpus."""
        self.order = len(ngrams)
        self._n_words = len(counts[0])
        normalizer = tokens + smoothing.pseudo_count * (words + 1)
        probs = (counts[0] + smoothing.pseudo_count) / normalizer
        self.knows = counts[0] > 0
        self.word_weights = np.log10(probs)

        # States are numbered by history length, then by n-gram index.
        state_offsets = lengths_to_offsets([1, *map(len, counts[:-1])])
        arcs = []
        failure_arcs = [([ROOT_STATE], [np.log10(smoothing.pseudo_count / normalizer)])]
        for length, (level, count) in enumerate(zip(ngrams, counts), 1):
            if length > 1:
                history_count = counts[length - 2][level.history]
                weight_per_count = smoothing.trust / (history_count + smoothing.doubt)
                probs = (
                    weight_per_count * count
                    + (1 - weight_per_count * history_count) * probs[level.shorter]
                )
            backoff_state = state_offsets[length - 1] + level.shorter
            if length < self.order:
                targets = state_offsets[length] + np.arange(len(count))
                failure_arcs.append(
                    (
                        backoff_state,
                        np.log10(
                            1 - smoothing.trust * count / (count + smoothing.doubt)
                        ),
                    )
                )
            else:
                targets = backoff_state
            if length > 1:
                targets = np.where(
                    level.word == END_TOKEN, state_offsets[1] + END_TOKEN, targets
                )
            keys = (
                state_offsets[length - 1] + level.history
            ) * self._n_words + level.word
            arcs.append(
                (keys[count > 0], targets[count > 0], np.log10(probs[count > 0]))
            )
        self._arc_keys, self._arc_targets, self._arc_weights = map(
            np.concatenate, zip(*arcs)
        )
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Scan a token stream from left to right and return the log10 probability of each token.

        The stream is split into lanes that advance in lockstep. A state depends on the last ``order`` - 1 tokens, so a
        lane that warms up on that many tokens of the previous lane reaches the same state as a sequential scan.
        """
        warmup = self.order - 1
        padded = np.pad(
            tokens.astype(np.int64),
            (warmup, -len(tokens) % LANE_TOKENS),
            constant_values=END_TOKEN,
        )
        starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(starts), ROOT_STATE)
        log_probs = [
            self._advance(states, padded[starts + step])
            for step in range(warmup + LANE_TOKENS)
        ]
        return np.stack(log_probs[warmup:], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, in place, and return the summed weights of the arcs taken."""
        log_probs = np.zeros(len(states))
        lanes = np.argsort(states)
        while len(lanes):
            found, arc_idx = find_sorted(
                self._arc_keys, states[lanes] * self._n_words + words[lanes]
            )
            log_probs[lanes[found]] += self._arc_weights[arc_idx]
            states[lanes[found]] = self._arc_targets[arc_idx]
            lanes = lanes[~found]
            failed_states = states[lanes]
            log_probs[lanes] += self._failure_weights[failed_states]
            states[lanes] = self._failure_targets[failed_states]
            lanes = lanes[failed_states != ROOT_STATE]
        return log_probs
