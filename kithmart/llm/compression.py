"""Train Zstandard dictionaries on text windows, and compare a window's compressed size under two dictionaries.

Texts first pass through a reversible filter, similar to the delta filter used with other compressors: each byte is
encoded as a cumulative sum within its word. Words then match only on their common prefix. Without the filter,
substrings that unrelated words share by chance would outweigh the few words that distinguish two classes of text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import zstandard

from kithmart.llm.arrays import splitmix64_hash

WINDOW_WORDS = 32
# Maps every non-alphanumeric ASCII character to a space.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Each byte's 16-bit contribution to the cumulative sum: its value in the low byte and its hash in the high byte.
BYTE_ENCODING_TABLE = (
    splitmix64_hash(np.arange(256, dtype=np.uint64)) << 8
    | np.arange(256, dtype=np.uint64)
).astype("<u2")
# Zstandard stores input uncompressed unless it shrinks enough. Zero padding ensures it does, so every match counts.
PADDING = bytes(64)
# Keeps the dictionary non-empty when there is no content.
FILLER = b"\xff" * 8
# Minimum number of samples the trainer needs. With fewer, the concatenated samples are used as the dictionary.
MIN_SAMPLES = 64


def tokenize_words(text: bytes) -> list[bytes]:
    """Split a text into lower-cased runs of letters and digits."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(WORD_BYTE_TABLE)
        .split()
    )


def encode_windows(
    words: Sequence[bytes], window_words: int = WINDOW_WORDS
) -> list[bytes]:
    """Encode words with the cumulative-sum filter and split them into windows of ``window_words`` words.

    A word's first byte is encoded as one byte; each remaining byte and the trailing delimiter take two.
    """
    chars = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    bounds = np.flatnonzero(chars == ord(" "))
    cumsums = np.cumsum(BYTE_ENCODING_TABLE[chars], dtype="<u2")
    filtered = (cumsums[1:] - np.repeat(cumsums[bounds[:-1]], np.diff(bounds))).view(
        np.uint8
    )
    encoded = np.delete(filtered, 2 * bounds[:-1] + 1).tobytes()
    starts = 2 * bounds - np.arange(len(bounds))
    return [
        encoded[start:end]
        for start, end in pairwise([*starts[:-1:window_words].tolist(), len(encoded)])
    ]


def train_zstd_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes`` from the segments that best cover the samples."""
    if len(samples) < MIN_SAMPLES:
        return b"".join(samples)[:max_bytes]
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, f=20, split_point=1.0
    ).as_bytes()


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, so that sizes reflect matches rather than entropy tables."""
    dictionary = zstandard.ZstdCompressionDict(
        FILLER + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # The default search tables are too small to retain the start of a large dictionary.
    size_log = max(len(content).bit_length(), 17)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=6,
        hash_log=size_log + 1,
        window_log=size_log + 1,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def compute_compression_gains(
    text: bytes, baseline: zstandard.ZstdCompressor, target: zstandard.ZstdCompressor
) -> list[int]:
    """Return the bytes that ``target`` saves over ``baseline`` for each window of the text."""
    padded = (window + PADDING for window in encode_windows(tokenize_words(text)))
    return [
        len(baseline.compress(window)) - len(target.compress(window))
        for window in padded
    ] or [0]
