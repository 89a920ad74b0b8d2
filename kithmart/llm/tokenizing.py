"""Encoding batches of texts with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kithmart.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_BYTES = 32
WORDS_PER_CALL = 256
# Pieces between any two of which ``_word_ends`` would cut.
WHOLE_WORD_PATTERN = re.compile(rb" .{0,29}(?:[!-~]|[\xc3-\xdf][\x80-\xbf])")
# Words of ASCII and Latin-1 letters, which neither composing nor lower-casing makes longer or shorter.
LATIN_WORD_PATTERN = re.compile(rb"[ \n](?=.{1,31}\Z)(?:[!-~]|\xc3[\x80-\xbf])+")
# The split pattern of vocabularies that mark word ends instead of keeping white space.
SPACELESS_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class TextEncoder:
    """Gives exactly the library's ids, without special tokens, truncation or padding.

    A plain byte-level tokenizer never joins tokens across a word's end, whether it keeps white space or drops it. Its
    texts are therefore cut into words, and the library is asked only for those not seen lately. Any other tokenizer
    gets whole texts. A task has one core, so the library is kept from starting threads.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._by_word = _splits_at_word_ends(settings)
        self._drops_space = _drops_whitespace(settings)
        self._word_suffix = settings["model"].get("end_of_word_suffix") or ""
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as bytes, and the offsets of each text's ids in them."""
        data, offsets = to_bytes_and_offsets(texts)
        is_cut = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        pieces = to_binary_array(data, cuts).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        kinds = pieces.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(lengths_to_offsets(sizes)[kinds], sizes[kinds])
        ]
        return ids, lengths_to_offsets(sizes[kinds])[np.searchsorted(cuts, offsets)]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._cache) > MAX_CACHED_PIECES:
            # Common words are met first, so the older half is the one worth keeping.
            self._cache = dict(islice(self._cache.items(), MAX_CACHED_PIECES // 2))
        encoded = list(map(self._cache.get, pieces))
        unseen = [place for place, ids in enumerate(encoded) if ids is None]
        joinable = LATIN_WORD_PATTERN if self._drops_space else WHOLE_WORD_PATTERN
        words = [
            pieces[place]
            for place in unseen
            if self._by_word and joinable.fullmatch(pieces[place])
        ]
        for run in batched(words, WORDS_PER_CALL):
            self._cache.update(zip(run, self._encode_words(run)))
        for place in unseen:
            piece = pieces[place]
            encoded[place] = self._cache.get(piece) or self._ids(piece).tobytes()
            if len(piece) <= MAX_CACHED_PIECE_BYTES:
                self._cache[piece] = encoded[place]
        return encoded

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words as one text, which is twice as fast, and part the ids again; nothing if bytes were replaced."""
        ids = self._ids(b"".join(words))
        token_ends = lengths_to_offsets(self._token_bytes[ids])
        word_ends = lengths_to_offsets(
            [len(word) - self._drops_space for word in words]
        )
        if token_ends[-1] != word_ends[-1]:
            return []
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                (np.searchsorted(token_ends, word_ends) * 4).tolist()
            )
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length of each id's text. A byte-level vocabulary spells every byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = {
            number: len(token.removesuffix(self._word_suffix))
            for token, number in vocabulary.items()
        }
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[number] = len(token.content.encode())
        return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])


@lru_cache(maxsize=1)
def get_cached_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, so that its words serve the next task too."""
    return TextEncoder(definition)


def _splits_at_word_ends(definition: dict) -> bool:
    return (
        (_preserves_whitespace(definition) or _drops_whitespace(definition))
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s,.]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _preserves_whitespace(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
    )


def _drops_whitespace(definition: dict) -> bool:
    """Whether the tokenizer keeps only what ``SPACELESS_SPLIT`` matches, and normalizes each word on its own."""
    squeeze = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    normalizer = definition.get("normalizer") or {"normalizers": []}
    match (definition.get("pre_tokenizer") or {}).get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == SPACELESS_SPLIT_PATTERN
        ):
            steps = normalizer.get("normalizers", [normalizer])
            return all(
                step in ({"type": "NFC"}, {"type": "Lowercase"}, squeeze)
                for step in steps
            )
    return False


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark places where the byte-level split pattern is sure to cut, whatever stands around them.

    These lie between a visible character and a space or line feed, and between a letter and a comma or full stop.
    """
    visible = (data > 0x20) & (data < 0x7F)
    # No two-byte character from U+00C0 up is white space.
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >> 6 == 2)
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    blank = (data == ord(" ")) | (data == ord("\n"))
    stop = (data == ord(",")) | (data == ord("."))
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = (visible[:-1] & blank[1:]) | (letter[:-1] & stop[1:])
    return ends
