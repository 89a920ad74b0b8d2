"""Align two tokenizations of a text into the smallest token groups that span the same bytes.

Tokenizer A is a byte-level ``tokenizers`` vocabulary and tokenizer B is a SentencePiece model. SentencePiece prepends
a space to each text, so a space is also prepended to the input of A.
"""

from __future__ import annotations

import hashlib
import json
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from kithmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    compress_ids,
    decompress_ids,
)
from kithmart.llm.tokenizing import TextEncoder

# Bit set on a stored id when its token is the last in a group.
GROUP_END_FLAG = np.uint32(1 << 31)


class GroupedTokens(NamedTuple):
    """One tokenizer's output for a batch of texts: token ids, end-of-group flags and per-text offsets."""

    ids: np.ndarray
    closes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> GroupedTokens:
        ids_per_text = list(map(decompress_ids, packed.to_pylist()))
        flagged_ids = np.concatenate(ids_per_text)
        return cls(
            flagged_ids & ~GROUP_END_FLAG,
            flagged_ids >= GROUP_END_FLAG,
            lengths_to_offsets(list(map(len, ids_per_text))),
        )

    def pack(self) -> pa.Array:
        flagged_ids = self.ids | self.closes * GROUP_END_FLAG
        return pa.array(
            [
                compress_ids(flagged_ids[start:end])
                for start, end in pairwise(self.offsets.tolist())
            ],
            pa.binary(),
        )

    def group_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each group's last token, and the per-text offsets into those indices."""
        end_indices = np.flatnonzero(self.closes)
        return end_indices, np.searchsorted(end_indices, self.offsets)


class TokenAligner:
    def __init__(self, definition: str, model: bytes):
        """Load both tokenizers. Both treat special token strings as plain text."""
        self._definition = json.loads(definition)
        self._definition["added_tokens"] = [
            token for token in self._definition["added_tokens"] if not token["special"]
        ]
        self._a = TextEncoder(json.dumps(self._definition))
        self._b = SentencePieceProcessor(model_proto=model)

    def align(self, texts: pa.Array) -> tuple[GroupedTokens, GroupedTokens]:
        """Tokenize binary texts with both tokenizers and group the tokens at shared byte boundaries.

        Texts that are empty or fail to round-trip through either tokenizer produce no tokens.
        """
        raw_texts = texts.to_pylist()
        prefixed_texts = pa.array([b" " + text for text in raw_texts], pa.binary())
        piece_ids = [
            np.array(self._b.encode(text.decode(errors="replace")), np.uint32)
            for text in raw_texts
        ]
        encodings = self._a.encode(prefixed_texts), (
            np.concatenate(piece_ids),
            lengths_to_offsets(list(map(len, piece_ids))),
        )
        token_bytes = [
            vocabulary.take(ids)
            for vocabulary, (ids, _) in zip(self._vocabularies, encodings)
        ]
        is_valid = np.array(list(map(bool, raw_texts)))
        for tokens, (_, offsets) in zip(token_bytes, encodings):
            is_valid &= np.asarray(
                pc.equal(
                    pc.binary_join(to_list_array(tokens, offsets), b""), prefixed_texts
                )
            )

        token_masks = [
            np.repeat(is_valid, np.diff(offsets)) for _, offsets in encodings
        ]
        token_ends = [
            np.cumsum(pc.binary_length(tokens).to_numpy()[mask])
            for tokens, mask in zip(token_bytes, token_masks)
        ]
        boundary_counts = np.zeros(prefixed_texts.total_values_length + 1, np.uint8)
        for end_offsets in token_ends:
            boundary_counts[end_offsets] += 1
        a, b = (
            GroupedTokens(
                ids[mask],
                boundary_counts[end_offsets] == 2,
                lengths_to_offsets(np.diff(offsets) * is_valid),
            )
            for (ids, offsets), mask, end_offsets in zip(
                encodings, token_masks, token_ends
            )
        )
        return a, b

    @cached_property
    def _vocabularies(self) -> tuple[pa.Array, pa.Array]:
        """Lookup tables from token id to bytes, one per tokenizer."""
        char_to_byte = _byte_level_alphabet()
        tokens_by_id = {
            token_id: token.translate(char_to_byte)
            for token, token_id in self._definition["model"]["vocab"].items()
        }
        tokens_by_id = {
            token_id: token.encode("latin-1", "replace")
            for token_id, token in tokens_by_id.items()
        }
        tokens_by_id |= {
            token["id"]: token["content"].encode()
            for token in self._definition["added_tokens"]
        }
        a_vocabulary = [
            tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)
        ]
        return pa.array(a_vocabulary, pa.binary()), pa.array(
            map(self._piece_bytes, range(len(self._b))), pa.binary()
        )

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )


@lru_cache(maxsize=1)
def get_cached_aligner(definition: str, model: bytes) -> TokenAligner:
    """Return an aligner, cached per worker process."""
    return TokenAligner(definition, model)


def compute_group_digests(a: GroupedTokens, b: GroupedTokens) -> list[str]:
    """Return the SHA-256 of each text's groups serialized as ``a1,a2|b1;a3|b2,b3``, or ``""`` if it has no tokens."""
    a_counts, b_counts = (
        np.diff(tokens.group_ends()[0], prepend=-1) for tokens in (a, b)
    )
    is_b = np.repeat(
        np.tile([False, True], len(a_counts)),
        np.column_stack([a_counts, b_counts]).ravel(),
    )
    lookup_indices = np.empty(len(is_b), np.uint32)
    lookup_indices[~is_b], lookup_indices[is_b] = (
        3 * a.ids + a.closes,
        3 * b.ids + np.uint32(2) * b.closes,
    )
    id_strings = _build_id_string_table(
        int(lookup_indices.max(initial=0) // 3).bit_length()
    ).take(lookup_indices)
    serialized = pc.binary_join(to_list_array(id_strings, a.offsets + b.offsets), b"")
    return [
        hashlib.sha256(text[:-1]).hexdigest() if text else ""
        for text in serialized.to_pylist()
    ]


@lru_cache(maxsize=4)
def _build_id_string_table(bits: int) -> pa.Array:
    return pa.array(
        [
            b"%d%c" % (token_id, delimiter)
            for token_id in range(1 << bits)
            for delimiter in b",|;"
        ],
        pa.binary(),
    )


def _byte_level_alphabet() -> dict[int, int]:
    """Map the placeholder code points of a byte-level vocabulary back to bytes.

    Visible Latin-1 bytes represent themselves; the rest are assigned consecutive code points starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=0x100))
