"""Pack tokenized examples into training sequences under three simultaneous capacity limits.

A sequence has limits on its tokens, its segments (each is a block of the attention mask) and its loss tokens (each
needs a row of logits). This is vector bin packing, solved here with the dot-product heuristic of Panigrahy, Talwar,
Uyeda and Wieder: of all examples that still fit, the open sequence takes the one whose demand has the largest weighted
dot product with the remaining capacity. A sequence that is low on loss token capacity therefore favors examples with
long prompts, and vice versa.

Examples are hash-partitioned into pools of a few thousand, which are packed independently. Only sizes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from kithmart.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    to_bytes_and_offsets,
    columns,
    lengths_to_offsets,
)
from kithmart.llm.corpus import deduplicate_by_key, hint_shuffle_hash, to_utf8_bytes
from kithmart.llm.runtime import Batches, map_batches, stage_to_scratch, temporary_stage
from kithmart.llm.tokenizing import get_cached_encoder
from kithmart.operators.ranking import add_running_sums

# Larger pools leave fewer underfilled sequences, but take longer per example.
PIECES_PER_POOL = 2048
POOLS_PER_BAND = 4096
ENCODE_CHUNK_BYTES = 2 << 20

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary"
PLACEMENT_SCHEMA = (
    "doc_id bigint, start bigint, pool bigint, number bigint, offset bigint"
)


class SequenceLimits(NamedTuple):
    """The capacity limits of a single sequence."""

    tokens: int
    segments: int
    loss_tokens: int


@dataclass(frozen=True)
class PackingResult:
    """The pieces that documents were split into, and their placements in sequences.

    ``pieces`` has ``doc_id``, ``start`` (token offset within the document), ``length``, ``loss_tokens`` (the number of
    trailing tokens that count toward the loss), ``doc_tokens`` and ``ids`` as little-endian 32-bit integers. ``places``
    has ``doc_id``, ``start``, ``sequence_id`` and ``offset``; the last two start at 0 and have no gaps.
    """

    pieces: DataFrame
    places: DataFrame
    limits: SequenceLimits

    def placed(self, *metrics: Column) -> DataFrame:
        """Join pieces to their placements. If ``metrics`` are given, compute them and drop ``ids`` before the join."""
        pieces = (
            self.pieces.select("*", *metrics).drop("ids") if metrics else self.pieces
        )
        return pieces.join(hint_shuffle_hash(self.places), ["doc_id", "start"])

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``ids`` and ``segments`` per ``sequence_id``. The segments define the attention and loss masks.

        A sequence is padded to the token limit, unless its length is a power of two and it can be batched as is.
        """
        parts_expr = "sort_array(collect_list(struct(struct(offset, length, loss_tokens, doc_id, start) AS segment, ids)))"
        sequence_parts = (
            self.placed()
            .groupBy("sequence_id")
            .agg(expr(f"{parts_expr} AS parts"), F.sum("length").alias("size"))
        )
        ids_expr = "aggregate(parts.ids, X'', (joined, piece) -> concat(joined, piece))"
        padded_size_expr = (
            f"int(4 * IF(bit_count(size) = 1, size, {self.limits.tokens}))"
        )
        pad_literal = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
        return sequence_parts.selectExpr(
            "sequence_id",
            f"rpad({ids_expr}, {padded_size_expr}, {pad_literal}) AS ids",
            "parts.segment AS segments",
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits,
    end_id: int,
    prompt_bytes: Column | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> PackingResult:
    """Tokenize each text in full, append ``end_id``, and pack every token into exactly one sequence.

    The first ``prompt_bytes`` of a text (none by default) are its prompt, which is tokenized separately and excluded
    from the loss. A document is split only if it exceeds a limit on its own, and then into the longest pieces allowed.
    A null or empty text yields only ``end_id``. Ties between pieces go to the lower id, and the result does not depend
    on the input's partitioning or row order. See the package docstring for other edge cases.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    prompt_length = lit(0) if prompt_bytes is None else greatest(prompt_bytes, lit(0))
    texts = documents.select(
        col("doc_id").cast("long"),
        to_utf8_bytes().alias("text"),
        prompt_length.cast("long").alias("prompt"),
    )
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    encode = partial(
        _encode_pieces, definition=definition, end_id=end_id, limits=limits
    )
    pieces = stage_to_scratch(
        map_batches(deduplicate_by_key(texts), encode, PIECE_SCHEMA),
        {"parquet.block.size": str(32 << 20)},
    )
    return PackingResult(
        pieces, assign_pieces_to_sequences(pieces, limits, pool_pieces), limits
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, limits: SequenceLimits, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``start``, ``length`` and ``loss_tokens``."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths, loss_tokens = columns(pool, "length", "loss_tokens")
        order, bin_ids = pack_bins(
            np.stack([lengths, np.ones_like(lengths), loss_tokens]), np.array(limits)
        )
        pool_offsets = lengths_to_offsets(lengths[order])[:-1]
        offsets = pool_offsets - pool_offsets[np.searchsorted(bin_ids, bin_ids)]
        ordered_pieces = pool.select(["doc_id", "start", "pool"]).take(order)
        return ordered_pieces.append_column("number", pa.array(bin_ids)).append_column(
            "offset", pa.array(offsets)
        )

    pool_expr = (
        f"pmod(xxhash64(doc_id, start), {pieces.count() // pool_pieces + 1}L) AS pool"
    )
    sizes = pieces.selectExpr("doc_id", "start", "length", "loss_tokens", pool_expr)
    with temporary_stage(
        sizes.groupBy("pool").applyInArrow(pack_pool, PLACEMENT_SCHEMA)
    ) as placements:
        sequence_counts = placements.groupBy("pool").agg(
            expr("max(number) + 1 AS sequences")
        )
        sequence_counts = add_running_sums(
            sequence_counts,
            [],
            expr(f"pool DIV {POOLS_PER_BAND}"),
            ["pool"],
            {"reach": "sequences"},
        )
        joined = placements.join(hint_shuffle_hash(sequence_counts), "pool")
        return stage_to_scratch(
            joined.selectExpr(
                "doc_id", "start", "reach - sequences + number AS sequence_id", "offset"
            )
        )


def pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items (the columns of ``demands``) one bin at a time. Return their indices in packing order and their bins.

    Demand and remaining capacity are normalized by ``capacity``, and each dimension is weighted by its mean demand.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("An item exceeds the capacity on its own.")
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands
        * normalized_demands.mean(axis=1, keepdims=True)
        / capacity[:, None]
    )
    is_pending = np.ones(demands.shape[1], bool)
    remaining = capacity[:, None]
    bin_id = 0
    order, bin_ids = [], []
    while len(order) < len(is_pending):
        candidates = np.flatnonzero(is_pending & (demands <= remaining).all(axis=0))
        if len(candidates):
            item = candidates[
                (weighted_demands.take(candidates, axis=1) * remaining)
                .sum(axis=0)
                .argmax()
            ]
            is_pending[item], remaining = False, remaining - demands[:, item, None]
            order.append(item)
            bin_ids.append(bin_id)
        else:
            remaining, bin_id = capacity[:, None], bin_id + 1
    return np.array(order, np.int64), np.array(bin_ids, np.int64)


def split_example(
    n_tokens: int, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and loss token count of each piece, making pieces as long as the limits allow."""
    start = 0
    while start < n_tokens:
        loss_start = max(start, prompt_tokens)
        end = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(end - loss_start, 0)
        start = end


def _encode_pieces(
    batches: Batches, definition: Broadcast, end_id: int, limits: SequenceLimits
) -> Batches:
    for chunk in rebatch_by_bytes(batches, "text", ENCODE_CHUNK_BYTES):
        (data, text_offsets), (doc_ids, prompt_bytes) = to_bytes_and_offsets(
            chunk["text"]
        ), columns(chunk, "doc_id", "prompt")
        split_offsets = np.repeat(text_offsets, 2)[:-1]
        split_offsets[1::2] += np.minimum(prompt_bytes, np.diff(text_offsets))
        ids, token_offsets = get_cached_encoder(definition.value).encode(
            to_binary_array(data, split_offsets)
        )
        doc_sizes = zip(
            doc_ids.tolist(),
            (np.diff(token_offsets[::2]) + 1).tolist(),
            np.diff(token_offsets)[::2].tolist(),
        )
        rows = [
            (doc_id, *piece, n_tokens)
            for doc_id, n_tokens, prompt_tokens in doc_sizes
            for piece in split_example(n_tokens, prompt_tokens, limits)
        ]
        pieces = dict(
            zip(
                ("doc_id", "start", "length", "loss_tokens", "doc_tokens"),
                np.array(rows).T,
            )
        )
        ids = np.insert(ids, token_offsets[2::2], end_id).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                **pieces,
                "ids": to_binary_array(ids, 4 * lengths_to_offsets(pieces["length"])),
            }
        )
