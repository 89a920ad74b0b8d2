"""Align a corpus between two tokenizers, as required for distilling a model into one with a different vocabulary.

Documents are shuffled by their full text, so each distinct text is tokenized and aligned once, however often it
occurs. Two tokens are *linked* if they end at the same byte offset, which ends a token group. Links are counted per
token id pair, weighted by the frequency of their text, and the per-text metrics are then joined back to document ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kithmart.llm.arrays import (
    rebatch_by_bytes,
    columns,
    to_list_array,
    lengths_to_offsets,
)
from kithmart.llm.corpus import hint_shuffle_hash, get_document_texts
from kithmart.llm.runtime import Batches, map_batches, stage_to_scratch
from kithmart.llm.token_groups import (
    GroupedTokens,
    compute_group_digests,
    get_cached_aligner,
)
from kithmart.operators.combine import join_dimension
from kithmart.session import override_conf

CHUNK_BYTES = 1 << 20
# Copies of a text per salt bucket. Its metrics are replicated to each bucket to spread a skewed join over many tasks.
COPIES_PER_SHARE = 2048
TEXT_KEY = "unhex(sha2(text, 256)) AS text_key"
METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class Alignment:
    """The result of aligning a corpus between two tokenizers.

    ``members`` maps each ``doc_id`` to its ``text_key``, and ``texts`` maps each key to its ``copies`` and packed
    tokens. ``pair_counts`` has one row per linked ``a_id`` and ``b_id``, with their ``count`` over all documents and
    ``is_best``, which is true if no other pair with that ``b_id`` has a higher count.
    """

    members: DataFrame
    texts: DataFrame
    pair_counts: DataFrame

    def groups(self) -> DataFrame:
        """Return each document's token ids (``a_ids``, ``b_ids``) and group end offsets (``a_ends``, ``b_ends``)."""
        array_fields = ", ".join(
            f"{name} array<bigint>" for name in ("a_ids", "a_ends", "b_ids", "b_ends")
        )
        return self._per_document(
            map_batches(self.texts, _unpack_groups, f"text_key binary, {array_fields}")
        )

    def measures(self) -> DataFrame:
        """Return each document's token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and ``groups_sha256``.

        ``n_best`` counts its links whose pair ``is_best``, and ``count_sum`` sums the counts of its links' pairs.
        The pair table is broadcast. One token of a pair is a suffix of the other, so the number of pairs is roughly
        bounded by the size of the two vocabularies in bytes, regardless of the corpus.
        """
        pairs = self.pair_counts.toArrow().sort_by(
            [("a_id", "ascending"), ("b_id", "ascending")]
        )
        a_ids, b_ids, *values = columns(pairs, "a_id", "b_id", "count", "is_best")
        table = self.texts.sparkSession.sparkContext.broadcast(
            (_pack_pair_keys(a_ids, b_ids), *values)
        )
        schema = f"text_key binary, {', '.join(f'{name} bigint' for name in METRIC_COLUMNS)}, groups_sha256 string"
        return self._per_document(
            map_batches(self.texts, partial(_compute_metrics, table=table), schema)
        )

    def _per_document(self, per_text: DataFrame) -> DataFrame:
        hot_keys = self.texts.filter(f"copies > {COPIES_PER_SHARE}")
        salt_count = f"copies DIV {COPIES_PER_SHARE} + 1 AS shares"
        hot_keys = stage_to_scratch(
            hot_keys.selectExpr("text_key", salt_count).hint("rebalance")
        )
        members, per_text = (
            join_dimension(df, hot_keys, "text_key", "left").fillna(1, ["shares"])
            for df in (self.members, per_text)
        )
        members = members.selectExpr(
            "doc_id", "text_key", "pmod(xxhash64(doc_id), shares) AS share"
        )
        per_text = per_text.selectExpr(
            "*", "explode(sequence(0L, shares - 1)) AS share"
        )
        return members.join(hint_shuffle_hash(per_text), ["text_key", "share"]).drop(
            "text_key", "share", "shares"
        )


def align_tokenizers(
    documents: DataFrame, tokenizer_path: str, sentencepiece_path: str
) -> Alignment:
    """Align full texts between a byte-level vocabulary (A) and a SentencePiece model (B).

    A text has no tokens if it is null or empty, or if its tokens on either side do not decode to a space followed by
    that text; its metrics are zero and its digest is empty. Duplicate texts are all counted, and pairs that tie for a
    ``b_id`` are all marked best. See the package docstring for other edge cases.
    """
    spark = documents.sparkSession
    texts = get_document_texts(documents)
    files = (
        Path(tokenizer_path).read_text(encoding="utf-8"),
        Path(sentencepiece_path).read_bytes(),
    )
    distinct_texts = (
        texts.groupBy("text")
        .agg(count("*").alias("copies"))
        .selectExpr(TEXT_KEY, "copies", "text")
    )
    align = partial(_align_batches, files=spark.sparkContext.broadcast(files))
    aligned = map_batches(
        distinct_texts, align, "text_key binary, copies bigint, a binary, b binary"
    )
    # Tokenizing costs far more per byte than AQE assumes when it coalesces small partitions.
    with override_conf(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(16 << 20)
    ):
        aligned = stage_to_scratch(aligned, {"parquet.block.size": str(16 << 20)})

    counts = map_batches(
        aligned.drop("text_key"), _count_pairs, "a_id bigint, b_id bigint, count bigint"
    )
    counts = counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    pair_counts = stage_to_scratch(
        counts.selectExpr("*", "count = max(count) OVER (PARTITION BY b_id) AS is_best")
    )
    return Alignment(texts.selectExpr("doc_id", TEXT_KEY), aligned, pair_counts)


def _align_batches(batches: Batches, files: Broadcast) -> Batches:
    for chunk in rebatch_by_bytes(batches, "text", CHUNK_BYTES):
        a, b = get_cached_aligner(*files.value).align(chunk["text"])
        yield chunk.drop_columns("text").append_column("a", a.pack()).append_column(
            "b", b.pack()
        )


def _count_pairs(batches: Batches) -> Batches:
    for chunk in rebatch_by_bytes(batches, "a", CHUNK_BYTES):
        a = GroupedTokens.unpack(chunk["a"])
        b = GroupedTokens.unpack(chunk["b"])
        copies = np.repeat(chunk["copies"].to_numpy(), np.diff(a.group_ends()[1]))
        links = pa.table(
            {
                "pair": _pack_pair_keys(a.ids[a.closes], b.ids[b.closes]),
                "copies": copies,
            }
        )
        totals = links.group_by("pair", use_threads=False).aggregate(
            [("copies", "sum")]
        )
        pair_keys, counts = columns(totals, "pair", "copies_sum")
        yield pa.record_batch(
            {"a_id": pair_keys >> 32, "b_id": pair_keys & 0xFFFFFFFF, "count": counts}
        )


def _compute_metrics(batches: Batches, table: Broadcast) -> Batches:
    pair_keys, counts, is_best = table.value
    for chunk in rebatch_by_bytes(batches, "a", CHUNK_BYTES):
        a = GroupedTokens.unpack(chunk["a"])
        b = GroupedTokens.unpack(chunk["b"])
        pair_idx, bounds = (
            np.searchsorted(
                pair_keys, _pack_pair_keys(a.ids[a.closes], b.ids[b.closes])
            ),
            a.group_ends()[1],
        )
        cumsums = (
            a.offsets,
            b.offsets,
            bounds,
            bounds,
            *(
                lengths_to_offsets(values[pair_idx])[bounds]
                for values in (is_best, counts)
            ),
        )
        metrics = dict(zip(METRIC_COLUMNS, map(np.diff, cumsums), strict=True))
        yield pa.record_batch(
            {
                "text_key": chunk["text_key"],
                **metrics,
                "groups_sha256": compute_group_digests(a, b),
            }
        )


def _unpack_groups(batches: Batches) -> Batches:
    for chunk in rebatch_by_bytes(batches, "a", CHUNK_BYTES):
        unpacked = {"text_key": chunk["text_key"]}
        for side in "ab":
            tokens = GroupedTokens.unpack(chunk[side])
            end_idx, bounds = tokens.group_ends()
            unpacked[f"{side}_ids"] = to_list_array(
                tokens.ids.astype(np.int64), tokens.offsets
            )
            unpacked[f"{side}_ends"] = to_list_array(
                end_idx + 1 - np.repeat(tokens.offsets[:-1], np.diff(bounds)), bounds
            )
        yield pa.record_batch(unpacked)


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids
