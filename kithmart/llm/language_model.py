"""Score texts with an unpruned, fully distributed n-gram language model of the corpus.

Texts are packed into blocks. Each block sends its distinct n-grams and their training counts to shards, partitioned by
n-gram hash. Each shard sums the counts and responds with the totals in request order. The block then builds only the
automaton states and arcs that its texts can reach, and traverses them. N-grams are identified by 64-bit hashes.

Common words occur in every block, so counts are aggregated in two levels: blocks are grouped into regions, each with
its own shards. A regional shard pre-aggregates its blocks' counts and queries the global shards using the same request
format. This limits a shard's fan-in to the blocks of one region, or to one shard per region.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from kithmart.llm.arrays import (
    rebatch_by_bytes,
    to_list_array,
    lengths_to_offsets,
    to_single_list_array,
    compress_ids,
    mark_run_starts,
    splitmix64_hash,
    decompress_ids,
)
from kithmart.llm.backoff_automaton import BackoffAutomaton, Smoothing, iter_ngrams
from kithmart.llm.corpus import deduplicate_by_key, to_utf8_bytes
from kithmart.llm.runtime import (
    LARGE_ROW_WRITE_OPTIONS,
    Batches,
    map_batches,
    stage_to_scratch,
)
from kithmart.operators.combine import union_all
from kithmart.session import get_shuffle_partitions

NGRAM_ORDER = 3
BLOCK_BYTES = 3 << 20
NGRAMS_PER_SHARD = 1 << 20
REGION_BLOCKS = 1024
BLOCKS_PER_TASK, SHARDS_PER_TASK = 4, 2

BLOCK_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, n_tokens bigint, words binary, tokens binary"
REQUEST_SCHEMA = "block bigint, shard bigint, hashes array<bigint>, counts array<int>"
RESPONSE_SCHEMA = "block bigint, shard bigint, counts array<bigint>, shard_total bigint, shard_kinds bigint"
RESPONSE_WRITE_OPTIONS = {"parquet.block.size": str(2 << 20)}
SCORE_SCHEMA = "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_texts(
    documents: DataFrame,
    is_train: Column,
    order: int = NGRAM_ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents for which ``is_train`` is true, then score all documents.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended, so a null or empty text has
    one token. Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and
    ``score`` (the text's log10 probability under the unigram and the full model) and ``train_tokens``. Without training
    data, every token maps to the unknown word and scores are zero. See the package docstring for other edge cases.
    """
    if order < 1:
        raise ValueError("The order must be at least one.")
    is_train = coalesce(is_train, lit(False)).alias("trains")
    texts = deduplicate_by_key(
        documents.select(
            col("doc_id").cast("long"), to_utf8_bytes().alias("text"), is_train
        )
    )
    packed = map_batches(
        texts, partial(_pack_blocks, block_bytes=block_bytes), BLOCK_SCHEMA
    )
    blocks = stage_to_scratch(
        packed.withColumn("block", monotonically_increasing_id()),
        LARGE_ROW_WRITE_OPTIONS,
    )
    n_blocks, total_tokens = blocks.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    n_regions = n_blocks // REGION_BLOCKS + 1
    n_shards = math.ceil(
        max(
            total_tokens / NGRAMS_PER_SHARD,
            get_shuffle_partitions(documents.sparkSession),
        )
        / n_regions
    )

    responses = [
        _count_ngrams(blocks, length, n_regions, n_shards)
        for length in range(1, order + 1)
    ]
    train_tokens, vocab_size = (
        responses[0]
        .selectExpr("zeroifnull(sum(shard_total))", "zeroifnull(sum(shard_kinds))")
        .first()
    )

    def score_block(block_rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _NgramBlock(block_rows.to_pylist()[0], order, n_shards)
        return block.score(
            BackoffAutomaton(
                block.grams,
                block.counts_from(block_responses),
                train_tokens,
                vocab_size,
                smoothing,
            )
        )

    n_partitions = max(
        n_blocks // BLOCKS_PER_TASK,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    grouped_blocks, grouped_responses = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks, union_all(responses))
    )
    scored = grouped_blocks.cogroup(grouped_responses).applyInArrow(
        score_block, SCORE_SCHEMA
    )
    return scored.withColumn("train_tokens", lit(train_tokens).cast("long"))


def _count_ngrams(
    blocks: DataFrame, length: int, n_regions: int, n_shards: int
) -> DataFrame:
    """Return the count responses for one n-gram length. Results are staged so only one length is shuffled at a time."""

    def emit_requests(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                yield _NgramBlock(row, length, n_shards).questions()

    def build_global_requests(shard_requests: pa.Table) -> pa.Table:
        hashes, _, counts = _aggregate_shard_counts(shard_requests)
        return pa.table(
            _build_count_requests(
                shard_requests["region"][0].as_py(),
                hashes,
                counts,
                n_regions * n_shards,
            )
        )

    def build_block_responses(
        shard_requests: pa.Table, shard_responses: pa.Table
    ) -> pa.Table:
        hashes, inverse, _ = _aggregate_shard_counts(shard_requests)
        shard_stats = (
            shard_responses[name].to_numpy().sum()
            for name in ("shard_total", "shard_kinds")
        )
        return _build_count_responses(
            shard_requests,
            _unpack_response_counts(shard_responses, hashes, n_regions * n_shards)[
                inverse
            ],
            *shard_stats,
        )

    def group_by_shard(df: DataFrame, shard_expr: str) -> GroupedData:
        keyed = df.selectExpr("*", f"int({shard_expr}) AS number")
        return keyed.repartition(
            n_regions * n_shards // SHARDS_PER_TASK + 1, "number"
        ).groupBy("number")

    region = pmod(xxhash64("block"), lit(n_regions))
    requests = map_batches(blocks, emit_requests, REQUEST_SCHEMA).withColumn(
        "region", region
    )
    regional_requests = group_by_shard(requests, f"region * {n_shards} + shard")
    if n_regions == 1:
        responses = regional_requests.applyInArrow(
            _process_count_requests, RESPONSE_SCHEMA
        )
    else:
        global_requests = regional_requests.applyInArrow(
            build_global_requests, REQUEST_SCHEMA.replace("<int>", "<bigint>")
        )
        global_responses = stage_to_scratch(
            group_by_shard(global_requests, "shard").applyInArrow(
                _process_count_requests, RESPONSE_SCHEMA
            ),
            RESPONSE_WRITE_OPTIONS,
        )
        responses = regional_requests.cogroup(
            group_by_shard(global_responses, f"block * {n_shards} + shard % {n_shards}")
        )
        responses = responses.applyInArrow(build_block_responses, RESPONSE_SCHEMA)
    return stage_to_scratch(responses, RESPONSE_WRITE_OPTIONS).withColumn(
        "length", lit(length)
    )


def _build_count_requests(
    requester_id: int, hashes: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one request row for each shard that owns at least one of the n-grams."""
    shard_ids, sort_indices = _sort_by_shard(hashes, n_shards)
    starts = np.flatnonzero(mark_run_starts(shard_ids))
    offsets = np.append(starts, len(shard_ids))
    return pa.record_batch(
        {
            "block": np.full(len(starts), requester_id),
            "shard": shard_ids[starts].astype(np.int64),
            "hashes": to_list_array(hashes[sort_indices].view(np.int64), offsets),
            "counts": to_list_array(counts[sort_indices], offsets),
        }
    )


def _process_count_requests(requests: pa.Table) -> pa.Table:
    _, inverse, totals = _aggregate_shard_counts(requests)
    return _build_count_responses(
        requests, totals[inverse], totals.sum(), np.count_nonzero(totals)
    )


def _aggregate_shard_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct n-gram hashes, each requested n-gram's index into them, and their total counts."""
    hashes, counts = (
        requests[name].combine_chunks().flatten().to_numpy()
        for name in ("hashes", "counts")
    )
    distinct_hashes, inverse = np.unique(hashes.view(np.uint64), return_inverse=True)
    return distinct_hashes, inverse, np.bincount(inverse, counts).astype(np.int64)


def _build_count_responses(
    requests: pa.Table, counts: np.ndarray, total_count: int, distinct_count: int
) -> pa.Table:
    """Build one response per request. Only the first carries the shard's total and distinct training n-gram counts."""
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": to_list_array(
                counts,
                lengths_to_offsets(pc.list_value_length(requests["hashes"]).to_numpy()),
            ),
            "shard_total": is_first * total_count,
            "shard_kinds": is_first * distinct_count,
        }
    )


def _unpack_response_counts(
    responses: pa.Table, hashes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Return the counts from the responses to ``_build_count_requests``, restored to the order of ``hashes``."""
    counts = np.empty(len(hashes), np.int64)
    counts[_sort_by_shard(hashes, n_shards)[1]] = (
        responses.sort_by("shard")["counts"].combine_chunks().flatten().to_numpy()
    )
    return counts


def _sort_by_shard(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams' shard ids in ascending order, and the indices that sort the n-grams into that order."""
    shard_ids = (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    return shard_ids[sort_indices], sort_indices


def _pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    for chunk in rebatch_by_bytes(batches, "text", block_bytes):
        # The end token is the empty string. Put it first so that dictionary encoding assigns it id 0.
        tokens, lengths = [b""], []
        for text in chunk["text"].to_pylist():
            words = text.lower().split()
            tokens += words
            tokens.append(b"")
            lengths.append(len(words) + 1)
        encoded = pa.array(tokens, pa.binary()).dictionary_encode()
        yield pa.record_batch(
            {
                "doc_ids": to_single_list_array(chunk["doc_id"]),
                "trains": to_single_list_array(chunk["trains"]),
                "lengths": [lengths],
                "n_tokens": [len(tokens) - 1],
                "words": [
                    zstandard.compress(b" ".join(encoded.dictionary.to_pylist()))
                ],
                "tokens": [compress_ids(encoded.indices.to_numpy()[1:])],
            }
        )


class _NgramBlock:
    """A decompressed block with its n-grams up to length ``order`` and their hashes."""

    def __init__(self, row: dict, order: int, n_shards: int):
        self.row, self.shards = row, n_shards
        self.tokens = decompress_ids(row["tokens"])
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, zstandard.decompress(row["words"]).split(b" ")),
            np.uint64,
        )
        self.grams = list(iter_ngrams(self.tokens, len(word_hashes), order))
        self.hashes = [word_hashes]
        for level in self.grams[1:]:
            self.hashes.append(
                splitmix64_hash(self.hashes[-1])[level.history]
                + word_hashes[level.word]
            )

    def questions(self) -> pa.RecordBatch:
        """Build one request per shard, holding its highest-order n-grams and their training counts in this block."""
        ngram_ids = self.grams[-1].at
        hashes = self.hashes[-1]
        train_counts = np.bincount(
            ngram_ids[
                np.repeat(self.row["trains"], self.row["lengths"]) & (ngram_ids >= 0)
            ],
            minlength=len(hashes),
        )
        return _build_count_requests(
            self.row["block"], hashes, train_counts.astype(np.int32), self.shards
        )

    def counts_from(self, responses: pa.Table) -> list[np.ndarray]:
        """Return the corpus-wide counts of this block's n-grams, as one array per n-gram length."""
        return [
            _unpack_response_counts(
                responses.filter(responses["length"].to_numpy() == length),
                hashes,
                self.shards,
            )
            for length, hashes in enumerate(self.hashes, 1)
        ]

    def score(self, automaton: BackoffAutomaton) -> pa.Table:
        starts = lengths_to_offsets(self.row["lengths"])[:-1]
        return pa.table(
            {
                "doc_id": self.row["doc_ids"],
                "trains": self.row["trains"],
                "n_tokens": self.row["lengths"],
                "n_known": np.add.reduceat(
                    automaton.knows[self.tokens], starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    automaton.word_weights[self.tokens], starts
                ),
                "score": np.add.reduceat(automaton.traverse(self.tokens), starts),
            }
        )
