"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kithmart.llm.arrays import rebatch_by_key, columns, mark_run_starts
from kithmart.llm.bit_slices import find_hamming_pairs
from kithmart.llm.components import connected_components, local_connected_components
from kithmart.llm.corpus import (
    filter_by_doc_ids,
    deduplicate_by_key,
    get_document_texts,
)
from kithmart.llm.runtime import Batches, map_batches, stage_to_scratch
from kithmart.operators.combine import join_dimension, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_SIZE = 4096
# Largest chunk that cannot overflow the 16-bit counters.
MAX_SHINGLES_PER_CHUNK = 2**16 - 1


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's shingles, duplicates included. Ties give a 0 bit.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    bit_counts = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), MAX_SHINGLES_PER_CHUNK
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes()
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a signed integer) and ``component_id`` for each document.

    ``component_id`` is the smallest ID in the document's connected component, where edges link fingerprints within
    Hamming distance ``max_distance``. Texts with no words, including nulls, have fingerprint zero and are grouped like
    any other. See the package docstring for other edge cases.
    """
    hash_texts = partial(_hash_texts, shingle_words=shingle_words)
    fingerprints = stage_to_scratch(
        map_batches(
            get_document_texts(documents),
            hash_texts,
            "doc_id bigint, fingerprint bigint",
        )
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns."""
    representatives = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("doc_id = component_id")
    return filter_by_doc_ids(
        deduplicate_by_key(documents),
        stage_to_scratch(representatives.select("doc_id")),
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``, deduplicating fingerprints before comparison."""
    if max_distance < 0 or 2**max_distance > bucket_size:
        raise ValueError(
            "The distance must lie between zero and log2 of the bucket size."
        )
    nodes = stage_to_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    buckets = (
        _buckets(nodes, max_distance, bucket_size)
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
    )
    edges = map_batches(
        buckets,
        partial(_link_pairs_in_buckets, radius=max_distance),
        "one bigint, other bigint",
    )
    components = nodes.join(connected_components(edges.distinct()), "node", "left")
    components = components.selectExpr(
        "fingerprint", "coalesce(component_id, node) AS component_id"
    )
    return join_dimension(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _buckets(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Assign fingerprints to bounded-size buckets so that any pair within Hamming distance ``radius`` shares a bucket.

    By the pigeonhole principle, when the bits are split into radius + 2 blocks, such a pair matches on at least two
    blocks. Each bucket holds the fingerprints that match under one two-block ``mask``. Oversized buckets are split
    recursively on their remaining bits, using radius + 1 blocks of which at least one must match, until they fit or
    too few bits remain to exceed the size limit.
    """

    def assign_buckets(df: DataFrame, masks_sql: str) -> DataFrame:
        df = df.selectExpr("node", "fingerprint", f"explode({masks_sql}) AS mask")
        return df.selectExpr("*", "fingerprint & mask AS key")

    masks = [
        block_a | block_b
        for block_a, block_b in combinations(_split_free_bits(0, radius + 2), 2)
    ]
    members = assign_buckets(nodes, _to_sql_array(masks))
    finalized_dfs = []
    while not (
        oversized_buckets := stage_to_scratch(
            members.groupBy("mask", "key").count().filter(f"count > {bucket_size}")
        )
    ).isEmpty():
        flagged_members = join_dimension(
            members, oversized_buckets, ["mask", "key"], "left"
        )
        finalized_dfs.append(flagged_members.filter("count IS NULL").drop("count"))
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        refined_mask_entries = [
            f"{mask}L, {_to_sql_array([mask | block for block in _split_free_bits(mask, radius + 1)])}"
            for mask in masks
        ]
        members = stage_to_scratch(
            assign_buckets(
                flagged_members.filter("count IS NOT NULL"),
                f"map({', '.join(refined_mask_entries)})[mask]",
            ).distinct()
        )
    return union_all([members, *finalized_dfs])


def _split_free_bits(used_mask: int, num_blocks: int) -> list[int]:
    """Distribute the bits not set in ``used_mask`` round-robin across ``num_blocks`` signed 64-bit masks."""
    free_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not used_mask >> bit & 1
    ]
    return [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]


def _to_sql_array(masks: list[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in masks)})"


def _hash_texts(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        hashes = np.array(
            [
                compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ],
            np.uint64,
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": hashes.view(np.int64)}
        )


def _link_pairs_in_buckets(batches: Batches, radius: int) -> Batches:
    """Find near-duplicate pairs within each bucket and yield only a spanning forest, so edges are fewer than rows."""
    for batch in rebatch_by_key(batches, "mask", "key"):
        nodes, fingerprints, masks, keys = columns(
            batch, "node", "fingerprint", "mask", "key"
        )
        bucket_bounds = np.append(
            np.flatnonzero(mark_run_starts(masks, keys)), len(nodes)
        )
        pairs = find_hamming_pairs(
            fingerprints.view(np.uint64),
            np.repeat(bucket_bounds[1:], np.diff(bucket_bounds)),
            radius,
        )
        node_ids, node_indices = np.unique(nodes, return_inverse=True)
        roots = node_ids[
            local_connected_components(
                len(node_ids), *(node_indices[side] for side in pairs)
            )
        ]
        yield pa.record_batch(
            {"one": roots[roots != node_ids], "other": node_ids[roots != node_ids]}
        )
