"""Shuffle a corpus into shards using a deterministic, invertible mapping between rows and shard positions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from kithmart.llm.arrays import splitmix64_hash
from kithmart.llm.corpus import deduplicate_by_key, hint_shuffle_hash
from kithmart.llm.runtime import prepare_workers, stage_to_scratch, temporary_stage
from kithmart.operators.ranking import add_global_row_number

FEISTEL_PASSES = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded pseudorandom permutation of ``range(size)`` that needs no lookup table (Black and Rogaway, 2002).

    A Feistel network permutes the range up to the next power of four. Out-of-range results are fed through it again
    (cycle walking), fewer than four times on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = splitmix64_hash(np.full(FEISTEL_PASSES, self.seed % 2**64, np.uint64))
        return splitmix64_hash(
            seeds + np.arange(1, FEISTEL_PASSES + 1, dtype=np.uint64)
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64_hash(right ^ key) & mask)
            # Undo the final swap so that running the same network with reversed keys gives the inverse.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Slots are contiguous from 0, and shard row counts differ by at most one.

    The document with zero-based ID rank n gets position ``FeistelPermutation(count, seed).forward(n)``, which equals
    ``slot * num_shards + shard``. The assignment therefore depends only on the set of IDs and the seed, not on input
    partitioning or text content (null, long or duplicate). Other columns are preserved; existing ``shard`` and
    ``slot`` columns are overwritten. See the package docstring for how null and duplicate IDs are handled.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    prepare_workers(documents.sparkSession)
    documents = deduplicate_by_key(documents.drop("shard", "slot"))
    doc_ids = documents.select("doc_id")
    position_col = arrow_udf(
        _make_permute_fn(FeistelPermutation(doc_ids.count(), seed)), "bigint"
    )(col("number") - 1)
    positions = stage_to_scratch(
        add_global_row_number(doc_ids, ["doc_id"], "number").select(
            "doc_id", position_col.alias("place")
        )
    )
    assignments = positions.selectExpr(
        "doc_id",
        f"int(place % {num_shards}) AS shard",
        f"place DIV {num_shards} AS slot",
    )
    return documents.join(hint_shuffle_hash(assignments), "doc_id")


def write_shards(
    documents: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the result of ``assign_shards`` to the new directory ``path`` and read it back.

    Each shard is a partition directory of Parquet files written by multiple tasks. Reading the files in filename
    order yields the rows in slot order.
    """
    with temporary_stage(assign_shards(documents, num_shards, seed)) as sharded_df:
        sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _make_permute_fn(permutation: FeistelPermutation) -> Callable[[pa.Array], pa.Array]:
    def permute(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(indices.to_numpy()))

    return permute
