"""Exact top-k item search per user, where an item's score is its base score (``appeal``) plus a similarity bonus.

Users are partitioned into blocks and items into slabs, and each block-slab pair is searched separately. Neither side
has to fit in memory, and only top-k candidate pairs are shuffled. A task scans its slab in descending base score using
matrix multiplication, and prunes a user once even the maximum bonus cannot lift a remaining item into their top k.
The module is pickled by value, so workers do not need the library installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_USERS, SLAB_ITEMS = 32_768, 131_072
# Dimensions of a single matrix product, sized to fit in the CPU cache.
CHUNK_USERS, STRIP_ITEMS = 512, 256
# Margin on the pruning bound, well above the floating-point error of a score.
BOUND_TOLERANCE = 1e-9


def find_top_items(
    users: DataFrame, items: DataFrame, bonus: float, power: float, scale: int
) -> DataFrame:
    """Return candidate rows of ``user_id``, ``item_id`` and ``cosine`` that include each user's top ``wanted`` items.

    Users have a ``vector``. Items have an ``item_vector``, an ``appeal`` and a 1-based ``rank`` by descending appeal.
    Vectors are fixed-point integers with L2 norm ``scale``. The score is appeal + bonus * max(cosine, 0) ^ power; ties
    are broken by higher similarity, then by rank.
    """

    def search_tile(block: pa.Table, slab: pa.Table) -> pa.Table:
        slab = slab.sort_by("rank")
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if len(block) and len(slab):
            user_vectors = _to_matrix(block["vector"]) / scale
            item_vectors = _to_matrix(slab["item_vector"]) / scale
            top_k = block["wanted"].to_numpy()
            base_scores = slab["appeal"].to_numpy()
            for start in range(0, len(block), CHUNK_USERS):
                chunk = slice(start, start + CHUNK_USERS)
                user_idx, *rest = _search_top_items(
                    user_vectors[chunk],
                    top_k[chunk],
                    item_vectors,
                    base_scores,
                    bonus,
                    power,
                )
                results.append((start + user_idx, *rest))
        user_idx, item_idx, cosines = map(np.concatenate, zip(*results))
        ids = {
            "user_id": block["user_id"].take(user_idx),
            "item_id": slab["item_id"].take(item_idx),
        }
        return pa.table(ids | {"cosine": cosines})

    parallelism = users.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(users.count() // BLOCK_USERS + 1, parallelism)
    num_slabs = items.count() // SLAB_ITEMS + 1
    users = users.selectExpr(
        *(
            "user_id",
            "vector",
            "wanted",
            f"int(pmod(xxhash64(user_id), {num_blocks})) AS block",
        ),
        f"explode(sequence(0, {num_slabs - 1})) AS slab",
    )
    # Assign items round-robin by rank, so every slab has high-scoring items that raise the pruning threshold early.
    items = items.selectExpr(
        *(
            "item_id",
            "item_vector",
            "appeal",
            "rank",
            f"int(rank % {num_slabs}) AS slab",
        ),
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    tile_keys = ("block", "slab")
    users, items = (
        df.repartition(2 * num_blocks * num_slabs, *tile_keys).groupBy(*tile_keys)
        for df in (users, items)
    )
    return users.cogroup(items).applyInArrow(
        search_tile, "user_id string, item_id string, cosine double"
    )


def _search_top_items(
    users: np.ndarray,
    top_k: np.ndarray,
    items: np.ndarray,
    base_scores: np.ndarray,
    bonus: float,
    power: float,
) -> list[np.ndarray]:
    """Return the user indices, item indices and cosine similarities of each user's top-k items."""
    kth_score = np.full(len(users), -np.inf)
    kth_cosine = np.zeros(len(users))

    def merge_top_k(candidates: list) -> list[np.ndarray]:
        user_idx, item_idx, cosines, scores = merged = list(
            map(np.concatenate, zip(*candidates))
        )
        order = np.lexsort((item_idx, -cosines.clip(0), -scores, user_idx))
        slots_left = (
            top_k[user_idx[order]]
            - np.arange(len(user_idx))
            + np.searchsorted(user_idx[order], user_idx[order])
        )
        kth_idx = order[slots_left == 1]
        kth_score[user_idx[kth_idx]], kth_cosine[user_idx[kth_idx]] = scores[
            kth_idx
        ], cosines[kth_idx].clip(0)
        return [column[order[slots_left > 0]] for column in merged]

    candidates, num_unmerged = [], 0
    for start, end in _iter_tile_ranges(len(items)):
        score_gap = kth_score - base_scores[start] - BOUND_TOLERANCE
        if not len(active := np.flatnonzero(score_gap <= max(bonus, 0))):
            break
        min_cosine = np.full(len(active), -np.inf)
        needs_bonus = score_gap[active] > 0
        min_cosine[needs_bonus] = (score_gap[active][needs_bonus] / bonus) ** (
            1 / power
        )
        dot_products = users[active] @ items[start:end].T
        user_idx, item_idx = np.divmod(
            np.flatnonzero(dot_products >= min_cosine[:, None]), end - start
        )
        cosines, user_idx, item_idx = (
            dot_products[user_idx, item_idx].clip(-1, 1),
            active[user_idx],
            start + item_idx,
        )
        scores = base_scores[item_idx] + bonus * cosines.clip(0) ** power
        is_candidate = (scores > kth_score[user_idx]) | (
            scores == kth_score[user_idx]
        ) & (cosines > kth_cosine[user_idx])
        candidates.append(
            [column[is_candidate] for column in (user_idx, item_idx, cosines, scores)]
        )
        num_unmerged += is_candidate.sum()
        if num_unmerged >= top_k.sum():
            candidates, num_unmerged = [merge_top_k(candidates)], 0
    return merge_top_k(candidates)[:3]


def _iter_tile_ranges(size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` item ranges, starting small because early thresholds are low and prune almost nothing."""
    start = 0
    while start < size:
        end = min(2 * start + 16, start + STRIP_ITEMS, size)
        yield start, end
        start = end


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
