"""Exact maximum inner product search (MIPS), based on LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al., 2017).

Items are scanned by descending norm, so a query terminates early once its norm times the next item's norm is below its
k-th best score. Queries and items are first projected onto the corpus's leading singular vectors. The inner product of
the projections plus the product of the residual norms is an upper bound on the score (Cauchy-Schwarz), and only pairs
whose bound is high enough are scored exactly, in integer arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, posexplode

from kithmart.llm.arrays import columns, to_single_list_array, concat_ranges
from kithmart.llm.corpus import deduplicate_by_key
from kithmart.llm.runtime import (
    Batches,
    map_batches,
    stage_to_scratch,
    write_and_reload,
)
from kithmart.operators.ranking import top_n_per_key
from kithmart.session import create_scratch_folder
from kithmart.sources.connections import resolve_store

SLICE_COMPONENTS = 1 << 21
QUERY_BLOCK_COMPONENTS = 1 << 20
QUERY_TILE_SIZE = 512
ITEM_TILE_SIZE = 1024
EXACT_COMPONENTS = 1 << 20
PRINCIPAL_ENERGY_RATIO = 0.85
# Relative margin added to norms. It far exceeds any floating-point rounding error in an upper bound.
BOUND_TOLERANCE = 1e-5
LOWEST, HIGHEST = -(2**63), 2**63 - 1

HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep the vector
    that sorts first. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(double(x)) < double('infinity'))"
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    vectors = (
        embeddings.select("vec_id", "embedding")
        .filter(is_finite)
        .selectExpr("bigint(vec_id) AS vec_id", vector_expr)
    )
    return deduplicate_by_key(vectors, "vec_id", "vector")


def top_inner_products(queries: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Return up to ``k`` top-scoring items per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have the schema returned by ``quantize``. An item with the query's own id is excluded, and ties go
    to the smaller id. Shorter vectors are treated as zero-padded. Scores are clamped to the int64 range. If either
    input is empty, so is the result.

    Items are written to Parquet slices, range-partitioned by descending norm. Each task takes a block of queries and
    reads slices in order until all its queries have terminated, which avoids shuffling items to it. If there are fewer
    blocks than cores, a block's slices are split across several tasks. The projection covers only as many components
    as the median item has; any further components count toward the residual.
    """
    spark = items.sparkSession
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length"
    )
    queries, items = (
        stage_to_scratch(df.selectExpr("vec_id", "vector", norm_expr))
        for df in (queries, items)
    )
    width = items.selectExpr(
        "greatest(approx_percentile(size(vector), 0.5), 1)"
    ).first()[0]

    def estimate_partitions(rows: DataFrame, target_components: int) -> int:
        return rows.selectExpr(
            f"zeroifnull(sum(greatest(size(vector), {width}))) DIV {target_components} + 1"
        ).first()[0]

    n_blocks = estimate_partitions(queries, QUERY_BLOCK_COMPONENTS)
    axes = _compute_principal_axes(items, width)
    tasks_per_block = math.ceil(spark.sparkContext.defaultParallelism / n_blocks)
    folder = create_scratch_folder(spark, "slices") / "data"
    items_by_norm = items.repartitionByRange(
        max(estimate_partitions(items, SLICE_COMPONENTS), tasks_per_block),
        desc("length"),
        "vec_id",
    )
    stored_items = write_and_reload(
        items_by_norm, folder.path, {"maxRecordsPerFile": "0"}
    )
    store = resolve_store(spark, folder.path)
    file_names = [path.rpartition("/")[2] for path in stored_items.inputFiles()]
    file_names.sort(key=lambda name: int(name.split("-")[1]))

    def search_block(block: pa.Table) -> pa.Table:
        (filesystem, root), task_files = (
            store.connect(),
            file_names[block["task"][0].as_py() % tasks_per_block :: tasks_per_block],
        )
        slices = (
            pq.ParquetFile(f"{root}/{name}", filesystem=filesystem).read(
                use_threads=False
            )
            for name in task_files
        )
        return _search_slices(block, slices, axes, k)

    tasks = queries.selectExpr(
        "*", f"explode(sequence(0, {tasks_per_block - 1})) AS lane"
    )
    tasks = tasks.selectExpr(
        *queries.columns,
        f"int(pmod(xxhash64(vec_id), {n_blocks}) * {tasks_per_block} + lane) AS task",
    )
    hits = tasks.repartitionById(n_blocks * tasks_per_block, "task").groupBy("task")
    hits = hits.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score bigint"
    )
    top_hits = top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _compute_principal_axes(items: DataFrame, width: int) -> np.ndarray:
    """Return the right singular vectors (as columns) that capture most of the items' energy, via the Gram matrix."""
    partial_grams = map_batches(
        items.select("vector"),
        partial(_compute_partial_gram_matrix, width=width),
        "products array<double>",
    )
    sums = (
        partial_grams.select(posexplode("products"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    gram = np.zeros(width * width)
    gram[sums["pos"].to_numpy()] = sums["total"].to_numpy()
    axes, energies, _ = np.linalg.svd(gram.reshape(width, width))
    return axes[
        :,
        : np.searchsorted(energies.cumsum(), PRINCIPAL_ENERGY_RATIO * energies.sum())
        + 1,
    ]


def _compute_partial_gram_matrix(batches: Batches, width: int) -> Batches:
    gram = np.zeros((width, width))
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], width).astype(float)
        gram += vectors.T @ vectors
    yield pa.record_batch({"products": to_single_list_array(gram.ravel())})


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, truncating or zero-padding each to ``width`` components."""
    truncated = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(truncated), width), np.int64)
    matrix[np.arange(width) < truncated.value_lengths().to_numpy()[:, None]] = (
        truncated.flatten().to_numpy()
    )
    return matrix


class _ProjectedVectors:
    """Vectors and their reduced form (``outlines``): the projected coordinates followed by the residual norm."""

    def __init__(self, rows: pa.Table, axes: np.ndarray):
        self.ids, norms = columns(rows, "vec_id", "length")
        vectors = rows["vector"].combine_chunks()
        width = len(axes)
        self.exact = _to_padded_matrix(vectors, width)
        self.has_tail = vectors.value_lengths().to_numpy() > width
        self.tails = {
            row: vectors[row].as_py()[width:]
            for row in np.flatnonzero(self.has_tail).tolist()
        }
        projected = self.exact @ axes
        residual_norms = np.linalg.norm(self.exact - projected @ axes.T, axis=1)
        residual_norms[self.has_tail] = [
            math.hypot(residual_norms[row], *tail) for row, tail in self.tails.items()
        ]
        self.outlines = np.column_stack(
            [projected, residual_norms + BOUND_TOLERANCE * norms]
        )
        self.lengths = norms * (1 + BOUND_TOLERANCE)

    def whole(self, row: int) -> list[int]:
        return self.exact[row].tolist() + self.tails.get(row, [])


def _search_slices(
    block: pa.Table, slices: Iterable[pa.Table], axes: np.ndarray, k: int
) -> pa.Table:
    searches = [
        _TopKSearch(_ProjectedVectors(block.slice(start, QUERY_TILE_SIZE), axes), k)
        for start in range(0, len(block), QUERY_TILE_SIZE)
    ]
    active_searches = searches
    for item_slice in filter(len, slices):
        items = _ProjectedVectors(
            item_slice.sort_by([("length", "descending"), ("vec_id", "ascending")]),
            axes,
        )
        if not (
            active_searches := [
                search for search in active_searches if search.scan(items)
            ]
        ):
            break
    return pa.concat_tables(search.hits() for search in searches)


class _TopKSearch:
    """Running top-k results for a tile of queries, with the threshold score and id that a candidate must beat."""

    def __init__(self, queries: _ProjectedVectors, k: int):
        self.queries = queries
        self.k = k
        self.strip = 2 * k
        self.floors = np.full(len(queries.ids), LOWEST)
        self.floor_ids = np.full(len(queries.ids), HIGHEST)
        self.best = np.empty((3, 0), np.int64)

    def scan(self, items: _ProjectedVectors) -> bool:
        """Scan items in tiles, starting small to raise the thresholds early. Return False once all queries are done."""
        start = 0
        while start < len(items.ids):
            active = np.flatnonzero(
                self.queries.lengths * items.lengths[start] >= self.floors
            )
            if not len(active):
                return False
            upper_bounds = np.maximum(
                self.queries.outlines[active]
                @ items.outlines[start : start + self.strip].T,
                LOWEST,
            )
            query_indices, item_indices = np.nonzero(
                upper_bounds >= self.floors[active, None]
            )
            self._offer(active[query_indices], items, item_indices + start)
            start, self.strip = start + self.strip, min(2 * self.strip, ITEM_TILE_SIZE)
        return True

    def hits(self) -> pa.Table:
        return pa.table(
            [self.queries.ids[self.best[0]], self.best[1], self.best[2]],
            schema=HIT_SCHEMA,
        )

    def _offer(
        self, rows: np.ndarray, items: _ProjectedVectors, places: np.ndarray
    ) -> None:
        scores = _exact_scores(self.queries, rows, items, places)
        ids = items.ids[places]
        meets_threshold = (scores > self.floors[rows]) | (
            (scores == self.floors[rows]) & (ids <= self.floor_ids[rows])
        )
        candidates = np.stack([rows, ids, scores])[
            :, meets_threshold & (ids != self.queries.ids[rows])
        ]
        merged = np.concatenate([self.best, candidates], axis=1)
        merged = merged[:, np.lexsort((merged[1], ~merged[2], merged[0]))]
        ranks = concat_ranges(
            np.ones_like(self.floors),
            np.bincount(merged[0], minlength=len(self.floors)),
        )
        full_queries, kth_ids, kth_scores = merged[:, ranks == self.k]
        self.floors[full_queries], self.floor_ids[full_queries], self.best = (
            kth_scores,
            kth_ids,
            merged[:, ranks <= self.k],
        )


def _exact_scores(
    queries: _ProjectedVectors,
    rows: np.ndarray,
    items: _ProjectedVectors,
    places: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    chunk_size = max(1, EXACT_COMPONENTS // items.exact.shape[1])
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i", queries.exact[rows[chunk]], items.exact[places[chunk]]
        )
    may_overflow = queries.lengths[rows] * items.lengths[places] >= HIGHEST
    for pair in np.flatnonzero(
        may_overflow | (queries.has_tail[rows] & items.has_tail[places])
    ):
        unclamped_score = sum(
            x * y for x, y in zip(queries.whole(rows[pair]), items.whole(places[pair]))
        )
        scores[pair] = min(max(unclamped_score, LOWEST), HIGHEST)
    return scores
