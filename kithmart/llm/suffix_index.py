"""An incremental index of sparse suffix arrays for finding candidate repeats of long substrings.

Of the suffixes that start in a *window* of ``min_length`` bytes, only the one with the smallest hash (the minimizer)
is indexed. Identical windows select the same suffix, so no repeat is missed although only about one suffix in 35 is
stored. Each suffix array is a table of these suffixes, bucketed and sorted by their leading bytes, the *prefix*.

Arrays are organized using the logarithmic method (Bentley and Saxe, 1980). Each batch becomes a level of size one and
is scanned together with the existing levels; levels of equal size are then merged, like carries in a binary counter.
After n batches, both the number of levels and the number of rewrites per suffix are at most log2(n) + 1. All levels
share the same bucketing, so neither scans nor merges require a shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lit, row_number, xxhash64

from kithmart.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    to_bytes_and_offsets,
    columns,
    mark_run_starts,
)
from kithmart.llm.corpus import get_document_texts
from kithmart.llm.runtime import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    map_batches,
    temporary_stage,
    write_and_reload,
)
from kithmart.operators.combine import union_all
from kithmart.session import (
    create_scratch_folder,
    override_conf,
    get_shuffle_partitions,
)
from kithmart.sources.files import Folder

MIN_LENGTH = 100
PREFIX_BYTES = 32
HASHED_BYTES = 8
WINDOWS_PER_SEGMENT = 1 << 16
CHUNK_BYTES = 1 << 20

# A suffix starts at ``position`` and is the minimizer of ``windows`` consecutive windows, the first of which starts
# ``lead`` bytes earlier.
LOCATION_COLUMNS = ("doc_id", "position", "lead", "windows")
LOCATION_SCHEMA = "doc_id bigint, position int, lead int, windows int"


class IndexLevel(NamedTuple):
    batches: int
    folder: str


class SuffixIndex:
    """A suffix index stored at ``path``, or in a scratch folder if no path is given.

    An existing index keeps its stored ``min_length`` and ``buckets``. Concurrent writers are not supported. A batch is
    committed only when its manifest is written, so a failed ``add`` is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        min_length: int = MIN_LENGTH,
        buckets: int | None = None,
    ):
        if min_length < HASHED_BYTES:
            raise ValueError(f"Repeats must be at least {HASHED_BYTES} bytes long.")
        self.spark = spark
        self.root = (
            Folder(spark, path) if path else create_scratch_folder(spark, "suffixes")
        )
        state = {
            "min_length": min_length,
            "buckets": buckets or get_shuffle_partitions(spark),
            "levels": [],
            "logs": [],
        }
        if manifests := self.root.glob("manifest-*.json"):
            state = json.loads(self.root.read_lines(manifests[-1])[0])
        self.min_length: int = state["min_length"]
        self.buckets: int = state["buckets"]
        self.levels = [IndexLevel(*level) for level in state["levels"]]
        self._logs: list[str] = state["logs"]
        self._made: dict[IndexLevel, Folder] = {}

    def add(self, documents: DataFrame) -> int:
        """Index a batch of new documents, log matches within it and with earlier batches, and return its number."""
        if self._logs and not self.levels:
            raise ValueError("The index is closed.")
        sample_fn = partial(_sample_suffixes, min_length=self.min_length)
        schema = f"prefix binary, {LOCATION_SCHEMA}, first boolean, repeated boolean"
        log_name = f"matches-{uuid.uuid4().hex}"
        with temporary_stage(
            map_batches(
                split_into_segments(get_document_texts(documents), self.min_length),
                sample_fn,
                schema,
            )
        ) as suffixes:
            # Duplicates within a task's chunk go straight to the match log, so a hot prefix cannot skew its bucket.
            new_level = self._write_level(
                1, suffixes.filter("first").repartition(self.buckets, "prefix")
            )
            with self._open(new_level, *self.levels) as tables:
                matched_df = union_all(
                    [_merge_scan(*map(self._read, tables)), suffixes.filter("repeated")]
                )
                write_and_reload(
                    matched_df.select(
                        xxhash64("prefix").alias("prefix_key"), *LOCATION_COLUMNS
                    ),
                    (self.root / log_name).path,
                )
        self._commit(self._carry(new_level), [*self._logs, log_name])
        return len(self._logs) - 1

    def close(self) -> None:
        """Close the index to new batches and delete the levels this instance wrote. Match logs are retained."""
        self._commit([], self._logs)

    def matches(self, since: int = 0) -> DataFrame:
        """Return all suffixes whose prefix was matched in batch ``since`` or later. May contain duplicates."""
        reader = self.spark.read.schema(f"prefix_key bigint, {LOCATION_SCHEMA}")
        paths = [(self.root / log_name).path for log_name in self._logs]
        if not since:
            return reader.parquet(*paths)
        return reader.parquet(*paths).join(
            reader.parquet(*paths[since:]), "prefix_key", "left_semi"
        )

    def _carry(self, new_level: IndexLevel) -> list[IndexLevel]:
        """Compact the new level with equal-sized levels, like a binary carry, and return the resulting levels."""
        remaining_levels = list(self.levels)
        levels_to_merge = [new_level]
        merged_size = 1
        while remaining_levels and remaining_levels[-1].batches == merged_size:
            levels_to_merge.append(remaining_levels.pop())
            merged_size *= 2
        if merged_size == 1:
            return [*remaining_levels, new_level]
        with self._open(*levels_to_merge) as tables:
            # Deduplicate by prefix: duplicates are already logged, and later batches need only one row to match.
            ranked_df = union_all(map(self._read, tables)).withColumn(
                "copy",
                row_number().over(
                    Window.partitionBy("prefix").orderBy("doc_id", "position")
                ),
            )
            return [
                *remaining_levels,
                self._write_level(merged_size, ranked_df.filter("copy = 1")),
            ]

    def _write_level(self, batches: int, suffixes: DataFrame) -> IndexLevel:
        level = IndexLevel(batches, f"level-{batches}-{uuid.uuid4().hex}")
        self._made[level] = self.root / level.folder
        self._made[level].create_new()
        with self._open(level) as [table], override_conf(
            self.spark, SHUFFLE_CLEANUP_CONF, "true"
        ):
            suffixes.select("prefix", *LOCATION_COLUMNS).write.insertInto(table)
        return level

    def _commit(self, levels: list[IndexLevel], logs: list[str]) -> None:
        """Write a new manifest. Superseded levels are deleted only if this instance wrote them."""
        state = {
            "min_length": self.min_length,
            "buckets": self.buckets,
            "levels": levels,
            "logs": logs,
        }
        self.root.write_lines(
            f"manifest-{len(logs) + (not levels):09d}.json", [json.dumps(state)]
        )
        self.levels, self._logs = levels, logs
        for level in self._made.keys() - set(levels):
            self._made.pop(level).discard()

    def _read(self, table: str) -> DataFrame:
        """Read a level with unqualified column names, which Spark requires to preserve bucketing through a union."""
        return self.spark.table(table).toDF("prefix", *LOCATION_COLUMNS)

    @contextmanager
    def _open(self, *levels: IndexLevel) -> Iterator[list[str]]:
        """Temporarily register levels as catalog tables so that Spark is aware of their bucketing."""
        tables = [f"suffix_level_{uuid.uuid4().hex}" for _ in levels]
        with ExitStack() as stack:
            for table, level in zip(tables, levels):
                self.spark.sql(
                    f"""CREATE TABLE {table} (prefix binary, {LOCATION_SCHEMA}) USING parquet
                    OPTIONS (compression 'zstd', 'parquet.enable.dictionary#prefix' 'false')
                    CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.buckets} BUCKETS
                    LOCATION {(self.root / level.folder).uri!r}"""
                )
                stack.callback(self.spark.sql, f"DROP TABLE {table}")
            yield tables


def split_into_segments(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping segments of bounded size, so that each window falls in exactly one segment."""
    last_segment_expr = f"(octet_length(text) - {min_length}) DIV {WINDOWS_PER_SEGMENT}"
    segment_text_expr = f"substring(text, int(segment * {WINDOWS_PER_SEGMENT}) + 1, {WINDOWS_PER_SEGMENT + min_length - 1})"
    return (
        texts.filter(f"octet_length(text) >= {min_length}")
        .selectExpr(
            "doc_id", "text", f"explode(sequence(0L, {last_segment_expr})) AS segment"
        )
        .selectExpr("doc_id", "segment", f"{segment_text_expr} AS text")
    )


def _merge_scan(new_df: DataFrame, *level_dfs: DataFrame) -> DataFrame:
    """Merge the sorted arrays bucket by bucket and keep groups of duplicate prefixes that include a new suffix."""
    merged_df = union_all([new_df.withColumn("new", lit(True)), *level_dfs])
    prefix_window = Window.partitionBy("prefix")
    is_match = (count("*").over(prefix_window) > 1) & (
        count("new").over(prefix_window) > 0
    )
    return merged_df.withColumn("matched", is_match).filter("matched")


def _sample_suffixes(batches: Batches, min_length: int) -> Batches:
    prefix_length = max(HASHED_BYTES, min(PREFIX_BYTES, min_length // 2))
    for chunk in rebatch_by_bytes(batches, "text", CHUNK_BYTES):
        data, offsets = to_bytes_and_offsets(chunk["text"])
        doc_ids, segments = columns(chunk, "doc_id", "segment")
        minimizers = _find_minimizers(data, min_length, prefix_length)
        window_start_limits = offsets[1:] - min_length + 1
        is_boundary = np.append(mark_run_starts(minimizers), True)
        is_boundary[offsets[:-1]] = is_boundary[window_start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_start_limits[row_indices]
        run_starts = boundaries[:-1][in_bounds]
        window_counts = np.diff(boundaries)[in_bounds]
        row_indices = row_indices[in_bounds]
        positions = minimizers[run_starts]

        prefixes = to_binary_array(
            sliding_window_view(data, prefix_length)[positions],
            np.arange(len(positions) + 1) * prefix_length,
        )
        prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
        yield pa.record_batch(
            {
                "prefix": prefixes,
                "doc_id": doc_ids[row_indices],
                "position": (
                    positions
                    - offsets[row_indices]
                    + segments[row_indices] * WINDOWS_PER_SEGMENT
                ).astype(np.int32),
                "lead": (positions - run_starts).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "first": mark_run_starts(np.maximum.accumulate(prefix_ids)),
                "repeated": np.bincount(prefix_ids)[prefix_ids] > 1,
            }
        )


def _find_minimizers(
    data: np.ndarray, min_length: int, prefix_length: int
) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among those whose prefix fits within the window."""
    num_positions = len(data) - prefix_length + 1
    candidates_per_window = min_length - prefix_length + 1
    position_mask = np.uint64(0xFFFFFFFF)
    min_keys = np.ndarray(num_positions, "<u8", data, strides=1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    min_keys &= ~position_mask
    min_keys |= np.arange(num_positions, dtype=np.uint64)
    span = 1
    while span < candidates_per_window:
        step = min(span, candidates_per_window - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    return (min_keys & position_mask).view(np.int64)
