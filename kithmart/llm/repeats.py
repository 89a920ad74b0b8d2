"""Exact substring deduplication: use a suffix index to remove long strings that occur earlier in the corpus."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col, expr

from kithmart.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    rebatch_by_key,
    to_bytes_and_offsets,
    columns,
    lengths_to_segment_ids,
    concat_ranges,
    mark_run_starts,
)
from kithmart.llm.corpus import get_document_texts
from kithmart.llm.runtime import Batches, map_batches, stage_to_scratch, temporary_stage
from kithmart.llm.suffix_index import (
    MIN_LENGTH,
    WINDOWS_PER_SEGMENT,
    SuffixIndex,
    split_into_segments,
)
from kithmart.operators.combine import join_dimension

NUM_BATCHES = 4
HOT_PREFIX_THRESHOLD = 4096
CHUNK_BYTES = 8 << 20

# Byte range [``start``, ``end``) of a document. ``text`` is null once all its windows are confirmed duplicates.
MATCH_RANGE_SCHEMA = (
    "key bigint, crowded boolean, doc_id bigint, start bigint, end bigint, text binary"
)
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, batches: int = NUM_BATCHES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier in the corpus.

    An earlier occurrence is one in a document with a smaller ID, or at a lower offset in the same document (overlaps
    included), so among identical texts the one with the smallest ID is kept. Substrings never span documents and are
    matched against the original input. Null, empty and short texts have nothing removed. The corpus is loaded into a
    temporary index in ``batches`` ID ranges, which does not affect the result. See ``remove_spans`` for the output
    columns and the package docstring for other edge cases.
    """
    documents = documents.select("doc_id", "text")
    index = SuffixIndex(documents.sparkSession, min_length=min_length)
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = documents.agg(approx_percentile("doc_id", fractions)).first()[0] or []
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(quantiles[:-1])), None]
    ):
        batch = (
            documents
            if lower_bound is None
            else documents.filter(col("doc_id") > lower_bound)
        )
        index.add(
            batch if upper_bound is None else batch.filter(col("doc_id") <= upper_bound)
        )
    index.close()
    return remove_spans(documents, find_repeated_spans(documents, index))


def find_repeated_spans(
    documents: DataFrame,
    index: SuffixIndex,
    since_batch: int = 0,
    crowd: int = HOT_PREFIX_THRESHOLD,
) -> DataFrame:
    """Extend index matches to full windows by comparing bytes. Returns ``doc_id``, ``start`` and ``end``.

    ``documents`` must contain every indexed document. Spans may overlap, and are complete for documents in batch
    ``since_batch`` and later. Windows that share a prefix are compared in one task, unless the prefix is a hot key
    with more than ``crowd`` suffixes. Those are partitioned by content hash to avoid skew, first as whole match
    ranges and then as individual windows.
    """
    length = index.min_length
    matches = index.matches(since_batch)
    hot_prefixes = stage_to_scratch(
        matches.groupBy("prefix_key").count().filter(f"count > {crowd}")
    )
    segment_matches = (
        join_dimension(matches, hot_prefixes, "prefix_key", "left")
        .selectExpr(
            "doc_id",
            "prefix_key",
            "count IS NOT NULL AS crowded",
            "position - lead AS start",
            "windows",
        )
        .groupBy("doc_id", expr(f"start DIV {WINDOWS_PER_SEGMENT} AS segment"))
        .agg(
            expr("collect_list(struct(prefix_key, crowded, start, windows)) AS wanted")
        )
    )
    matched_segments = split_into_segments(get_document_texts(documents), length).join(
        segment_matches, ["doc_id", "segment"]
    )
    match_ranges = map_batches(
        matched_segments,
        partial(_extract_match_ranges, length=length),
        MATCH_RANGE_SCHEMA,
    )
    compare_fn = partial(_compare_windows, length=length)
    with temporary_stage(
        map_batches(
            _repartition_and_sort_by_key(match_ranges), compare_fn, MATCH_RANGE_SCHEMA
        )
    ) as first_pass:
        second_pass = map_batches(
            _repartition_and_sort_by_key(first_pass.filter("text IS NOT NULL")),
            compare_fn,
            MATCH_RANGE_SCHEMA,
        )
        return stage_to_scratch(
            first_pass.unionByName(second_pass)
            .filter("text IS NULL")
            .select("doc_id", "start", "end")
        )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans from documents. Returns ``doc_id``, ``n_bytes``, merged ``removed`` spans and ``kept`` bytes.

    A span boundary may split a multi-byte character, so decode ``kept`` leniently.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(
        get_document_texts(documents).join(spans_by_doc, "doc_id", "left"),
        _remove_spans_in_batches,
        schema,
    )


def _repartition_and_sort_by_key(match_ranges: DataFrame) -> DataFrame:
    key_sql = "CASE WHEN text IS NULL THEN xxhash64(doc_id, start) WHEN crowded THEN xxhash64(text) ELSE key END"
    return (
        match_ranges.withColumn("key", expr(key_sql))
        .repartition("key")
        .sortWithinPartitions("key")
    )


def _extract_match_ranges(batches: Batches, length: int) -> Batches:
    """Slice the matched ranges out of their segments and deduplicate them locally before the shuffle."""

    def iter_match_ranges() -> Batches:
        for chunk in rebatch_by_bytes(batches, "text", 2 * WINDOWS_PER_SEGMENT):
            texts, row_indices = chunk["text"].to_pylist(), lengths_to_segment_ids(
                chunk["wanted"].value_lengths().to_numpy()
            )
            keys, is_hot, starts, window_counts = chunk["wanted"].flatten().flatten()
            starts = starts.to_numpy().astype(np.int64)
            sizes = window_counts.to_numpy() + length - 1
            slices = zip(
                row_indices.tolist(),
                (starts % WINDOWS_PER_SEGMENT).tolist(),
                sizes.tolist(),
            )
            substrings = pa.array(
                [texts[row][offset : offset + size] for row, offset, size in slices],
                pa.binary(),
            )
            yield _build_match_range_batch(
                keys,
                is_hot,
                chunk["doc_id"].take(row_indices),
                starts,
                starts + sizes,
                substrings,
            )

    for batch in rebatch_by_bytes(iter_match_ranges(), "text", CHUNK_BYTES):
        yield from _deduplicate_match_ranges(batch)


def _compare_windows(batches: Batches, length: int) -> Batches:
    """Yield confirmed duplicate spans, plus hot-prefix windows that may still have a duplicate in another partition."""
    for batch in rebatch_by_key(batches, "key"):
        yield batch.filter(batch["text"].is_null())
        spans, batch = _deduplicate_match_ranges(batch.filter(batch["text"].is_valid()))
        yield spans
        keys, is_hot = columns(batch, "key", "crowded")
        _, group_ids, group_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        if len(batch := batch.filter(is_hot | (group_sizes[group_ids] > 1))):
            spans, windows = _deduplicate_match_ranges(_split_windows(batch, length))
            yield spans
            yield windows.filter(windows["crowded"])


def _deduplicate_match_ranges(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate match ranges by text. Returns the merged duplicate spans and the first occurrence of each text."""
    doc_ids, starts, ends = columns(batch, "doc_id", "start", "end")
    text_ids = batch["text"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((starts, doc_ids))
    order = order[mark_run_starts(doc_ids[order], starts[order])]
    is_first = np.zeros(len(order), bool)
    is_first[np.unique(text_ids[order], return_index=True)[1]] = True

    doc_ids, starts, ends = (
        values[order[~is_first]] for values in (doc_ids, starts, ends)
    )
    is_span_start = mark_run_starts(doc_ids)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    num_spans = int(is_span_start.sum())
    placeholders = np.zeros(num_spans, np.int64), np.zeros(num_spans, bool)
    spans = _build_match_range_batch(
        *placeholders,
        doc_ids[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        pa.nulls(num_spans, pa.binary()),
    )
    return spans, batch.take(order[is_first])


def _split_windows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = to_bytes_and_offsets(batch["text"])
    window_counts = np.diff(offsets) - length + 1
    starts = concat_ranges(batch["start"].to_numpy(), window_counts)
    windows = sliding_window_view(data, length)[
        concat_ranges(offsets[:-1], window_counts)
    ]
    repeated_columns = [
        np.repeat(values, window_counts)
        for values in columns(batch, "key", "crowded", "doc_id")
    ]
    return _build_match_range_batch(
        *repeated_columns,
        starts,
        starts + length,
        to_binary_array(windows, np.arange(len(starts) + 1) * length),
    )


def _build_match_range_batch(*arrays: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(arrays), names=["key", "crowded", "doc_id", "start", "end", "text"]
    )


def _remove_spans_in_batches(batches: Batches) -> Batches:
    for batch in batches:
        texts = batch["text"].to_pylist()
        removed_spans = []
        kept_texts = []
        for text, spans in zip(texts, batch["spans"]):
            merged_spans = (
                _merge_spans(*(bounds.to_numpy() for bounds in spans.values.flatten()))
                if spans.is_valid
                else []
            )
            removed_spans.append(merged_spans)
            kept_texts.append(
                b"".join(
                    text[end:start]
                    for (_, end), (start, _) in pairwise(
                        [(0, 0), *merged_spans, (None, None)]
                    )
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, SPAN_LIST_TYPE),
                "kept": pa.array(kept_texts, pa.binary()),
            }
        )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_span_start = np.append(True, starts[1:] > running_max_end[:-1])
    return list(
        zip(
            starts[is_span_start].tolist(),
            running_max_end[np.roll(is_span_start, -1)].tolist(),
        )
    )
