"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 16


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted keys, returning a mask of the queries found and the indices of their matches."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, using the SplitMix64 shifts and multipliers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column, which must not contain nulls."""
    values = texts.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), lengths_to_offsets(
        np.fromiter(map(len, values), np.int64)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


def compress_ids(ids: np.ndarray) -> bytes:
    """Compress 32-bit ids for scratch storage. They are byte-shuffled, as bytes of equal significance are similar."""
    return zstandard.compress(
        ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_ids(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<u4").ravel()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row at which ``column`` reaches ``target_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + target_bytes - pending_bytes
                    )
                ),
                len(batch),
            )
            pending.append(batch.slice(start, end - start))
            pending_bytes += offsets[end] - offsets[start]
            start = end
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by key so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_run_start = np.flatnonzero(
            mark_run_starts(*columns(combined, *key_columns))
        )[-1]
        if last_run_start:
            yield combined.slice(0, last_run_start)
        pending = [combined.slice(last_run_start)]
    yield from pending
