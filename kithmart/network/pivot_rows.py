"""Executor-side logic for one edge block in a multi-source breadth-first search.

Blocks exchange messages. A message is a compressed sparse matrix with a row per node or edge and a column per search,
so each edge a search traverses costs about a byte. The module is pickled by value, so executors do not need the
library installed.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = "block bigint, kind bigint, ids binary, lengths binary, pivots binary, amounts binary"
# Message kinds, in order: shortest-path counts of the block's nodes, those of their neighbors, the predecessor edges on
# those paths, the dependency coefficients sent back to the block's nodes, and their accumulated dependencies.
PATHS, OFFERS, TRAILS, PULLS, TOTALS = range(5)
# Approximate number of cells (edges * pivots) that a task unpacks at a time, which takes about 150 MB.
CELLS_PER_TASK = 2_000_000
HEADER_FORMAT = "<cq"

Messages = Iterator[tuple]


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: row ``ids``, row ``lengths``, search indices (``pivots``) and values (``amounts``)."""

    ids: np.ndarray
    lengths: np.ndarray
    pivots: np.ndarray
    amounts: np.ndarray

    def parcel(self, block: int, kind: int) -> tuple:
        # Delta encoding wraps around at the start of a row, and so does the cumulative sum that decodes it.
        deltas = np.diff(self.pivots, prepend=self.pivots.dtype.type(0))
        return (
            block,
            kind,
            *map(
                _pack,
                (self.ids, _downcast(self.lengths), deltas, _downcast(self.amounts)),
            ),
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.lengths[rows]
        entry_indices = np.repeat(
            self.lengths.cumsum()[rows] - lengths.cumsum(), lengths
        )
        entry_indices += np.arange(len(entry_indices))
        return SparseRows(
            self.ids[rows],
            lengths,
            self.pivots[entry_indices],
            self.amounts[entry_indices],
        )


class EdgeBlock:
    """One of ``num_blocks`` edge partitions, with the messages sent to it by ``width`` concurrent searches.

    A node belongs to block ``node % num_blocks``. A hub is sharded over consecutive blocks starting from that one
    (``shares`` holds the shard count), and each shard receives all partial sums for the hub.
    """

    def __init__(
        self, messages: pa.Table, edges: pa.Table, num_blocks: int, width: int
    ):
        self.parcels = messages
        self.blocks = num_blocks
        self.width = width
        self.number = edges["block"][0].as_py()
        edges = edges.sort_by([("dst", "ascending"), ("src", "ascending")])
        self.src, self.dst, self.dst_shares = (
            edges[name].to_numpy() for name in ("src", "dst", "dst_shares")
        )
        self.nodes, first_indices, self.owners = np.unique(
            self.src, return_index=True, return_inverse=True
        )
        self.shares = edges["src_shares"].to_numpy()[first_indices]

    def start(self) -> Messages:
        """Initialize each pivot's path count to 1. Expects rows of ``node`` and ``number`` instead of messages."""
        rows = np.searchsorted(self.nodes, self.parcels["node"].to_numpy())
        flat_indices = np.sort(rows * self.width + self.parcels["number"].to_numpy())
        return self._to_holders(
            PATHS, self.nodes, self.shares, flat_indices, np.ones(len(flat_indices))
        )

    def pass_on(self) -> Messages:
        """Send each node's path counts once to every block that has an edge to it."""
        sums = self._sums(PATHS)
        flat_indices = np.flatnonzero(sums > 0)
        path_counts = self._cells(
            self.nodes, flat_indices, _downcast(sums[flat_indices])
        )
        edge_indices = np.flatnonzero(path_counts.lengths[self.owners])
        target_blocks = (
            self.dst[edge_indices] % self.blocks
            + self.src[edge_indices] % self.dst_shares[edge_indices]
        ) % self.blocks
        return _route_to_blocks(
            OFFERS, path_counts, self.owners[edge_indices], target_blocks
        )

    def newly_reached(self) -> Messages:
        """Sum the incoming path counts of searches that have not yet visited a node, and record the predecessor edges."""
        path_counts = np.zeros(len(self.nodes) * self.width)
        is_unvisited = np.ones(len(self.nodes) * self.width, bool)
        for visited in self._received(PATHS):
            is_unvisited[self._own_places(visited)] = False
        batch_size = max(1, CELLS_PER_TASK // self.width)
        is_processed = np.zeros(len(self.dst), bool)
        for incoming in self._received(OFFERS):
            starts, ends = (
                np.searchsorted(self.dst, incoming.ids, side)
                for side in ("left", "right")
            )
            # Deduplicate, as several shards of a hub may send the same path counts.
            sender_rows, edge_indices = _expand_ranges(
                starts, np.where(is_processed[starts], 0, ends - starts)
            )
            is_processed[starts] = True
            for offset in range(0, len(sender_rows), batch_size):
                batch_edges = edge_indices[offset : offset + batch_size]
                batch = incoming.take(sender_rows[offset : offset + batch_size])
                flat_indices = self._places(self.owners[batch_edges], batch)
                if len(new_entries := np.flatnonzero(is_unvisited[flat_indices])):
                    np.add.at(
                        path_counts,
                        flat_indices[new_entries],
                        batch.amounts[new_entries].astype(np.float64),
                    )
                    lengths = np.diff(
                        np.searchsorted(new_entries, batch.lengths.cumsum()), prepend=0
                    )
                    predecessor_edges = SparseRows(
                        batch_edges[lengths > 0],
                        lengths[lengths > 0],
                        batch.pivots[new_entries],
                        np.zeros(0),
                    )
                    yield predecessor_edges.parcel(self.number, TRAILS)
        flat_indices = np.flatnonzero(path_counts > 0)
        yield from self._to_holders(
            PATHS, self.nodes, self.shares, flat_indices, path_counts[flat_indices]
        )

    def pulled_back(self, hops: int) -> Messages:
        """Accumulate dependencies for the nodes at distance ``hops`` and send their coefficients to their predecessors.

        A node's coefficient is 1 / (path count * hops) plus the sum of its successors' coefficients. Its dependency is
        path count * hops times that sum, added up over all searches.
        """
        path_counts = self._sums(PATHS)
        successor_sums = self._sums(PULLS)
        dependencies = hops * np.einsum(
            "ij,ij->i",
            path_counts.reshape(-1, self.width),
            successor_sums.reshape(-1, self.width),
        )
        is_first_shard = self.nodes % self.blocks == self.number
        dependencies = sum(
            (previous.amounts for previous in self._received(TOTALS)),
            dependencies[is_first_shard],
        )
        yield SparseRows(
            self.nodes[is_first_shard], np.zeros(0), np.zeros(0), dependencies
        ).parcel(self.number, TOTALS)
        for predecessor_edges in self._received(TRAILS):
            flat_indices = self._places(
                self.owners[predecessor_edges.ids], predecessor_edges
            )
            nodes, first_indices, rows = np.unique(
                self.dst[predecessor_edges.ids], return_index=True, return_inverse=True
            )
            target_indices = self._places(rows, predecessor_edges)
            order = np.argsort(target_indices, kind="stable")
            target_indices = target_indices[order]
            flat_indices = flat_indices[order]
            starts = np.flatnonzero(np.diff(target_indices, prepend=-1))
            sums = np.add.reduceat(
                1 / (path_counts[flat_indices] * hops) + successor_sums[flat_indices],
                starts,
            )
            yield from self._to_holders(
                PULLS,
                nodes,
                self.dst_shares[predecessor_edges.ids[first_indices]],
                target_indices[starts],
                sums,
            )

    def _received(self, kind: int) -> Iterator[SparseRows]:
        return _decode_messages(self.parcels, kind)

    def _places(self, rows: np.ndarray, matrix: SparseRows) -> np.ndarray:
        """Return each entry's index in a flattened dense matrix with a column per search, given the row of each id."""
        return np.repeat(rows * self.width, matrix.lengths) + matrix.pivots

    def _own_places(self, matrix: SparseRows) -> np.ndarray:
        return self._places(np.searchsorted(self.nodes, matrix.ids), matrix)

    def _sums(self, kind: int) -> np.ndarray:
        sums = np.zeros(len(self.nodes) * self.width)
        for matrix in self._received(kind):
            np.add.at(sums, self._own_places(matrix), matrix.amounts.astype(np.float64))
        return sums

    def _cells(
        self, nodes: np.ndarray, flat_indices: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        lengths = np.diff(
            np.searchsorted(flat_indices, np.arange(len(nodes) + 1) * self.width)
        )
        return SparseRows(
            nodes,
            lengths,
            (flat_indices % self.width).astype(np.min_scalar_type(self.width)),
            values,
        )

    def _to_holders(
        self,
        kind: int,
        nodes: np.ndarray,
        shard_counts: np.ndarray,
        flat_indices: np.ndarray,
        values: np.ndarray,
    ) -> Messages:
        """Send values to every block that holds their node. ``flat_indices`` are sorted indices into a matrix of ``nodes``."""
        matrix = self._cells(nodes, flat_indices, values)
        rows, target_blocks = _expand_ranges(
            nodes % self.blocks, np.where(matrix.lengths > 0, shard_counts, 0)
        )
        return _route_to_blocks(kind, matrix, rows, target_blocks % self.blocks)


def messages_to_table(messages: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {"block": pa.int64(), "kind": pa.int64()}
        | dict.fromkeys(SparseRows._fields, pa.binary())
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, message)) for message in messages], schema
    )


def decode_dependencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode ``TOTALS`` messages into rows of ``node`` and ``dependency``."""
    for batch in batches:
        for dependencies in _decode_messages(batch, TOTALS):
            yield pa.record_batch(
                {
                    "node": dependencies.ids,
                    "dependency": dependencies.amounts.astype(np.float64),
                }
            )


def _decode_messages(
    messages: pa.Table | pa.RecordBatch, kind: int
) -> Iterator[SparseRows]:
    columns = [messages[name] for name in SparseRows._fields]
    for row in np.flatnonzero(messages["kind"].to_numpy() == kind):
        ids, lengths, deltas, values = (
            _unpack(column[row].as_py()) for column in columns
        )
        yield SparseRows(
            ids, lengths.astype(np.int64), deltas.cumsum(dtype=deltas.dtype), values
        )


def _route_to_blocks(
    kind: int, matrix: SparseRows, rows: np.ndarray, target_blocks: np.ndarray
) -> Messages:
    """Yield one message per target block, containing the deduplicated rows addressed to it."""
    target_blocks, rows = np.divmod(
        np.unique(target_blocks * len(matrix.ids) + rows), len(matrix.ids)
    )
    distinct_blocks, starts = np.unique(target_blocks, return_index=True)
    for block, block_rows in zip(distinct_blocks.tolist(), np.split(rows, starts[1:])):
        yield (
            matrix if len(block_rows) == len(matrix.ids) else matrix.take(block_rows)
        ).parcel(block, kind)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges into two arrays: the range index and the value of each element."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - lengths.cumsum())[range_indices],
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Losslessly downcast non-negative values to the smallest unsigned integer dtype, where possible."""
    if not (max_value := values.max(initial=0)) < 2**32:
        return values
    int_values = values.astype(np.min_scalar_type(int(max_value)))
    return int_values if np.array_equal(int_values, values) else values


def _pack(values: np.ndarray) -> bytes:
    """Serialize and compress an array. Integers are byte-shuffled first, as their high bytes are mostly zero."""
    byte_matrix = values.view(np.uint8).reshape(-1, values.itemsize)
    raw_bytes = (byte_matrix if values.dtype.kind == "f" else byte_matrix.T).tobytes()
    return struct.pack(
        HEADER_FORMAT, values.dtype.char.encode(), len(raw_bytes)
    ) + pa.compress(raw_bytes, "zstd", asbytes=True)


def _unpack(packed: bytes | None) -> np.ndarray:
    if packed is None:
        return np.zeros(0)
    type_code, size = struct.unpack_from(HEADER_FORMAT, packed)
    dtype = np.dtype(type_code.decode())
    raw_bytes = np.frombuffer(
        pa.decompress(
            packed[struct.calcsize(HEADER_FORMAT) :], size, "zstd", asbytes=True
        ),
        np.uint8,
    )
    return (
        raw_bytes
        if dtype.kind == "f"
        else np.stack(raw_bytes.reshape(dtype.itemsize, -1), axis=1).ravel()
    ).view(dtype)
