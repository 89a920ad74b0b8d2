"""Persisted Bloom filters for skipping data files that cannot contain any of a batch's keys.

Data files are immutable, so each file's filter is built once, on the first lookup after it is written. Filters only
exclude files, and a file without one is always read, so lookups stay exact after any write, compaction or restore.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithmart.operators.combine import union_all
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import KEY_FILTER_TABLES, Table

# A file is read if any key in the batch matches, so the false positive rate must be very low: about 1 in 5 million.
BITS_PER_KEY, PROBES_PER_KEY = 32, 22
# Files with more keys get multiple filters.
KEYS_PER_FILTER = 1 << 19
# Probing a filter with more keys than it holds costs more than scanning the keys it covers.
MAX_WANTED_KEYS = KEYS_PER_FILTER
FILE_ID_EXPR = "xxhash64(_file)"


class BloomFilePruner:
    """Reads tables of one layer, skipping files that definitely contain none of the lookup keys.

    ``lookup_keys`` maps each table to a DataFrame with its key columns. Up to ``MAX_WANTED_KEYS`` key hashes are
    broadcast; larger batches disable file skipping. ``partition_filter`` is a SQL predicate for the partitions to read.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lookup_keys: Mapping[Table, DataFrame],
        partition_filter: str = "true",
    ):
        self.warehouse = warehouse
        self._partitions = partition_filter
        self._ruled_out: dict[str, list[int]] = {}
        if tables := [table for table in lookup_keys if warehouse.has_files(table)]:
            hashes = union_all(
                _hash_keys(table, lookup_keys[table]) for table in tables
            ).distinct()
            hashes = hashes.limit(MAX_WANTED_KEYS + 1).toArrow()
            if len(hashes) <= MAX_WANTED_KEYS:
                _build_filters_for_new_files(warehouse, tables, partition_filter)
                self._ruled_out = _find_skippable_files(warehouse, tables, hashes)

    def read(self, table: Table) -> DataFrame:
        """Return a superset of the rows that match the lookup keys."""
        df = _read_excluding_files(
            self.warehouse, table, self._ruled_out.get(table.name)
        )
        return df.filter(self._partitions).select(*table.columns)


def key_hash(table: Table, *columns: str) -> str:
    """Return a SQL expression that hashes a key of the table. ``columns`` defaults to the table's key columns."""
    return f"xxhash64('{table.name}', {', '.join(columns or table.key)})"


def drop_stale_filters(warehouse: Warehouse, tables: Collection[Table]) -> None:
    """Rewrite the filter table of each affected layer, keeping only filters for the given tables' current files."""
    for layer, filter_table in KEY_FILTER_TABLES.items():
        layer_tables = [table for table in tables if table.layer == layer]
        if layer_tables and warehouse.has_files(filter_table):
            files_df = union_all(
                warehouse.read_with_files(table).filter("_row = 0").select("_file")
                for table in layer_tables
            )
            live_df = warehouse.read(filter_table).join(
                files_df.selectExpr(f"{FILE_ID_EXPR} AS file_id"),
                "file_id",
                "left_semi",
            )
            warehouse.rewrite(filter_table, live_df.hint("rebalance"))


def _build_filters_for_new_files(
    warehouse: Warehouse, tables: list[Table], partition_filter: str
) -> None:
    filter_table, get_bit_positions, indexed_files = (
        KEY_FILTER_TABLES[tables[0].layer],
        _make_bit_position_fn(),
        {},
    )
    if warehouse.has_files(filter_table):
        indexed_files = _group_files_by_table(
            warehouse.read(filter_table).select("table_name", "file_id").toArrow()
        )

    def build_filter(
        table_name: str, file_id: int, hash_chunks: list[np.ndarray]
    ) -> pa.RecordBatch:
        hashes = np.concatenate(hash_chunks)
        bits = np.zeros(max(len(hashes), 64) * BITS_PER_KEY, bool)
        for probe in range(PROBES_PER_KEY):
            bits[get_bit_positions(hashes, probe, len(bits))] = True
        packed_bits = np.packbits(bits, bitorder="little").tobytes()
        return pa.record_batch(
            {"table_name": [table_name], "file_id": [file_id], "bits": [packed_bits]}
        )

    def split_by_file(batches):
        for batch in filter(len, batches):
            file_ids = batch["file_id"].to_numpy()
            boundaries = np.flatnonzero(np.diff(file_ids)) + 1
            for start, hashes in zip(
                [0, *boundaries], np.split(batch["key_hash"].to_numpy(), boundaries)
            ):
                yield (batch["table_name"][start].as_py(), int(file_ids[start])), hashes

    def build_filters(batches):
        for file_key, file_chunks in groupby(
            split_by_file(batches), lambda chunk: chunk[0]
        ):
            hash_chunks = []
            for _, hashes in file_chunks:
                if sum(map(len, hash_chunks)) >= KEYS_PER_FILTER:
                    yield build_filter(*file_key, hash_chunks)
                    hash_chunks = []
                hash_chunks.append(hashes)
            yield build_filter(*file_key, hash_chunks)

    unindexed = {
        table: _read_excluding_files(
            warehouse, table, indexed_files.get(table.name)
        ).filter(partition_filter)
        for table in tables
    }
    keys_df = union_all(
        _hash_keys(table, df, f"{FILE_ID_EXPR} AS file_id")
        for table, df in unindexed.items()
    )
    filters_df = keys_df.mapInArrow(
        build_filters, "table_name string, file_id bigint, bits binary"
    )
    # Write all filters for a data file to the same output file, so a crash cannot leave it partially indexed.
    warehouse.append(filter_table, filters_df.repartition("file_id"))


def _find_skippable_files(
    warehouse: Warehouse, tables: list[Table], hashes: pa.Table
) -> dict[str, list[int]]:
    """Return, per table, the IDs of files whose filters match no lookup key. Each probe halves the candidate keys."""
    table_names = hashes["table_name"].to_numpy()
    key_hashes = hashes["key_hash"].to_numpy()
    hashes_bc = warehouse.spark.sparkContext.broadcast(
        {table.name: key_hashes[table_names == table.name] for table in tables}
    )
    get_bit_positions = _make_bit_position_fn()

    def might_contain_any(hashes: np.ndarray, packed_bits: np.ndarray) -> bool:
        for probe in range(PROBES_PER_KEY):
            positions = get_bit_positions(hashes, probe, 8 * len(packed_bits))
            hashes = hashes[packed_bits[positions >> 3] >> (positions & 7) & 1 == 1]
        return len(hashes) > 0

    def probe_filters(batches):
        for batch in batches:
            rows = zip(batch["table_name"].to_pylist(), batch["bits"])
            hits = [
                might_contain_any(
                    hashes_bc.value[name], np.frombuffer(bits.as_buffer(), np.uint8)
                )
                for name, bits in rows
            ]
            yield batch.drop_columns("bits").append_column(
                "hit", pa.array(hits, pa.bool_())
            )

    filters_df = warehouse.read(KEY_FILTER_TABLES[tables[0].layer])
    filters_df = filters_df.filter(
        filters_df["table_name"].isin([table.name for table in tables])
    )
    # Safe to collect: one row per filter is no larger than Spark's own file listing.
    filter_hits = filters_df.mapInArrow(
        probe_filters, "table_name string, file_id bigint, hit boolean"
    ).toArrow()
    hashes_bc.destroy()
    file_hits = filter_hits.group_by(["table_name", "file_id"]).aggregate(
        [("hit", "any")]
    )
    return _group_files_by_table(file_hits.filter(~file_hits["hit_any"].to_numpy()))


def _make_bit_position_fn():
    """Return a function mapping hashes to bit positions for one probe. As a closure, executors need not import it."""

    def get_bit_positions(hashes: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
        # The increment and multipliers are the SplitMix64 constants.
        mixed = hashes.view(np.uint64) + np.uint64(probe * 0x9E3779B97F4A7C15 % 2**64)
        mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
        return (mixed >> 32) * num_bits >> 32

    return get_bit_positions


def _hash_keys(table: Table, rows: DataFrame, *extra_exprs: str) -> DataFrame:
    return rows.selectExpr(
        f"'{table.name}' AS table_name", f"{key_hash(table)} AS key_hash", *extra_exprs
    )


def _read_excluding_files(
    warehouse: Warehouse, table: Table, file_ids: list[int] | None
) -> DataFrame:
    """Read the table without the given files. Spark applies the predicate to its file listing and never opens them."""
    df = warehouse.read_with_files(table)
    return (
        df.filter(
            f"{FILE_ID_EXPR} NOT IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        )
        if file_ids
        else df
    )


def _group_files_by_table(files: pa.Table) -> dict[str, list[int]]:
    grouped = files.group_by("table_name").aggregate([("file_id", "distinct")])
    return dict(
        zip(grouped["table_name"].to_pylist(), grouped["file_id_distinct"].to_pylist())
    )
