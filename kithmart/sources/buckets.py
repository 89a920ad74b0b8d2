"""Read object store files as rows of ``object_key``, ``modified_at`` and ``content``.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, so tasks list and open the files
directly, using a store that carries the session's configuration. A path may be passed in place of a store.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when
from pyspark.sql.pandas.types import from_arrow_schema

from kithmart.functions.times import from_micros
from kithmart.operators.combine import values_to_df, union_all
from kithmart.operators.lineage import materialize
from kithmart.operators.ranking import first_per_key
from kithmart.session import get_shuffle_partitions
from kithmart.sources.connections import resolve_store
from kithmart.sources.stores import KeyRange, Store, get_object_metadata

BLOCK_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000
# Approximate number of keys a task lists from a range before leaving the remainder to other tasks.
PAGE_KEYS = 10_000
# PyArrow decompresses files with these extensions on read, so they are not splittable.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)$"

ENTRY_SCHEMA = pa.schema(
    {"object_key": pa.string(), "micros": pa.int64(), "size": pa.int64()}
)
LISTING_RESULT_SCHEMA = pa.schema(
    [*ENTRY_SCHEMA, *(pa.field(name, pa.string()) for name in KeyRange._fields)]
)


def read_bucket(
    spark: SparkSession, store: Store | str, prefix: str = "", recursive: bool = True
) -> DataFrame:
    """Read the files whose key starts with ``prefix``, including their content."""
    return with_content(list_bucket(spark, store, prefix, recursive), store)


def list_bucket(
    spark: SparkSession, store: Store | str, prefix: str = "", recursive: bool = True
) -> DataFrame:
    """List the ``object_key``, ``modified_at`` and ``size`` of every file whose key starts with ``prefix``.

    If ``recursive`` is false, keys that contain a slash after the prefix are excluded.
    """
    return union_all(
        iter_listing_rounds(spark, resolve_store(spark, store), prefix, recursive)
    )


def iter_listing_rounds(
    spark: SparkSession, store: Store, prefix: str = "", recursive: bool = True
) -> Iterator[DataFrame]:
    """List a store in rounds of parallel tasks, yielding the files found in each round.

    The first round has a single range covering all keys. Each task lists one page per assigned range and splits the
    remainder into ranges for the next round. This distributes a large bucket across the cluster, whether its layout is
    flat or nested, and no task holds more than one page in memory.
    """
    if not store.exists():
        raise FileNotFoundError(f"{store} does not exist.")

    def list_page(initial_range: KeyRange) -> Iterator[dict]:
        pending_ranges = [initial_range]
        remaining_keys = PAGE_KEYS
        while pending_ranges and remaining_keys > 0:
            key_range = pending_ranges.pop()
            for result in store.scan(key_range, recursive, PAGE_KEYS):
                remaining_keys -= 1
                if (
                    isinstance(result, KeyRange)
                    and result.prefix != key_range.prefix
                    and remaining_keys > 0
                ):
                    pending_ranges.append(result)
                else:
                    yield result._asdict()
        yield from (key_range._asdict() for key_range in pending_ranges)

    def list_ranges(batches):
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in list_page(KeyRange(**row))
        )
        for rows in batched(results, BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(rows), LISTING_RESULT_SCHEMA)

    ranges_df = values_to_df(spark, "prefix", [prefix])
    while True:
        results_df = materialize(
            ranges_df.mapInArrow(list_ranges, from_arrow_schema(LISTING_RESULT_SCHEMA))
        )
        yield _to_listing(results_df.where("object_key IS NOT NULL"))
        ranges_df = results_df.where("object_key IS NULL").select(*KeyRange._fields)
        if ranges_df.isEmpty():
            return
        ranges_df = ranges_df.repartition(get_shuffle_partitions(spark))


def describe_objects(keys_df: DataFrame, store: Store | str) -> DataFrame:
    """Like ``list_bucket``, but look up each ``object_key`` directly instead of listing. Missing files have size 0."""
    store = resolve_store(keys_df.sparkSession, store)

    def fetch_metadata(batches):
        connection = store.connect()
        for batch in batches:
            entries = filter(
                None,
                (
                    get_object_metadata(connection, key)
                    for key in batch["object_key"].to_pylist()
                ),
            )
            yield pa.RecordBatch.from_pylist(
                [entry._asdict() for entry in entries], ENTRY_SCHEMA
            )

    distinct_keys_df = (
        keys_df.select("object_key")
        .repartition(get_shuffle_partitions(keys_df.sparkSession), "object_key")
        .distinct()
    )
    return materialize(
        _to_listing(
            distinct_keys_df.mapInArrow(fetch_metadata, from_arrow_schema(ENTRY_SCHEMA))
        )
    )


def with_content(listing: DataFrame, store: Store | str) -> DataFrame:
    """Add each listed file's full ``content``, or null if the file cannot be read."""

    def read_whole_file(fs: FileSystem, path: str, _row: dict) -> Iterator[bytes]:
        with fs.open_input_stream(path, compression=None) as stream:
            yield stream.read()

    return _read(listing.select("object_key", "modified_at"), store, read_whole_file)


def with_lines(listing: DataFrame, store: Store | str) -> DataFrame:
    """Like ``with_content``, with one row per line. Large files are split across tasks; ``block`` orders the splits."""

    def read_lines(fs: FileSystem, path: str, row: dict) -> Iterator[bytes]:
        """Yield the lines that start within the block, preceded by an empty line so that every file produces a row."""
        position = max(row["block"] - 1, 0)
        with (
            fs.open_input_file(path) if row["block"] else fs.open_input_stream(path)
        ) as stream:
            if row["block"]:
                stream.seek(position)
            reader = io.TextIOWrapper(stream, "latin-1", newline="")
            position += len(reader.readline()) if row["block"] else 0
            yield b""
            while position < row["end"] and (line := reader.readline()):
                position += len(line)
                yield line.rstrip("\r\n").encode("latin-1")

    block_size = when(
        col("object_key").rlike(COMPRESSED_FILE_PATTERN), 2**62
    ).otherwise(BLOCK_BYTES)
    blocks_df = listing.withColumn("step", block_size).selectExpr(
        "*", "explode(sequence(0L, size, step)) AS block"
    )
    return _read(
        blocks_df.selectExpr(
            "object_key", "modified_at", "block", "block + step AS end"
        ),
        store,
        read_lines,
    )


def get_latest_object_states(object_states: DataFrame) -> DataFrame:
    """Return the latest recorded state of each object, by ``modified_at``."""
    return first_per_key(object_states, ["object_key"], [desc("modified_at")])


def _to_listing(entries: DataFrame) -> DataFrame:
    return entries.select(
        "object_key", from_micros("micros").alias("modified_at"), "size"
    )


def _read(
    rows: DataFrame,
    store: Store | str,
    read_chunks: Callable[[FileSystem, str, dict], Iterable[bytes]],
) -> DataFrame:
    """Expand each row into one row per chunk of its file as ``content``, adding a null chunk if the read fails."""
    store = resolve_store(rows.sparkSession, store)

    def read_chunks_or_null(
        fs: FileSystem, path: str, row: dict
    ) -> Iterator[bytes | None]:
        try:
            yield from read_chunks(fs, path, row)
        except OSError:
            yield None

    def read_partition(batches):
        fs, root = store.connect()
        for batch in batches:
            row_indices, contents, buffered_bytes = [], [], 0
            for row_index, row in enumerate(batch.to_pylist()):
                for chunk in read_chunks_or_null(
                    fs, f"{root}/{row['object_key']}", row
                ):
                    if buffered_bytes >= BATCH_BYTES or len(row_indices) == BATCH_ROWS:
                        yield batch.take(row_indices).append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        row_indices, contents, buffered_bytes = [], [], 0
                    row_indices.append(row_index)
                    contents.append(chunk)
                    buffered_bytes += len(chunk or b"")
            yield batch.take(row_indices).append_column(
                "content", pa.array(contents, pa.binary())
            )

    schema = rows.selectExpr("*", "CAST(NULL AS binary) AS content").schema
    return rows.repartition(get_shuffle_partitions(rows.sparkSession)).mapInArrow(
        read_partition, schema
    )
