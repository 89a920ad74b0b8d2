"""Write a corpus as binary files of token ids, and read them back.

Ids are remapped to their frequency rank in the corpus, so that common tokens take one byte, and are encoded with
Stream VByte. All integers are little-endian. The output folder contains:

- ``ranking.u32``: the token id for each rank;
- ``<start>.tok``, ordered by file name: a header (``MAGIC``, then the global token offset, document count and token
  count as 64-bit integers), the document ids, the per-document token counts, the control bytes and the data bytes;
- ``manifest``: a Parquet listing of the files, written last.
"""

from __future__ import annotations

import struct
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from kithmart.llm import stream_vbyte
from kithmart.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    to_single_list_array,
    compress_ids,
    decompress_ids,
)
from kithmart.llm.corpus import to_utf8_bytes
from kithmart.llm.runtime import (
    LARGE_ROW_WRITE_OPTIONS,
    Batches,
    map_batches,
    temporary_stage,
    write_and_reload,
)
from kithmart.llm.tokenizing import get_cached_encoder
from kithmart.operators.ranking import add_running_sums
from kithmart.session import get_shuffle_partitions
from kithmart.sources.connections import resolve_store
from kithmart.sources.files import Folder
from kithmart.sources.stores import PutFunction, Store

MAGIC = b"KMTOKEN1"
HEADER = struct.Struct("<8sqqq")
RANKING_FILE = "ranking.u32"
FILE_TEXT_BYTES = 8 << 20
ENCODE_CHUNK_BYTES = 2 << 20

# Sort key for a run of rows that one task reads in order. Spark assigns file splits to partitions by size, so the
# file name and split offset come before the partition id.
INPUT_SPLIT_EXPR = "printf('%s %019d %09d', input_file_name(), input_file_block_start(), spark_partition_id()) AS stretch"
BLOCK_SCHEMA = (
    "stretch string, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, ids binary, used array<bigint>, "
    "uses array<bigint>"
)
MANIFEST_SCHEMA = (
    "file string, start bigint, n_documents bigint, n_tokens bigint, n_bytes bigint"
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_text_bytes: int = FILE_TEXT_BYTES,
    as_stored: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and write to the new folder ``path`` in ``doc_id`` order.

    Returns the manifest. A null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all written,
    ordered by text hash, to support data mixes that repeat documents. Rows with a null id are dropped and other
    columns are ignored. Ties in token frequency are broken by token id. An empty DataFrame produces a folder with no
    token files.

    With ``as_stored``, rows keep their input order instead: by file name, then by position within the file. This mode
    is used to encode a data mix, and avoids shuffling the text.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    folder.create_new()
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.select(
        col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    ).filter("doc_id IS NOT NULL")
    if not as_stored:
        texts = texts.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
    texts = texts.selectExpr("*", INPUT_SPLIT_EXPR)
    tokenize_fn = partial(
        _tokenize, definition=definition, end_id=end_id, block_bytes=file_text_bytes
    )
    tokenized_df = map_batches(texts, tokenize_fn, BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )

    with temporary_stage(tokenized_df, LARGE_ROW_WRITE_OPTIONS) as blocks:
        token_counts = (
            blocks.selectExpr("inline(arrays_zip(used, uses))")
            .groupBy("used")
            .agg(F.sum("uses").alias("uses"))
        )
        # Safe to collect to the driver: at most one row per vocabulary entry.
        ranking = (
            token_counts.toArrow()
            .sort_by([("uses", "descending"), ("used", "ascending")])["used"]
            .to_numpy()
        )
        folder.write_bytes(RANKING_FILE, ranking.astype("<u4").tobytes())
        block_sizes = blocks.select("stretch", "block", "n_tokens")
        end_offsets = add_running_sums(
            block_sizes, [], col("stretch"), ["block"], {"end": "n_tokens"}
        )
        start_offsets, store = end_offsets.selectExpr(
            "block", "end - n_tokens AS start"
        ).hint("rebalance"), resolve_store(spark, path)
        with temporary_stage(start_offsets) as start_offsets, store.writer() as put:
            write_fn = partial(_write_files, store=store, put=put, ranking=ranking)
            blocks_with_offsets = blocks.select(
                "block", "doc_ids", "lengths", "ids"
            ).join(start_offsets, "block")
            return write_and_reload(
                map_batches(blocks_with_offsets, write_fn, MANIFEST_SCHEMA),
                (folder / "manifest").path,
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian uint32)."""
    folder = Folder(spark, path)
    if not folder.glob("manifest/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished token files.")
    ranking = np.frombuffer(folder.read_bytes(RANKING_FILE), "<u4")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.tok")
        .load(path)
        .select("content")
    )
    return map_batches(
        files,
        partial(_read_files, ranking=ranking),
        "doc_id bigint, start bigint, ids binary",
    )


def compute_token_checksums(tokens_df: DataFrame) -> DataFrame:
    """Summarize the output of ``read_token_files`` as ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    return tokens_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def decode_file(content: bytes, ranking: np.ndarray) -> pa.RecordBatch:
    """Decode the documents in one token file. Usable from Spark tasks and from data loaders that run without Spark."""
    magic, start, n_documents, n_tokens = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("This is not a token file.")
    doc_ids, lengths = np.frombuffer(
        content, "<i8", 2 * n_documents, HEADER.size
    ).reshape(2, -1)
    control_offset = HEADER.size + 16 * n_documents
    data_offset = control_offset + (n_tokens + 3) // 4
    ids = ranking[
        stream_vbyte.decode(
            content[control_offset:data_offset], content[data_offset:], n_tokens
        )
    ]
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": start + offsets[:-1],
            "ids": to_binary_array(ids, offsets * 4),
        }
    )


def _tokenize(
    batches: Batches, definition: Broadcast, end_id: int, block_bytes: int
) -> Batches:
    """Yield one row per output file, containing its token ids and their frequencies."""
    for block in chain.from_iterable(
        map(_group_by_input_split, rebatch_by_bytes(batches, "text", block_bytes))
    ):
        id_chunks, lengths = [], []
        for chunk in rebatch_by_bytes([block], "text", ENCODE_CHUNK_BYTES):
            ids, offsets = get_cached_encoder(definition.value).encode(chunk["text"])
            id_chunks.append(np.insert(ids, offsets[1:], end_id))
            lengths.append(np.diff(offsets) + 1)
        ids = np.concatenate(id_chunks)
        unique_ids, id_counts = pa.array(ids).value_counts().flatten()
        yield pa.record_batch(
            {
                "stretch": block["stretch"][:1],
                "doc_ids": to_single_list_array(block["doc_id"]),
                "lengths": to_single_list_array(np.concatenate(lengths)),
                "n_tokens": [len(ids)],
                "ids": [compress_ids(ids)],
                "used": to_single_list_array(unique_ids.cast(pa.int64())),
                "uses": to_single_list_array(id_counts),
            }
        )


def _group_by_input_split(rows: pa.RecordBatch) -> Batches:
    run_ends = pc.run_end_encode(rows["stretch"]).run_ends.to_pylist()
    return (rows[start:end] for start, end in pairwise([0, *run_ends]))


def _write_files(
    batches: Batches, store: Store, put: PutFunction, ranking: np.ndarray
) -> Batches:
    """Write one file per block. Writes are atomic and file names deterministic, so task retries are idempotent."""
    connection = store.connect()
    rank_by_id = np.zeros(ranking.max(initial=0) + 1, np.uint32)
    rank_by_id[ranking] = np.arange(len(ranking))
    for batch in batches:
        for block in batch.to_pylist():
            ranks = rank_by_id[decompress_ids(block["ids"])]
            header_fields = {
                "start": block["start"],
                "n_documents": len(block["doc_ids"]),
                "n_tokens": len(ranks),
            }
            doc_index = np.array([block["doc_ids"], block["lengths"]], "<i8").tobytes()
            content = b"".join(
                [
                    HEADER.pack(MAGIC, *header_fields.values()),
                    doc_index,
                    *stream_vbyte.encode(ranks),
                ]
            )
            file_name = f"{block['start']:018d}.tok"
            put(connection, file_name, content)
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, **header_fields, "n_bytes": len(content)}]
            )


def _read_files(batches: Batches, ranking: np.ndarray) -> Batches:
    for batch in batches:
        for content in batch["content"]:
            yield decode_file(content.as_py(), ranking)
