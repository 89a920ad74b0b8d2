"""Helpers for reading corpus tables, deduplicating documents and filtering rows by id."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
)

from kithmart.session import apply_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SCREEN_WORDS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lower-case only A to Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document belongs to the given fold, which is determined only by a hash of its id."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null key, and keep the first row per key when sorted by ``order_by``, nulls first.

    The key column is checked first, so that full rows are shuffled only if there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    packed = df.select(key, order_by, struct("*").alias("row"))
    return (
        packed.groupBy(key)
        .agg(min_by("row", struct(order_by, to_json("row"))).alias("row"))
        .select("row.*")
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` and ``text`` as bytes."""
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    )


def hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Mark the narrow side of a join against full texts as the build side of a shuffle hash join.

    It grows with the corpus, so it is never broadcast, whatever its estimated size. A hash join avoids sorting the
    texts.
    """
    return build_side.hint("shuffle_hash")


def filter_by_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, with their columns unchanged."""
    hinted_ids = hint_shuffle_hash(ids).alias("kept")
    return documents.alias("offered").join(
        hinted_ids, expr("offered.doc_id = kept.doc_id"), "left_semi"
    )


def prefilter_by_bitmap(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Drop most rows whose ``column`` value is not in ``keys`` before any shuffle, with no false negatives.

    The keys are hashed into a bitmap (a single-hash Bloom filter). It has at most ``SCREEN_WORDS`` rows of two longs,
    regardless of the number of keys, so it can always be broadcast.
    """
    word_index = f"pmod(shiftright(xxhash64({column}), 6), {SCREEN_WORDS})"
    bit_mask = f"shiftleft(1L, int(xxhash64({column}) & 63))"
    bitmap = keys.groupBy(expr(f"{word_index} AS screen_word")).agg(
        expr(f"bit_or({bit_mask}) AS screen_bits")
    )
    return df.join(
        broadcast(bitmap),
        expr(f"{word_index} = screen_word AND screen_bits & {bit_mask} <> 0"),
        "left_semi",
    )
