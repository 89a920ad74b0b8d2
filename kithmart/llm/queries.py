"""Queries that run each operator on the full corpus in a data directory, using the standard recipe settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, octet_length

from kithmart.llm import recipe
from kithmart.llm.alignment import align_tokenizers
from kithmart.llm.corpus import is_in_fold, read_table, to_utf8_bytes
from kithmart.llm.decontamination import find_contamination
from kithmart.llm.inner_products import quantize, top_inner_products
from kithmart.llm.language_model import score_texts
from kithmart.llm.mixing import mix_sources
from kithmart.llm.packing import pack_documents
from kithmart.llm.phrase_index import PhraseIndex
from kithmart.llm.repeats import remove_repeats
from kithmart.llm.sharding import write_shards
from kithmart.llm.simhash import find_near_duplicate_groups
from kithmart.llm.token_files import (
    read_token_files,
    compute_token_checksums,
    write_token_files,
)
from kithmart.llm.toxicity import fit_toxicity, score_toxicity
from kithmart.llm.url_filter import classify_urls
from kithmart.session import create_scratch_folder


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document counts and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def encoded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's location and checksum."""
    path = (create_scratch_folder(spark, "tokens") / "files").path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        recipe.get_tokenizer_path(),
        recipe.END_ID,
    )
    return compute_token_checksums(read_token_files(spark, path))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), recipe.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards, then read back each document's position, size and checksum.

    ``law`` records that shards are balanced by row count. ``grown_shard`` is null because adding a shard reassigns
    all rows.
    """
    path = (create_scratch_folder(spark, "shards") / "files").path
    return write_shards(
        read_table(spark, data_dir, "documents"), path, recipe.NUM_SHARDS
    ).select(
        "doc_id",
        (octet_length(to_utf8_bytes()).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose ID is divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document into the training mix, and the first slot they occupy."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"),
        recipe.SOURCE_WEIGHTS,
        recipe.BUDGET_RATIO,
        recipe.MAX_EPOCHS,
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on four fifths of the corpus."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~is_in_fold(5, 1))
    return scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a hash of the matched item IDs."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    return find_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_positions)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_positions) > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a classifier trained on labels for two thirds of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, recipe.read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", recipe.is_label_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed training sequences and a checksum of its token IDs."""
    packing = pack_documents(
        read_table(spark, data_dir, "documents"),
        recipe.get_tokenizer_path(name=recipe.WORD_VOCABULARY),
        recipe.SEQUENCE_LIMITS,
        recipe.SEGMENT_END_ID,
        recipe.first_line_prompt_bytes(),
    )
    return packing.placed(crc32("ids").alias("ids_crc32")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document byte-level to SentencePiece alignment metrics, including corpus-wide link frequency."""
    tokenizer_paths = recipe.get_tokenizer_path(), recipe.get_tokenizer_path(
        name=recipe.PIECE_VOCABULARY
    )
    return align_tokenizers(
        read_table(spark, data_dir, "documents"), *tokenizer_paths
    ).measures()
