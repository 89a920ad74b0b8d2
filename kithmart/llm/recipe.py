"""Operator settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import contains, lit, octet_length, substring_index, when

from kithmart.llm.corpus import is_in_fold, read_table
from kithmart.llm.packing import SequenceLimits
from kithmart.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Weights are assigned to sources round-robin. The total budget is 1.5x the corpus, with at most two epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

NUM_SHARDS = 16
END_ID = 0

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=64, loss_tokens=4080)
SEGMENT_END_ID = 2


def get_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = BYTE_VOCABULARY
) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def first_line_prompt_bytes() -> Column:
    """Return the prompt length in bytes: the first line of a multi-line text, or 0. The rest is the completion."""
    return when(
        contains("text", lit("\n")), octet_length(substring_index("text", "\n", 1))
    ).otherwise(0)


def is_label_held_out() -> Column:
    """Return whether a document's label is held out for classifier evaluation and excluded from training."""
    return is_in_fold(3, 1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_label_held_out())
