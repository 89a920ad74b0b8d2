"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, make_df, collect_sorted

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "count row key start end size block slot score position term number place fingerprint copies _band".split()


def make_random_text(seed: int, words: int, vocab_size: int = 2000) -> str:
    """Generate text from random words with Zipf-distributed frequencies."""
    ranks = random.Random(seed).choices(
        range(vocab_size), [1 / (rank + 1) for rank in range(vocab_size)], k=words
    )
    return " ".join(
        "".join("bdfgklmnpr"[int(digit)] + "aeioué"[rank % 6] for digit in str(rank))
        for rank in ranks
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII, very long and identical texts, a duplicate row, a reused id and a null id."""
    texts = [
        None,
        "",
        " \t\n",
        "İ ÀB Ab c\x0bD\x1c😀\x00",
        make_random_text(-1, 30_000),
        *[make_random_text(900, 40)] * 2,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (-7, make_random_text(901, 40)),
        (-7, make_random_text(902, 40)),
        (None, make_random_text(903, 40)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' intermediate columns."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def expected_texts_by_id(rows: list[tuple]) -> dict[int, bytes]:
    """Return the smallest UTF-8 text for each non-null id, in id order, treating null as empty as the package does."""
    pairs = sorted(
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
        if doc_id is not None
    )
    return dict(sorted(dict(reversed(pairs)).items()))


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(collect_sorted(df), expected.fetchall())
