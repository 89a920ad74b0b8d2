"""Detect and remove training documents that contain benchmark text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, monotonically_increasing_id

from kithmart.llm.corpus import filter_by_doc_ids, deduplicate_by_key
from kithmart.llm.phrase_index import PhraseIndex, extract_terms
from kithmart.llm.runtime import stage_to_scratch
from kithmart.operators.combine import join_dimension

WINDOW_WORDS = 10


def find_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Search the indexed documents for every sliding window of ``window_words`` words in the benchmark's ``text``.

    Returns one row per document with ``doc_id``, ``n_words``, ``hit_positions`` (the word positions covered by any
    match, ascending) and ``item_ids`` (the matched items, as sorted strings). An item shorter than the window is
    searched as a single window; null and empty texts have no words and never match on either side. Items that share an
    ``item_id`` are all searched and listed once, and an item with a null id can match but is not listed. See
    ``PhraseIndex.search`` for ``slack``, and the package docstring for other edge cases.
    """
    items = benchmark.select(
        col("item_id").cast("string"), extract_terms("text").alias("words")
    ).filter("size(words) > 0")
    windows = stage_to_scratch(
        items.selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS first",
        )
        .selectExpr(
            "item_id", f"array_join(slice(words, first, {window_words}), ' ') AS phrase"
        )
        .distinct()
    )
    phrases = stage_to_scratch(
        windows.select("phrase")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = stage_to_scratch(
        index.search(
            phrases.selectExpr("phrase_id", "split(phrase, ' ') AS terms"), slack
        )
    )

    positions = matches.selectExpr(
        "doc_id", "explode(sequence(first, last)) AS position"
    )
    matched_items = join_dimension(
        matches.select("doc_id", "phrase_id").distinct(),
        join_dimension(windows, phrases, "phrase"),
        "phrase_id",
    )
    hits_per_doc = (
        positions.unionByName(
            matched_items.select("doc_id", "item_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            collect_set("position").alias("hit_positions"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    sorted_arrays = [
        f"sort_array(coalesce({name}, array())) AS {name}"
        for name in ("hit_positions", "item_ids")
    ]
    return (
        index.word_counts()
        .join(hits_per_doc, "doc_id", "left")
        .selectExpr("doc_id", "n_words", *sorted_arrays)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Return the documents that match no benchmark window, with all their columns."""
    report = find_contamination(
        PhraseIndex.build(documents), benchmark, window_words, slack
    )
    return filter_by_doc_ids(
        deduplicate_by_key(documents),
        stage_to_scratch(report.filter("size(hit_positions) = 0").select("doc_id")),
    )
