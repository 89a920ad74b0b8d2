import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kithmart.llm.backoff_automaton import BackoffAutomaton, Smoothing, iter_ngrams
from kithmart.llm.language_model import score_texts
from kithmart.llm.queries import language_model_scores
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    expected_texts_by_id,
)
from tests.support import assert_same_rows, read_table, collect_sorted


def reference_interpolated_scores(
    texts: dict[int, bytes], is_train, order: int
) -> list[tuple]:
    """Score texts directly from the interpolated smoothing formula, without building an automaton."""

    def iter_token_contexts(text):
        tokens = ["start", *text.lower().split(), "end"]
        for i in range(1, len(tokens)):
            yield [
                tuple(tokens[i - length : i]) for length in range(min(i + 1, order))
            ], tokens[i]

    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id in filter(is_train, texts):
        for contexts, token in iter_token_contexts(texts[doc_id]):
            context_counts.update(contexts)
            ngram_counts.update((context, token) for context in contexts)
    total_tokens = context_counts[()]
    vocab_size = sum(not context for context, _ in ngram_counts)
    rows = []
    for doc_id, text in texts.items():
        token_stats = []
        for contexts, token in iter_token_contexts(text):
            prob = unigram_prob = (ngram_counts[(), token] + 0.5) / (
                total_tokens + 0.5 * (vocab_size + 1)
            )
            for context in filter(context_counts.get, contexts[1:]):
                weight = 0.5 * context_counts[context] / (context_counts[context] + 5)
                prob = (
                    weight * ngram_counts[context, token] / context_counts[context]
                    + (1 - weight) * prob
                )
            token_stats.append(
                (
                    1,
                    ngram_counts[(), token] > 0,
                    math.log10(unigram_prob),
                    math.log10(prob),
                )
            )
        rows.append(
            (doc_id, is_train(doc_id), *map(sum, zip(*token_stats)), total_tokens)
        )
    return rows


@pytest.mark.parametrize(
    "order, region_blocks", [(1, 1024), (2, 1024), (4, 1024), (3, 4)]
)
def test_automaton_matches_reference_across_blocks(
    spark, monkeypatch, order, region_blocks
):
    monkeypatch.setattr("kithmart.llm.language_model.REGION_BLOCKS", region_blocks)
    rows = [
        *(
            (doc_id, make_random_text(doc_id % 70, doc_id % 90, 60))
            for doc_id in range(150)
        ),
        *make_edge_case_rows(),
    ]
    scores = score_texts(
        make_documents_df(spark, rows), col("doc_id") % 4 != 0, order, block_bytes=2000
    )
    assert_same_rows(
        collect_sorted(scores),
        reference_interpolated_scores(
            expected_texts_by_id(rows), lambda doc_id: doc_id % 4 != 0, order
        ),
    )


def test_probabilities_sum_to_one_in_every_state():
    tokens = np.append(np.random.default_rng(1).integers(0, 6, 120), 0)
    unknown_id = 6
    ngrams = list(iter_ngrams(tokens, unknown_id + 1, 3))
    counts = [
        np.bincount(level.at[level.at >= 0], minlength=len(level.word))
        for level in ngrams
    ]
    automaton = BackoffAutomaton(ngrams, counts, len(tokens), unknown_id, Smoothing())
    for context in np.ndindex(7, 7):
        probs = [
            10 ** automaton.traverse(np.array([*context, word]))[-1]
            for word in range(7)
        ]
        assert sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_empty_training_set(spark, rows):
    scores = score_texts(make_documents_df(spark, rows), lit(None))
    assert collect_sorted(scores) == reference_interpolated_scores(
        expected_texts_by_id(rows), lambda doc_id: False, 3
    )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, tiny_data
):
    texts = expected_texts_by_id(
        [(row["doc_id"], row["text"]) for row in read_table(tiny_data, "documents")]
    )
    result = language_model_scores(spark, tiny_data)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        *["bigint"] * 3,
        "double",
        "double",
    ]
    rows = collect_sorted(
        result,
        "doc_id",
        "NOT held_out",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "train_tokens",
    )
    assert_same_rows(
        rows,
        reference_interpolated_scores(
            texts, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1, 3
        ),
    )
    assert (
        sum(
            score - base_score
            for _, is_train, _, _, base_score, score, _ in rows
            if not is_train
        )
        > 0
    )
