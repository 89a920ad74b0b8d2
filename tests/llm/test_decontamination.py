import re

import pytest

from kithmart.llm.corpus import SCREEN_WORDS
from kithmart.llm.decontamination import find_contamination, drop_contaminated
from kithmart.llm.phrase_index import PhraseIndex
from kithmart.llm.queries import benchmark_contamination
from kithmart.llm.sql import BENCHMARK_CONTAMINATION_SQL
from tests.llm.support import (
    assert_matches_corpus_sql,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    expected_texts_by_id,
)
from tests.support import make_df, get_query_plan, collect_sorted

ITEM_SCHEMA = "item_id bigint, text string"


def reference_contamination(texts: dict[int, bytes], items: list[tuple]) -> list[tuple]:
    def tokenize_words(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())

    result = []
    for doc_id, words in zip(texts, map(tokenize_words, texts.values())):
        matched_positions, matched_item_ids = set(), set()
        for item_id, text in items:
            item_words = tokenize_words((text or "").encode())
            n = min(len(item_words), 10)
            ngrams = {
                tuple(item_words[start : start + n])
                for start in range(len(item_words) - n + 1)
            } - {()}
            for start in range(len(words) - n + 1):
                if tuple(words[start : start + n]) in ngrams:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return result


@pytest.mark.parametrize("screen_words", [1, SCREEN_WORDS])
def test_ngram_matching_handles_short_items_and_edge_cases(
    spark, monkeypatch, screen_words
):
    monkeypatch.setattr("kithmart.llm.corpus.SCREEN_WORDS", screen_words)
    monkeypatch.setattr("kithmart.llm.phrase_index.PROPOSALS_PER_TILE", screen_words)
    question = make_random_text(50, 25).split()
    texts = [
        " ".join(question[3:12]),
        "Quote: " + ",\n".join(question[3:13]).replace("b", "B") + "_end",
        " ".join(question[:12] + ["inserted"] + question[12:]),
        "la " * 14,
        "la " * 9,
        "école ÉCOLE",
        "nameless",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[2:14])),
        (3, "la " * 11),
        (4, "École!"),
        (4, "ba ba de"),
    ]
    items += [
        (4, "École!"),
        (5, None),
        (6, "?!"),
        (7, "nowhere ba"),
        (None, "nameless"),
    ]
    index = PhraseIndex.build(make_documents_df(spark, rows))
    result = collect_sorted(
        find_contamination(index, make_documents_df(spark, items, ITEM_SCHEMA))
    )
    assert result == reference_contamination(expected_texts_by_id(rows), items)
    assert result[1:3] == [(0, 9, [], []), (1, 12, list(range(1, 11)), ["10", "9"])]


def test_persisted_index_supports_proximity_search(spark, tmp_path):
    texts = [
        "the rare bird sings",
        "the rare old bird sings",
        "the rare and very old bird sings",
        "the bird sings",
    ]
    PhraseIndex.build(
        make_documents_df(spark, list(enumerate(texts))), str(tmp_path / "index")
    )
    phrases = make_df(
        spark,
        [(1, ["the", "rare", "bird", "sings"])],
        "phrase_id int, terms array<string>",
    )
    matches = PhraseIndex.open(spark, str(tmp_path / "index")).search(phrases, slack=1)
    assert collect_sorted(matches, "doc_id", "first", "last", "exact") == [
        (0, 0, 3, True),
        (1, 0, 4, False),
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(matches))


@pytest.mark.parametrize(
    "rows, items, kept",
    [
        ([], [(1, "a")], []),
        ([(1, "a")], [], [(1,)]),
        ([(1, "a"), (2, "b"), (3, None)], [(1, "A")], [(2,), (3,)]),
    ],
)
def test_drops_only_contaminated_documents(spark, rows, items, kept):
    corpus = make_documents_df(spark, rows)
    clean_df = drop_contaminated(corpus, make_documents_df(spark, items, ITEM_SCHEMA))
    assert (
        clean_df.columns == corpus.columns
        and collect_sorted(clean_df, "doc_id") == kept
    )


def test_query_matches_reference_sql(spark, small_data):
    result = benchmark_contamination(spark, small_data)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]
    assert_matches_corpus_sql(result, BENCHMARK_CONTAMINATION_SQL, small_data)
    assert not result.filter("contaminated").isEmpty()
