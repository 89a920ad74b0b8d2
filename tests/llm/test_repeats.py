import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from kithmart.llm.queries import repeated_strings
from kithmart.llm.repeats import remove_spans, remove_repeats, find_repeated_spans
from kithmart.llm.suffix_index import SuffixIndex, _merge_scan
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    expected_texts_by_id,
)
from tests.support import get_query_plan, read_table, collect_sorted


def reference_repeats(texts: dict[int, bytes], length: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in texts.items():
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        result.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", repeat_mask)],
                deduplicated,
            )
        )
    return result


def test_remove_repeats_handles_boundaries_overlaps_and_edge_cases(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=400))
    long_text = make_random_text(5, 25_000)
    texts = [
        passage,
        f"<{passage[10:109]}>",
        f"[{passage[10:110]}]",
        passage[:60],
        passage[60:120],
        "z" * 100,
        "y" * 101,
        "xw" * 70_000,
        f"{passage[200:320]}{passage[:120]}-{passage[250:]}",
        long_text,
        f"shifted {long_text}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = collect_sorted(remove_repeats(make_documents_df(spark, rows)))
    assert result == reference_repeats(expected_texts_by_id(rows), 100)
    removed_spans = {doc_id: spans for doc_id, _, spans, _ in result}
    assert [removed_spans[doc_id] for doc_id in range(8)] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [],
        [(1, 101)],
        [(2, 140_000)],
    ]


def test_persisted_index_merges_equal_size_levels_and_finds_repeats_across_batches(
    spark, tmp_path
):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices(["abcab", "abcac", "bb"], k=30)))
        for doc_id in range(50)
    ]
    path = str(tmp_path / "suffix index")
    level_sizes = []
    index = SuffixIndex(spark, path, min_length=30, buckets=3)
    for batch in range(4):
        assert (
            index.add(make_documents_df(spark, rows[batch * 10 : batch * 10 + 10]))
            == batch
        )
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4]]
    [level_dir] = (tmp_path / "suffix index").glob("level-*")
    for file in level_dir.glob("*.parquet"):
        prefixes = pq.read_table(file)["prefix"].to_pylist()
        assert prefixes == sorted(set(prefixes))

    index = SuffixIndex(spark, path)
    latest_batch = index.add(make_documents_df(spark, rows[40:]))
    assert [level.batches for level in index.levels] == [4, 1]
    with index._open(*index.levels) as tables:
        assert "Exchange" not in get_query_plan(_merge_scan(*map(index._read, tables)))

    corpus = make_documents_df(spark, rows)
    expected = reference_repeats(expected_texts_by_id(rows), 30)
    assert (
        collect_sorted(
            remove_spans(
                corpus.filter("doc_id >= 40"),
                find_repeated_spans(corpus, index, latest_batch),
            )
        )
        == expected[40:]
    )
    index.close()
    assert (
        collect_sorted(
            remove_spans(corpus, find_repeated_spans(corpus, index, crowd=8))
        )
        == expected
    )
    with pytest.raises(ValueError, match="closed"):
        SuffixIndex(spark, path).add(corpus)


def test_empty_corpus(spark):
    assert collect_sorted(remove_repeats(make_documents_df(spark, []))) == []


def test_rejects_too_small_min_length(spark):
    with pytest.raises(ValueError):
        SuffixIndex(spark, min_length=4)


def test_query_matches_brute_force(spark, tiny_data):
    texts = expected_texts_by_id(
        [(row["doc_id"], row["text"]) for row in read_table(tiny_data, "documents")]
    )
    result = repeated_strings(spark, tiny_data)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert collect_sorted(result) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_repeats(texts, 100)
    ]
