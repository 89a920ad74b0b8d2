from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kithmart.llm import mixing
from kithmart.llm.mixing import compute_capped_targets, mix_sources, source_schedule
from kithmart.llm.queries import source_mix
from kithmart.session import override_conf
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    expected_texts_by_id,
)
from tests.support import make_df, read_table, collect_sorted

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def collect_targets(spark, sizes, weights, budget, max_epochs):
    rows = [
        (n, name, size, weights.get(name, 0))
        for n, (name, size) in enumerate(sizes.items())
    ]
    sources = make_df(
        spark,
        rows,
        "source_no bigint, source string, source_size bigint, weight double",
    )
    return dict(
        compute_capped_targets(sources, budget, max_epochs)
        .select("source", "target")
        .collect()
    )


def reference_schedule(block_counts):
    """Assign slots sequentially from the golden-ratio sequence until every source's blocks are scheduled."""
    upper_bounds = list(accumulate(block_counts))
    assigned = Counter()
    slots = []
    for slot in count():
        if len(slots) == upper_bounds[-1]:
            return slots
        source = bisect_right(
            upper_bounds, slot * (5**0.5 - 1) / 2 % 1 * upper_bounds[-1]
        )
        if assigned[source] < block_counts[source]:
            slots.append((slot, source, assigned[source]))
            assigned[source] += 1


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 40, "c": 150, "empty": 0, None: 100}
    weights = {"a": 5, "b": 2, "c": 1, "empty": 5, None: 1}
    assert collect_targets(spark, sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 80,
        "c": 175,
        "empty": 0,
        None: 175,
    }
    assert collect_targets(spark, {"a": 10, "b": 90}, {"a": 1}, 1.5, 2) == {
        "a": 20,
        "b": 0,
    }


def test_schedule_preserves_source_weights_in_every_window(spark):
    block_counts = [12_000, 0, 5000, 2950, 50]
    schedule = collect_sorted(
        source_schedule(
            make_df(
                spark, list(enumerate(block_counts)), "source_no bigint, blocks bigint"
            )
        )
    )
    assert schedule == reference_schedule(block_counts)
    sources = np.array(schedule)[:, 1]
    for source, num_blocks in enumerate(block_counts):
        assert (
            np.ptp(
                np.cumsum(sources == source)
                - np.arange(1, 20_001) * num_blocks / 20_000
            )
            < 7
        )


def test_blocks_are_full_and_sources_meet_their_targets(spark):
    rows = [
        (doc_id, make_random_text(doc_id, doc_id % 50), "abbccc"[doc_id % 6])
        for doc_id in range(300)
    ]
    rows += [(*row, None) for row in make_edge_case_rows()] + [
        (400, "two words", "tiny"),
        (401, None, "wordless"),
    ]
    corpus = make_documents_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
    words = {
        doc_id: [word.decode() for word in text.split()]
        for doc_id, text in expected_texts_by_id(rows).items()
    }
    mix = mix_sources(corpus, (5, 2, 1), budget=1.5, max_epochs=2, block_words=64)

    usage = mix.usage().collect()
    sampled_counts = Counter()
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (doc_id, len(doc_words)) for doc_id, doc_words in words.items()
    ]
    for row in usage:
        assert row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == Counter({row.source: round(row.target) for row in usage})
    assert sampled_counts["tiny"] == 4 and sampled_counts.total() == pytest.approx(
        1.5 * sum(map(len, words.values())), abs=3
    )

    blocks = defaultdict(list)
    for slot, offset, source, _, doc_id, first_word, length, _ in collect_sorted(
        mix.pieces
    ):
        assert len(blocks[slot, source]) == offset
        blocks[slot, source] += words[doc_id][first_word : first_word + length]
    assert collect_sorted(mix.blocks(corpus)) == [
        (*key, block) for key, block in blocks.items()
    ]
    assert len({slot for slot, _ in blocks}) == len(blocks)
    assert (
        max(
            Counter(
                source for (_, source), block in blocks.items() if len(block) != 64
            ).values()
        )
        == 1
    )

    whole_docs_df = mix.whole_documents(corpus)
    assert whole_docs_df.columns == corpus.columns
    expected_copies = Counter(
        {(row.doc_id,): int(row.taken / row.size + 0.5) for row in usage if row.size}
    )
    assert Counter(collect_sorted(whole_docs_df, "doc_id")) == expected_copies
    ids_in_start_order = iter(
        row[4] for row in collect_sorted(mix.pieces.filter("first_word = 0"))
    )
    assert all(
        row.doc_id in ids_in_start_order
        for row in whole_docs_df.select("doc_id").collect()
    )


def test_words_are_sampled_only_for_scheduled_slots(spark, monkeypatch):
    rows = [
        (doc_id, make_random_text(doc_id, 1 + doc_id % 9), "aab"[doc_id % 3])
        for doc_id in range(90)
    ]
    monkeypatch.setattr(
        mixing,
        "source_schedule",
        lambda sources: source_schedule(sources).filter("slot < 20"),
    )
    mix = mix_sources(
        make_documents_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        {"a": 3, "b": 1},
        0.5,
        block_words=5,
    )
    shuffled_ids = [
        row.id for row in spark.range(90).sort(expr("xxhash64(id, 0L, 0L)")).collect()
    ]
    word_doc_ids = [
        [
            doc_id
            for doc_id in shuffled_ids
            if rows[doc_id][2] == name
            for _ in range(1 + doc_id % 9)
        ]
        for name in "ab"
    ]
    slots = [
        (source, block)
        for slot, source, block in reference_schedule([34, 12])
        if slot < 20
    ]
    expected = Counter(
        doc_id
        for source, block in slots
        for doc_id in word_doc_ids[source][5 * block : 5 * block + 5]
    )
    assert collect_sorted(mix.usage(), "doc_id", "taken") == [
        (doc_id, expected[doc_id]) for doc_id in range(90)
    ]


def test_scales_to_one_source_per_document(spark):
    corpus = spark.range(200_000).selectExpr(
        "id AS doc_id", "repeat('word ', 8) AS text", "lpad(id, 6, '0') AS source"
    )
    usage = mix_sources(corpus, (5, 2, 1), budget=1.5, max_epochs=2).usage()
    allocations = usage.selectExpr("doc_id % 3", "round(target, 2)", "taken").distinct()
    assert collect_sorted(allocations) == [(0, 16, 16), (1, 13.33, 13), (2, 6.67, 7)]


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 20), "ab"[doc_id % 2])
        for doc_id in range(100)
    ]

    def collect_pieces(ordered_rows, seed):
        corpus = make_documents_df(spark, ordered_rows, DOCUMENT_WITH_SOURCE_SCHEMA)
        return collect_sorted(
            mix_sources(corpus, {"a": 3, "b": 1}, 0.5, block_words=16, seed=seed).pieces
        )

    with override_conf(spark, "spark.sql.shuffle.partitions", "3"):
        reordered_result = collect_pieces(rows[::-1], 1)
    assert reordered_result == collect_pieces(rows, 1) != collect_pieces(rows, 2)


def test_empty_corpus(spark):
    assert (
        collect_sorted(
            mix_sources(
                make_documents_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA), (1,)
            ).usage()
        )
        == []
    )


def test_query_allocates_word_budget_by_cyclic_weights(spark, small_data):
    sizes = Counter()
    for row in read_table(small_data, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    weights, targets = dict(zip(sorted(sizes), (5, 2, 1) * len(sizes))), {}
    while weights:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        targets |= {
            source: min(words_per_weight * weights.pop(source), 2 * sizes[source])
            for source in over_cap or list(weights)
        }
    result = source_mix(spark, small_data)
    assert [dtype for _, dtype in result.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert collect_sorted(
        result.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (source, sizes[source], pytest.approx(target), pytest.approx(target, abs=0.5))
        for source, target in sorted(targets.items())
    ]
