import zlib
from collections import defaultdict
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from kithmart.llm import recipe
from kithmart.llm.packing import (
    SequenceLimits,
    split_example,
    pack_bins,
    pack_documents,
)
from kithmart.llm.queries import packed_sequences
from kithmart.llm.tokenizing import TextEncoder
from kithmart.session import override_conf
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    expected_texts_by_id,
)
from tests.support import read_table, collect_sorted

FRAGMENTS = [
    *" \n\t,.'aZ7ÉßÿİΣ×́ \u0085\x1cK😀",
    " word",
    " Éa",
    "'s",
    "</w>",
    "<|endoftext|>",
    "\nK",
]


def get_vocabulary_file():
    return recipe.get_tokenizer_path(name=recipe.WORD_VOCABULARY)


@cache
def load_encoders():
    return Tokenizer.from_file(get_vocabulary_file()), TextEncoder(
        Path(get_vocabulary_file()).read_text(encoding="utf-8")
    )


def reference_token_ids(text):
    return [*load_encoders()[0].encode(text, add_special_tokens=False).ids, 2]


def reference_dot_product_packing(items, capacity):
    weights = [
        Fraction(sum(demands), len(items) * limit)
        for demands, limit in zip(zip(*items), capacity)
    ]
    unassigned, bins = list(range(len(items))), []
    while unassigned:
        remaining = list(capacity)
        bins.append([])
        while candidates := [
            item
            for item in unassigned
            if all(demand <= free for demand, free in zip(items[item], remaining))
        ]:
            factors = [
                weight * free / limit**2
                for weight, free, limit in zip(weights, remaining, capacity)
            ]
            best = max(
                candidates,
                key=lambda item: sum(
                    demand * factor for demand, factor in zip(items[item], factors)
                ),
            )
            remaining = [free - demand for free, demand in zip(remaining, items[best])]
            unassigned.remove(best)
            bins[-1].append(best)
    return bins


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = load_encoders()[1].encode(
        pa.array([text.encode() for text in texts])
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text)[:-1] for text in texts
    ]


def test_pack_bins_matches_reference_heuristic():
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 60, 200)
    demands = np.stack(
        [
            token_counts,
            np.ones_like(token_counts),
            np.minimum(rng.integers(0, token_counts + 1), 47),
        ]
    )
    order, bin_ids = pack_bins(demands, np.array([101, 5, 47]))
    expected = reference_dot_product_packing(demands.T.tolist(), [101, 5, 47])
    assert [
        order[bin_ids == bin_id].tolist() for bin_id in range(bin_ids[-1] + 1)
    ] == expected


def test_long_answers_are_paired_with_long_prompts():
    _, bin_ids = pack_bins(
        np.array([(50, 1, 45)] * 10 + [(50, 1, 5)] * 10).T, np.array([100, 8, 50])
    )
    assert bin_ids[-1] + 1 == 10
    with pytest.raises(ValueError, match="on its own"):
        pack_bins(np.array([[101], [1], [0]]), np.array([100, 8, 50]))


def test_example_is_split_only_when_it_exceeds_a_limit():
    limits = SequenceLimits(10, 4, 6)
    assert list(split_example(10, 4, limits)) == [(0, 10, 6)]
    assert list(split_example(25, 12, limits)) == [
        (0, 10, 0),
        (10, 8, 6),
        (18, 6, 6),
        (24, 1, 1),
    ]


def test_sequences_contain_each_token_once_and_respect_limits(spark):
    limits = SequenceLimits(tokens=128, segments=5, loss_tokens=90)
    rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, doc_id % 17)}\n{make_random_text(-doc_id, doc_id % 23)}",
        )
        for doc_id in range(300)
    ]
    rows += make_edge_case_rows()
    packing = pack_documents(
        make_documents_df(spark, rows),
        get_vocabulary_file(),
        limits,
        2,
        recipe.first_line_prompt_bytes(),
        200,
    )
    sequences = collect_sorted(packing.sequences(pad_id=7))
    segments_by_doc = defaultdict(dict)
    loads = []
    assert [sequence_id for sequence_id, _, _ in sequences] == list(
        range(len(sequences))
    )
    for _, packed, segments in sequences:
        ids, used = np.frombuffer(packed, "<u4").tolist(), 0
        for offset, length, loss_tokens, doc_id, start in segments:
            assert offset == used
            used += length
            segments_by_doc[doc_id][start] = [
                (ids[i], i >= used - loss_tokens) for i in range(offset, used)
            ]
        assert ids[used:] == [7] * (
            0 if used.bit_count() == 1 else limits.tokens - used
        )
        loads.append(
            (used, len(segments), sum(segment.loss_tokens for segment in segments))
        )
    assert tuple(np.max(loads, axis=0)) == limits

    for doc_id, text in expected_texts_by_id(rows).items():
        prompt_length = (
            len(reference_token_ids(text.decode().split("\n")[0])) - 1
            if b"\n" in text
            else 0
        )
        expected = [
            (token, position >= prompt_length)
            for position, token in enumerate(reference_token_ids(text.decode()))
        ]
        assert [
            token
            for _, segment in sorted(segments_by_doc.pop(doc_id).items())
            for token in segment
        ] == expected
    assert not segments_by_doc


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        (doc_id, make_random_text(doc_id % 7, 5 + doc_id % 3)) for doc_id in range(200)
    ]

    def collect_placements(ordered_rows, prompt_bytes):
        corpus = make_documents_df(spark, ordered_rows)
        return collect_sorted(
            pack_documents(
                corpus,
                get_vocabulary_file(),
                SequenceLimits(64, 8, 64),
                2,
                prompt_bytes,
                pool_pieces=50,
            ).places
        )

    with override_conf(spark, "spark.sql.shuffle.partitions", "3"):
        reordered = collect_placements(rows[::-1], lit(None).cast("int"))
    assert reordered == collect_placements(rows, None)


def test_empty_corpus(spark):
    assert (
        collect_sorted(
            pack_documents(
                make_documents_df(spark, []),
                get_vocabulary_file(),
                SequenceLimits(8, 2, 8),
                2,
            ).sequences()
        )
        == []
    )


def test_query_covers_every_document_with_little_padding(spark, small_data):
    expected = {
        row["doc_id"]: reference_token_ids(row["text"])
        for row in read_table(small_data, "documents")
    }
    segments = packed_sequences(spark, small_data).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments):
        ids = expected[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids),
        )
        doc_offsets[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            np.array(ids[segment.start : doc_offsets[segment.doc_id]], "<u4").tobytes()
        )
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) == 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)
