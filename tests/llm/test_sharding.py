import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithmart.llm.queries import shuffled_shards
from kithmart.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    expected_texts_by_id,
)
from tests.support import read_table, collect_sorted


def reference_permuted_index(index: int, size: int, seed: int) -> int:
    """Apply six SplitMix64 Feistel rounds using Python integers, cycle-walking until the result is in range."""

    def mix(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, modulus)
        for round_number in range(1, 7):
            left, right = (
                right,
                left ^ mix(right ^ mix((mix(seed) + round_number) % 2**64)) % modulus,
            )
        if (index := right * modulus + left) < size:
            return index


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert np.array_equal(np.sort(positions), indices) and np.array_equal(
        permutation.backward(positions), indices
    )


def test_permutation_decorrelates_adjacent_indices_at_any_size():
    for size in (10_000, 3 * 10**13):
        positions = FeistelPermutation(size).forward(np.arange(10_000))
        assert abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.05
        assert (
            positions != FeistelPermutation(size, seed=1).forward(np.arange(10_000))
        ).mean() > 0.99
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward(np.array([5]))


def test_shard_assignment_matches_reference_permutation(spark, tmp_path):
    rows = [
        *((doc_id * doc_id, "same") for doc_id in range(30)),
        *make_edge_case_rows(),
    ]
    texts = expected_texts_by_id(rows)
    positions = [
        reference_permuted_index(index, len(texts), 9) for index in range(len(texts))
    ]
    expected = [
        (doc_id, text, position % 4, position // 4, "extra")
        for (doc_id, text), position in zip(texts.items(), positions)
    ]
    columns = ["doc_id", "binary(coalesce(text, ''))", "shard", "slot", "number"]
    assert (
        collect_sorted(
            write_shards(
                make_documents_df(spark, rows), str(tmp_path / "shards"), 4, seed=9
            ),
            *columns,
        )
        == expected
    )
    assert (
        collect_sorted(
            assign_shards(
                make_documents_df(spark, rows[::-1]).repartition(7), 4, seed=9
            ),
            *columns,
        )
        == expected
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted(
            write_shards(make_documents_df(spark, []), str(tmp_path / "shards"), 4)
        )
        == []
    )


def test_query_balances_shards_and_preserves_text(spark, tiny_data):
    texts = expected_texts_by_id(
        [(row["doc_id"], row["text"]) for row in read_table(tiny_data, "documents")]
    )
    result = shuffled_shards(spark, tiny_data)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = collect_sorted(result)
    assert [row[:3] for row in rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert Counter(row[3:] for row in rows) == {
        ("rows", i % 16, i // 16, None): 1 for i in range(len(texts))
    }
