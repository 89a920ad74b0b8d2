import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kithmart.llm.bit_slices import find_hamming_pairs
from kithmart.llm.components import connected_components
from kithmart.llm.queries import near_duplicates
from kithmart.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    expected_texts_by_id,
)
from tests.support import make_df, read_table, collect_sorted


def reference_fingerprint(text: bytes) -> int:
    words = text.lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], radius: int) -> list[tuple]:
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [root] if component_ids.setdefault(root, root) == root else []
        for node in queue:
            for candidate, fingerprint in fingerprints.items():
                if (
                    candidate not in component_ids
                    and (fingerprints[node] ^ fingerprint).bit_count() <= radius
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def make_near_duplicate_fingerprints(count: int, seed: int) -> list[int]:
    """Generate three random fingerprints, then derive the rest by flipping up to four bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    return fingerprints


@pytest.mark.parametrize(
    "text",
    [b"", b" \n", b"One", b"one TWO", b"a b c d", b"a\x0bb\x1cc  d", b"x y " * 40_000],
    ids=len,
)
def test_simhash_matches_reference(text):
    assert compute_simhash(text) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = make_near_duplicate_fingerprints(400, radius)
    bucket_ends = np.repeat([1, 64, 130, 131, 400], [1, 63, 66, 1, 269])
    pairs = combinations(range(400), 2)
    expected = [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                *find_hamming_pairs(
                    np.array(fingerprints, np.uint64), bucket_ends, radius
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("radius, bucket_size", [(2, 24), (3, 4096)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, bucket_size):
    fingerprints = make_near_duplicate_fingerprints(600, 7)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, list(enumerate(signed)), "doc_id bigint, fingerprint bigint"
    )
    groups = collect_sorted(
        group_fingerprints(fingerprints_df, radius, bucket_size),
        "doc_id",
        "component_id",
    )
    assert groups == [
        row[::2] for row in reference_groups(dict(enumerate(fingerprints)), radius)
    ]


def test_connected_components_contracts_long_chains(spark):
    nodes = random.Random(3).sample(range(-500, 500), 300)
    chains = [nodes[:2], nodes[2:60], nodes[60:]]
    edges_df = make_df(
        spark,
        [edge for chain in chains for edge in pairwise(chain)],
        "one bigint, other bigint",
    )
    expected = sorted((node, min(chain)) for chain in chains for node in chain)
    assert collect_sorted(connected_components(edges_df, task_links=40)) == expected


def test_deduplication_handles_edge_cases_and_keeps_one_document_per_group(spark):
    original = make_random_text(1, 3000)
    rows = [
        (1, original),
        (2, original.replace("b", "B")),
        (3, f"{original} more"),
        (4, make_random_text(2, 3000)),
        *make_edge_case_rows(),
    ]
    expected = reference_groups(
        {
            doc_id: reference_fingerprint(text)
            for doc_id, text in expected_texts_by_id(rows).items()
        },
        2,
    )
    corpus = make_documents_df(spark, rows)
    groups = collect_sorted(find_near_duplicate_groups(corpus))
    assert [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups
    ] == expected
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        -7,
        1,
        4,
        1000,
        1003,
        1004,
        1005,
    ]


def test_empty_corpus(spark):
    assert collect_sorted(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, tiny_data):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"].encode())
        for row in read_table(tiny_data, "documents")
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_groups(fingerprints, 2)
    ]
    assert collect_sorted(near_duplicates(spark, tiny_data)) == expected
