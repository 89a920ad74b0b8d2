"""Bloom filter pre-filtering, so that only rows that may match a set of keys are shuffled for a join."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum filter size in 64-bit words, regardless of the number of keys. The false positive rate is about 3% at two
# million keys and approaches 100% with many more, which affects performance but never correctness.
FILTER_WORDS = 1 << 18
BITS_PER_KEY = 4


class BloomSplit(NamedTuple):
    clear: DataFrame
    suspects: DataFrame


def split_by_bloom_filter(
    rows: DataFrame,
    key_sets: Iterable[tuple[Sequence[str], DataFrame]],
    include_condition: str = "false",
) -> BloomSplit:
    """Split rows into definite non-matches and possible matches using broadcast Bloom filters, without shuffling them.

    Each entry in ``key_sets`` pairs columns of ``rows`` with a DataFrame of keys of the same types. ``suspects`` has
    every row that matches a key or satisfies the SQL predicate ``include_condition``, plus some false positives.
    ``clear`` has the rest. Key matching is null-safe.
    """
    columns = rows.columns
    match_conditions = [f"({include_condition}) IS TRUE"]
    for i, (key_cols, keys_df) in enumerate(key_sets):
        (key_word, key_mask), (row_word, row_mask) = _place(keys_df.columns), _place(
            key_cols
        )
        bloom_filter = keys_df.groupBy(expr(f"{key_word} AS _word_{i}")).agg(
            expr(f"bit_or({key_mask}) AS _bits_{i}")
        )
        rows = rows.withColumn(f"_word_{i}", expr(row_word)).join(
            broadcast(bloom_filter), f"_word_{i}", "left"
        )
        match_conditions.append(f"(~zeroifnull(_bits_{i}) & ({row_mask})) = 0")
    might_match = " OR ".join(match_conditions)
    return BloomSplit(
        rows.filter(f"NOT ({might_match})").select(*columns),
        rows.filter(might_match).select(*columns),
    )


def _place(columns: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's word index in the Bloom filter and its bitmask within that word."""
    hash_expr = f"xxhash64({', '.join(columns)})"
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    ]
    return (
        f"pmod(shiftright({hash_expr}, {6 * BITS_PER_KEY}), {FILTER_WORDS})",
        " | ".join(bit_exprs),
    )
