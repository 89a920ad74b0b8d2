import random
import tempfile
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from kithmart.operators import sifting
from kithmart.operators.combine import null_safe_anti_join, join_dimension
from kithmart.operators.overlap import count_set_overlaps
from kithmart.operators.ranking import (
    explode_range,
    exact_percentiles,
    first_per_key,
    add_global_row_number,
    add_running_sums,
)
from kithmart.session import (
    apply_defaults,
    map_concurrently,
    create_scratch_folder,
    scratch_scope,
)
from kithmart.sources.files import Folder
from tests.support import make_df, get_query_plan, collect_sorted


@pytest.fixture
def strained(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds to simulate large inputs."""
    session = apply_defaults(spark.newSession())
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_dimension_handles_skew_with_aggregated_dimension(strained, how):
    fact_df = strained.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    dimension_df = strained.range(180_000).groupBy(expr("id DIV 2 AS key")).count()
    aggregated_df = (
        join_dimension(fact_df, dimension_df, "key", how)
        .groupBy("key")
        .agg(expr("max(xxhash64(*)) AS noise"))
    )
    total_df = aggregated_df.agg(count("noise"), F.min("noise"))
    assert total_df.collect()[0][0] == 60_001
    assert "skew=true" in get_query_plan(total_df)


def test_first_per_key_deduplicates_before_shuffle(spark):
    assert "Partial" in get_query_plan(
        first_per_key(
            spark.range(9).selectExpr("id", "id DIV 3 AS key"), ["key"], ["id"]
        )
    )


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    incoming_df = make_df(
        spark, [("a", None), ("a", "x"), (None, None)], "one string, other string"
    )
    existing_df = make_df(spark, [("a", None), (None, "x")], "one string, other string")
    assert collect_sorted(
        null_safe_anti_join(incoming_df, existing_df, incoming_df.columns)
    ) == [(None, None), ("a", "x")]


@pytest.mark.parametrize("words, most", [(1, 5000), (sifting.FILTER_WORDS, 520)])
def test_bloom_filter_split_preserves_rows_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sifting, "FILTER_WORDS", words)
    df = spark.range(5000).selectExpr("id", "nullif(string(id), '0') AS key")
    unmatched_df, candidates_df = sifting.split_by_bloom_filter(
        df, [(["key"], df.filter("id % 10 = 0").select("key"))]
    )
    assert collect_sorted(unmatched_df.union(candidates_df)) == collect_sorted(df)
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty() and candidates_df.count() <= most
    )


def test_running_sums_carry_across_buckets(spark):
    amounts = [None if n % 7 == 0 else n for n in range(60)]
    values = [(key, n, amount) for key in "ab" for n, amount in enumerate(amounts)]
    df = make_df(spark, values, "k string, n int, x int")
    result_df = add_running_sums(df, ["k"], expr("n DIV 8"), ["n"], {"total": "x"})
    totals = list(accumulate(amount or 0 for amount in amounts))
    assert collect_sorted(result_df, "k", "n", "total") == [
        (key, n, total) for key in "ab" for n, total in enumerate(totals)
    ]


def test_global_row_numbers_are_consecutive_across_range_partitions(strained):
    df = strained.range(20_000).selectExpr("xxhash64(id) AS value")
    numbered_rows = collect_sorted(
        add_global_row_number(df, [desc("value")], "line"), "value", "line"
    )
    assert [row_number for _, row_number in numbered_rows] == list(range(20_000, 0, -1))


def test_explode_range_crosses_block_boundaries(spark):
    exploded_df = explode_range(make_df(spark, [(1,), (20_001,)], "n int"), "n", "i")
    assert collect_sorted(exploded_df) == [(1, 1)] + [
        (20_001, i) for i in range(1, 20_002)
    ]


def test_exact_percentiles_do_not_interpolate(spark):
    values = [("k", None, 99), ("k", 1, 5), ("k", 70_000, 4), ("k", 10**9, 1)]
    histogram_df = make_df(spark, values, "k string, v long, n long")
    percentiles_df = exact_percentiles(
        histogram_df, ["k"], "v", "n", {"p50": 50, "p51": 51, "p90": 90, "p91": 91}
    )
    assert collect_sorted(percentiles_df) == [("k", 1, 70_000, 70_000, 10**9)]


@pytest.mark.parametrize("tile_size", [1, 4, 256])
def test_overlap_counts_are_independent_of_tile_size(spark, tile_size):
    rng = random.Random(1)
    owners_by_item = [
        range(30),
        range(30),
        [3],
        *[sorted(rng.sample(range(30), 5)) for _ in range(20)],
    ]
    values = [
        (owner, item) for item, owners in enumerate(owners_by_item) for owner in owners
    ]
    df = make_df(spark, values, "owner int, item int")
    expected = Counter(
        pair for owners in owners_by_item for pair in combinations(owners, 2)
    )
    overlaps_df = count_set_overlaps(df, "owner", "item", tile_size)
    assert collect_sorted(overlaps_df) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_job_is_skipped_when_dependency_fails(spark):
    started = []

    def job(item):
        started.append(item)
        return 1 / item

    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, job, [0, 1, 2], after=lambda item: [0] if item == 2 else []
        )
    assert sorted(started) == [0, 1]


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = map_concurrently(
            spark, lambda purpose: create_scratch_folder(spark, purpose), ["one", "two"]
        )
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()


def test_scratch_folder_uses_checkpoint_dir_or_temp_dir(spark):
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert create_scratch_folder(spark, "test").path.startswith(base_dir)
