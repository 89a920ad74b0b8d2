"""Approximate aggregations using bounded-size sketches, which can be merged without rescanning the events."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from kithmart.analytics.facts import get_post_responses
from kithmart.entities import Layer
from kithmart.functions.measures import totals
from kithmart.functions.times import DayRange, month_key, seconds_between, week_start
from kithmart.marts.activity import ACTIVE_WINDOWS, MAX_WINDOW_DAYS
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize
from kithmart.warehouse.catalog import (
    Warehouse,
    partition_filter_sql,
    collect_partitions,
)
from kithmart.warehouse.tables import Table

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Number of input partitions whose frequent-item sketches are merged in each group.
MERGE_FAN_IN = 256

DAILY_USER_SKETCHES = Table(
    "data_mart",
    "daily_user_sketches",
    {"dt": "date", "users": "binary", "month_key": "int"},
    key=("dt",),
    partitioned_by=("month_key",),
)


def hll_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(xxhash64(column), HLL_BITS)


def upsert_daily_sketches(warehouse: Warehouse, actions: DataFrame) -> None:
    """Merge actions into one stored HyperLogLog sketch of active users per day. The operation is idempotent."""
    new_sketches = actions.groupBy(to_date("created_at").alias("dt")).agg(
        hll_sketch("user_id").alias("users")
    )
    new_sketches = new_sketches.withColumn("month_key", month_key("dt"))
    if not warehouse.has_files(DAILY_USER_SKETCHES):
        warehouse.append(DAILY_USER_SKETCHES, new_sketches)
        return
    new_sketches = materialize(new_sketches)
    affected_partitions = collect_partitions(DAILY_USER_SKETCHES, new_sketches)
    existing_sketches = warehouse.read(DAILY_USER_SKETCHES).filter(
        partition_filter_sql(DAILY_USER_SKETCHES, affected_partitions)
    )
    merged_sketches = (
        existing_sketches.unionByName(new_sketches)
        .groupBy("dt", "month_key")
        .agg(hll_union_agg("users").alias("users"))
    )
    warehouse.rewrite(DAILY_USER_SKETCHES, merged_sketches, affected_partitions)


def estimate_active_users(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day, using only the stored sketches."""
    sketches = warehouse.read(DAILY_USER_SKETCHES).filter(
        days.reaching_back(MAX_WINDOW_DAYS - 1).holds_day("dt")
    )
    exploded_sketches = sketches.selectExpr(
        "users", f"posexplode(sequence(dt, dt + {MAX_WINDOW_DAYS - 1})) AS (age, dt)"
    )
    estimate_exprs = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {window_days}, users, NULL), true)) AS {name}"
        )
        for name, window_days in ACTIVE_WINDOWS.items()
    ]
    daily_estimates = (
        exploded_sketches.filter(days.holds_day("dt"))
        .repartition("dt")
        .groupBy("dt")
        .agg(*estimate_exprs)
    )
    return days.calendar(warehouse.spark).join(daily_estimates, "dt", "left").fillna(0)


def estimate_author_audiences(posts: DataFrame, response_layer: Layer) -> DataFrame:
    """Count the responses to each author's posts and estimate the number of distinct responders."""
    authors = posts.selectExpr("post_id", "user_id AS author_id")
    responses = join_dimension(
        get_post_responses(response_layer).filter("user_id IS NOT NULL"),
        authors,
        "post_id",
    )
    return responses.groupBy("author_id").agg(
        expr("count(*) AS responses"),
        hll_sketch_estimate(hll_sketch("user_id")).alias("audience"),
    )


def estimate_arrival_lags(raw_layer: Layer) -> DataFrame:
    """Estimate percentiles of the lag in seconds from event time to load time, per entity and load week."""
    lags = union_all(
        df.filter(f"{entity.time_field} IS NOT NULL").select(
            lit(entity.name).alias("entity_type"),
            week_start("loaded_at").alias("load_week"),
            seconds_between(entity.time_field, "loaded_at").cast("double").alias("lag"),
        )
        for entity, df in raw_layer.items()
    )
    percentiles = (50, 95, 99)
    quantiles_col = percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    weekly_stats = lags.groupBy("entity_type", "load_week").agg(
        expr("count(*) AS events"), quantiles_col.alias("lags")
    )
    return weekly_stats.selectExpr(
        "*",
        *[f"lags[{i}] AS p{percentile}_s" for i, percentile in enumerate(percentiles)],
    ).drop("lags")


def find_heavy_hitters(reactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all targets with at least ``min_share`` of the reactions, and none with less than half that, in one pass.

    An approximate top-k is computed for each group of partitions, and the partial counts are summed. A sketch with m
    counters has an error below 3.5 / m of its rows, and a target outside the top k has at most 1 / k of them. The
    combined error is under a quarter of ``min_share``, so a threshold of ``0.75 * min_share`` separates the two cases.
    """
    # The length prefix keeps the composite key unambiguous, whatever characters its parts contain.
    items = reactions.dropna(subset=["target_type", "target_id"]).selectExpr(
        "concat(length(target_type), ':', target_type, target_id) AS item",
        f"spark_partition_id() DIV {MERGE_FAN_IN} AS merge_group",
    )
    top_k_expr = expr(
        f"approx_top_k(item, {math.ceil(8 / min_share)}, {math.ceil(32 / min_share)}) AS frequent"
    )
    partial_top_k = materialize(
        items.groupBy("merge_group").agg(top_k_expr, expr("count(*) AS total"))
    )
    (total_reactions,) = partial_top_k.agg(*totals("total")).first()
    return (
        partial_top_k.selectExpr("inline(frequent)")
        .groupBy("item")
        .agg(F.sum("count").alias("reactions"))
        .filter(col("reactions") >= 0.75 * min_share * total_reactions)
        .selectExpr(
            "reactions",
            "int(split_part(item, ':', 1)) AS cut",
            "substr(item, instr(item, ':') + 1) AS pair",
        )
        .selectExpr(
            "left(pair, cut) AS target_type",
            "substr(pair, cut + 1) AS target_id",
            "reactions",
        )
    )
