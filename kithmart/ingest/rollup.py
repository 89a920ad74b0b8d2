"""Compact the raw layer's loaded batches into one partition per day and entity.

A batch needs its own partition only until it is loaded. A roll-up appends loaded batches to the daily partitions, then
rewrites the batch table without them. That table swap is the only point at which rows move, so a failure before or
after it neither loses nor duplicates data. The ledgers are compacted too, so neither the catalog nor any job's file
listing grows with the total number of batches ever landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kithmart.functions.measures import totals
from kithmart.ingest.batches import read_recent_ledger_entries
from kithmart.operators.combine import join_dimension, union_all
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.maintenance import read_matching_partitions
from kithmart.warehouse.tables import (
    LOADED_BATCHES,
    LOADED_RUNS,
    PROCESSED_OBJECTS,
    RAW_BATCHES,
    RAW_DAYS,
    ROLLED_EVENTS,
    ROLLED_UP_MARKER,
    TOPIC_PROGRESS,
    Table,
)

LOAD_DATE = "to_date(coalesce(loaded_at, TIMESTAMP_NTZ '1970-01-01')) AS load_date"


def roll_up_batches(warehouse: Warehouse) -> list[str]:
    """Roll up the batches loaded by completed runs and return the IDs of the non-empty ones.

    Rows keep their batch, origin and arrival order, and daily partitions with no new rows are untouched. Ingestion and
    loads are blocked while this runs.
    """
    with warehouse.turn("load"), warehouse.turn("landing"):
        loaded_batches = (
            warehouse.read(LOADED_BATCHES)
            .filter(f"run_no <= {warehouse.last_run(LOADED_RUNS)}")
            .select("batch_id")
        )
        raw_batches = warehouse.read(RAW_BATCHES)
        eligible_batches = (
            raw_batches.select("batch_id")
            .distinct()
            .join(loaded_batches, "batch_id", "left_semi")
        )
        if batch_ids := sorted(batch_id for (batch_id,) in eligible_batches.collect()):
            is_eligible = col("batch_id").isin(batch_ids)
            events = raw_batches.filter(is_eligible).selectExpr("*", LOAD_DATE)
            if warehouse.has_files(RAW_DAYS):
                from_interrupted_run = read_matching_partitions(
                    warehouse, RAW_DAYS, events
                ).filter(is_eligible)
                events = (
                    events
                    if from_interrupted_run.isEmpty()
                    else events.exceptAll(from_interrupted_run)
                )
            warehouse.append(
                RAW_DAYS, events.hint("rebalance", *RAW_DAYS.partitioned_by)
            )
            warehouse.rewrite(RAW_BATCHES, raw_batches.filter(~is_eligible))
        for ledger in (PROCESSED_OBJECTS, TOPIC_PROGRESS):
            _compact_ledger(warehouse, ledger, loaded_batches)
        return batch_ids


def summarize_raw_layout(warehouse: Warehouse) -> DataFrame:
    """Count ``events``, ``rolled_events`` and ``open_batches`` per ``load_date`` and ``entity_type``."""
    batch_events = warehouse.read(RAW_BATCHES).selectExpr(
        LOAD_DATE, "entity_type", "batch_id"
    )
    rolled_events = warehouse.read(ROLLED_EVENTS).select(*RAW_DAYS.partitioned_by)
    return (
        union_all([batch_events, rolled_events])
        .groupBy(*RAW_DAYS.partitioned_by)
        .agg(
            expr("count(*) AS events"),
            expr("count_if(batch_id IS NULL) AS rolled_events"),
            expr("count(DISTINCT batch_id) AS open_batches"),
        )
    )


def _compact_ledger(
    warehouse: Warehouse, ledger: Table, loaded_batches: DataFrame
) -> None:
    """Move loaded batches' entries to the rolled-up partition, aggregating topic progress per topic partition."""
    if (
        not warehouse.has_files(ledger)
        or join_dimension(
            read_recent_ledger_entries(warehouse, ledger), loaded_batches, "batch_id"
        ).isEmpty()
    ):
        return
    entries = join_dimension(
        warehouse.read(ledger),
        loaded_batches.selectExpr("*", "true AS is_loaded"),
        "batch_id",
        "left",
    )
    compacted = entries.filter("is_loaded")
    if ledger is TOPIC_PROGRESS:
        max_exprs = [
            F.max(name).alias(name) for name in ("batch_no", "next_offset", "bookmark")
        ]
        compacted = compacted.groupBy("consumer", "topic", "partition_no")
        compacted = compacted.agg(
            *totals("messages"),
            *max_exprs,
            expr("max_by(batch_id, batch_no) AS batch_id"),
        )
    entries = union_all(
        [
            entries.filter("is_loaded IS NULL"),
            compacted.withColumn("part", lit(ROLLED_UP_MARKER)),
        ]
    )
    warehouse.rewrite(ledger, entries.hint("rebalance", "part"))
