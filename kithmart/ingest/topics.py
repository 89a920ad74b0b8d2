"""Drain topics into the raw layer.

Consumer offsets are stored per topic and partition in a warehouse table, so they are backed up and restored together
with the events they cover. A drain fetches the backlog past those offsets from the broker and processes it in bounded
steps. Each step reads all its topics at once, writes their events and then commits their offsets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from kithmart.functions.measures import totals
from kithmart.ingest.batches import (
    read_recent_ledger_entries,
    commit_batches,
    write_batches,
)
from kithmart.ingest.parsing import route_messages
from kithmart.session import scratch_scope
from kithmart.sources.brokers import LogOffsets, Broker, OffsetRange
from kithmart.streaming.runner import run_every
from kithmart.warehouse.catalog import Warehouse, validate_identifier
from kithmart.warehouse.tables import RAW_BATCHES, RAW_EVENTS, TOPIC_PROGRESS

DEFAULT_CONSUMER = "raw_loader"
MESSAGES_PER_CORE = 500_000


def drain_topics(
    warehouse: Warehouse,
    broker: Broker,
    topics: Sequence[str] | None = None,
    batch_size: int | None = None,
    consumer: str = DEFAULT_CONSUMER,
    batches_per_write: int = 1,
    after_write: Callable[[list[OffsetRange]], object] = lambda offset_ranges: None,
) -> None:
    """Land events from ``topics`` (all broker topics by default), resuming from ``consumer``'s committed offsets.

    Each topic lands in its own raw batches, so topics can be drained in any grouping or order, or concurrently. A
    batch holds at most ``batch_size`` messages from one topic; the default scales with the cluster. Several small
    batches can share a write. ``after_write`` is called with each write's offset ranges before they are committed.
    """
    batch_size = (
        batch_size
        or MESSAGES_PER_CORE * warehouse.spark.sparkContext.defaultParallelism
    )
    topics = broker.topics() if topics is None else list(dict.fromkeys(topics))
    start_offsets, batch_counts = _read_committed_progress(
        warehouse, validate_identifier(consumer), topics
    )
    for step, offset_ranges in enumerate(
        plan_writes(
            broker.backlog(topics, start_offsets), batch_size * batches_per_write
        )
    ):
        batch_numbers = {
            offset_range.topic: batch_counts.get(offset_range.topic, 0) + step
            for offset_range in offset_ranges
        }
        batch_ids = {
            topic: f"topics_{consumer}_{_short_hash(topic)}-{batch_no}"
            for topic, batch_no in batch_numbers.items()
        }
        with scratch_scope(), warehouse.turn("landing"):
            messages = broker.read(offset_ranges, batch_size).withColumn(
                "batch_id", _lookup_by_topic(batch_ids)
            )
            write_batches(warehouse, route_messages(messages), batch_ids.values())
            after_write(offset_ranges)
            progress = messages.groupBy(
                "batch_id", "topic", "read_id", "partition_no"
            ).agg(
                expr("count(*) AS messages"),
                expr("max(offset_no) + 1 AS next_offset"),
                expr("struct(max(log), max(position) + 1) AS bookmark"),
            )
            progress = progress.withColumns(
                {"consumer": lit(consumer), "batch_no": _lookup_by_topic(batch_numbers)}
            )
            # Write one file per topic so that each topic's progress is committed atomically.
            commit_batches(
                warehouse, TOPIC_PROGRESS, progress.coalesce(1), batch_ids.values()
            )


def start_topic_stream(
    warehouse: Warehouse,
    broker: Broker,
    every: str,
    topics: Sequence[str] | None = None,
    consumer: str = DEFAULT_CONSUMER,
    **options,
) -> StreamingQuery:
    """Run ``drain_topics`` at an interval such as ``"2 minutes"``."""
    drain = partial(
        drain_topics, warehouse, broker, topics, consumer=consumer, **options
    )
    return run_every(
        warehouse, f"topics_{consumer}_{_short_hash(repr(topics))}", drain, every
    )


def plan_writes(backlog: Iterable[OffsetRange], limit: int) -> list[list[OffsetRange]]:
    """Split the backlog into writes, each covering up to the next ``limit`` offsets of every topic."""
    writes: list[list[OffsetRange]] = []
    planned_counts: dict[str, int] = {}
    for offset_range in sorted(backlog):
        start = offset_range.first
        while start < offset_range.end:
            step, used = divmod(planned_counts.get(offset_range.topic, 0), limit)
            end = min(offset_range.end, start + limit - used)
            if step == len(writes):
                writes.append([])
            writes[step].append(offset_range._replace(first=start, end=end))
            planned_counts[offset_range.topic], start = (
                step * limit + used + end - start,
                end,
            )
    return writes


def get_topic_progress(
    warehouse: Warehouse, consumer: str = DEFAULT_CONSUMER
) -> DataFrame:
    """Return the consumed, landed and skipped message counts and the next offset for each topic partition."""
    consumed = (
        warehouse.read(TOPIC_PROGRESS)
        .filter(_is_consumer_batch(consumer))
        .groupBy("topic", "partition_no")
    )
    consumed = consumed.agg(
        expr("sum(messages) AS messages"), expr("max(next_offset) AS next_offset")
    )
    landed = warehouse.read(RAW_EVENTS).filter(_is_consumer_batch(consumer))
    landed = landed.groupBy(
        expr("delivery.origin AS topic"), expr("delivery.partition_no AS partition_no")
    ).count()
    return consumed.join(landed, ["topic", "partition_no"], "left").selectExpr(
        "topic",
        "partition_no",
        "messages",
        "coalesce(count, 0) AS landed",
        "messages - coalesce(count, 0) AS skipped",
        "next_offset",
    )


def get_topic_batch_stats(
    warehouse: Warehouse, consumer: str = DEFAULT_CONSUMER
) -> DataFrame:
    """Return the topic, consumed and landed message counts, and largest read size of each batch not yet rolled up."""
    reads = read_recent_ledger_entries(warehouse, TOPIC_PROGRESS).filter(
        _is_consumer_batch(consumer)
    )
    writes = (
        reads.groupBy("batch_id", "topic", "read_id")
        .agg(*totals("messages"))
        .groupBy("batch_id", "topic")
    )
    writes = writes.agg(*totals("messages"), F.max("messages").alias("largest_batch"))
    landed = (
        warehouse.read(RAW_BATCHES)
        .filter(_is_consumer_batch(consumer))
        .groupBy("batch_id")
    )
    return writes.join(
        landed.agg(expr("count(*) AS landed")), "batch_id", "left"
    ).fillna(0)


def _read_committed_progress(
    warehouse: Warehouse, consumer: str, topics: list[str]
) -> tuple[LogOffsets, dict[str, int]]:
    """Return the resume offset per log and the batch count per topic. Collects one row per topic partition."""
    if not warehouse.has_files(TOPIC_PROGRESS):
        return {}, {}
    progress = warehouse.read(TOPIC_PROGRESS).filter(
        (col("consumer") == consumer) & col("topic").isin(topics)
    )
    latest = progress.groupBy("topic", "partition_no").agg(
        F.max(struct("batch_no", "bookmark")).alias("last")
    )
    rows = sorted(latest.select("last.*", "topic").collect())
    offsets = {(row.topic, row.bookmark.log): row.bookmark.position for row in rows}
    return offsets, {row.topic: row.batch_no + 1 for row in rows}


def _lookup_by_topic(values_by_topic: dict[str, object]) -> Column:
    return create_map(*map(lit, chain.from_iterable(values_by_topic.items())))[
        col("topic")
    ]


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _is_consumer_batch(consumer: str) -> Column:
    return col("batch_id").rlike(
        f"^topics_{validate_identifier(consumer)}_[0-9a-f]{{16}}-"
    )
