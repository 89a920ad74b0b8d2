"""Ingestion jobs over the tables in ``data_dir``. Each job runs in a temporary warehouse and returns its result."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithmart.functions.measures import totals
from kithmart.functions.times import DateLike, is_before_day, time_range_predicates
from kithmart.ingest.parsing import parse_events, route_messages, split_files
from kithmart.ingest.topics import (
    MESSAGES_PER_CORE,
    drain_topics,
    get_topic_batch_stats,
)
from kithmart.operators.combine import values_to_df, join_dimension, union_all
from kithmart.operators.lineage import materialize, ensure_min_partitions
from kithmart.periods import ARCHIVED_UNTIL, SECOND_TRANSPORT_WEEK
from kithmart.session import create_scratch_folder
from kithmart.sources.brokers import FolderBroker
from kithmart.sources.buckets import get_latest_object_states, read_bucket
from kithmart.sources.connections import build_store_from_settings
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import (
    MESSAGE_POSITION_EXPRS,
    PROCESSED_OBJECTS,
    RAW_EVENTS,
    TOPIC_PROGRESS,
)

log = logging.getLogger(__name__)

# (topics, batch size) per drain: each high-volume topic alone, the low-volume ones together, then any remaining.
TOPIC_SCHEDULE = (
    (["likes"], 2000),
    (["comments"], 2000),
    (["reactions"], 2000),
    (["posts"], 2000),
    (
        ["users", "friends", "communities", "group_members", "media", "pinned_posts"],
        1000,
    ),
    (None, 1000),
)


def ingest_topics_to_raw(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Drain the recorded topics and return the raw events with their topic, partition and offset."""
    warehouse = Warehouse.temporary(spark)
    broker = FolderBroker.temporary(spark)
    broker.replay(SourceTables(spark, data_dir).messages())
    drain_topics(warehouse, broker, batch_size=batch_size)
    return warehouse.read(RAW_EVENTS).selectExpr(
        *MESSAGE_POSITION_EXPRS, "entity_type", "event_json"
    )


def drain_topics_separately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drains in ``TOPIC_SCHEDULE`` with a single consumer and return message counts per drain and topic."""
    warehouse = Warehouse.temporary(spark)
    broker = FolderBroker.temporary(spark)
    broker.replay(SourceTables(spark, data_dir).messages())
    broker_topics = broker.topics()
    topic_dfs = []
    progress_snapshots = []
    for drain_no, (topics, batch_size) in enumerate(TOPIC_SCHEDULE, start=1):
        batches_per_write = (
            MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism // batch_size
        )
        drain_topics(
            warehouse, broker, topics, batch_size, batches_per_write=batches_per_write
        )
        drain_no_expr = f"{drain_no} AS drain_no"
        drained_topics = [
            topic for topic in topics or broker_topics if topic in broker_topics
        ]
        topic_dfs.append(
            values_to_df(spark, "topic", drained_topics).selectExpr("*", drain_no_expr)
        )
        progress_snapshots.append(
            materialize(
                warehouse.read(TOPIC_PROGRESS).selectExpr("batch_id", drain_no_expr)
            )
        )
    drain_by_batch = (
        union_all(progress_snapshots)
        .groupBy("batch_id")
        .agg(F.min("drain_no").alias("drain_no"))
    )
    return (
        union_all(
            [
                get_topic_batch_stats(warehouse).join(drain_by_batch, "batch_id"),
                *topic_dfs,
            ]
        )
        .groupBy("drain_no", "topic")
        .agg(
            *totals("messages", "landed"),
            expr("coalesce(max(largest_batch), 0) AS largest_batch"),
        )
    )


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by topic and entity type, to reveal producers that publish to the wrong topic."""
    events = route_messages(
        ensure_min_partitions(SourceTables(spark, data_dir).messages())
    )
    return events.groupBy("topic", "entity_type").agg(
        expr("count(*) AS events"), expr("max(sent_at) AS last_sent_at")
    )


def parse_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic event into a typed row. For invalid events, ``bad_field`` names the first invalid field."""
    events = parse_events(
        route_messages(ensure_min_partitions(SourceTables(spark, data_dir).messages()))
    )
    return events.selectExpr(
        *("topic", "partition_no", "offset_no", "entity_type", "bad_field"),
        *(
            "user_id",
            "friend_id",
            "community_id",
            "post_id",
            "comment_id",
            "media_id",
            "like_id",
            "reaction_id",
        ),
        *(
            "name",
            "title",
            "text",
            "media_type",
            "url",
            "attached_to_post",
            "target_type",
            "target_id",
            "reaction",
        ),
        "coalesce(created_at, joined_at) AS event_time",
    )


def split_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON value in the bucket's files. Ingestion skips those with a null ``entity_type``."""
    files = split_files(
        get_latest_object_states(SourceTables(spark, data_dir).object_states())
    )
    items = files.selectExpr(
        "object_key", "posexplode_outer(items) AS (position, item)"
    ).filter("position IS NOT NULL")
    return items.selectExpr(
        "object_key", "CAST(position AS bigint) AS position", "item.*"
    )
