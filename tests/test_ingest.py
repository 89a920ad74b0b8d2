"""Tests for ingestion, publishing and export. The malformed payloads and files are synthetic."""

import json
import os
import re
import time
from collections import Counter
from datetime import datetime, timezone
from functools import partial

import pyarrow.parquet as pq
import pytest

from kithmart.entities import EVENT_TYPES, TOPICS
from kithmart.ingest import queries
from kithmart.ingest.topics import (
    drain_topics,
    start_topic_stream,
    plan_writes,
    get_topic_progress,
    get_topic_batch_stats,
)
from kithmart.session import run_concurrently
from kithmart.sources import buckets
from kithmart.sources.brokers import (
    FolderBroker,
    KafkaBroker,
    OffsetRange,
    from_kafka_records,
    build_kafka_offset_options,
    to_kafka_records,
)
from kithmart.sources.buckets import read_bucket
from kithmart.sources.tables import MESSAGE_SCHEMA
from kithmart.warehouse.tables import RAW_BATCHES, RAW_EVENTS, TOPIC_PROGRESS
from tests.support import (
    SimulatedCrash,
    at,
    list_data_files,
    make_df,
    read_table,
    collect_sorted,
    crash_before_write,
)

EVENT = b'{"type": "user"}'


def parse_single_json(data: bytes) -> list:
    try:
        return [json.loads(data.decode())]
    except ValueError:
        return []


def parse_json_file(content: bytes | None) -> list:
    if content is None or content.decode(errors="ignore").encode() != content:
        return []
    match parse_single_json(content):
        case [list(values)]:
            return values
        case [dict(value)]:
            return [value]
    return [value for line in content.splitlines() for value in parse_single_json(line)]


def get_event_type(value) -> str | None:
    return (
        value["type"]
        if isinstance(value, dict) and value.get("type") in EVENT_TYPES
        else None
    )


def to_event(entity, row: dict) -> dict:
    fields = {
        name: str(row[name]) if isinstance(row[name], datetime) else row[name]
        for name in entity.fields
    }
    return {"type": entity.name, **fields}


def write_files(base_dir, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


@pytest.fixture
def broker(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"), segment_size=2)
    rows = [
        ("users", 0, offset, at("10-01"), b"ping" if offset == 40 else EVENT)
        for offset in (1, 5, 6, 20, 40)
    ]
    broker.replay(
        make_df(
            spark, [*rows, ("likes", 3, 7, at("10-01"), EVENT)], MESSAGE_SCHEMA
        ).coalesce(1)
    )
    return broker


def test_topic_ingestion_preserves_event_json(spark, small_data):
    expected = {
        (message["topic"], message["partition_no"], message["offset_no"]): (
            get_event_type(value),
            value,
        )
        for message in read_table(small_data, "topic_messages")
        for value in parse_single_json(message["payload"] or b"")
        if get_event_type(value)
    }
    rows = collect_sorted(queries.ingest_topics_to_raw(spark, small_data))
    assert len(rows) == len(expected)
    assert {row[:3]: (row[3], json.loads(row[4])) for row in rows} == expected


@pytest.mark.parametrize("query, events_only", [(queries.split_payloads, False)])
def test_file_parsing_preserves_position_and_json(
    spark, small_data, query, events_only
):
    object_versions = sorted(
        read_table(small_data, "bucket_objects"),
        key=lambda version: version["modified_at"],
    )
    expected = {
        (key, position): (get_event_type(value), value)
        for key, content in {
            version["object_key"]: version["content"] for version in object_versions
        }.items()
        for position, value in enumerate(parse_json_file(content))
        if get_event_type(value) or not events_only
    }
    rows = collect_sorted(query(spark, small_data))
    assert len(rows) == len(expected)
    assert {row[:2]: (row[2], json.loads(row[3])) for row in rows} == expected


def test_per_topic_batched_drain_matches_full_drain(warehouse, broker):
    with crash_before_write(TOPIC_PROGRESS):
        drain_topics(warehouse, broker, ["likes"])
    drain_topics(warehouse, broker, ["users", "Likes", "unknown"], batch_size=2)
    assert collect_sorted(warehouse.read(TOPIC_PROGRESS), "messages") == [
        (1,),
        (2,),
        (2,),
    ]
    assert collect_sorted(get_topic_progress(warehouse)) == [("users", 0, 5, 4, 1, 41)]
    drain_topics(warehouse, broker)
    drain_topics(warehouse, broker, batch_size=2, consumer="raw", batches_per_write=5)
    for consumer in ("raw_loader", "raw"):
        assert collect_sorted(get_topic_progress(warehouse, consumer)) == [
            ("likes", 3, 1, 1, 0, 8),
            ("users", 0, 5, 4, 1, 41),
        ]
    assert collect_sorted(get_topic_batch_stats(warehouse, "raw").drop("batch_id")) == [
        ("likes", 1, 1, 1),
        ("users", 5, 2, 4),
    ]


def test_multi_topic_write_can_be_replayed_with_different_grouping(
    spark, warehouse, tmp_path
):
    def crash_after_write(offset_ranges):
        assert {offset_range.topic for offset_range in offset_ranges} == set(TOPICS)
        raise SimulatedCrash

    broker = FolderBroker(spark, str(tmp_path / "topics"))
    broker.replay(
        make_df(
            spark,
            [(topic, 0, 1, at("10-01"), EVENT) for topic in TOPICS],
            MESSAGE_SCHEMA,
        )
    )
    with pytest.raises(SimulatedCrash):
        drain_topics(warehouse, broker, after_write=crash_after_write)
    run_concurrently(
        spark,
        *[
            partial(drain_topics, warehouse, broker, topics)
            for topics in (TOPICS[:3], TOPICS[3:])
        ],
    )
    assert collect_sorted(get_topic_progress(warehouse)) == [
        (topic, 0, 1, 1, 0, 2) for topic in sorted(TOPICS)
    ]


def test_large_segments_are_split_into_bounded_batches(spark, warehouse, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    for offsets_df in (spark.range(1000, 5500, 1, 1), spark.range(0, 1000, 1, 1)):
        metadata_exprs = (
            "'likes' AS topic",
            "0L AS partition_no",
            "id AS offset_no",
            "localtimestamp() AS sent_at",
        )
        broker.replay(
            offsets_df.selectExpr(*metadata_exprs, f"X'{EVENT.hex()}' AS payload")
        )
    (segment,) = (tmp_path / "topics/1").rglob("*.parquet")
    assert pq.ParquetFile(segment).num_row_groups == 5
    drain_topics(warehouse, broker, batch_size=2000)
    assert collect_sorted(get_topic_batch_stats(warehouse), "messages") == [
        (1500,),
        (2000,),
        (2000,),
    ]
    assert collect_sorted(warehouse.read(RAW_EVENTS), "delivery.position") == [
        (offset,) for offset in range(5500)
    ]


def test_topic_stream_ingests_messages_published_after_start(spark, warehouse, broker):
    query = start_topic_stream(warehouse, broker, "1 second")
    deadline = time.monotonic() + 300
    try:
        broker.replay(
            make_df(spark, [("new", 0, 1, at("10-02"), EVENT)], MESSAGE_SCHEMA)
        )
        while len(warehouse.partitions(TOPIC_PROGRESS)) < 3:
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    assert warehouse.read(RAW_EVENTS).count() == 6


def test_kafka_reads_bounded_ranges_from_committed_offsets(spark, monkeypatch):
    available_ranges = [
        OffsetRange("likes", 0, 0, 9),
        OffsetRange("likes", 1, 4, 7),
        OffsetRange("users", 0, 0, 2),
        OffsetRange("users", 1, 0, 1),
    ]
    monkeypatch.setattr(KafkaBroker, "extents", lambda broker, topics: available_ranges)
    backlog = KafkaBroker(spark, "unused").backlog(
        ["likes", "users"], {("likes", 0): 6, ("users", 0): 2}
    )
    first_options, second_options = (
        [
            json.loads(value)
            for value in build_kafka_offset_options(offset_ranges).values()
        ]
        for offset_ranges in plan_writes(backlog, 4)
    )
    assert first_options == [
        {"likes": [0, 1], "users": [1]},
        {"likes": {"0": 6, "1": 4}, "users": {"1": 0}},
        {"likes": {"0": 9, "1": 5}, "users": {"1": 1}},
    ]
    assert second_options == [{"likes": [1]}, {"likes": {"1": 5}}, {"likes": {"1": 7}}]


def test_drain_handles_empty_and_special_character_topic_names(
    spark, warehouse, tmp_path
):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    topics = ["", "a/b %41*é"]
    broker.replay(
        make_df(
            spark,
            [(topic, 0, 1, at("10-01"), EVENT) for topic in topics],
            MESSAGE_SCHEMA,
        )
    )
    drain_topics(warehouse, broker)
    assert collect_sorted(get_topic_progress(warehouse), "topic", "landed") == [
        (topic, 1) for topic in topics
    ]


def test_schedule_drains_each_topic_once(spark, small_data):
    messages = read_table(small_data, "topic_messages")
    message_counts = Counter(message["topic"] for message in messages)
    event_counts = Counter(
        row["topic"]
        for row in messages
        for value in parse_single_json(row["payload"] or b"")
        if get_event_type(value)
    )
    high_volume_runs = {"likes": 1, "comments": 2, "reactions": 3, "posts": 4}
    expected = [
        (
            high_volume_runs.get(topic, 5),
            topic,
            message_counts[topic],
            event_counts[topic],
        )
        for topic in message_counts
    ]
    rows = collect_sorted(queries.drain_topics_separately(spark, small_data))
    assert [row[:4] for row in rows] == sorted(
        expected + [(6, topic, 0, 0) for topic in message_counts]
    )
    for _, topic, count, _, largest_batch in rows:
        assert (
            bool(count)
            <= largest_batch
            <= min(count, 2000 if topic in high_volume_runs else 1000)
        )


def test_batch_replay_is_idempotent_and_idle_run_writes_nothing(warehouse, broker):
    with crash_before_write(TOPIC_PROGRESS):
        drain_topics(warehouse, broker)
    assert warehouse.read(RAW_EVENTS).count() == 5
    drain_topics(warehouse, broker)
    files = list_data_files(warehouse, RAW_BATCHES)
    drain_topics(warehouse, broker)
    assert files and list_data_files(warehouse, RAW_BATCHES) == files
    assert collect_sorted(get_topic_progress(warehouse)) == [
        ("likes", 3, 1, 1, 0, 8),
        ("users", 0, 5, 4, 1, 41),
    ]


def test_kafka_records_map_to_messages_and_back(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(
        spark,
        [(None, EVENT, "users", 2, 9, at("10-01 12:00").replace(tzinfo=timezone.utc))],
        schema,
    )
    assert collect_sorted(from_kafka_records(records_df)) == [
        ("users", 2, 9, at("10-01 12:00"), EVENT)
    ]
    assert to_kafka_records(from_kafka_records(records_df)).first().asDict() == {
        "topic": "users",
        "value": EVENT,
    }


def test_read_bucket_respects_prefix_and_recursive_options(spark, tmp_path):
    keys = ["feed/a+b 100%.json", "feed/by hand/é.json", "other/c.json"]
    bucket = write_files(tmp_path / "my bucket", dict.fromkeys(keys, EVENT))
    assert collect_sorted(read_bucket(spark, bucket), "object_key") == [
        (key,) for key in keys
    ]
    assert collect_sorted(read_bucket(spark, bucket, "feed/"), "object_key") == [
        (key,) for key in keys[:2]
    ]
    assert collect_sorted(
        read_bucket(spark, bucket, "feed/", recursive=False), "object_key"
    ) == [(keys[0],)]
