"""Message broker backends: a Kafka cluster, or a directory that emulates one.

Both accept messages with ``topic``, ``raw_id`` and a binary ``payload``, and store each topic in numbered append-only
logs. They report a consumer's backlog as offset ranges and can read ranges from multiple topics in one scan. A read
returns the ``MESSAGE_SCHEMA`` columns, each message's ``log`` and ``position``, and a ``read_id`` shared by at most
``batch_size`` messages of a topic.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from operator import attrgetter, or_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from kithmart.entities import TOPICS
from kithmart.functions.times import as_utc, utc_now
from kithmart.operators.lineage import materialize
from kithmart.session import create_scratch_folder
from kithmart.sources.files import Folder
from kithmart.sources.tables import MESSAGE_SCHEMA

SEGMENT_SCHEMA = f"{MESSAGE_SCHEMA}, log bigint, position bigint"
SEGMENT_SIZE = 50_000
# Messages per Parquet row group in a segment. Only row groups that overlap an offset range are read.
FETCH_SIZE = 1000
# The directory name that Spark uses for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps (topic, log) to the next position to consume.
LogOffsets = Mapping[tuple[str, int], int]


class OffsetRange(NamedTuple):
    """The half-open range of positions ``[first, end)`` in one log, and the segment that contains it, if any."""

    topic: str
    log: int
    first: int
    end: int
    segment: str | None = None


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker, where logs are partitions and positions are offsets.

    Requires Spark's Kafka connector; ``options`` are passed through to it.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def topics(self) -> list[str]:
        return list(TOPICS)

    def backlog(
        self, topics: Sequence[str], committed_offsets: LogOffsets
    ) -> list[OffsetRange]:
        ranges = [
            r._replace(first=committed_offsets.get((r.topic, r.log), r.first))
            for r in self.extents(topics)
        ]
        return [r for r in ranges if r.first < r.end]

    def extents(self, topics: Sequence[str]) -> list[OffsetRange]:
        """Return each partition's current offset range, which only the connector's underlying Kafka client exposes."""
        kafka = self.spark._jvm.org.apache.kafka
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self._connection.items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(properties, deserializer, deserializer)
        ) as consumer:
            partition_infos = [
                info for topic in topics for info in consumer.partitionsFor(topic)
            ]
            partitions = [
                kafka.common.TopicPartition(info.topic(), info.partition())
                for info in partition_infos
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            return [
                OffsetRange(
                    tp.topic(), tp.partition(), start_offsets[tp], end_offsets[tp]
                )
                for tp in partitions
            ]

    def read(self, ranges: Sequence[OffsetRange], batch_size: int) -> DataFrame:
        """Read and materialize the messages, since Kafka cannot re-read offsets without refetching their payloads."""
        # minPartitions lets several tasks share one high-volume partition.
        split_options = {
            "maxRecordsPerPartition": batch_size,
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        records = (
            self.spark.read.format("kafka")
            .options(
                **build_kafka_offset_options(ranges),
                **split_options,
                **self._connection,
            )
            .load()
        )
        metadata_exprs = (
            "partition_no AS log",
            "offset_no AS position",
            "string(spark_partition_id()) AS read_id",
        )
        return materialize(from_kafka_records(records).selectExpr("*", *metadata_exprs))

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection
        ).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


@dataclass(frozen=True)
class FolderBroker:
    """A directory-backed broker that writes each published batch as a new log, with Parquet segments per topic.

    A message's position is its order within the batch, so consumer progress does not depend on recorded offsets
    increasing across batches. Concurrent publishers are not supported.
    """

    spark: SparkSession
    path: str
    segment_size: int = SEGMENT_SIZE

    @classmethod
    def temporary(cls, spark: SparkSession) -> FolderBroker:
        return cls(spark, create_scratch_folder(spark, "topics").path)

    def topics(self) -> list[str]:
        return sorted({topic for topic, _ in self._logs()})

    def backlog(
        self, topics: Sequence[str], committed_offsets: LogOffsets
    ) -> list[OffsetRange]:
        """Return one range per segment. Logs are consumed in order, so those before a topic's last commit are skipped."""
        current_logs = {topic: 0 for topic in topics} | dict(sorted(committed_offsets))
        all_logs = self._logs()
        logs = {
            (topic, log): all_logs[topic, log]
            for topic, log in all_logs
            if topic in topics and log >= current_logs[topic]
        }
        if not logs:
            return []
        segments = self._segments(logs.values()).groupBy(
            "topic", "log", "_metadata.file_name"
        )
        ranges = [
            OffsetRange(
                topic,
                log,
                max(first, committed_offsets.get((topic, log), 0)),
                last + 1,
                f"{logs[topic, log]}/{name}",
            )
            for topic, log, name, first, last in segments.agg(
                F.min("position"), F.max("position")
            ).collect()
        ]
        return [r for r in ranges if r.first < r.end]

    def read(self, ranges: Sequence[OffsetRange], batch_size: int) -> DataFrame:
        """Read the messages in the given offset ranges, which must be contiguous within each topic."""
        predicates, start_exprs = [], []
        for first, last in _first_and_last_range_by_topic(ranges):
            lower_bound = (
                f"log > {first.log} OR log = {first.log} AND position >= {first.first}L"
            )
            upper_bound = (
                f"log < {last.log} OR log = {last.log} AND position < {last.end}L"
            )
            matches_topic = col("topic") == first.topic
            predicates.append(
                matches_topic & expr(f"({lower_bound}) AND ({upper_bound})")
            )
            start_exprs.append(
                when(matches_topic, first.first % batch_size - batch_size)
            )
        messages = self._segments(r.segment for r in ranges).filter(
            reduce(or_, predicates)
        )
        read_id = expr(f"log || ':' || ((position - start) DIV {batch_size})")
        return (
            messages.withColumn("start", coalesce(*start_exprs))
            .withColumn("read_id", read_id)
            .drop("start")
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages to a new partition in each topic, using ``raw_id`` as the offset."""
        metadata_columns = {
            "partition_no": lit(time.time_ns()),
            "offset_no": col("raw_id"),
            "sent_at": utc_now(),
        }
        self.replay(messages.withColumns(metadata_columns))

    def replay(self, messages: DataFrame) -> None:
        """Atomically append recorded messages, preserving their original offsets and timestamps."""
        folder = Folder(self.spark, self.path)
        staging_name = f"_{uuid.uuid4().hex}"
        log = 1 + max(map(int, folder.glob("[0-9]*")), default=0)
        sorted_df = messages.selectExpr(
            "topic", "partition_no", "offset_no", "sent_at", "payload", "topic AS name"
        )
        sorted_df = sorted_df.sortWithinPartitions("name", "partition_no", "offset_no")
        positioned_df = sorted_df.selectExpr(
            "*", f"{log}L AS log", "monotonically_increasing_id() AS position"
        )
        write_options = {
            "maxRecordsPerFile": self.segment_size,
            "parquet.block.row.count.limit": FETCH_SIZE,
        }
        writer = positioned_df.sortWithinPartitions("name", "position").write.options(
            **write_options
        )
        writer.partitionBy("name").parquet((folder / staging_name).path)
        folder.rename(staging_name, str(log))

    def messages(self) -> DataFrame:
        return self._segments(self._logs().values()).drop("log", "position")

    def _segments(self, paths) -> DataFrame:
        return self.spark.read.schema(SEGMENT_SCHEMA).parquet(*paths)

    def _logs(self) -> dict[tuple[str, int], str]:
        """Return the directory path for each (topic, log) pair."""
        log_paths = {}
        for path in Folder(self.spark, self.path).glob("[0-9]*/name=*"):
            log, _, name = path.partition("/name=")
            log_paths[
                "" if name == HIVE_DEFAULT_PARTITION else unquote(name), int(log)
            ] = f"{self.path}/{path}"
        return log_paths


Broker = KafkaBroker | FolderBroker


def build_kafka_offset_options(ranges: Sequence[OffsetRange]) -> dict[str, str]:
    """Build Kafka connector options to read exactly these offset ranges. Expects at most one range per partition."""
    start_offsets, end_offsets = {}, {}
    for offset_range in ranges:
        start_offsets.setdefault(offset_range.topic, {})[
            offset_range.log
        ] = offset_range.first
        end_offsets.setdefault(offset_range.topic, {})[
            offset_range.log
        ] = offset_range.end
    assignment = {
        topic: list(partitions) for topic, partitions in start_offsets.items()
    }
    return {
        "assign": json.dumps(assignment),
        "startingOffsets": json.dumps(start_offsets),
        "endingOffsets": json.dumps(end_offsets),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        as_utc("timestamp").alias("sent_at"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records, which the producer distributes evenly across a topic's partitions."""
    return messages.selectExpr("topic", "payload AS value")


def _first_and_last_range_by_topic(
    ranges: Sequence[OffsetRange],
) -> Iterator[tuple[OffsetRange, OffsetRange]]:
    for _, group in groupby(sorted(ranges), attrgetter("topic")):
        topic_ranges = list(group)
        yield topic_ranges[0], topic_ranges[-1]
