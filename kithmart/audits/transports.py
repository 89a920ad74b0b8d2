"""Profile producer payloads and reconcile delivery across the topic and bucket transports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithmart.audits.landed import key_columns_sql
from kithmart.entities import ENTITIES
from kithmart.functions.events import json_kind, variant_field_sql, strict_string_sql
from kithmart.functions.measures import totals
from kithmart.ingest.outbound import FILE_ENTITIES
from kithmart.ingest.parsing import route_file_items, route_messages, split_files
from kithmart.operators.combine import union_all
from kithmart.operators.lineage import materialize
from kithmart.operators.ranking import first_per_key
from kithmart.sources.buckets import get_latest_object_states


def reconcile_transports(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Count each key's occurrences in the topics and in the bucket, for entities sent over both transports."""
    topic_events = route_messages(messages).selectExpr(
        "entity_type", "value", "true AS by_topic"
    )
    file_events = route_file_items(split_files(files))
    file_events = file_events.selectExpr(
        "entity_type", "parse_json(event_json) AS value", "false AS by_topic"
    )
    key_exprs = {
        entity.name: key_columns_sql(
            *[
                strict_string_sql(variant_field_sql("value", name))
                for name in entity.key
            ]
        )
        for entity in FILE_ENTITIES
    }
    key_cases = " ".join(
        f"WHEN '{name}' THEN array(struct({', '.join(exprs)}))"
        for name, exprs in key_exprs.items()
    )
    return (
        topic_events.unionByName(file_events)
        .selectExpr(
            "entity_type", "by_topic", f"inline(CASE entity_type {key_cases} END)"
        )
        .dropna()
        .groupBy("entity_type", "key_1", "key_2")
        .agg(
            expr("count_if(by_topic) AS topic_copies"),
            expr("count_if(NOT by_topic) AS bucket_copies"),
        )
        .selectExpr(
            "*",
            """CASE WHEN bucket_copies = 0 THEN 'topic_only' WHEN topic_copies = 0 THEN 'bucket_only'
                ELSE 'both' END AS found_in""",
        )
    )


def find_events_lost_to_rewrites(object_states: DataFrame) -> DataFrame:
    """Count, per file and entity type, the events in the latest version that the first readable version lacked.

    The ledger tracks files by object key only, so these events are missed when a file is ingested before its rewrite.
    """
    parsed_states = materialize(split_files(object_states.distinct()))
    ingested_states = first_per_key(
        parsed_states.filter("array_size(items) > 0"), ["object_key"], ["modified_at"]
    )
    canonical_json = "to_json(parse_json(event_json)) AS event_json"
    deltas = union_all(
        route_file_items(files).selectExpr(
            "object_key", "entity_type", canonical_json, f"{sign} AS copies"
        )
        for files, sign in (
            (get_latest_object_states(parsed_states), 1),
            (ingested_states, -1),
        )
    )
    added_events = (
        deltas.groupBy("object_key", "entity_type", "event_json")
        .agg(*totals("copies"))
        .filter("copies > 0")
    )
    return added_events.groupBy("object_key", "entity_type").agg(
        F.sum("copies").alias("lost_events")
    )


def profile_event_fields(messages: DataFrame) -> DataFrame:
    """Profile each event type's top-level fields: JSON types, counts, first and last seen, and whether declared."""
    fields = route_messages(messages).selectExpr(
        "entity_type",
        "sent_at",
        "explode(CAST(value AS map<string, variant>)) AS (field_name, field_value)",
    )
    declared_cases = " ".join(
        f"WHEN '{entity.name}' THEN field_name IN {entity.fields}"
        for entity in ENTITIES
    )
    return (
        fields.filter("field_name <> 'type'")
        .groupBy(
            "entity_type", "field_name", json_kind("field_value").alias("json_kind")
        )
        .agg(
            expr("count(*) AS events"),
            expr("min(sent_at) AS first_sent_at"),
            expr("max(sent_at) AS last_sent_at"),
        )
        .selectExpr("*", f"CASE entity_type {declared_cases} END AS declared")
    )
