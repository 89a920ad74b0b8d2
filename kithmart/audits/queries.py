"""Entry points that run the data quality reports on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithmart.audits.landed import (
    count_foreign_key_violations,
    find_conflicting_keys,
    find_missing_targets,
    find_time_order_violations,
)
from kithmart.audits.transports import (
    find_events_lost_to_rewrites,
    profile_event_fields,
    reconcile_transports,
)
from kithmart.entities import ACTIVITY, COMMENT, LIKE, POST, REACTION, USER
from kithmart.operators.lineage import ensure_min_partitions
from kithmart.sources.buckets import get_latest_object_states
from kithmart.sources.tables import SourceTables


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of the twelve foreign keys in the landed rows."""
    return count_foreign_key_violations(SourceTables(spark, data_dir).landed_layer())


def dangling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing posts and comments that are referenced by likes or reactions."""
    return find_missing_targets(
        SourceTables(spark, data_dir).landed_layer(LIKE, REACTION, POST, COMMENT)
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event keys that arrived with conflicting payloads."""
    return find_conflicting_keys(SourceTables(spark, data_dir).landed_layer())


def time_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events dated before the records they reference, which indicates clock skew."""
    return find_time_order_violations(
        SourceTables(spark, data_dir).kept_layer(USER, *ACTIVITY)
    )


def transport_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each community, membership, media item and pin arrived via the topics, the bucket or both."""
    tables = SourceTables(spark, data_dir)
    return reconcile_transports(
        ensure_min_partitions(tables.messages()),
        get_latest_object_states(tables.object_states()),
    )


def rewritten_file_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that producers added to already ingested files and that must be resent."""
    return find_events_lost_to_rewrites(SourceTables(spark, data_dir).object_states())


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of topic events to detect new and mistyped fields."""
    return profile_event_fields(
        ensure_min_partitions(SourceTables(spark, data_dir).messages())
    )
