"""Write and commit batches of events in the raw layer.

Each batch maps to one partition and is committed once it is recorded in a ledger. Landing an uncommitted batch again
overwrites its partition. A committed batch is never landed again, so it is safe to load and roll up.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kithmart.entities import Layer
from kithmart.ingest.outbound import encode_layer
from kithmart.operators.combine import values_to_df, union_all
from kithmart.session import bulk_job_settings
from kithmart.warehouse.catalog import Warehouse, validate_identifier
from kithmart.warehouse.tables import (
    NAMED_BATCHES,
    PROCESSED_OBJECTS,
    RAW_BATCHES,
    ROLLED_UP_MARKER,
    TOPIC_PROGRESS,
    Table,
    add_lineage_columns,
)


def read_committed_batches(warehouse: Warehouse) -> DataFrame:
    """Return the ``batch_id`` of every committed batch not yet rolled up. May also include rolled-up batches."""
    ledgers = [
        read_recent_ledger_entries(warehouse, ledger)
        for ledger in (TOPIC_PROGRESS, PROCESSED_OBJECTS)
    ]
    return union_all(
        ledger.select("batch_id")
        for ledger in (*ledgers, warehouse.read(NAMED_BATCHES))
    ).distinct()


def read_recent_ledger_entries(warehouse: Warehouse, ledger: Table) -> DataFrame:
    """Return the ledger entries for batches that have not been rolled up."""
    return warehouse.read(ledger).filter(f"part <> '{ROLLED_UP_MARKER}'")


def write_batches(
    warehouse: Warehouse, events: DataFrame, batch_ids: Collection[str]
) -> None:
    """Overwrite the partitions of the given uncommitted batches with ``events``, sorted by entity type."""
    sorted_events = (
        add_lineage_columns(events)
        .select(*RAW_BATCHES.columns)
        .sortWithinPartitions("batch_id", "entity_type")
    )
    warehouse.replace_partitions(RAW_BATCHES, sorted_events, batch_ids)


def commit_batches(
    warehouse: Warehouse, ledger: Table, entries: DataFrame, batch_ids: Collection[str]
) -> None:
    """Commit batches by writing their entries to a ledger."""
    warehouse.replace_partitions(
        ledger, entries.withColumn("part", col("batch_id")), batch_ids
    )


def land_batches(
    warehouse: Warehouse, events: DataFrame, batch_ids: Collection[str]
) -> list[str]:
    """Land raw events by ``batch_id``, skipping batches already committed, and return the new batch IDs."""
    with warehouse.turn("landing"):
        new_ids = set(map(validate_identifier, batch_ids))
        if warehouse.has_files(NAMED_BATCHES):
            new_ids -= {
                batch_id
                for (batch_id,) in warehouse.read(NAMED_BATCHES)
                .filter(col("batch_id").isin(new_ids))
                .collect()
            }
        if new_ids:
            with bulk_job_settings(events.sparkSession):
                write_batches(
                    warehouse, events.filter(col("batch_id").isin(new_ids)), new_ids
                )
            warehouse.append(
                NAMED_BATCHES,
                values_to_df(warehouse.spark, "batch_id", sorted(new_ids)),
            )
        return sorted(new_ids)


def land_batch(warehouse: Warehouse, events: DataFrame, batch_id: str) -> None:
    """Land raw events as a single batch, unless ``batch_id`` is already committed."""
    land_batches(warehouse, events.withColumn("batch_id", lit(batch_id)), [batch_id])


def land_tables(warehouse: Warehouse, tables: Layer, batch_id: str = "tables") -> None:
    """Land the rows of typed tables as a single batch, preserving nulls and duplicates."""
    land_batch(warehouse, encode_layer(tables), batch_id)
