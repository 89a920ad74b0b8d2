"""Quarantine rejected rows with their rejection reason so that they can be inspected and replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from kithmart.detail.load import ERROR_STATUSES
from kithmart.detail.rules import (
    failed_check_sql,
    add_parent_flags,
    missing_field_sql,
    missing_parent_sql,
    with_load_status,
)
from kithmart.entities import Entity, Layer
from kithmart.functions.events import encode_event
from kithmart.operators.combine import null_safe_anti_join, union_all
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import LINEAGE_COLUMNS, REJECTED_EVENTS


def find_rejected_rows(
    entity: Entity, df: DataFrame, accepted_layer: Layer
) -> DataFrame:
    """Return the input rows that are neither accepted nor duplicates, with their status and first failing field."""
    rejected_df = with_load_status(entity, df, accepted_layer[entity]).filter(
        f"status IN {ERROR_STATUSES}"
    )
    return add_parent_flags(entity, rejected_df, accepted_layer).select(
        lit(entity.name).alias("entity_type"),
        "status",
        expr(
            f"coalesce({missing_field_sql(entity)}, {failed_check_sql(entity)}, {missing_parent_sql(entity)}) AS bad_field"
        ),
        encode_event(entity).alias("event_json"),
        *LINEAGE_COLUMNS,
    )


def write_quarantine(
    warehouse: Warehouse, input_layer: Layer, accepted_layer: Layer, run_no: int = 1
) -> None:
    """Append rejected rows to the quarantine, skipping deliveries that are already recorded.

    ``accepted_layer`` is the detail layer after the load; only its key and arrival order columns are read.
    """
    rejected_df = union_all(
        find_rejected_rows(entity, df, accepted_layer)
        for entity, df in input_layer.items()
    )
    if warehouse.has_files(REJECTED_EVENTS):
        rejected_df = null_safe_anti_join(
            rejected_df, warehouse.read(REJECTED_EVENTS), REJECTED_EVENTS.key
        )
    warehouse.append(
        REJECTED_EVENTS, rejected_df.withColumn("run_no", lit(run_no)).hint("rebalance")
    )
