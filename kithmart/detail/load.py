"""Insert-only loads into the detail tables: the first valid row per key is inserted and never updated."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kithmart.detail.rules import (
    filter_valid_rows,
    filter_by_foreign_keys,
    with_load_status,
)
from kithmart.entities import ENTITIES, Entity, Layer
from kithmart.functions.times import month_key
from kithmart.operators.combine import values_to_df, union_all
from kithmart.operators.lineage import materialize
from kithmart.operators.ranking import first_per_key
from kithmart.operators.sifting import split_by_bloom_filter
from kithmart.session import map_concurrently, scratch_scope
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.key_filters import BloomFilePruner
from kithmart.warehouse.tables import (
    ARRIVAL_ORDER,
    DELETED_KEYS,
    DETAIL_TABLES,
    WAITING_EVENTS,
    Table,
    add_lineage_columns,
)
from kithmart.warehouse.waiting import PendingQueue

OK_STATUSES = ("inserted", "duplicate")
ERROR_STATUSES = ("invalid", "check_failed", "orphan")


def read_detail(
    warehouse: Warehouse | BloomFilePruner, entities: Iterable[Entity] = ENTITIES
) -> Layer:
    def read_table(table: Table) -> DataFrame:
        # Spark only estimates a partitioned table's size under a partition filter; otherwise it shuffles even a tiny one.
        return (
            warehouse.read(table).filter("month_key IS NOT NULL")
            if table.partitioned_by
            else warehouse.read(table)
        )

    return {
        entity: read_table(DETAIL_TABLES[entity]) for entity in dict.fromkeys(entities)
    }


def load_entity(
    warehouse: Warehouse, entity: Entity, df: DataFrame, run_no: int = 1
) -> None:
    """For each new key, insert the first row that passes validation and the foreign key checks.

    This is the bulk load, which does not queue orphans for retry. It raises an error once incremental loads have
    queued any, because parents inserted here would never trigger a retry of those orphans.
    """
    if PendingQueue(warehouse, WAITING_EVENTS).was_used():
        raise ValueError(
            "Orphans may be waiting in this warehouse. Land the rows and use load_new_batches."
        )
    table = DETAIL_TABLES[entity]
    key_cols = list(entity.key)
    valid_df = filter_valid_rows(entity, add_lineage_columns(df))
    parents = read_detail(warehouse, entity.parents.values())

    def drop_orphans_and_duplicates(candidates_df: DataFrame) -> DataFrame:
        return first_per_key(
            filter_by_foreign_keys(entity, candidates_df, parents),
            key_cols,
            ARRIVAL_ORDER,
        )

    with scratch_scope():
        if warehouse.has_files(table):
            # Anti-join on the keys first to avoid shuffling rows that are already stored.
            new_keys_df = materialize(
                valid_df.select(*key_cols)
                .distinct()
                .join(warehouse.read(table).select(*key_cols), key_cols, "left_anti")
            )
            new_df = drop_orphans_and_duplicates(
                split_by_bloom_filter(valid_df, [(key_cols, new_keys_df)]).suspects
            ).join(new_keys_df, key_cols, "left_semi")
        else:
            new_df = drop_orphans_and_duplicates(valid_df)
        if warehouse.has_files(DELETED_KEYS):
            new_df = new_df.join(
                read_deleted_keys(warehouse, entity), key_cols, "left_anti"
            )
        append_accepted_rows(warehouse, entity, new_df, run_no)


def append_accepted_rows(
    warehouse: Warehouse, entity: Entity, accepted_df: DataFrame, run_no: int
) -> None:
    """Append rows that have passed all checks to the entity's detail table."""
    output_df = accepted_df.withColumn("run_no", lit(run_no))
    if DETAIL_TABLES[entity].partitioned_by:
        output_df = output_df.withColumn("month_key", month_key(entity.time_field))
    warehouse.append(DETAIL_TABLES[entity], output_df)


def read_deleted_keys(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the entity's deleted keys. These are permanent tombstones, so the keys cannot be reinserted."""
    deleted_keys_df = warehouse.read(DELETED_KEYS).filter(
        col("entity_type") == entity.name
    )
    return deleted_keys_df.select(*("key_1", "key_2")[: len(entity.key)]).toDF(
        *entity.key
    )


def load_layer(warehouse: Warehouse, input_layer: Layer, run_no: int = 1) -> None:
    """Load several entities concurrently, starting each as soon as its parents are loaded."""
    map_concurrently(
        warehouse.spark,
        lambda entity: load_entity(warehouse, entity, input_layer[entity], run_no),
        sorted(input_layer, key=ENTITIES.index),
        after=lambda entity: entity.parents.values(),
    )


def get_load_statuses(
    warehouse: Warehouse, input_layer: Layer, run_no: int = 1
) -> DataFrame:
    """Return the ``entity_type``, arrival order columns and ``status`` of every input row of a completed load."""
    return union_all(
        with_load_status(entity, input_layer[entity], stored_df, run_no).selectExpr(
            f"'{entity.name}' AS entity_type", *ARRIVAL_ORDER, "status"
        )
        for entity, stored_df in read_detail(warehouse, input_layer).items()
    )


def build_load_audit(
    warehouse: Warehouse, input_layer: Layer, run_no: int = 1
) -> DataFrame:
    """Return one row per entity with the status counts of a completed load. Duplicates count as OK."""
    entity_types_df = values_to_df(
        warehouse.spark, "entity_type", [entity.name for entity in input_layer]
    )
    status_counts = [
        expr(f"count_if(status = '{status}') AS {status}")
        for status in OK_STATUSES + ERROR_STATUSES
    ]
    return (
        union_all([get_load_statuses(warehouse, input_layer, run_no), entity_types_df])
        .groupBy("entity_type")
        .agg(*status_counts)
        .selectExpr(
            "*",
            f"{' + '.join(OK_STATUSES)} AS ok_rows",
            f"{' + '.join(ERROR_STATUSES)} AS error_rows",
        )
    )
