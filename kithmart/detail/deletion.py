"""Cascading deletes for the detail layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kithmart.detail.load import read_detail
from kithmart.detail.rules import add_parent_flags
from kithmart.entities import COMMUNITY, ENTITIES, POST, USER, Entity, Layer
from kithmart.operators.combine import null_safe_anti_join, join_dimension, union_all
from kithmart.operators.lineage import materialize
from kithmart.operators.sifting import split_by_bloom_filter
from kithmart.session import map_concurrently
from kithmart.warehouse.catalog import (
    Warehouse,
    partition_filter_sql,
    collect_partitions,
)
from kithmart.warehouse.tables import DELETED_KEYS, DETAIL_TABLES, LINEAGE_COLUMNS

# A producer requests a deletion by resending the event with this marker in the entity's marker field.
DELETION_MARKER = "[deleted]"
DELETION_MARKER_FIELDS = {USER: "name", COMMUNITY: "title", POST: "text"}


def find_deletion_requests(raw_layer: Layer) -> Layer:
    """Return the keys of the users, communities and posts that have landed with a deletion marker."""
    return {
        entity: raw_layer[entity]
        .filter(f"{field} = '{DELETION_MARKER}'")
        .select(*entity.key)
        for entity, field in DELETION_MARKER_FIELDS.items()
    }


def delete_cascading(warehouse: Warehouse, requests: Layer) -> Layer:
    """Delete the rows with the requested keys and, transitively, every row whose parent is deleted.

    Returns the keys and lineage of the deleted rows with their ``cause``. Likes and reactions are kept when their
    target is deleted, because the target is not a foreign key parent. The keys are recorded as tombstones first, so
    later loads cannot reinsert them. Child tables are rewritten before their parents, so an interrupted run never
    leaves orphan rows and a retry completes the deletion.
    """
    detail_layer, deleted = read_detail(warehouse), {}

    def find_deletions(entity: Entity) -> None:
        deleted[entity] = materialize(
            _find_rows_to_delete(
                entity, detail_layer[entity], requests.get(entity), deleted
            )
        )

    def get_children(parent: Entity) -> list[Entity]:
        return [entity for entity in ENTITIES if parent in entity.parents.values()]

    spark = warehouse.spark
    map_concurrently(
        spark, find_deletions, ENTITIES, after=lambda entity: entity.parents.values()
    )
    _record_deleted_keys(warehouse, deleted)
    map_concurrently(
        spark,
        lambda entity: _delete_rows(warehouse, entity, deleted[entity]),
        ENTITIES[::-1],
        after=get_children,
    )
    return deleted


def _find_rows_to_delete(
    entity: Entity, df: DataFrame, requested_keys: DataFrame | None, deleted: Layer
) -> DataFrame:
    when_clauses = [f"WHEN {column}_found THEN 'cascade'" for column in entity.parents]
    key_lookups = [
        ([column], deleted[parent].select(*parent.key))
        for column, parent in entity.parents.items()
    ]
    if requested_keys is not None:
        key_lookups.append(
            (
                entity.key,
                requested_keys.selectExpr(
                    *[f"string({name}) AS {name}" for name in entity.key]
                ),
            )
        )
    df = add_parent_flags(
        entity, split_by_bloom_filter(df, key_lookups).suspects, deleted
    )
    if requested_keys is not None:
        flagged_keys = (
            requested_keys.select(*entity.key)
            .distinct()
            .selectExpr("*", "true AS requested")
        )
        df = join_dimension(df, flagged_keys, entity.key, "left")
        when_clauses.insert(0, "WHEN requested THEN 'requested'")
    cause_sql = (
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "CAST(NULL AS string)"
    )
    output_columns = [
        *entity.key,
        *LINEAGE_COLUMNS,
        *DETAIL_TABLES[entity].partitioned_by,
    ]
    output_columns.append(
        f"CAST({entity.time_field or 'NULL'} AS timestamp_ntz) AS event_time"
    )
    return df.selectExpr(*output_columns, f"{cause_sql} AS cause").filter(
        "cause IS NOT NULL"
    )


def _record_deleted_keys(warehouse: Warehouse, deleted: Layer) -> None:
    run_no = str(warehouse.last_run(DELETED_KEYS) + 1)
    columns = DELETED_KEYS.columns
    tombstones = union_all(
        df.selectExpr(
            repr(entity.name), *(*entity.key, "''")[:2], "event_time", run_no
        ).toDF(*columns)
        for entity, df in deleted.items()
    )
    warehouse.append(
        DELETED_KEYS,
        null_safe_anti_join(
            tombstones, warehouse.read(DELETED_KEYS), DELETED_KEYS.key
        ).hint("rebalance"),
    )


def _delete_rows(
    warehouse: Warehouse, entity: Entity, rows_to_delete: DataFrame
) -> None:
    """Delete the given rows, rewriting only the affected partitions. Does nothing if there are no rows to delete."""
    if rows_to_delete.isEmpty():
        return
    table, partitions = DETAIL_TABLES[entity], None
    keys = rows_to_delete.select(*entity.key)
    unmatched_df, candidate_df = split_by_bloom_filter(
        warehouse.read(table), [(entity.key, keys)]
    )
    remaining_df = union_all(
        [
            unmatched_df,
            candidate_df.join(keys, list(entity.key), "left_anti").hint("rebalance"),
        ]
    )
    if table.partitioned_by:
        partitions = collect_partitions(table, rows_to_delete)
        remaining_df = remaining_df.filter(partition_filter_sql(table, partitions))
    warehouse.rewrite(table, remaining_df, partitions)
