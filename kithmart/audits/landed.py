"""Data quality checks on landed rows, including issues that the detail layer's constraints would not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from kithmart.entities import (
    COMMENT,
    LIKE,
    POST,
    REACTION,
    TARGET_TYPES,
    USER,
    Entity,
    Layer,
)
from kithmart.functions.measures import totals
from kithmart.functions.times import micros_between
from kithmart.operators.combine import values_to_df, join_dimension, union_all


def count_foreign_key_violations(raw_layer: Layer) -> DataFrame:
    """Count, per foreign key, the rows that have a null key, have no matching parent, or landed before their parent."""
    foreign_keys = {
        f"raw_{entity.table} {column} raw_{parent.table}": (entity, column, parent)
        for entity in raw_layer
        for column, parent in entity.parents.items()
    }
    children = union_all(
        raw_layer[entity].selectExpr(
            f"'{name}' AS reference",
            f"'{parent.name}' AS kind",
            f"{column} AS id",
            "loaded_at",
        )
        for name, (entity, column, parent) in foreign_keys.items()
    )
    parents = _ids(
        raw_layer,
        list(dict.fromkeys(parent for _, _, parent in foreign_keys.values())),
        "loaded_at",
    )
    parents = parents.groupBy("kind", "id").agg(
        F.min("loaded_at").alias("parent_loaded_at")
    )
    counts_by_missing_id = (
        join_dimension(children, parents, ["kind", "id"], "left")
        .groupBy(
            "reference", expr("IF(parent_loaded_at IS NULL, id, NULL) AS missing_id")
        )
        .agg(
            expr("count(*) AS child_rows"),
            expr("count_if(id IS NULL) AS null_rows"),
            expr(
                "count_if(id IS NOT NULL AND parent_loaded_at IS NULL) AS orphan_rows"
            ),
            expr("count_if(parent_loaded_at > loaded_at) AS early_rows"),
        )
    )
    count_columns = ("child_rows", "null_rows", "orphan_rows", "early_rows")
    label_columns = ("child_table", "child_column", "parent_table")
    return (
        union_all(
            [
                counts_by_missing_id,
                values_to_df(children.sparkSession, "reference", list(foreign_keys)),
            ]
        )
        .groupBy("reference")
        .agg(*totals(*count_columns), count("missing_id").alias("missing_ids"))
        .selectExpr(
            *[
                f"split(reference, ' ')[{i}] AS {name}"
                for i, name in enumerate(label_columns)
            ],
            *count_columns,
            "missing_ids",
        )
    )


def find_missing_targets(raw_layer: Layer) -> DataFrame:
    """Find posts and comments that are referenced by likes or reactions but never landed."""
    references = union_all(
        raw_layer[entity].selectExpr(
            f"'{entity.name}' AS response",
            f"{entity.key[0]} AS event_id",
            "target_type",
            "target_id",
            "loaded_at",
        )
        for entity in (LIKE, REACTION)
    ).filter(
        f"event_id IS NOT NULL AND target_id IS NOT NULL AND target_type IN {TARGET_TYPES}"
    )
    target_key = ["target_type", "target_id"]
    existing_targets = (
        _ids(raw_layer, [POST, COMMENT])
        .toDF(*target_key)
        .distinct()
        .selectExpr("*", "true AS found")
    )
    return (
        join_dimension(references, existing_targets, target_key, "left")
        .filter("found IS NULL")
        .groupBy(*target_key, "response", "event_id")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(*target_key)
        .agg(
            expr("count_if(response = 'like') AS likes"),
            expr("count_if(response = 'reaction') AS reactions"),
            expr("min(loaded_at) AS first_loaded_at"),
        )
    )


def find_conflicting_keys(raw_layer: Layer) -> DataFrame:
    """Find event keys that arrived with conflicting payloads. A load keeps only the first payload."""

    def select_payloads(entity: Entity) -> DataFrame:
        text_fields = ", ".join(
            name
            for name in entity.fields
            if name not in (*entity.key, entity.time_field)
        )
        payload = (
            f"CAST(array({text_fields}) AS array<string>) AS texts",
            f"{entity.time_field} AS event_time",
        )
        complete_df = raw_layer[entity].filter(entity.is_complete)
        return complete_df.selectExpr(
            f"'{entity.name}' AS entity_type",
            *key_columns_sql(*entity.key),
            *payload,
            "raw_id",
        )

    key_columns = ("entity_type", "key_1", "key_2")
    return (
        union_all(
            select_payloads(entity)
            for entity in raw_layer
            if entity.fields != entity.key
        )
        .groupBy(*key_columns, "texts", "event_time")
        .agg(expr("count(*) AS copies"), expr("min(raw_id) AS raw_id"))
        .groupBy(*key_columns)
        .agg(
            expr("sum(copies) AS deliveries"),
            expr("count(*) AS variants"),
            expr("min(raw_id) AS first_raw_id"),
            expr("sum(copies) - min_by(copies, raw_id) AS conflicting"),
        )
        .filter("variants > 1")
    )


def find_time_order_violations(layer: Layer) -> DataFrame:
    """Find posts, comments and reactions dated before their user, post or target, with the gap in microseconds."""
    references_by_entity = {
        POST: ["'user', user_id"],
        COMMENT: ["'user', user_id", "'post', post_id"],
        REACTION: [
            "'user', user_id",
            f"IF(target_type IN {TARGET_TYPES}, target_type, NULL), target_id",
        ],
    }
    event_references = union_all(
        layer[entity].selectExpr(
            f"'{entity.name}' AS entity_type",
            f"{entity.key[0]} AS entity_id",
            "created_at",
            f"stack({len(references)}, {', '.join(references)}) AS (ref_type, ref_id)",
        )
        for entity, references in references_by_entity.items()
    )
    referenced = _ids(layer, [USER, POST, COMMENT], "created_at").toDF(
        "ref_type", "ref_id", "ref_created_at"
    )
    violations = join_dimension(
        event_references, referenced, ["ref_type", "ref_id"]
    ).filter("created_at < ref_created_at")
    micros_early = micros_between("created_at", "ref_created_at").alias("micros_early")
    return violations.select(
        "entity_type", "entity_id", "ref_type", "ref_id", micros_early
    )


def key_columns_sql(first: str, second: str = "''") -> tuple[str, str]:
    """Return SQL expressions that alias a one- or two-field key as ``key_1`` and ``key_2``."""
    return f"{first} AS key_1", f"{second} AS key_2"


def _ids(layer: Layer, entities: list[Entity], *extra_columns: str) -> DataFrame:
    return union_all(
        layer[entity].selectExpr(
            f"'{entity.name}' AS kind", f"{entity.key[0]} AS id", *extra_columns
        )
        for entity in entities
    )
