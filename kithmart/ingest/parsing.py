"""Parse bytes into JSON values, values into events, and events into typed rows. Malformed input never raises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_parse_json

from kithmart.entities import (
    ENTITIES,
    EVENT_COLUMNS,
    NULLABLE_FIELDS,
    TIME_FIELDS,
    Entity,
)
from kithmart.functions.events import (
    split_json_array,
    file_items_sql,
    variant_field_sql,
    event_type_sql,
    parse_single_item_sql,
    strict_string_sql,
    strict_timestamp_sql,
)
from kithmart.functions.times import utc_now
from kithmart.warehouse.tables import BY_FILE, BY_TOPIC, DELIVERY_TYPE


def route_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose payload is a single JSON object of a known event type, regardless of topic.

    Adds the raw layer columns and the parsed object as the variant column ``value``.
    """
    decoded_df = messages.withColumn(
        "event_json", expr("try_validate_utf8(payload)")
    ).drop("payload")
    # Wrap the type expression in a generator so that downstream filters do not re-evaluate it.
    typed_df = decoded_df.withColumn(
        "entity_type", expr(f"explode(array({event_type_sql('event_json')}))")
    )
    typed_df = typed_df.withColumn("value", try_parse_json("event_json"))
    return _to_raw_events(
        typed_df, f"{BY_TOPIC}, sent_at, topic, partition_no, offset_no, NULL"
    )


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``items``: the type and source text of each JSON value, or null if unreadable."""
    decoded_df = files.withColumn("content", expr("try_validate_utf8(content)"))
    decoded_df = decoded_df.withColumn("elements", split_json_array("content"))
    return decoded_df.withColumn(
        "items", expr(file_items_sql("content", "elements"))
    ).drop("content", "elements")


def split_lines(lines: DataFrame) -> DataFrame:
    """Like ``split_files``, for rows whose content is a single line."""
    decoded_df = lines.withColumn(
        "content", expr("coalesce(try_validate_utf8(content), '')")
    )
    return decoded_df.withColumn("items", expr(parse_single_item_sql("content"))).drop(
        "content"
    )


def route_file_items(files: DataFrame, first_position_sql: str = "0") -> DataFrame:
    """Explode split files into one row per event of a known type, adding the raw layer columns.

    If a row holds only a chunk of a file, ``first_position_sql`` is SQL for the number of values before that chunk.
    """
    items = files.selectExpr(
        "object_key",
        f"{first_position_sql} AS first",
        "posexplode_outer(items) AS (index, item)",
    )
    items = items.selectExpr("object_key", "first + index AS position", "item.*")
    return _to_raw_events(items, f"{BY_FILE}, NULL, object_key, NULL, position, NULL")


def parse_events(events: DataFrame) -> DataFrame:
    """Add a typed column for every event field, plus ``bad_field``, the first missing or mistyped field.

    Only the fields of an event's own type are populated. All fields are null if the event fails validation.
    """
    if "value" not in events.columns:
        events = events.withColumn("value", try_parse_json("event_json"))
    passthrough_cols = [
        name for name in events.columns if name not in ("value", "event_json")
    ]
    extract_exprs = [
        f"IF({_type_has_field_sql(name)}, {variant_field_sql('value', name)}, NULL) AS {name}"
        for name in EVENT_COLUMNS
    ]
    cast_exprs = [
        f"{(strict_timestamp_sql if name in TIME_FIELDS else strict_string_sql)(name)} AS {name}"
        for name in EVENT_COLUMNS
    ]
    explicit_null_exprs = [
        f"is_variant_null({name}) AS {name}_is_null" for name in NULLABLE_FIELDS
    ]
    bad_field_cases = " ".join(
        f"WHEN '{entity.name}' THEN {_first_bad_field_sql(entity)}"
        for entity in ENTITIES
    )
    return (
        events.selectExpr(*passthrough_cols, *extract_exprs)
        .selectExpr(*passthrough_cols, *cast_exprs, *explicit_null_exprs)
        .selectExpr("*", f"CASE entity_type {bad_field_cases} END AS bad_field")
        .selectExpr(
            *passthrough_cols,
            "bad_field",
            *[f"nvl2(bad_field, NULL, {name}) AS {name}" for name in EVENT_COLUMNS],
        )
    )


def _to_raw_events(df: DataFrame, delivery_fields: str) -> DataFrame:
    return df.filter("entity_type IS NOT NULL").withColumns(
        {
            "raw_id": expr("CAST(NULL AS bigint)"),
            "delivery": expr(
                f"CAST(struct(NULL, {delivery_fields}) AS {DELIVERY_TYPE})"
            ),
            "loaded_at": utc_now(),
        }
    )


def _type_has_field_sql(field: str) -> str:
    return f"entity_type IN ({', '.join(repr(entity.name) for entity in ENTITIES if field in entity.fields)})"


def _first_bad_field_sql(entity: Entity) -> str:
    def is_invalid_sql(name: str) -> str:
        return f"{name} IS NULL" + (
            f" AND NOT {name}_is_null" if name in NULLABLE_FIELDS else ""
        )

    return (
        "CASE "
        + " ".join(
            f"WHEN {is_invalid_sql(name)} THEN '{name}'" for name in entity.fields
        )
        + " END"
    )
