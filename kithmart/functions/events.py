"""Expressions that serialize events to JSON and parse JSON into typed fields."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr, when

from kithmart.entities import EVENT_TYPES, TIME_FIELDS, Entity
from kithmart.functions.times import EPOCH

# Timestamp string format: date, time, up to six fractional digits, and an optional zone offset.
TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]([.][0-9]{1,6})?"
)
ZONE_OFFSET_PATTERN = "[+-]([01][0-9]|2[0-3]):[0-5][0-9]"
# Numeric timestamps above this value are epoch milliseconds; all others are epoch seconds.
EPOCH_MILLIS_THRESHOLD = 20_000_000_000
# Bounds of the years 1 to 9999, in epoch seconds.
FIRST_SECOND = -62_135_596_800
END_SECOND = 253_402_300_800
# A JSON array delimiter (bracket or comma) with its surrounding whitespace.
ARRAY_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*([\[,\]])[ \t\r\n]*")
# A JSON object member whose key and value are strings without escape sequences.
UNESCAPED_MEMBER_PATTERN = r'"[^"\\\x00-\x1F]*+": ?"[^"\\\x00-\x1F]*+"'
# Longer input may exceed one of the JSON parser's limits, so it must be validated by the parser.
FAST_PATH_MAX_BYTES = 50_000


def format_timestamp_sql(column: str) -> str:
    """Return SQL that formats a timestamp as ``YYYY-MM-DD HH:MM:SS``, with six fractional digits unless all are zero."""
    # date_format would convert through the session time zone and shift timestamps that fall in a DST gap.
    text = f"CAST({column} AS string)"
    return f"IF(contains({text}, '.'), rpad({text}, 26, '0'), {text})"


def encode_event(entity: Entity) -> Column:
    """Serialize a row to the JSON object that producers send: its type and every field, with explicit nulls."""
    struct_fields = [
        f"'{name}', {format_timestamp_sql(name) if name in TIME_FIELDS else name}"
        for name in entity.fields
    ]
    event_struct = f"named_struct('type', '{entity.name}', {', '.join(struct_fields)})"
    return expr(f"to_json({event_struct}, map('ignoreNullFields', 'false'))")


def parse_single_value_sql(text: str) -> str:
    """Return SQL that parses ``text`` into a one-element array, or an empty one unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. Parsing ``[text, hash of text]`` detects it:
    the hash is the second element only if the text is exactly one value.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    validated = f"filter(array({wrapped}), pair -> try_variant_get(pair, '$[1]', 'bigint') = xxhash64({text}))"
    return f"transform({validated}, pair -> variant_get(pair, '$[0]'))"


def split_json_array(column: str) -> Column:
    """Split a JSON array into the raw text of its elements. Return null unless the input is exactly one JSON array.

    Spark's JSON functions would reserialize the elements, which alters very large numbers and unpaired surrogates.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    def split_array(text: str, decoder: json.JSONDecoder) -> list[str] | None:
        elements = []
        delimiter = ARRAY_DELIMITER_PATTERN.match(text)
        if delimiter and delimiter[1] == "[" and text.startswith("]", delimiter.end()):
            delimiter = ARRAY_DELIMITER_PATTERN.match(text, delimiter.end())
        while delimiter and delimiter[1] == ("," if elements else "["):
            try:
                end = decoder.raw_decode(text, delimiter.end())[1]
            except (ValueError, RecursionError):
                return None
            elements.append(text[delimiter.end() : end])
            delimiter = ARRAY_DELIMITER_PATTERN.match(text, end)
        return (
            elements
            if delimiter and delimiter[1] == "]" and delimiter.end() == len(text)
            else None
        )

    def split_batch(batch: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_constant=reject_constant)
        return pa.array(
            [text and split_array(text, decoder) for text in batch.to_pylist()],
            pa.list_(pa.string()),
        )

    return arrow_udf(split_batch, "array<string>")(
        when(col(column).rlike(r"^[ \t\r\n]*\["), col(column))
    )


def item_struct_sql(text: str, value: str) -> str:
    """Return SQL for an item struct: the ``entity_type`` of a parsed value and its raw text as ``event_json``."""
    return f"named_struct('entity_type', {event_type(value)}, 'event_json', {text})"


def parse_single_item_sql(text: str) -> str:
    """Return SQL for an array of one item struct, or an empty array unless ``text`` is exactly one JSON value."""
    return f"transform({parse_single_value_sql(text)}, parsed -> {item_struct_sql(text, 'parsed')})"


def file_items_sql(text: str, elements: str) -> str:
    """Return SQL for a file's items: its ``split_json_array`` elements, a single object, or else each valid JSON line."""
    element_item = f"transform(array(try_parse_json(element)), parsed -> {item_struct_sql('element', 'parsed')})[0]"
    single_item = (
        f"get(transform({parse_single_item_sql(text)}, lone -> array(lone)), 0)"
    )
    line_items = rf"flatten(transform(split({text}, r'[\r\n]+'), line -> {parse_single_item_sql('line')}))"
    return f"coalesce(transform({elements}, element -> {element_item}), {single_item}, {line_items})"


def event_type(value: str) -> str:
    """Return SQL for the ``type`` field of a variant, or null unless it is an object with a known event type."""
    declared_type = f"try_variant_get({value}, '$.type', 'string')"
    return f"IF({declared_type} IN {EVENT_TYPES}, {declared_type}, NULL)"


def event_type_sql(text: str) -> str:
    """Return SQL for the ``type`` field of a JSON string, or null unless it is exactly one object of a known type.

    Flat objects of unescaped strings take a fast path without parsing, since every quote opens or closes a string.
    """
    flat_object_pattern = (
        rf"^\{{{UNESCAPED_MEMBER_PATTERN}(?:, ?{UNESCAPED_MEMBER_PATTERN})*+\}}\z"
    )
    type_key = """'"type":'"""
    use_fast_path = f"octet_length({text}) <= {FAST_PATH_MAX_BYTES} AND contains({text}, {type_key}) AND {text} RLIKE r'{flat_object_pattern}'"
    fast_path_type = f"""substring_index(substring_index(substring_index({text}, {type_key}, -1), '"', 2), '"', -1)"""
    parsed_type = (
        f"try_variant_get(get({parse_single_value_sql(text)}, 0), '$.type', 'string')"
    )
    known_type_entries = ", ".join(f"'{name}', '{name}'" for name in EVENT_TYPES)
    return f"try_element_at(map({known_type_entries}), IF({use_fast_path}, {fast_path_type}, {parsed_type}))"


def variant_field_sql(value: str, field_name: str) -> str:
    """Return SQL for a top-level field of a variant, or SQL null if it is missing."""
    return f"try_variant_get({value}, '$.{field_name}')"


def strict_string_sql(value: str) -> str:
    """Return SQL that casts a variant only if it is a JSON string. A plain cast would also accept numbers and objects."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def json_kind(value: str) -> Column:
    """Return the JSON type of a variant: string, boolean, null, array, object or number."""
    return expr(f"""CASE left(schema_of_variant({value}), 4)
            WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END""")


def strict_timestamp_sql(value: str) -> str:
    """Return SQL for a variant as a UTC timestamp, or null unless it is a valid timestamp string or epoch number."""
    variant_type = f"schema_of_variant({value})"
    return f"""CASE WHEN {variant_type} = 'STRING' THEN {_timestamp_from_text_sql(f"CAST({value} AS string)")}
        WHEN {variant_type} <> 'BOOLEAN' THEN {_timestamp_from_epoch_sql(f"try_cast({value} AS decimal(24, 6))")} END"""


def _timestamp_from_text_sql(text: str) -> str:
    local_timestamp = f"try_cast(left({text}, length({text}) - 6) AS timestamp_ntz)"
    offset = f"CAST(right({text}, 6) AS interval hour to minute)"
    return rf"""CASE WHEN {text} RLIKE r'^{TIMESTAMP_PATTERN}Z?\z' THEN try_cast({text} AS timestamp_ntz)
        WHEN {text} RLIKE r'^{TIMESTAMP_PATTERN}{ZONE_OFFSET_PATTERN}\z' THEN {local_timestamp} - {offset} END"""


def _timestamp_from_epoch_sql(epoch_value: str) -> str:
    micros = f"try_cast(round({epoch_value} * IF({epoch_value} > {EPOCH_MILLIS_THRESHOLD}, 1000, 1000000)) AS bigint)"
    in_range = f"{micros} >= {FIRST_SECOND * 1_000_000} AND {micros} < {END_SECOND * 1_000_000}"
    return f"IF({in_range}, {EPOCH} + {micros} * INTERVAL '0.000001' SECOND, NULL)"
