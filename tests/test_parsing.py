"""Tests for JSON parsing. All malformed payloads and files are synthetic."""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from kithmart.audits.transports import profile_event_fields
from kithmart.ingest.parsing import parse_events, route_messages, split_files
from kithmart.sources.tables import MESSAGE_SCHEMA, OBJECT_SCHEMA
from tests.support import at, make_df, collect_sorted

USER_EVENT = b'{"type": "user", "user_id": "u1"}'


def messages(spark, payloads):
    return make_df(
        spark,
        [("posts", 0, n, at("10-01"), payload) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def parse_to_rows(spark, events, *columns):
    parsed_df = parse_events(
        route_messages(
            messages(spark, [json.dumps(event).encode() for event in events])
        )
    )
    return [row[1:] for row in collect_sorted(parsed_df, "offset_no", *columns)]


def extract_json_values(spark, contents):
    files_df = make_df(
        spark,
        [(f"{n:04}", at("10-01"), content) for n, content in enumerate(contents)],
        OBJECT_SCHEMA,
    )
    rows = collect_sorted(split_files(files_df), "object_key", "items.event_json")
    return [texts and [json.loads(text) for text in texts] for _, texts in rows]


def test_only_single_objects_of_known_types_are_routed(spark):
    valid_payloads = [
        USER_EVENT,
        b" \t" + USER_EVENT + b"\r\n",
        b'{"type": "post", "type": "user"}',
        b'{"\\u0074ype": "\\u0075ser"}',
    ]
    invalid_payloads = [
        None,
        b"",
        b"42",
        b"[" + USER_EVENT + b"]",
        USER_EVENT[:-1],
        USER_EVENT + b" junk",
        USER_EVENT + USER_EVENT,
        USER_EVENT + b",0]",
        USER_EVENT + b"]",
    ]
    invalid_payloads += [
        b'{"type": "User"}',
        b'{"type": ["user"]}',
        b'{"Type": "user"}',
        b'{"a": {"type": "user"}}',
    ]
    invalid_payloads += [
        b'{"type": "user", "a": "\xe9\xff"}',
        b"{'type': 'user'}",
        json.dumps(USER_EVENT.decode()).encode(),
    ]
    routed_df = route_messages(messages(spark, valid_payloads + invalid_payloads))
    assert collect_sorted(routed_df, "offset_no", "entity_type") == [
        (n, "user") for n in range(len(valid_payloads))
    ]


def test_timestamps_are_normalized_to_utc_or_rejected(spark):
    cases = [
        ("2024-03-10 02:30:00", at("03-10 02:30")),
        ("2024-03-10T02:30:00.5Z", at("03-10 02:30:00.5")),
        ("2024-01-01T01:00:00+03:00", datetime(2023, 12, 31, 22)),
        ("2024-01-01 01:00:00.000001-00:30", at("01-01 01:30:00.000001")),
        (1704067200, at("01-01")),
        (1704067200.25, at("01-01 00:00:00.25")),
        (1704067200123, at("01-01 00:00:00.123")),
        (20_000_000_000, datetime(2603, 10, 11, 11, 33, 20)),
        (-1, datetime(1969, 12, 31, 23, 59, 59)),
    ]
    invalid = [
        "2024",
        "2024-01-01",
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00\n",
    ]
    invalid += [
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00+25:00",
        "1704067200",
        "",
        None,
        True,
        [1],
        {},
        1e30,
    ]
    cases += [(value, None) for value in invalid]
    events = [
        {"type": "user", "user_id": "u", "name": "", "created_at": value}
        for value, _ in cases
    ]
    assert parse_to_rows(spark, events, "created_at", "bad_field") == [
        (timestamp, None if timestamp else "created_at") for _, timestamp in cases
    ]


def test_event_is_rejected_on_first_missing_or_mistyped_field(spark):
    media = {
        "type": "media",
        "media_id": "m",
        "media_type": "gif",
        "url": "",
        "created_at": 0,
        "user_id": "extra",
    }
    events = [
        {**media, "attached_to_post": "p"},
        {**media, "attached_to_post": None},
        media,
        {**media, "attached_to_post": 7},
        {**media, "media_id": 7, "url": None},
    ]
    assert parse_to_rows(
        spark, events, "bad_field", "media_id", "attached_to_post", "user_id"
    ) == [
        (None, "m", "p", None),
        (None, "m", None, None),
        ("attached_to_post", None, None, None),
        ("attached_to_post", None, None, None),
        ("media_id", None, None, None),
    ]


def test_split_files_handles_json_and_json_lines(spark):
    cases = [
        (b'{\n "a": [\n1\n]\n}\n', [{"a": [1]}]),
        (b'[1, null, "x", [2], {"a": 1}]', [1, None, "x", [2], {"a": 1}]),
        (b'{"a": 1}\r\n\n{"a": \n{"a": 2} junk\rnull\n[3]', [{"a": 1}, None, [3]]),
        (b"[1]\n[2]", [[1], [2]]),
        ('{"a": "x y"}\n7'.encode(), [{"a": "x y"}, 7]),
        (b"7", [7]),
        (b"null", [None]),
        (b'"[1]"', ["[1]"]),
        (b'{"a": 1} junk', []),
        *[
            (malformed, [])
            for malformed in (
                b'[{"a": }, 1]',
                b"[1,]",
                b"[1] junk",
                b"[1],[2]",
                b"['a']",
                b"[NaN]",
                b"[01]",
            )
        ],
        (b"[]", []),
        (b"", []),
        (b'{"a": 1}\n\xff', None),
        (None, None),
    ]
    assert extract_json_values(spark, [content for content, _ in cases]) == [
        values for _, values in cases
    ]


def test_split_files_preserves_raw_json_text(spark):
    events = [
        f'{{"type": "user", "name": {value}}}'
        for value in ("1234567" * 6, r'"\ud83d"', "1e400")
    ]
    layouts = {
        "array": f"[ {' , '.join(events)} ]\n",
        "lines": "\n".join(events),
        "lone": events[0],
    }
    files_df = make_df(
        spark,
        [(key, at("10-01"), text.encode()) for key, text in layouts.items()],
        OBJECT_SCHEMA,
    )
    items = [("user", event) for event in events]
    assert collect_sorted(split_files(files_df), "object_key", "items") == list(
        zip(layouts, [items, items, items[:1]])
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**63), 2**63) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=2, max_size=8))
def test_values_round_trip_through_json_array_and_json_lines(spark, values):
    json_array = json.dumps(values, indent=1, ensure_ascii=False).encode()
    json_lines = "\n".join(map(json.dumps, values)).encode()
    assert extract_json_values(spark, [json_array, json_lines]) == [values, values]


def test_field_profile_distinguishes_json_types(spark):
    event = {
        "type": "user",
        "name": None,
        "Name": "x",
        "user_id": 1.5,
        "a.b": True,
        "": [],
        "client": {"os": "x"},
    }
    profile_df = profile_event_fields(messages(spark, [json.dumps(event).encode()]))
    assert collect_sorted(profile_df, "field_name", "json_kind", "declared") == [
        ("", "array", False),
        ("Name", "string", False),
        ("a.b", "boolean", False),
        ("client", "object", False),
        ("name", "null", True),
        ("user_id", "number", True),
    ]
