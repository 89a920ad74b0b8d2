"""DuckDB reference SQL for the expected results of the queries in this package."""

from kithmart.sources.sql import (
    FILE_STATES_CTE,
    ENTITY_SPECS,
    TOPIC_EVENTS_CTE,
    invalid_json_field_sql,
    get_field_names,
    build_typed_ctes,
)

_EXPORTED = " UNION ALL ".join(
    f"""SELECT loaded_at::DATE AS batch_date, '{ENTITY_SPECS[table].event_type}' AS event_type, {time_expr} AS event_time,
        {" OR ".join(f"{name} IS NULL" for name in get_field_names(table))} AS has_null
    FROM raw_{table}"""
    for table, time_expr in {
        "communities": "created_at",
        "group_members": "joined_at",
        "media": "created_at",
        "pinned_posts": "NULL",
    }.items()
)

EXPORT_DAILY_BATCHES_SQL = f"""
SELECT batch_date, event_type, count(*) AS events, count(*) FILTER (has_null) AS events_with_null,
    max(event_time) AS latest_time
FROM ({_EXPORTED}) GROUP BY ALL
"""

ROUTE_BY_TYPE_SQL = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT topic, entity_type, count(*) AS events, max(sent_at) AS last_sent_at FROM topic_events GROUP BY ALL
"""

_BAD_FIELDS = " ".join(
    f"WHEN '{spec.event_type}' THEN {invalid_json_field_sql(table)}"
    for table, spec in ENTITY_SPECS.items()
)
PARSE_TOPIC_EVENTS_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {build_typed_ctes("topic_events")}
SELECT topic, partition_no, offset_no, entity_type,
    CASE entity_type {_BAD_FIELDS} END AS bad_field,
    user_id, friend_id, community_id, post_id, comment_id, media_id, like_id, reaction_id, name, title, text,
    media_type, url, attached_to_post, target_type, target_id, reaction, coalesce(created_at, joined_at) AS event_time
FROM ({" UNION ALL BY NAME ".join(f"SELECT * FROM typed_{table}" for table in ENTITY_SPECS)})
JOIN topic_events USING (topic, partition_no, offset_no, entity_type)
"""

INGEST_BUCKET_LEDGER_RUNS_SQL = f"""
WITH {FILE_STATES_CTE},
seen AS (
    SELECT * FROM (SELECT 1 AS run_no, * FROM file_states WHERE modified_at < '2024-10-08'
        UNION ALL SELECT 2, * FROM file_states)
    QUALIFY modified_at = max(modified_at) OVER (PARTITION BY run_no, object_key)),
judged AS (
    SELECT *, CASE WHEN lag(events) OVER (PARTITION BY object_key ORDER BY run_no) > 0 THEN 'skipped'
        WHEN events IS NULL THEN 'unreadable' WHEN events = 0 THEN 'empty' ELSE 'processed' END AS status
    FROM seen)
SELECT run_no, object_key, status, if(status = 'processed', events, 0) AS events,
    if(status = 'processed', rows_inserted, 0) AS rows_inserted
FROM judged
"""

INGEST_AUDIT_SQL = f"""
SELECT run_no, count(*) FILTER (status = 'processed') AS processed, count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'unreadable') AS unreadable, count(*) FILTER (status = 'empty') AS empty,
    sum(events)::BIGINT AS events, sum(rows_inserted)::BIGINT AS rows_inserted
FROM ({INGEST_BUCKET_LEDGER_RUNS_SQL}) GROUP BY ALL
"""

STREAM_NEW_FILES_SQL = f"""
WITH {FILE_STATES_CTE}
SELECT object_key, modified_at, events, rows_inserted FROM file_states WHERE events > 0
QUALIFY modified_at = min(modified_at) OVER (PARTITION BY object_key)
"""

_SENT_AS_FILES = " UNION ALL BY NAME ".join(
    f"SELECT '{ENTITY_SPECS[table].event_type}' AS entity_type, loaded_at < '2024-09-16 12:00' AS is_old, * FROM raw_{table}"
    for table in ("communities", "group_members", "media", "pinned_posts")
)

TRANSFER_THROUGH_OBJECT_STORES_SQL = f"""
SELECT if(is_old, 'archive', 'live') AS storage, loaded_at::DATE AS batch_date, entity_type,
    coalesce(created_at, joined_at) AS event_time,
    community_id, title, user_id, post_id, media_id, media_type, url, attached_to_post
FROM ({_SENT_AS_FILES})
"""

INGEST_ANNOUNCED_FILES_SQL = f"""
SELECT if(is_old, 'listing', 'manifest') AS found_by, loaded_at::DATE AS batch_date, entity_type, count(*) AS events
FROM ({_SENT_AS_FILES}) GROUP BY ALL
"""
