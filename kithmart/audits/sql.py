"""DuckDB SQL equivalents of the queries in this package."""

from kithmart.sources.sql import (
    FILE_STATES_CTE,
    VALID_ROWS_CTES,
    KNOWN_EVENT_TYPES,
    ENTITY_SPECS,
    TOPIC_EVENTS_CTE,
    get_field_names,
    json_field_sql,
)


def _key_fields(table: str) -> list[str]:
    return ENTITY_SPECS[table].key.split(", ")


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT 'raw_{table}' AS child_table, '{column}' AS child_column, 'raw_{parent}' AS parent_table,
        count(*) AS child_rows, count(*) - count({column}) AS null_rows,
        count({column}) FILTER (id IS NULL) AS orphan_rows, count(*) FILTER (earliest > loaded_at) AS early_rows,
        count(DISTINCT {column}) FILTER (id IS NULL) AS missing_ids
    FROM raw_{table}
    LEFT JOIN (SELECT {ENTITY_SPECS[parent].key} AS id, min(loaded_at) AS earliest FROM raw_{parent} GROUP BY ALL)
        ON id = {column}"""
    for table, spec in ENTITY_SPECS.items()
    for column, parent in spec.parents.items()
)

DANGLING_TARGETS_SQL = """
SELECT target_type, target_id, count(DISTINCT like_id) AS likes, count(DISTINCT reaction_id) AS reactions,
    min(loaded_at) AS first_loaded_at
FROM (SELECT * FROM raw_likes UNION ALL BY NAME SELECT * FROM raw_reactions)
WHERE coalesce(like_id, reaction_id) IS NOT NULL AND target_id IS NOT NULL AND CASE target_type
    WHEN 'post' THEN NOT EXISTS (SELECT 1 FROM raw_posts WHERE post_id = target_id)
    WHEN 'comment' THEN NOT EXISTS (SELECT 1 FROM raw_comments WHERE comment_id = target_id) END
GROUP BY ALL
"""

KEY_COLLISION_AUDIT_SQL = f"WITH {VALID_ROWS_CTES}" + " UNION ALL ".join(f"""
    SELECT '{spec.event_type}' AS entity_type, {_key_fields(table)[0]} AS key_1,
        {[*_key_fields(table), "''"][1]} AS key_2,
        count(*) AS deliveries, count(DISTINCT content) AS variants, min(raw_id) AS first_raw_id,
        count(*) FILTER (content <> first_content) AS conflicting
    FROM (
        SELECT *, json_array({", ".join(get_field_names(table))})::VARCHAR AS content,
            first(content) OVER (PARTITION BY {spec.key} ORDER BY raw_id) AS first_content
        FROM complete_{table})
    GROUP BY {spec.key} HAVING variants > 1""" for table, spec in ENTITY_SPECS.items())

TIME_ORDER_AUDIT_SQL = f"""
WITH {VALID_ROWS_CTES},
compared(entity_type, entity_id, ref_type, ref_id, own_time, other_time) AS (
    SELECT 'post', post_id, 'user', user_id, e.created_at, o.created_at FROM posts e JOIN users o USING (user_id)
    UNION ALL SELECT 'comment', comment_id, 'user', user_id, e.created_at, o.created_at
        FROM comments e JOIN users o USING (user_id)
    UNION ALL SELECT 'comment', comment_id, 'post', post_id, e.created_at, o.created_at
        FROM comments e JOIN posts o USING (post_id)
    UNION ALL SELECT 'reaction', reaction_id, 'user', user_id, e.created_at, o.created_at
        FROM reactions e JOIN users o USING (user_id)
    UNION ALL SELECT 'reaction', reaction_id, 'post', target_id, e.created_at, o.created_at
        FROM reactions e JOIN posts o ON target_id = post_id AND target_type = 'post'
    UNION ALL SELECT 'reaction', reaction_id, 'comment', target_id, e.created_at, o.created_at
        FROM reactions e JOIN comments o ON target_id = comment_id AND target_type = 'comment')
SELECT entity_type, entity_id, ref_type, ref_id, epoch_us(other_time) - epoch_us(own_time) AS micros_early
FROM compared WHERE own_time < other_time
"""

_TRANSPORT_KEYS = " UNION ALL ".join(
    f"""SELECT entity_type, topic, {json_field_sql(_key_fields(table)[0])} AS key_1,
        {[*map(json_field_sql, _key_fields(table)), "''"][1]} AS key_2
    FROM both_transports WHERE entity_type = '{ENTITY_SPECS[table].event_type}'"""
    for table in ("communities", "group_members", "media", "pinned_posts")
)
TRANSPORT_RECONCILIATION_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {FILE_STATES_CTE},
both_transports AS (SELECT * FROM topic_events UNION ALL BY NAME SELECT * FROM file_events)
SELECT entity_type, key_1, key_2, count(topic) AS topic_copies, count(*) - count(topic) AS bucket_copies,
    CASE WHEN topic_copies > 0 AND bucket_copies > 0 THEN 'both' WHEN topic_copies > 0 THEN 'topic_only'
        ELSE 'bucket_only' END AS found_in
FROM ({_TRANSPORT_KEYS}) WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL GROUP BY entity_type, key_1, key_2
"""

REWRITTEN_FILE_LOSSES_SQL = f"""
WITH {FILE_STATES_CTE},
consumed AS (
    SELECT object_key, first(items ORDER BY modified_at) AS items
    FROM file_states WHERE events > 0 GROUP BY object_key),
lost AS (
    SELECT object_key, json(event)::VARCHAR AS event FROM file_events
    EXCEPT ALL SELECT object_key, json(unnest(items))::VARCHAR FROM consumed)
SELECT object_key, json_extract_string(event, '$.type') AS entity_type, count(*) AS lost_events
FROM lost WHERE entity_type IN {KNOWN_EVENT_TYPES} GROUP BY ALL
"""

_DECLARED_FIELDS = " ".join(
    f"WHEN '{spec.event_type}' THEN {get_field_names(table)}"
    for table, spec in ENTITY_SPECS.items()
)
EVENT_SCHEMA_DRIFT_SQL = f"""
WITH {TOPIC_EVENTS_CTE},
members AS (
    SELECT entity_type, sent_at, unnest(json_keys(event)) AS field_name, unnest(json_type(event, '$.*')) AS kind
    FROM topic_events)
SELECT entity_type, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_kind,
    count(*) AS events, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    list_contains(CASE entity_type {_DECLARED_FIELDS} END, field_name) AS declared
FROM members WHERE field_name <> 'type' GROUP BY ALL
"""
