"""DuckDB reference SQL for the expected results of the queries in this package."""

from kithmart.detail.sql import REMOVED_ROWS_CTES, TOPIC_ORDER, scheduled_run_sql
from kithmart.graph.sql import GRAPH
from kithmart.marts.sql import MART_CTES
from kithmart.sources.sql import (
    ACCEPTED_CTES,
    FILE_STATES_CTE,
    ENTITY_SPECS,
    TOPIC_EVENTS_CTE,
    calendar,
    get_field_names,
    union_over_tables,
    build_load_ctes,
    build_typed_ctes,
)

EVENTS_TO_MARTS_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {FILE_STATES_CTE},
both_transports AS (SELECT *, sent_at AS loaded_at FROM topic_events UNION ALL BY NAME SELECT * FROM file_events),
{build_typed_ctes("both_transports")},
{build_load_ctes("typed", "accepted", "sent_at NULLS LAST, topic, partition_no, offset_no, object_key, position")},
{calendar("2024-10-01", "2024-10-14")}, {MART_CTES}
SELECT dt, total_posts, total_comments, total_reactions, new_members, dau, wau, mau, total_friendships
FROM platform JOIN community USING (dt) JOIN graph USING (dt)
"""

_RECOMPUTED_COUNTS_SQL = f"""{GRAPH}, {MART_CTES},
days AS (
    SELECT dt::VARCHAR AS subject, total_posts, total_comments, total_reactions, dau, wau, mau, new_members,
        total_friendships, count(degree) AS centrality_rows
    FROM platform JOIN community USING (dt) JOIN graph USING (dt) LEFT JOIN centrality USING (dt) GROUP BY ALL)
SELECT * FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (subject)) INTO NAME measure VALUE amount)
UNION ALL SELECT 'graph', label, count(one) FROM (
    SELECT label, 1 AS one FROM vertices UNION ALL SELECT rel, 1 FROM edges
    UNION ALL SELECT unnest(['User', 'Community', 'Post', 'Comment', 'Media', 'PinnedPost', 'Reaction', 'FRIENDS_WITH',
        'POSTED', 'MEMBER_OF', 'COMMENTED', 'ON', 'REACTED', 'PINNED', 'ATTACHED_TO']), NULL)
GROUP BY label"""
_SURVIVING_CTES = ", ".join(
    f"surviving_{table} AS (SELECT * FROM accepted_{table} ANTI JOIN removed_{table} USING (raw_id))"
    for table in ENTITY_SPECS
)
PROPAGATE_DELETIONS_SQL = f"""
WITH {ACCEPTED_CTES}, {REMOVED_ROWS_CTES}, {_SURVIVING_CTES}, {calendar("2024-07-01", "2024-09-30")},
earlier AS (WITH {_RECOMPUTED_COUNTS_SQL}), later AS (WITH {_RECOMPUTED_COUNTS_SQL.replace("accepted_", "surviving_")})
SELECT subject, measure, earlier.amount AS count_before, later.amount AS count_after
FROM earlier JOIN later USING (subject, measure)
"""


def _build_profile_sql(layer: str, source_prefix: str, table: str) -> str:
    time_fields = [name for name in get_field_names(table) if name.endswith("_at")]
    null_count_sql = " + ".join(
        f"count(raw_id) - count({name})" for name in get_field_names(table)
    )
    string_bytes_sql = " + ".join(
        f"coalesce(sum(strlen({name})), 0)"
        for name in get_field_names(table)
        if name not in time_fields
    )
    return f"""SELECT taken_at, '{layer}' AS layer, '{table}' AS table_name, count(raw_id) AS row_count,
        {null_count_sql} AS null_fields, ({string_bytes_sql})::BIGINT AS string_bytes,
        max({time_fields[0] if time_fields else "NULL::TIMESTAMP"}) AS latest_time
    FROM kept LEFT JOIN {source_prefix}_{table} ON loaded_at < taken_at GROUP BY taken_at"""


_PROFILE_QUERIES = [
    _build_profile_sql(*layer, table)
    for layer in (("raw", "raw"), ("dds", "accepted"))
    for table in ENTITY_SPECS
]
BACKUP_RESTORE_WAREHOUSE_SQL = f"""
WITH {ACCEPTED_CTES}, kept(taken_at) AS (VALUES (TIMESTAMP '2024-09-23 02:00:00'), (TIMESTAMP '2024-09-30 02:00:00'))
{" UNION ALL ".join(_PROFILE_QUERIES)}
"""


def _build_run_counts_sql(turn: int) -> str:
    event_counts_sql = union_over_tables(
        f"""SELECT {turn}, 'detail', '{{type}}', count(*) FROM run{turn}_{{table}}
        UNION ALL SELECT {turn}, 'waiting', '{{type}}', count(*)
        FROM run{turn}_status_{{table}} WHERE status = 'orphan'"""
    )
    derived_counts_sql = _RECOMPUTED_COUNTS_SQL.replace("accepted_", f"run{turn}_")
    return f"SELECT {turn} AS turn_no, * FROM (WITH {derived_counts_sql}) UNION ALL {event_counts_sql}"


_RUN_FILTERS = {
    1: "loaded_at < '2024-09-16'",
    2: "loaded_at < '2024-09-17'",
    3: "loaded_at < '2024-09-24'",
    4: "true",
}
KEEP_WAREHOUSE_CURRENT_SQL = f"""
WITH {", ".join(scheduled_run_sql(*run) for run in _RUN_FILTERS.items())}, {calendar("2024-07-01", "2024-09-30")}
{" UNION ALL ".join(map(_build_run_counts_sql, _RUN_FILTERS))}
"""


def _build_two_load_ctes(order_by: str) -> str:
    """Build CTEs that load the ``early`` ``typed_`` events into ``first_``, then all events on top, early ones first."""
    early_ctes = ", ".join(
        f"early_{table} AS MATERIALIZED (SELECT * FROM typed_{table} WHERE early)"
        for table in ENTITY_SPECS
    )
    candidate_ctes = ", ".join(
        f"""offered_{table} AS MATERIALIZED (
            SELECT 0 AS part, * FROM first_{table} UNION ALL SELECT 2 - early::INTEGER, * FROM typed_{table})"""
        for table in ENTITY_SPECS
    )
    first_load = build_load_ctes("early", "first", order_by)
    second_load = build_load_ctes("offered", "accepted", f"part, {order_by}")
    return f"{early_ctes}, {first_load}, {candidate_ctes}, {second_load}"


_RECOVERED_EVENTS_TEMPLATE = """SELECT 'raw', '{type}', count(*) FROM typed_{table}
UNION ALL SELECT 'detail', '{type}', count(*) FROM accepted_{table}"""
RECOVER_WAREHOUSE_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {FILE_STATES_CTE},
log_ends AS (
    SELECT topic, partition_no, min(offset_no) FILTER (sent_at >= '2024-10-08') AS log_end
    FROM topic_messages GROUP BY ALL),
sightings AS (
    SELECT * FROM (SELECT *, true AS early FROM file_states WHERE modified_at < '2024-10-08'
        UNION ALL SELECT *, false FROM file_states)
    QUALIFY modified_at = max(modified_at) OVER (PARTITION BY object_key, early)),
landed AS MATERIALIZED (
    SELECT *, coalesce(offset_no < log_end, true) AS early, sent_at AS loaded_at
    FROM topic_events JOIN log_ends USING (topic, partition_no)
    UNION ALL BY NAME SELECT *, json_extract_string(event, '$.type') AS entity_type FROM (
        SELECT object_key, early, unnest(items) AS event, unnest(range(events)) AS position
        FROM (SELECT * FROM sightings WHERE events > 0 QUALIFY early = max(early) OVER (PARTITION BY object_key)))),
{build_typed_ctes("landed")},
{_build_two_load_ctes("sent_at NULLS LAST, topic, partition_no, offset_no, object_key, position")},
{calendar("2024-10-01", "2024-10-14")}, {_RECOMPUTED_COUNTS_SQL}
UNION ALL {union_over_tables(_RECOVERED_EVENTS_TEMPLATE)}
"""

_STORED_BY_PASS_TEMPLATE = """SELECT 1 AS pass_no, sent_at::DATE AS load_date, entity_type FROM first_{table}
UNION ALL SELECT 2, sent_at::DATE, entity_type FROM accepted_{table}"""
ROLL_UP_RAW_BATCHES_SQL = f"""
WITH {TOPIC_EVENTS_CTE},
landed AS MATERIALIZED (SELECT *, sent_at < '2024-10-08 12:00:00' AS early FROM topic_events),
{build_typed_ctes("landed")}, {_build_two_load_ctes(TOPIC_ORDER)},
stored AS (SELECT *, count(*) AS inserted FROM ({union_over_tables(_STORED_BY_PASS_TEMPLATE)}) GROUP BY ALL),
layout AS (
    SELECT pass_no, sent_at::DATE AS load_date, entity_type, count(*) AS events,
        count(*) FILTER (early OR pass_no = 2) AS rolled_events,
        count(DISTINCT hour(sent_at) // 6) FILTER (NOT early AND pass_no = 1) AS open_batches
    FROM landed, (VALUES (1), (2)) passes(pass_no) GROUP BY ALL)
SELECT * REPLACE (coalesce(inserted, 0) AS inserted)
FROM layout LEFT JOIN stored USING (pass_no, load_date, entity_type)
"""
