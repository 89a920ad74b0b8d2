"""DuckDB reference SQL for the queries in this package."""

from kithmart.sources.sql import (
    ACCEPTED_CTES,
    VALID_ROWS_CTES,
    ENTITY_SPECS,
    TOPIC_EVENTS_CTE,
    get_field_names,
    union_over_tables,
    build_load_ctes,
    build_typed_ctes,
)

TOPIC_ORDER = "sent_at, topic, partition_no, offset_no"


def _accepted_rows_sql(table: str) -> str:
    return f"WITH {ACCEPTED_CTES} SELECT {', '.join(get_field_names(table))}, raw_id FROM accepted_{table}"


LOAD_COMMUNITIES_SQL = _accepted_rows_sql("communities")
LOAD_POSTS_SQL = _accepted_rows_sql("posts")
LOAD_COMMENTS_SQL = _accepted_rows_sql("comments")
LOAD_GROUP_MEMBERS_SQL = _accepted_rows_sql("group_members")
LOAD_PINNED_POSTS_SQL = _accepted_rows_sql("pinned_posts")
LOAD_FRIENDS_SQL = _accepted_rows_sql("friends")
LOAD_LIKES_SQL = _accepted_rows_sql("likes")
LOAD_REACTIONS_SQL = _accepted_rows_sql("reactions")
LOAD_MEDIA_SQL = (
    f"WITH {ACCEPTED_CTES} SELECT raw_id, media_id, status FROM accepted_status_media"
)

LOAD_USERS_SQL = f"""
WITH {VALID_ROWS_CTES}
SELECT user_id, name, created_at, raw_id, if(loaded_at < '2024-09-01', 1, 2) AS run_no FROM complete_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY run_no, raw_id) = 1
"""

_STATUS_COUNTS = """
SELECT '{type}' AS entity_type, count(*) FILTER (status = 'inserted') AS inserted,
    count(*) FILTER (status = 'duplicate') AS duplicate, count(*) FILTER (status = 'invalid') AS invalid,
    count(*) FILTER (status = 'check_failed') AS check_failed, count(*) FILTER (status = 'orphan') AS orphan,
    inserted + duplicate AS ok_rows, count(*) - ok_rows AS error_rows
FROM accepted_status_{table}
"""
LOAD_DETAIL_LAYER_SQL = f"WITH {ACCEPTED_CTES} {union_over_tables(_STATUS_COUNTS)}"

LOAD_DETAIL_FROM_JSON_SQL = f"""
WITH {TOPIC_EVENTS_CTE}, {build_typed_ctes("topic_events")}, {build_load_ctes("typed", "loaded", TOPIC_ORDER)}
{union_over_tables("SELECT topic, partition_no, offset_no, entity_type, status FROM loaded_status_{table}")}
"""

_SECOND_LOAD = ",\n".join(
    f"""offered_{table} AS (SELECT 1 AS part, * FROM accepted_{table}
        UNION ALL BY NAME SELECT 2 AS part, * FROM raw_{table}
        UNION ALL BY NAME SELECT 3 AS part, * FROM typed_{table})"""
    for table in ENTITY_SPECS
)
_MERGE_COUNTS = """
SELECT '{type}' AS entity_type, count(*) FILTER (part = 1) AS rows_before,
    count(*) FILTER (part = 2) AS orphans_admitted, count(*) FILTER (part = 3) AS new_from_topics,
    count(*) AS rows_after
FROM merged_{table}
"""
MERGE_BACKLOG_INTO_DETAIL_SQL = f"""
WITH {ACCEPTED_CTES}, {TOPIC_EVENTS_CTE}, {build_typed_ctes("topic_events")}, {_SECOND_LOAD},
{build_load_ctes("offered", "merged", f"part, raw_id, {TOPIC_ORDER}")}
{union_over_tables(_MERGE_COUNTS)}
"""


def scheduled_run_sql(run: int, visibility_filter: str) -> str:
    """Build the CTEs for one run: a load of the previously stored rows, followed by all raw rows visible to the run."""
    input_ctes = ",\n".join(
        f"offered{run}_{table} AS MATERIALIZED (SELECT 2 AS part, * FROM raw_{table} WHERE {visibility_filter}"
        + (
            f" UNION ALL SELECT * REPLACE (1 AS part) FROM run{run - 1}_{table})"
            if run > 1
            else ")"
        )
        for table in ENTITY_SPECS
    )
    return (
        f"{input_ctes}, {build_load_ctes(f'offered{run}', f'run{run}', 'part, raw_id')}"
    )


def _scheduled_counts_sql(run: int, previous_run_filter: str) -> str:
    return union_over_tables(
        f"""SELECT {run} AS run_no, '{{type}}' AS entity_type, count(*) FILTER (status = 'inserted') AS inserted,
            count(*) FILTER (status = 'inserted' AND {previous_run_filter}) AS orphans_admitted,
            count(*) FILTER (status = 'orphan') AS waiting,
            count(*) FILTER (status IN ('inserted', 'duplicate')) AS ok_rows, count(*) - ok_rows AS error_rows
        FROM run{run}_status_{{table}} WHERE part = 2"""
    )


_RUN_VISIBILITY_FILTERS = (
    "false",
    "loaded_at < '2024-09-16'",
    "loaded_at < '2024-09-17'",
    "true",
)
SCHEDULED_DETAIL_LOADS_SQL = f"""
WITH {", ".join(scheduled_run_sql(run, _RUN_VISIBILITY_FILTERS[run]) for run in (1, 2, 3))}
{" UNION ALL ".join(_scheduled_counts_sql(run, _RUN_VISIBILITY_FILTERS[run - 1]) for run in (1, 2, 3))}
"""

_ROW_ERRORS = "SELECT '{type}' AS entity_type, raw_id, status, fault[2] AS bad_field FROM accepted_status_{table}"
QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH {ACCEPTED_CTES}
SELECT * FROM ({union_over_tables(_ROW_ERRORS)}) WHERE status NOT IN ('inserted', 'duplicate')
"""

_FIRST_RUN = "(epoch_us(r.loaded_at) + 299999999) // 300000000"
LATE_PARENT_RETRY_SQL = f"""
WITH {VALID_ROWS_CTES},
stored_users AS (SELECT user_id, min({_FIRST_RUN}) AS run FROM complete_users r GROUP BY ALL),
stored_posts AS (
    SELECT 'post' AS entity_type, post_id AS entity_id, raw_id, {_FIRST_RUN} AS seen, greatest(seen, u.run) AS stored_in
    FROM complete_posts r JOIN stored_users u USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY stored_in, raw_id) = 1),
stored_comments AS (
    SELECT 'comment', comment_id, r.raw_id, {_FIRST_RUN} AS first_seen,
        greatest(first_seen, u.run, p.stored_in) AS ready
    FROM complete_comments r JOIN stored_users u USING (user_id) JOIN stored_posts p ON p.entity_id = r.post_id
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ready, r.raw_id) = 1)
SELECT entity_type, entity_id, raw_id, make_timestamp(stored_in * 300000000) AS admitted_at,
    stored_in - seen AS runs_waited
FROM (SELECT * FROM stored_posts UNION ALL SELECT * FROM stored_comments)
"""


def _removed_rows_cte(table: str) -> str:
    _, key, _, _, parents = ENTITY_SPECS[table]
    delete_marker_col = {"users": "name", "communities": "title", "posts": "text"}.get(
        table
    )
    is_requested = (
        f"{key} IN (SELECT {key} FROM raw_{table} WHERE {delete_marker_col} = '[deleted]')"
        if delete_marker_col
        else "false"
    )
    cascade_conditions = [
        f"{fk_col} IN (SELECT {ENTITY_SPECS[parent].key} FROM removed_{parent})"
        for fk_col, parent in parents.items()
    ]
    return f"""removed_{table} AS (
        SELECT *, if({is_requested}, 'requested', 'cascade') AS cause FROM accepted_{table}
        WHERE {" OR ".join([is_requested, *cascade_conditions])})"""


REMOVED_ROWS_CTES = ", ".join(map(_removed_rows_cte, ENTITY_SPECS))

CASCADE_DELETE_SQL = f"""
WITH {ACCEPTED_CTES}, {REMOVED_ROWS_CTES}
{union_over_tables("SELECT '{type}' AS entity_type, raw_id, cause FROM removed_{table}")}
"""
