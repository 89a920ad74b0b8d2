"""Building blocks for the DuckDB reference queries that the tests compare the Spark jobs against.

They deliberately reimplement the rules and share no code with the jobs.
"""

from typing import NamedTuple


class EntitySpec(NamedTuple):
    event_type: str
    key: str
    other_fields: str
    allowed: dict[str, str]
    parents: dict[str, str]


ENTITY_SPECS = {
    "users": EntitySpec("user", "user_id", "name, created_at", {}, {}),
    "communities": EntitySpec("community", "community_id", "title, created_at", {}, {}),
    "posts": EntitySpec(
        "post", "post_id", "user_id, text, created_at", {}, {"user_id": "users"}
    ),
    "comments": EntitySpec(
        "comment",
        "comment_id",
        "post_id, user_id, text, created_at",
        {},
        {"post_id": "posts", "user_id": "users"},
    ),
    "media": EntitySpec(
        "media",
        "media_id",
        "media_type, url, attached_to_post, created_at",
        {
            "media_type": "IN ('photo', 'video', 'album')",
            "attached_to_post": "IS NOT NULL",
        },
        {"attached_to_post": "posts"},
    ),
    "group_members": EntitySpec(
        "group_member",
        "community_id, user_id",
        "joined_at",
        {},
        {"community_id": "communities", "user_id": "users"},
    ),
    "pinned_posts": EntitySpec(
        "pinned_post",
        "community_id, post_id",
        "",
        {},
        {"community_id": "communities", "post_id": "posts"},
    ),
    "friends": EntitySpec(
        "friend",
        "user_id, friend_id",
        "created_at",
        {"friend_id": "<> user_id"},
        {"user_id": "users", "friend_id": "users"},
    ),
    "likes": EntitySpec(
        "like",
        "like_id",
        "user_id, target_type, target_id, created_at",
        {"target_type": "IN ('post', 'comment')"},
        {"user_id": "users"},
    ),
    "reactions": EntitySpec(
        "reaction",
        "reaction_id",
        "user_id, target_type, target_id, reaction, created_at",
        {
            "target_type": "IN ('post', 'comment')",
            "reaction": "IN ('like', 'love', 'wow', 'angry', 'sad')",
        },
        {"user_id": "users"},
    ),
}


def get_field_names(table: str) -> list[str]:
    return f"{ENTITY_SPECS[table].key}, {ENTITY_SPECS[table].other_fields}".replace(
        ",", " "
    ).split()


def union_over_tables(template: str) -> str:
    """Render a SQL template for all ten tables, substituting ``{table}`` and ``{type}``, and union the results."""
    return " UNION ALL ".join(
        template.format(table=table, type=spec.event_type)
        for table, spec in ENTITY_SPECS.items()
    )


def build_load_ctes(source: str, target: str, order_by: str = "raw_id") -> str:
    """Build CTEs that load ``<source>_<table>``: every row's load status, and inserted rows as ``<target>_<table>``."""
    ctes = []
    for table, (_, key, _, allowed, parents) in ENTITY_SPECS.items():
        error_conditions = {
            "invalid": {
                name: f"{name} IS NULL"
                for name in get_field_names(table)
                if name != "attached_to_post"
            },
            "check_failed": {
                name: f"NOT ({name} {constraint})"
                for name, constraint in allowed.items()
            },
            "orphan": {
                name: f"{name} NOT IN (SELECT {ENTITY_SPECS[parent].key} FROM {target}_{parent})"
                for name, parent in parents.items()
            },
        }
        when_clauses = " ".join(
            f"WHEN {condition} THEN ['{status}', '{name}']"
            for status, conditions in error_conditions.items()
            for name, condition in conditions.items()
        )
        ctes.append(
            f"""{target}_status_{table} AS (
                SELECT *, CASE WHEN fault[1] IN ('invalid', 'check_failed') THEN fault[1]
                    WHEN bool_or(fault IS NULL) OVER (
                        PARTITION BY {key} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                    ) THEN 'duplicate'
                    ELSE coalesce(fault[1], 'inserted') END AS status
                FROM (SELECT *, CASE {when_clauses} END AS fault FROM {source}_{table})),
            {target}_{table} AS (
                SELECT * EXCLUDE (fault, status) FROM {target}_status_{table} WHERE status = 'inserted')"""
        )
    return ",\n".join(ctes)


def calendar(start_date: str, end_date: str) -> str:
    return f"calendar AS (SELECT DATE '{start_date}' + unnest(range(DATE '{end_date}' - DATE '{start_date}' + 1))::INTEGER AS dt)"


ACCEPTED_CTES = build_load_ctes("raw", "accepted")

VALID_ROWS_CTES = ",\n".join(
    f"""complete_{table} AS (
        SELECT * FROM raw_{table} WHERE {" AND ".join(f"{name} IS NOT NULL" for name in get_field_names(table))}),
    {table} AS (SELECT * FROM complete_{table} QUALIFY raw_id = min(raw_id) OVER (PARTITION BY {spec.key}))"""
    for table, spec in ENTITY_SPECS.items()
)

INTERACTIONS_CTE = """interactions AS (
    SELECT i.*, p.user_id AS author_id
    FROM (SELECT post_id, user_id, created_at FROM comments
        UNION ALL SELECT target_id, user_id, created_at FROM reactions WHERE target_type = 'post') i
    JOIN posts p USING (post_id))"""

ACTIVITY_CTE_TEMPLATE = """activity AS (
    SELECT 'post' AS kind, post_id AS event_id, user_id, created_at, loaded_at FROM {0}posts
    UNION ALL SELECT 'comment', comment_id, user_id, created_at, loaded_at FROM {0}comments
    UNION ALL SELECT 'reaction', reaction_id, user_id, created_at, loaded_at FROM {0}reactions)"""

ACTIONS_CTES = f"""{ACTIVITY_CTE_TEMPLATE.format("raw_")},
actions AS (SELECT * FROM activity WHERE user_id IS NOT NULL AND created_at IS NOT NULL)"""

FRIENDSHIP_CTES = """arcs AS (
    SELECT user_id, friend_id FROM raw_friends WHERE user_id <> friend_id
    UNION SELECT friend_id, user_id FROM raw_friends WHERE user_id <> friend_id),
degrees AS (SELECT user_id, count(*) AS degree FROM arcs GROUP BY ALL)"""

KNOWN_EVENT_TYPES = tuple(spec.event_type for spec in ENTITY_SPECS.values())

TOPIC_EVENTS_CTE = f"""topic_events AS (
    SELECT *, json_extract_string(event, '$.type') AS entity_type
    FROM (SELECT * EXCLUDE (payload), try(json(decode(payload))) AS event FROM topic_messages)
    WHERE json_extract_string(event, '$.type') IN {KNOWN_EVENT_TYPES})"""

FILE_STATES_CTE = rf"""file_states AS (
    SELECT object_key, modified_at, items, len(items) AS events,
        len([item FOR item IN items IF json_extract_string(item, '$.type') IN {KNOWN_EVENT_TYPES}]) AS rows_inserted
    FROM (
        SELECT *, CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN 'OBJECT' THEN [document]
            ELSE list_filter(regexp_split_to_array(text, '[\r\n]'), lambda line: json_valid(line))::JSON[] END AS items
        FROM (
            SELECT DISTINCT object_key, modified_at, try(decode(content)) AS text, try_cast(text AS JSON) AS document
            FROM bucket_objects))),
file_events AS (
    SELECT *, json_extract_string(event, '$.type') AS entity_type
    FROM (
        SELECT object_key, unnest(items) AS event, unnest(range(events)) AS position
        FROM (SELECT * FROM file_states QUALIFY modified_at = max(modified_at) OVER (PARTITION BY object_key))))"""


def json_field_sql(name: str) -> str:
    """Return SQL that extracts a field from ``event``: a JSON string, a valid timestamp for ``*_at``, or else null."""
    json_type = f"json_type(event, '$.{name}')"
    text = f"json_extract_string(event, '$.{name}')"
    if not name.endswith("_at"):
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END"
    epoch = f"try_cast({text} AS DECIMAL(24, 6))"
    return rf"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try(make_timestamp(({epoch} * if({epoch} > 2e10, 1000, 1000000))::BIGINT))
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{{1,6}})?')
            THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ))) END"""


def invalid_json_field_sql(table: str) -> str:
    explicit_null = "json_type(event, '$.attached_to_post') IS NOT DISTINCT FROM 'NULL'"
    when_clauses = (
        f"WHEN ({json_field_sql(name)}) IS NULL AND NOT ({explicit_null if name == 'attached_to_post' else 'false'}) "
        f"THEN '{name}'"
        for name in get_field_names(table)
    )
    return f"CASE {' '.join(when_clauses)} END"


def build_typed_ctes(events_table: str) -> str:
    """Build ``typed_<table>`` CTEs that parse JSON events into columns, which are all null for a malformed event."""
    return ",\n".join(
        f"""typed_{table} AS (
            SELECT * EXCLUDE (event, bad_field),
                {", ".join(f"if(bad_field IS NULL, {json_field_sql(name)}, NULL) AS {name}" for name in get_field_names(table))}
            FROM (SELECT *, {invalid_json_field_sql(table)} AS bad_field
                FROM {events_table} WHERE entity_type = '{spec.event_type}'))"""
        for table, spec in ENTITY_SPECS.items()
    )
