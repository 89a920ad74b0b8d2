"""DuckDB reference SQL for the expected results of the queries in this package."""

from kithmart.sources.sql import ACCEPTED_CTES, VALID_ROWS_CTES, get_field_names

# For each vertex and edge, loaded_at is the earliest time at which all of its dependencies had landed.
GRAPH = """
vertices(label, vertex_id, second_id, content, owner_id, ref_id, kind, created_at, loaded_at) AS (
    SELECT 'Reaction', reaction_id, '', reaction, user_id, target_id, target_type, created_at, loaded_at
        FROM accepted_reactions
    UNION ALL SELECT 'User', user_id, '', name, NULL, NULL, NULL, created_at, loaded_at FROM accepted_users
    UNION ALL SELECT 'Community', community_id, '', title, NULL, NULL, NULL, created_at, loaded_at
        FROM accepted_communities
    UNION ALL SELECT 'Post', post_id, '', text, user_id, NULL, NULL, created_at, loaded_at FROM accepted_posts
    UNION ALL SELECT 'Comment', comment_id, '', text, user_id, post_id, NULL, created_at, loaded_at
        FROM accepted_comments
    UNION ALL SELECT 'Media', media_id, '', url, NULL, attached_to_post, media_type, created_at, loaded_at
        FROM accepted_media
    UNION ALL SELECT 'PinnedPost', community_id, post_id, NULL, NULL, NULL, NULL, NULL, loaded_at
        FROM accepted_pinned_posts),
whole_comments AS (
    SELECT c.* REPLACE (greatest(c.loaded_at, u.loaded_at, p.loaded_at) AS loaded_at)
    FROM accepted_comments c JOIN accepted_users u USING (user_id) JOIN accepted_posts p USING (post_id)),
offered(rel, src_label, src, dst_label, dst, reaction, ts, loaded_at) AS (
    SELECT 'REACTED', 'User', user_id, if(target_type = 'post', 'Post', 'Comment'), target_id, reaction, created_at,
        loaded_at FROM accepted_reactions
    UNION ALL SELECT 'FRIENDS_WITH', 'User', user_id, 'User', friend_id, NULL, created_at, loaded_at
        FROM accepted_friends
    UNION ALL SELECT 'POSTED', 'User', user_id, 'Post', post_id, NULL, created_at, loaded_at FROM accepted_posts
    UNION ALL SELECT 'MEMBER_OF', 'User', user_id, 'Community', community_id, NULL, joined_at, loaded_at
        FROM accepted_group_members
    UNION ALL SELECT 'COMMENTED', 'User', user_id, 'Comment', comment_id, NULL, created_at, loaded_at
        FROM whole_comments
    UNION ALL SELECT 'ON', 'Comment', comment_id, 'Post', post_id, NULL, NULL, loaded_at FROM whole_comments
    UNION ALL SELECT 'PINNED', 'Community', community_id, 'Post', post_id, NULL, NULL, loaded_at
        FROM accepted_pinned_posts
    UNION ALL SELECT 'ATTACHED_TO', 'Media', media_id, 'Post', attached_to_post, NULL, NULL, loaded_at
        FROM accepted_media),
edges AS (
    SELECT rel, src_label, src, dst_label, dst, reaction, ts,
        min(greatest(e.loaded_at, s.loaded_at, d.loaded_at)) AS loaded_at
    FROM offered e JOIN vertices s ON s.label = src_label AND s.vertex_id = src
    JOIN vertices d ON d.label = dst_label AND d.vertex_id = dst
    GROUP BY ALL)"""
_GRAPH = f"{ACCEPTED_CTES}, {GRAPH}"

BUILD_GRAPH_VERTICES_SQL = f"WITH {_GRAPH} SELECT * EXCLUDE (loaded_at) FROM vertices"
BUILD_GRAPH_EDGES_SQL = f"WITH {_GRAPH} SELECT * EXCLUDE (loaded_at) FROM edges"

SYNC_PROPERTY_GRAPH_SQL = f"""
WITH {_GRAPH},
items(name, kind, loaded_at) AS (
    SELECT label, 'vertex', loaded_at FROM vertices
    UNION ALL SELECT rel, 'edge', loaded_at FROM edges
    UNION ALL SELECT unnest(['User', 'Community', 'Post', 'Comment', 'Media', 'PinnedPost', 'Reaction']), 'vertex', NULL
    UNION ALL SELECT unnest(
        ['FRIENDS_WITH', 'POSTED', 'MEMBER_OF', 'COMMENTED', 'ON', 'REACTED', 'PINNED', 'ATTACHED_TO']), 'edge', NULL),
sizes AS (
    SELECT name, kind, count(*) FILTER (loaded_at < '2024-09-01') AS early, count(loaded_at) AS final
    FROM items GROUP BY ALL)
SELECT 1 AS run_no, name, kind, early AS added, early AS total FROM sizes
UNION ALL SELECT 2, name, kind, final - early, final FROM sizes
"""

_RUN = "1 + ({0} >= '2024-09-16')::INTEGER + ({0} >= '2024-09-17')::INTEGER"
SYNC_NEW_GRAPH_ROWS_SQL = f"""
WITH {_GRAPH},
first_offers AS (
    SELECT rel, src_label, src, dst_label, dst, reaction, ts, min(coalesce(c.loaded_at, o.loaded_at)) AS offered_at
    FROM offered o LEFT JOIN accepted_comments c
        ON comment_id = CASE rel WHEN 'ON' THEN src WHEN 'COMMENTED' THEN dst END
    GROUP BY ALL)
SELECT e.* EXCLUDE (loaded_at), {_RUN.format("offered_at")} AS offered_run, {_RUN.format("loaded_at")} AS added_run
FROM edges e JOIN first_offers o USING (rel, src_label, src, dst_label, dst)
WHERE e.reaction IS NOT DISTINCT FROM o.reaction AND e.ts IS NOT DISTINCT FROM o.ts
"""

MERGE_VERTICES_SQL = f"""
WITH {VALID_ROWS_CTES},
delivered AS (
    SELECT *, loaded_at >= '2024-09-01' AS is_second FROM (
        SELECT 'Post' AS label, post_id AS vertex_id, text AS content, user_id AS owner_id, created_at, raw_id,
            loaded_at FROM complete_posts
        UNION ALL SELECT 'User', user_id, name, NULL, created_at, raw_id, loaded_at FROM complete_users)
    QUALIFY raw_id = max(raw_id) OVER (PARTITION BY label, vertex_id, is_second))
SELECT label, vertex_id, content, owner_id, created_at,
    CASE WHEN NOT is_second THEN 'kept' WHEN lag(content) OVER history IS NULL THEN 'inserted'
        WHEN content = lag(content) OVER history AND created_at = lag(created_at) OVER history
            AND owner_id IS NOT DISTINCT FROM lag(owner_id) OVER history THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM delivered
WINDOW history AS (PARTITION BY label, vertex_id ORDER BY is_second)
QUALIFY lead(label) OVER history IS NULL
"""

_LABELS = {
    **{
        "users": "User",
        "communities": "Community",
        "posts": "Post",
        "comments": "Comment",
    },
    **{"media": "Media", "pinned_posts": "PinnedPost", "reactions": "Reaction"},
}
_VERTEX_CELLS = " UNION ALL ".join(
    f"FROM accepted_{table} SELECT '{label}', '{name}', {f'NULL, {name}' if name == 'created_at' else f'{name}, NULL'}"
    for table, label in _LABELS.items()
    for name in get_field_names(table)
)
EXPORT_GRAPH_FOR_BULK_LOAD_SQL = f"""
WITH {_GRAPH},
cells(name, field, words, moment) AS (
    SELECT rel, if(rel = 'MEMBER_OF', 'joined_at', 'created_at'), NULL::VARCHAR, ts FROM edges WHERE ts IS NOT NULL
    UNION ALL SELECT rel, 'src', src, NULL FROM edges UNION ALL SELECT rel, 'dst', dst, NULL FROM edges
    UNION ALL SELECT rel, 'reaction', reaction, NULL FROM edges WHERE rel = 'REACTED' UNION ALL {_VERTEX_CELLS})
SELECT name, field, count(*) AS records, count(DISTINCT words) + count(DISTINCT moment) AS distinct_values,
    sum(strlen(words))::BIGINT AS string_bytes, max(moment) AS latest_time
FROM cells GROUP BY ALL
"""
