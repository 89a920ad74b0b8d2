"""DuckDB reference queries that compute the final results of the streaming queries in a single batch."""

from kithmart.sources.sql import ACTIONS_CTES, FRIENDSHIP_CTES, VALID_ROWS_CTES

STREAM_ACTIVE_USERS_SQL = f"""
WITH {ACTIONS_CTES}, used AS (SELECT *, created_at::DATE AS day FROM actions WHERE event_id IS NOT NULL)
SELECT dt, count(DISTINCT event_id) FILTER (day = dt AND kind = 'post') AS total_posts,
    count(DISTINCT event_id) FILTER (day = dt AND kind = 'comment') AS total_comments,
    count(DISTINCT event_id) FILTER (day = dt AND kind = 'reaction') AS total_reactions,
    count(DISTINCT user_id) FILTER (day = dt) AS dau, count(DISTINCT user_id) AS wau
FROM (SELECT DISTINCT day AS dt FROM used) JOIN used ON day BETWEEN dt - 6 AND dt GROUP BY dt
"""

STREAM_TRENDING_POSTS_SQL = """
WITH windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        target_id AS post_id, user_id
    FROM raw_reactions
    WHERE target_type = 'post' AND target_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY users DESC, post_id)::INTEGER AS place,
    post_id, users
FROM (SELECT window_start, post_id, count(DISTINCT user_id) AS users FROM windows GROUP BY ALL) QUALIFY place <= 3
"""

STREAM_FRIEND_CENTRALITY_SQL = f"""
WITH {FRIENDSHIP_CTES} SELECT user_id, degree, degree / max(degree) OVER () AS degree_centrality FROM degrees
"""

STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH {ACTIONS_CTES},
marked AS (
    SELECT *, if(created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) <= INTERVAL 30 MINUTES,
        NULL, created_at) AS opening
    FROM (SELECT DISTINCT user_id, created_at FROM actions))
SELECT user_id, session_start, max(created_at) AS session_end, count(*) AS moments
FROM (SELECT *, max(opening) OVER (PARTITION BY user_id ORDER BY created_at) AS session_start FROM marked)
GROUP BY ALL
"""

STREAM_EARLY_COMMENTS_SQL = f"""
WITH {VALID_ROWS_CTES}
SELECT DISTINCT post_id, p.user_id AS author_id, p.created_at AS posted_at, comment_id, c.user_id AS commenter_id,
    c.created_at AS commented_at
FROM complete_posts p JOIN complete_comments c USING (post_id)
WHERE c.created_at >= p.created_at AND c.created_at < p.created_at + INTERVAL 1 HOUR
"""
