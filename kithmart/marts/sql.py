"""DuckDB reference SQL for the queries in this package. Each day is recomputed independently from the detail rows."""

from kithmart.sources.sql import ACCEPTED_CTES, ACTIVITY_CTE_TEMPLATE, calendar


def _platform_counts_sql(source: str) -> str:
    return f"""
    SELECT dt, count(*) FILTER (kind = 'post' AND day = dt) AS total_posts,
        count(*) FILTER (kind = 'comment' AND day = dt) AS total_comments,
        count(*) FILTER (kind = 'reaction' AND day = dt) AS total_reactions,
        if(total_posts = 0, 0, (total_comments + total_reactions) / total_posts) AS interactions_per_post,
        count(DISTINCT user_id) FILTER (day = dt) AS dau, count(DISTINCT user_id) FILTER (day > dt - 7) AS wau,
        count(DISTINCT user_id) AS mau,
        if(wau = 0, 0, dau / wau) AS dau_wau_ratio, if(mau = 0, 0, wau / mau) AS wau_mau_ratio
    FROM calendar LEFT JOIN (SELECT *, created_at::DATE AS day FROM {source}) ON day BETWEEN dt - 29 AND dt
    GROUP BY dt"""


MART_CTES = f"""{ACTIVITY_CTE_TEMPLATE.format("accepted_")},
platform AS ({_platform_counts_sql("activity")}),
community AS (
    SELECT dt, '__all__' AS community_id,
        (SELECT count(*) FROM accepted_group_members WHERE joined_at::DATE = dt) AS new_members,
        total_posts AS posts, total_comments AS comments, total_reactions AS reactions
    FROM platform),
centrality AS (
    SELECT *, degree / max(degree) OVER (PARTITION BY dt) AS degree_centrality FROM (
        SELECT dt, user_id, count(DISTINCT friend_id) AS degree
        FROM calendar JOIN (SELECT user_id, friend_id, created_at FROM accepted_friends
            UNION ALL SELECT friend_id, user_id, created_at FROM accepted_friends) ON created_at <= dt + TIME '23:59:59'
        GROUP BY ALL)),
graph AS (
    SELECT dt, coalesce(avg(degree), 0) AS avg_friends, (coalesce(sum(degree), 0) // 2)::BIGINT AS total_friendships
    FROM calendar LEFT JOIN centrality USING (dt) GROUP BY dt)"""

_QUARTER_CTES = (
    f"WITH {ACCEPTED_CTES}, {calendar('2024-07-01', '2024-09-30')}, {MART_CTES}"
)

DAILY_PLATFORM_STATS_SQL = f"{_QUARTER_CTES} SELECT * FROM platform"
COMMUNITY_DAILY_STATS_SQL = f"{_QUARTER_CTES} SELECT * FROM community"
SOCIAL_GRAPH_STATS_SQL = f"{_QUARTER_CTES} SELECT * FROM graph"
SOCIAL_USER_CENTRALITY_SQL = f"{_QUARTER_CTES} SELECT * FROM centrality"

FRIEND_DEGREE_SQL = f"""{_QUARTER_CTES}
SELECT user_id, min(dt) AS first_day, max(dt) AS last_day, degree FROM centrality GROUP BY ALL
"""

BACKFILL_MARTS_SQL = f"""{_QUARTER_CTES}
SELECT dt, dau, mau, new_members, total_friendships, count(degree) AS centrality_rows,
    coalesce(sum(degree), 0)::BIGINT AS degree_sum
FROM platform JOIN community USING (dt) JOIN graph USING (dt) LEFT JOIN centrality USING (dt) GROUP BY ALL
"""

_UNPIVOT_TEMPLATE = """
SELECT '{mart}' AS mart, dt, {subject} AS subject, measure, amount::DOUBLE AS amount
FROM (UNPIVOT {view} ON COLUMNS(* EXCLUDE ({key})) INTO NAME measure VALUE amount)
"""
_MEASURE_QUERIES = [
    _UNPIVOT_TEMPLATE.format(
        mart="daily_platform_stats", view="platform", subject="'__all__'", key="dt"
    ),
    _UNPIVOT_TEMPLATE.format(
        mart="community_daily_stats",
        view="community",
        subject="'__all__'",
        key="dt, community_id",
    ),
    _UNPIVOT_TEMPLATE.format(
        mart="social_graph_stats", view="graph", subject="'__all__'", key="dt"
    ),
    _UNPIVOT_TEMPLATE.format(
        mart="social_user_centrality",
        view="centrality",
        subject="user_id",
        key="dt, user_id",
    ),
]
BUILD_MARTS_FOR_DAY_SQL = f"""
WITH {ACCEPTED_CTES}, {calendar("2024-09-15", "2024-09-15")}, {MART_CTES} {"UNION ALL".join(_MEASURE_QUERIES)}
"""

RESTATE_LATE_DAYS_SQL = f"""
WITH {ACCEPTED_CTES}, {calendar("2024-07-01", "2024-09-15")}, {MART_CTES},
first_known AS ({_platform_counts_sql("activity WHERE loaded_at < '2024-09-16'")})
SELECT dt, n.total_posts - o.total_posts AS posts_added, n.total_comments - o.total_comments AS comments_added,
    n.total_reactions - o.total_reactions AS reactions_added,
    n.dau - o.dau AS dau_added, n.wau - o.wau AS wau_added, n.mau - o.mau AS mau_added
FROM platform n JOIN first_known o USING (dt)
WHERE posts_added + comments_added + reactions_added + dau_added + wau_added + mau_added > 0
"""

RESTATE_FRIENDSHIP_DAYS_SQL = f"""
WITH {ACCEPTED_CTES}, {calendar("2024-07-01", "2024-09-15")}
SELECT dt, count(DISTINCT pair) - count(DISTINCT pair) FILTER (loaded_at < '2024-09-16') AS friendships_added
FROM calendar JOIN (SELECT *, list_sort([user_id, friend_id]) AS pair FROM accepted_friends)
    ON created_at <= dt + TIME '23:59:59'
GROUP BY dt HAVING friendships_added > 0
"""
