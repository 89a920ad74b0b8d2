"""DuckDB reference SQL for the exact (non-approximate) queries in this package."""

from kithmart.sources.sql import (
    ACTIONS_CTES,
    ACTIVITY_CTE_TEMPLATE,
    FRIENDSHIP_CTES,
    INTERACTIONS_CTE,
    VALID_ROWS_CTES,
    calendar,
)

POST_ENGAGEMENT_SQL = f"""
WITH {VALID_ROWS_CTES},
responses(kind, post_id, responder) AS (
    SELECT 'comment', post_id, user_id FROM comments
    UNION ALL SELECT 'like', target_id, user_id FROM likes WHERE target_type = 'post'
    UNION ALL SELECT 'reaction', target_id, user_id FROM reactions WHERE target_type = 'post')
SELECT p.post_id, p.user_id AS author_id, count(*) FILTER (kind = 'comment') AS comments,
    count(*) FILTER (kind = 'like') AS likes, count(*) FILTER (kind = 'reaction') AS reactions,
    count(DISTINCT responder) AS responders, (SELECT count(*) FROM media WHERE attached_to_post = p.post_id) AS media,
    (SELECT count(*) FROM pinned_posts pin WHERE pin.post_id = p.post_id) AS pins
FROM posts p LEFT JOIN responses USING (post_id) GROUP BY p.post_id, p.user_id
"""

TOP_POSTS_PER_DAY_SQL = f"""
WITH {VALID_ROWS_CTES}, {INTERACTIONS_CTE},
daily AS (SELECT created_at::DATE AS dt, post_id, author_id, count(*) AS n FROM interactions GROUP BY ALL)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY n DESC, post_id)::INTEGER AS place, post_id, author_id,
    n AS interactions, n / sum(n) OVER (PARTITION BY dt) AS day_share
FROM daily QUALIFY place <= 10
"""

REACTION_MIX_CUBE_SQL = f"""
WITH {VALID_ROWS_CTES},
valid AS (
    SELECT strftime(date_trunc('week', created_at), '%Y-%m-%d') AS week, target_type AS kind, reaction AS value,
        user_id, [target_type, target_id] AS target
    FROM complete_reactions
    WHERE target_type IN ('post', 'comment') AND reaction IN ('like', 'love', 'wow', 'angry', 'sad')
    QUALIFY raw_id = min(raw_id) OVER (PARTITION BY reaction_id))
SELECT coalesce(week, '__all__') AS week_start, coalesce(kind, '__all__') AS target_type,
    coalesce(value, '__all__') AS reaction, count(*) AS reactions, count(DISTINCT user_id) AS users,
    count(DISTINCT target) AS targets
FROM valid GROUP BY CUBE (week, kind, value) HAVING count(*) > 0
"""

TIME_TO_FIRST_COMMENT_SQL = f"""
WITH {VALID_ROWS_CTES},
waits AS (
    SELECT p.post_id, p.created_at::DATE AS dt, min(epoch_us(c.created_at) - epoch_us(p.created_at)) // 1000000 AS wait
    FROM posts p LEFT JOIN comments c
        ON c.post_id = p.post_id AND c.user_id <> p.user_id AND c.created_at >= p.created_at
    GROUP BY ALL)
SELECT dt, count(*) AS posts, count(wait) AS answered,
    list(wait ORDER BY wait NULLS LAST)[(answered + 1) // 2] AS median_wait_s,
    list(wait ORDER BY wait NULLS LAST)[(9 * answered + 9) // 10] AS p90_wait_s
FROM waits GROUP BY dt
"""

MEDIA_ENGAGEMENT_SQL = f"""
WITH {VALID_ROWS_CTES}, {INTERACTIONS_CTE},
classes AS (
    SELECT attached_to_post AS post_id, if(count(DISTINCT media_type) > 1, 'mixed', min(media_type)) AS class
    FROM media WHERE media_type IN ('photo', 'video', 'album') GROUP BY ALL),
per_post AS (
    SELECT coalesce(class, 'none') AS media_class,
        (SELECT count(*) FROM interactions i WHERE i.post_id = p.post_id) AS n
    FROM posts p LEFT JOIN classes USING (post_id))
SELECT media_class, count(*) AS posts, count(*) FILTER (n = 0) AS silent_posts, sum(n)::BIGINT AS interactions,
    avg(n) AS interactions_per_post, list(n ORDER BY n)[(count(*) + 1) // 2] AS median_interactions
FROM per_post GROUP BY media_class
"""

FRIEND_INTERACTION_SHARE_SQL = f"""
WITH {VALID_ROWS_CTES}, {INTERACTIONS_CTE},
either_way AS (
    SELECT user_id, friend_id, created_at FROM friends UNION ALL SELECT friend_id, user_id, created_at FROM friends),
judged AS (
    SELECT created_at::DATE AS dt, CASE WHEN user_id = author_id THEN 'author'
        WHEN EXISTS (SELECT 1 FROM either_way f
            WHERE f.user_id = i.user_id AND f.friend_id = i.author_id AND f.created_at <= i.created_at) THEN 'friend'
        ELSE 'stranger' END AS who
    FROM interactions i)
SELECT dt, count(*) FILTER (who = 'author') AS by_author, count(*) FILTER (who = 'friend') AS by_friends,
    count(*) FILTER (who = 'stranger') AS by_strangers, by_friends / count(*) AS friend_share
FROM judged GROUP BY dt
"""

USER_SUMMARY_SQL = f"""
WITH {VALID_ROWS_CTES}, {INTERACTIONS_CTE}, {ACTIVITY_CTE_TEMPLATE.format("")},
either_way AS (SELECT user_id, friend_id FROM friends UNION SELECT friend_id, user_id FROM friends)
SELECT u.user_id, name, count(*) FILTER (kind = 'post') AS posts, count(*) FILTER (kind = 'comment') AS comments,
    count(*) FILTER (kind = 'reaction') AS reactions, count(DISTINCT a.created_at::DATE) AS active_days,
    max(a.created_at) AS last_active_at,
    (SELECT count(*) FROM either_way f WHERE f.user_id = u.user_id AND f.friend_id <> f.user_id) AS friends,
    (SELECT count(*) FROM group_members m WHERE m.user_id = u.user_id) AS communities,
    (SELECT count(*) FROM interactions WHERE author_id = u.user_id) AS received
FROM users u LEFT JOIN activity a USING (user_id) GROUP BY u.user_id, name
"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH {VALID_ROWS_CTES}, {ACTIONS_CTES},
cohorts AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM users)
SELECT cohort_week, ((date_trunc('week', created_at)::DATE - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM cohorts JOIN actions USING (user_id) WHERE week_no >= 0 GROUP BY cohort_week, week_no, cohort_size
"""

WEEKLY_GROWTH_ACCOUNTING_SQL = f"""
WITH {ACTIONS_CTES}, {calendar("2024-07-01", "2024-09-23")},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', created_at)::DATE AS week FROM actions),
standing AS (
    SELECT dt, user_id, bool_or(week = dt) AS now, bool_or(week = dt - 7) AS just_before, bool_or(week < dt) AS ever
    FROM calendar LEFT JOIN weeks ON week <= dt WHERE isodow(dt) = 1 GROUP BY ALL)
SELECT dt AS week_start, count(*) FILTER (now) AS active_users, count(*) FILTER (now AND NOT ever) AS new_users,
    count(*) FILTER (now AND just_before) AS retained_users,
    count(*) FILTER (now AND ever AND NOT just_before) AS returning_users,
    count(*) FILTER (just_before AND NOT now) AS lost_users
FROM standing GROUP BY dt
"""

ACTIVITY_STREAKS_SQL = f"""
WITH {ACTIONS_CTES},
days AS (SELECT DISTINCT user_id, created_at::DATE AS dt FROM actions),
starts AS (SELECT user_id, dt FROM days EXCEPT SELECT user_id, dt + 1 FROM days),
ends AS (SELECT user_id, dt FROM days EXCEPT SELECT user_id, dt - 1 FROM days),
runs AS (
    SELECT s.user_id, s.dt, min(e.dt - s.dt) + 1 AS length
    FROM starts s JOIN ends e ON e.user_id = s.user_id AND e.dt >= s.dt GROUP BY ALL)
SELECT user_id, sum(length)::BIGINT AS active_days, count(*) AS streaks, max(length) AS longest_days,
    first(dt ORDER BY length DESC, dt) AS longest_start
FROM runs GROUP BY user_id
"""

ACTIVATION_FUNNEL_SQL = f"""
WITH {VALID_ROWS_CTES},
either_end AS (
    SELECT unnest([user_id, friend_id]) AS user_id, created_at FROM friends f WHERE f.user_id <> f.friend_id),
signups AS (
    SELECT u.user_id, u.created_at AS opens, u.created_at + INTERVAL 14 DAYS AS closes, min(f.created_at) AS befriended
    FROM users u LEFT JOIN either_end f
        ON f.user_id = u.user_id AND f.created_at >= u.created_at AND f.created_at < u.created_at + INTERVAL 14 DAYS
    GROUP BY ALL)
SELECT date_trunc('week', opens)::DATE AS signup_week, count(DISTINCT s.user_id) AS signed_up,
    count(DISTINCT s.user_id) FILTER (befriended IS NOT NULL) AS made_friend, count(DISTINCT p.user_id) AS posted,
    count(DISTINCT s.user_id) FILTER (comment_id IS NOT NULL) AS got_comment
FROM signups s LEFT JOIN posts p ON p.user_id = s.user_id AND p.created_at >= befriended AND p.created_at < closes
LEFT JOIN comments c
    ON c.post_id = p.post_id AND c.user_id <> s.user_id AND c.created_at >= p.created_at AND c.created_at < closes
GROUP BY ALL
"""

BURST_ACCOUNTS_SQL = f"""
WITH {VALID_ROWS_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY created_at
        RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING) AS n
    FROM (SELECT user_id, created_at FROM likes UNION ALL SELECT user_id, created_at FROM reactions))
SELECT user_id, max(n) AS peak_events, first(created_at ORDER BY n DESC, created_at) AS peak_start,
    count(*) AS total_events
FROM counted GROUP BY user_id HAVING peak_events >= 15
"""

HOME_FEED_SQL = f"""
WITH {VALID_ROWS_CTES}, {FRIENDSHIP_CTES}
SELECT a.user_id, row_number() OVER (PARTITION BY a.user_id ORDER BY created_at DESC, post_id)::INTEGER AS place,
    post_id, p.user_id AS author_id, created_at
FROM arcs a JOIN posts p ON p.user_id = a.friend_id WHERE created_at < '2024-10-01' QUALIFY place <= 10
"""

STATS_PER_COMMUNITY_SQL = f"""
WITH {VALID_ROWS_CTES}, {ACTIVITY_CTE_TEMPLATE.format("")},
credited AS (
    SELECT created_at::DATE AS dt, community_id, kind
    FROM activity JOIN group_members USING (user_id) WHERE joined_at <= created_at
    UNION ALL SELECT joined_at::DATE, community_id, 'join' FROM group_members)
SELECT dt, community_id, count(*) FILTER (kind = 'join') AS new_members,
    (SELECT count(*) FROM group_members m WHERE m.community_id = c.community_id AND joined_at::DATE <= dt)
        AS total_members,
    count(*) FILTER (kind = 'post') AS posts, count(*) FILTER (kind = 'comment') AS comments,
    count(*) FILTER (kind = 'reaction') AS reactions
FROM credited c GROUP BY dt, community_id
"""

PINNED_POST_REACH_SQL = """
WITH pins AS (
    SELECT DISTINCT community_id, post_id FROM raw_pinned_posts WHERE community_id IS NOT NULL AND post_id IS NOT NULL),
memberships AS (SELECT DISTINCT community_id, user_id FROM raw_group_members),
responders AS (
    SELECT post_id, user_id FROM raw_comments
    UNION SELECT target_id, user_id FROM raw_reactions WHERE target_type = 'post')
SELECT *, if(members = 0, 0, member_responders / members) AS reach FROM (
    SELECT p.community_id, p.post_id,
        (SELECT count(user_id) FROM memberships s WHERE s.community_id = p.community_id) AS members,
        count(m.user_id) AS member_responders, count(r.user_id) - count(m.user_id) AS other_responders
    FROM pins p LEFT JOIN responders r USING (post_id)
    LEFT JOIN memberships m ON m.community_id = p.community_id AND m.user_id = r.user_id
    GROUP BY p.community_id, p.post_id)
"""

COMMUNITY_OVERLAP_SQL = """
WITH memberships AS (
    SELECT *, count(user_id) OVER (PARTITION BY community_id) AS size
    FROM (SELECT DISTINCT community_id, user_id FROM raw_group_members))
SELECT a.community_id AS community_a, b.community_id AS community_b, count(*) AS shared_members, a.size AS members_a,
    b.size AS members_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM memberships a JOIN memberships b ON a.user_id = b.user_id AND a.community_id < b.community_id
GROUP BY a.community_id, b.community_id, a.size, b.size
"""
